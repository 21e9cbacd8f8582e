"""Language and quality of made-up texts, odd rows included."""

import random

import pytest

from skyledger.llm import language_chain as C
from skyledger.llm import latent_neighbours as N

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "erf", "ost"]}


def made_up(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_languages_of_odd_rows(spark):
    rng = random.Random(6)
    rows = [(i, made_up(rng, lang), lang, 0.0) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(None, "kato", "aa", 0.0), (500, None, "aa", None), (501, "", None, None), (502, "12 %%", "bb", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = C.learn(documents)
    mixed = made_up(rng, "aa", 90) + " " + made_up(rng, "bb", 30)
    asked = [None, "", " \n", "123 !?", made_up(rng, "aa"), made_up(rng, "bb"), made_up(rng, "bb", 60_000), mixed, mixed]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(asked)], "doc_id long, text string, lang_pred string")
    found = [r.found for r in frame.select("doc_id", C.identifier(spark, model)("text").alias("found")).orderBy("doc_id").collect()]
    assert [f.lang_pred for f in found] == ["und"] * 4 + ["aa", "bb", "bb", "aa", "aa"]
    assert all(f.score == 0 for f in found[:4]) and all(f.score > 0.9 for f in found[4:7])
    assert 0.5 < found[7].score < 0.9 and found[7] == found[8]


def test_languages_without_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = C.learn(empty)
    assert C.Labeller(model).label(["some text", None])[0] == ["und", "und"]
    assert empty.select(C.identifier(spark, model)("text")).count() == 0


def test_quality_of_odd_rows(spark):
    rng = random.Random(2)
    good = lambda: made_up(rng, "aa").capitalize() + "."
    bad = lambda: " ".join(w + "%%%" for w in made_up(rng, "aa").upper().split())
    rows = [(i, bad() if i % 2 else good(), "x") for i in range(200)]
    rows += [(300, None, "x"), (301, "", "x"), (None, good(), "x"), (4, rows[4][1], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label string")
    labels = [(i, 1 - i % 2) for i in range(150)] + [(None, 1), (151, None), (999, 1)]
    model = N.learn(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = documents.select("doc_id", N.scorer(spark, model)("text").alias("score")).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in found if r.doc_id is not None and 150 <= r.doc_id < 200)
    assert len({r.score for r in found if r.doc_id == 4}) == 1


@pytest.mark.parametrize("quality, score", [([], 0.5), ([1, 1], 1.0), ([0], 0.0)])
def test_quality_with_labels_of_one_kind(spark, quality, score):
    documents = spark.createDataFrame([(0, "a text"), (1, "one more"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(quality)), "doc_id long, quality int")
    model = N.learn(documents, labels)
    assert {r[0] for r in documents.select(N.scorer(spark, model)("text")).collect()} == {score}
