import os
import random

import pytest
import sentencepiece

from skyledger.llm import piece_lattice as L


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def best_path(word, scores, longest):
    """Plain Viterbi: the score of the best split of ``word``."""
    best = [0.0] + [None] * len(word)
    for end in range(1, len(word) + 1):
        options = [best[s] + scores[word[s:end]] for s in range(max(0, end - longest), end) if word[s:end] in scores]
        best[end] = max(options + [best[end - 1] - 100.0] * (word[end - 1] not in scores))
    return best[-1]


TEXTS = [None, "", " ", "The quick, brown fox.\n(End)", "été  déjà\nvu ", "日本 🙂 \x01", "un" * 40, "The quick brown fox", "a▁b",
         "hello  hell   unbelievable    internationalisation x  ", "aaaaaaa (((("]


@pytest.mark.parametrize("cached", [400_000, 3])
def test_texts_come_back_with_the_ids_of_the_library(spark, monkeypatch, model, cached):
    monkeypatch.setattr(L, "CACHED_WORDS", cached)
    texts = TEXTS
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x")]
    found = L.encode(spark.createDataFrame(rows, "doc_id long, text string, ids string"), model).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.restored} == {8}
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert all(list(r.ids) == library.encode(texts[r.doc_id] or "") for r in found)


def test_bulk_merges_equal_single_ones(spark, model):
    """Made-up words of random characters, with every piece among them."""
    merger = L.WordMerger([tuple(r) for r in L.piece_table(spark, model).collect()])
    pick = random.Random(5)
    words = {L.MARK + "".join(pick.choices("etaoinsrhé.,(0-\x7f", k=pick.randrange(1, 30))) for _ in range(20_000)} | merger.ids.keys()
    merger._learn(words)
    assert all(merger.words[w] == b"".join(map(merger._merged, merger.units.findall(w))) for w in words)


@pytest.mark.parametrize("common", [400_000, 3])
def test_lattice_encodes_whole_texts(spark, monkeypatch, model, common):
    monkeypatch.setattr(L, "COMMON_UNITS", common)
    rows = spark.createDataFrame([(i, t or "") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3])], "doc_id long, text string")
    found = L.encode_by_lattice(rows, L.piece_table(spark, model)).collect()
    assert len(found) == len(TEXTS) + 1 and {r.doc_id for r in found if not r.restored} == {8}


def test_paths_are_the_most_probable(spark):
    scores = {L.MARK: -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "ba": -2.2, L.MARK + "a": -4.0, "aba": -6.0}
    pieces = spark.createDataFrame([(p, i, s, False) for i, (p, s) in enumerate(scores.items())],
                                   "piece string, id int, score double, is_byte boolean")
    words = [L.MARK + w for w in ("a", "ab", "abab", "babba", "aabab")]
    for r in L.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect():
        assert sum(list(scores.values())[i] for i in r.ids) == pytest.approx(best_path(r.word, scores, 3))


def test_empty_table(spark, model):
    assert L.encode(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_units_are_cut_only_where_no_piece_crosses():
    units = L.unit_pattern(["▁the", "the", ".\n", "▁(", "▁▁"])
    assert units.findall("▁(the²cat.\n▁▁x") == ["▁(", "the", "²", "cat", ".\n", "▁▁x"]
    assert L.unit_pattern(["▁the", "l'"]).findall("▁l'eau.\n") == ["▁l'eau.\n"]
