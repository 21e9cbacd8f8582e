import random

import pytest

from skyledger.llm.word_runs import lyndon_lengths, run_finder, search


def brute_runs(words, least=12):
    """Every maximal stretch with its smallest period, found period by period."""
    found, seen = [], set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q and j - i + q >= least and (i, j + q) not in seen:
                seen.add((i, j + q))
                found.append((i, j + q - i, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_equal_brute_force():
    import numpy as np

    rng = random.Random(5)
    for _ in range(200):
        word = [rng.randint(1, 3) for _ in range(rng.randint(1, 14))]
        ranks = np.unique([0, *word, 0], return_inverse=True)[1]
        lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        want = [max(n for n in range(1, len(word) - i + 1) if lyndon(word[i:i + n])) for i in range(len(word))]
        assert lyndon_lengths(ranks).tolist() == [0, *want, 0]


def test_runs_equal_brute_force():
    rng = random.Random(7)
    texts = [None, "", " \n\t", "a " * 40, "a b " * 6, "a b c d e f " * 2 + "a"]
    for _ in range(300):
        unit = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        words = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 12))] + unit * rng.randint(1, 6)
        texts.append(" ".join(words + [rng.choice("abcdefgh") for _ in range(rng.randint(0, 12))]))
    runs, words, _ = search(texts)
    for text, found, split in zip(texts, runs, words):
        assert found == brute_runs((text or "").split()), text
        assert len(split) == len((text or "").split())


def test_collapsed_texts(spark):
    rows = [(1, "x " + "la li lu lo " * 5 + "end", "kept"), (2, None, None), (3, "no run here", ""), (3, "no run here", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in df.select("doc_id", "runs", run_finder()("text").alias("found")).collect()}
    assert got[1]["found"]["collapsed"] == "x la li lu lo end"
    assert [tuple(r) for r in got[1]["found"]["runs"]] == [(1, 20, 4)]
    assert got[2]["found"]["collapsed"] == "" and got[2]["found"]["n_words"] == 0
    assert got[3]["found"]["runs"] == []
    assert df.limit(0).select(run_finder()("text").alias("found")).collect() == []


@pytest.mark.parametrize("size", [20_000])
def test_very_long_text(size):
    runs, _, _ = search(["a " * size])
    assert runs == [[(0, size, 1)]]
