import random

import numpy as np
import pytest

from skyledger.llm import suffix_dedup as S


def brute_force(texts, window=S.WINDOW):
    """For each text, which bytes lie in a window that starts at two places of the corpus."""
    seen = {}
    for i, text in enumerate(texts):
        for p in range(len(text) - window + 1):
            seen.setdefault(text[p:p + window], []).append((i, p))
    gone = [np.zeros(len(t), bool) for t in texts]
    for places in seen.values():
        for i, p in places if len(places) > 1 else ():
            gone[i][p:p + window] = True
    return gone


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(2, 8))) for _ in range(n))


def corpus(rng):
    base, passage = prose(rng, 700), prose(rng, 130)
    texts = [base, base, prose(rng, 300), None, "", "short", "a" * 1000, prose(rng, 60) * 12]
    for _ in range(12):
        words = base.split(" ")
        for _ in range(rng.randrange(1, 9)):
            words[rng.randrange(len(words))] = "edit" + str(rng.random())
        texts.append(" ".join(words))
    texts += [prose(rng, 90) + " " + passage + " " + prose(rng, 90) for _ in range(12)]
    return texts


@pytest.mark.parametrize("shard_bytes, merged", [(3_000_000, 2_000_000), (4_000, 3_000)])
def test_removes_what_brute_force_finds(spark, monkeypatch, shard_bytes, merged):
    monkeypatch.setattr(S, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(S, "MERGED_WINDOWS", merged)
    texts = corpus(random.Random(3))
    rows = [(i if i % 7 else None, t, "own") for i, t in enumerate(texts)]
    found = S.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_bytes string")).collect()
    data = [(t or "").encode() for t in texts]
    want = []
    for (doc, text, _), b, gone in zip(rows, data, brute_force(data)):
        runs = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        want.append((str(doc), len(b), int(gone.sum()), runs, bytes(np.frombuffer(b, np.uint8)[~gone])))
    got = [(str(r["row"]["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found]
    assert sorted(got) == sorted(want)
    assert any(0 < r["n_removed"] < r["n_bytes"] for r in found)


def test_empty_table_and_repeated_rows(spark):
    assert S.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = prose(random.Random(1), 200)
    found = S.remove_repeats(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")).collect()
    assert [(r["n_removed"], r["n_spans"]) for r in found] == [(len(text.encode()), 1)] * 2


def test_passage_of_a_repeated_row_goes_from_its_partner_in_another_shard(spark, monkeypatch):
    monkeypatch.setattr(S, "SHARD_BYTES", 4_000)
    monkeypatch.setattr(S, "MERGED_WINDOWS", 3_000)
    rng, rows = random.Random(9), []
    for pair in range(30):
        passage = prose(rng, 130)
        first, second = (f"{prose(rng, 90)} {passage} {prose(rng, 90)}" for _ in range(2))
        rows += [(2 * pair, first), (2 * pair, first), (2 * pair + 1, second)]
    found = {r["row"]["doc_id"]: r["n_removed"] for r in S.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = {doc: int(gone.sum()) for (doc, _), gone in zip(rows, brute_force([t.encode() for _, t in rows]))}
    assert found == want


@pytest.mark.parametrize("letters", [1, 2, 26])
def test_suffix_array_and_common_prefixes(letters):
    rng = random.Random(letters)
    data = np.array([97 + rng.randrange(letters) for _ in range(1700)], np.uint8)
    text = data.tobytes()
    order, head = S.suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    heads = [text[i:i + S.WINDOW] for i in order]
    for a, b, n in zip(heads, heads[1:], S.common_prefixes(order, head)):
        assert a[:n] == b[:n] and (n >= min(len(a), len(b)) or a[n] != b[n])
