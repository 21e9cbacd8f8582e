import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import bloom_lookup as B


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8))) + rng.choice(["", "", "", ".", "\n"])
                    for _ in range(n))


def expected(rows):
    """Plain version: the next text by id (nulls last), the edit, and shares of common paragraphs."""
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    texts = [r[1] or "" for r in order]

    def near(a, b):
        x, y = (Counter(B.paragraph_digests(t).tolist()) for t in (a, b))
        return (x & y).total() / (x | y).total() if x or y else 1.0

    found = []
    for (doc, _), text, after in zip(order, texts, texts[1:] + texts[:1]):
        new = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        found.append((str(doc), len(text), hashlib.sha256(new.encode()).hexdigest(),
                      round(near(text, new), 9), round(near(text, after), 9)))
    return sorted(found)


@pytest.mark.parametrize("stretch", [32_000_000, 3_000])
def test_edits_and_likeness_match_a_plain_version(spark, monkeypatch, stretch):
    monkeypatch.setattr(B, "STRETCH_BYTES", stretch)
    rng = random.Random(stretch)
    rows = [(i * 3, prose(rng, rng.randrange(0, 120))) for i in range(80)]
    rows += [(None, "no id. here"), (300, None), (301, ""), (302, "same line.\n" * 40), (303, rows[5][1])]
    rng.shuffle(rows)
    found = B.fingerprints(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256, round(r.near_edited, 9), round(r.near_next, 9))
                  for r in found) == expected(rows)
    by_id = {r.doc_id: r.fingerprint for r in found}
    assert by_id[303] == by_id[15] and len(set(by_id.values())) >= 79


def test_small_tables(spark):
    assert B.fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    row = B.fingerprints(spark.createDataFrame([(1, "one two. three")], "doc_id long, text string")).first()
    assert (row.near_next, row.edited_sha256) == (1.0, hashlib.sha256(b"one two. thone").hexdigest())


def test_peeling_recovers_the_differing_digests():
    rng = np.random.default_rng(4)
    common = rng.integers(0, 2**63, 500).astype(np.uint64)
    gone, come = rng.integers(0, 2**63, 3).astype(np.uint64), rng.integers(0, 2**63, 2).astype(np.uint64)
    left = B.Tables.of([np.append(common, gone)], 36).minus(B.Tables.of([np.append(come, common)], 36))
    done, _, keys, signs = left.peel()
    assert done.all()
    assert set(keys[signs > 0]) == set(gone) and set(keys[signs < 0]) == set(come)
