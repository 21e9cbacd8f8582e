import random
import re

import numpy as np
import pytest

from skyledger.llm import jaccard_join as J


def exact_sets(texts):
    found = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = max(1, len(words) - 4)
        found.append({tuple(words[i:i + 5]) for i in range(n)} if words else set())
    return found


def brute_force(ids, texts):
    sets, label = exact_sets(texts), list(range(len(ids)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return {(d, len(s), min(ids[j] for j in range(len(ids)) if label[j] == label[i]))
            for i, (d, s) in enumerate(zip(ids, sets))}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(rng):
    """Made-up texts: copies with few and many edits around the threshold, odd rows and a common passage."""
    passage = [f"w{rng.randrange(50)}" for _ in range(40)]
    texts = [None, "", " \t\n", "one", "ONE", "one two three four", "One two\nthree four", "  x"]
    for size in (6, 9, 15, 30, 60, 150, 400):
        for _ in range(3):
            base = [f"w{rng.randrange(300)}" for _ in range(size)]
            texts += [" ".join(base), " ".join(base).upper()]
            texts += [edited(rng, base, rng.randrange(0, 2 + size // 25)) for _ in range(5)]
            texts.append(" ".join(base + passage))
            texts.append(" ".join(base[: size * 4 // 5]))
    crowd = [f"w{rng.randrange(300)}" for _ in range(120)]
    return texts + [edited(rng, crowd, rng.randrange(1, 3)) for _ in range(60)]


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(J, "RANGE_BYTES", 20_000)
    texts = corpus(random.Random(8))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = J.link_documents(spark.createDataFrame(rows, "doc_id long, text string, component string").repartition(5))
    assert {tuple(r) for r in found.collect()} == brute_force(range(len(texts)), texts)


@pytest.mark.parametrize("turns", [4, 0.01])
def test_a_template_links_its_many_extensions(spark, monkeypatch, turns):
    """Made-up texts: each extension is similar to the bare template, but hardly any to another extension."""
    monkeypatch.setattr(J, "FIRST_TURNS", turns)
    monkeypatch.setattr(J, "RANGE_BYTES", 60_000)
    rng, texts = random.Random(4), []
    for size in (60, 200):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [" ".join(base + [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(size // 5, size // 3 + 3))])
                  for _ in range(100)] + [" ".join(base)]
    found = J.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    assert {tuple(r) for r in found.collect()} == brute_force(range(len(texts)), texts)


def test_copies_of_a_text_do_not_hide_its_longer_variants(spark):
    """Made-up texts: in both partitions thirty copies of a text, and in each one of two similar longer variants."""
    rng, parts = random.Random(5), ([], [])
    for _ in range(12):
        base = [f"w{rng.randrange(10**6)}" for _ in range(198)]
        for part in parts:
            part += [" ".join(base)] * 30
        for _ in range(4):
            longer = base + [f"w{rng.randrange(10**6)}" for _ in range(72)]
            for part in parts:
                part.append(edited(rng, longer, 2))
    texts = parts[0] + parts[1]
    found = J.link_documents(spark.createDataFrame(
        spark.sparkContext.parallelize(list(enumerate(texts)), 2), "doc_id long, text string"))
    groups = {r.doc_id: r.component_id for r in found.collect()}
    first = {i: t for i, t in enumerate(parts[0]) if t.count(" ") > 200}
    assert len(first) == 48
    assert all(groups[i] == groups[i + len(parts[0])] == i for i in first)


def test_empty_table_and_repeated_rows(spark):
    assert J.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    found = J.link_documents(spark.createDataFrame([(4, "a b"), (4, "a b"), (2, "a b")], "doc_id long, text string"))
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [(2, 1, 2), (4, 1, 2), (4, 1, 2)]


@pytest.mark.parametrize("size", [1, 2, 5, 12, 40, 200, 1500])
def test_similar_sets_share_an_entry(size):
    rng = np.random.default_rng(size)
    for _ in range(300):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
        lost = rng.integers(0, size // 4 + 1)
        added = rng.integers(0, 2**63, rng.integers(0, size // 3 + 1)).astype(np.uint64)
        b = np.union1d(a[lost:] if rng.random() < 0.5 else rng.permutation(a)[lost:], added)
        if len(b) and J.similar(a, b):
            (x, _), (y, _) = J.entries(a), J.entries(b)
            larger = max(a, b, key=len)
            needed = J.entries(larger)[1] - J.differing(len(a), len(b))
            assert len(np.intersect1d(x, y)) >= max(1, needed)
