"""Sharding, archives and quality rules on small made-up rows."""

import itertools
import random

import numpy as np
import pytest

from skyledger.llm import minimax_sharding as M
from skyledger.llm import quality_rules as Q
from skyledger.llm import warc_archive as W


def test_cuts_have_the_smallest_largest_run():
    rng = random.Random(1)
    for _ in range(100):
        sizes = [rng.randrange(0, 9) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)

        def largest(cuts):
            edges = [0, *cuts, len(sizes)]
            return max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:]))

        options = (c for n in range(shards) for c in itertools.combinations(range(1, len(sizes)), n))
        cuts = M.minimax_cuts(sizes, shards)
        assert len(cuts) < shards and largest(cuts) == min(map(largest, options))


def test_a_large_group_of_copies_leaves_no_shard_empty(spark):
    rows = [(i, "copied" * 10 if i % 3 == 0 else f"{i:060d}") for i in range(6000)]
    found = M.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 16).collect()
    held = sorted(sum(r["size"] for r in found if r.shard == shard) for shard in range(16))
    assert sum(held) == 6000 * 61 and held[-1] >= 2000 * 61
    assert held[-2] < 1.05 * held[0]


def test_shards_keep_equal_texts_together(spark):
    rows = [(i if i % 9 else None, ["same", None, "", f"text {i}"][i % 4], "x") for i in range(200)]
    found = M.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 4).collect()
    assert len(found) == 200 and len({r.shard for r in found if r["size"] == 5}) == 1
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_archives_give_every_page_back(spark, scratch):
    pages = [(1, "http://a/é x", "one"), (2, None, "one"), (3, "u", None), (4, "u", ""), (5, "u", "ü" * 5000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    W.write_archives(df, scratch + "/warc")
    found = {r.record_id: r for r in W.read_archives(spark, scratch + "/warc").collect()}
    assert len(found) == 5
    for page, _, html in pages:
        r, data = found[f"urn:page:{page}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), W.payload_digest(data))
        assert r.refers_to == {2: "urn:page:1", 4: "urn:page:3"}.get(page)
        assert bytes(r.payload) == (b"" if r.refers_to else data)


def test_broken_records_are_refused():
    record = W.format_record("urn:page:1", "u", b"body", None, "2025-01-01T00:00:00Z")
    assert W.parse_record(record)["payload"] == b"body"
    for bad in (record[:-1], record.replace(b"body", b"bodi"), record.replace(b"WARC-Date", b"X-Date")):
        with pytest.raises(W.ArchiveError):
            W.parse_record(bad)


def test_text_counts_and_rules():
    assert Q.text_counts(None)[:5] == (0, 0, 0, 0, 0)
    text = "a b c d e\nx $\n\na b c d e"
    assert Q.text_counts(text)[:5] == (12, 12, 1, 1, 10)
    values = np.random.default_rng(2).random(900)
    rules = Q.learn_rules({"share": values}, (values < 0.7).astype(int))
    assert rules[0].conditions[0].above and abs(rules[0].conditions[0].threshold - 0.7) < 0.02
