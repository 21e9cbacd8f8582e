"""The retry policy of archive requests, with a made-up transport and no real waiting."""

import datetime as dt
import random

from skyledger.sources import archive as A


class Script:
    """A made-up transport answering each block from a script of (status, body) replies."""

    def __init__(self, replies):
        self.replies = {k: list(v) for k, v in replies.items()}

    def __call__(self, lat, lon, start, end):
        return self.replies[start].pop(0)


def test_waits_follow_the_policy():
    rng = random.Random(1)
    assert A.wait_seconds(None, 2, rng) == 20.0
    assert A.wait_seconds(503, 3, rng) == 60.0
    assert 120.0 <= A.wait_seconds(429, 2, rng) <= 180.0
    assert A.wait_seconds(400, 1, rng) is None


def test_request_block_outcomes():
    waits = []
    ok = A.request_block(lambda *a: (200, "{}"), 1, 2, "s", "e", waits.append, random.Random(0))
    assert ok == ("ok", 200, 1, "{}") and waits == []
    flaky = iter([(503, None), (None, None), (200, "{}")])
    got = A.request_block(lambda *a: next(flaky), 1, 2, "s", "e", waits.append, random.Random(0))
    assert got == ("ok", 200, 3, "{}") and waits == [20.0, 20.0]
    assert A.request_block(lambda *a: (404, None), 1, 2, "s", "e", waits.append, random.Random(0))[:3] == (
        "skipped", 404, 1)
    waits.clear()
    out = A.request_block(lambda *a: (500, None), 1, 2, "s", "e", waits.append, random.Random(0))
    assert out[0] == "exhausted" and out[2] == 6 and len(waits) == 5


def test_crawl_stops_a_place_after_exhausted(spark):
    blocks = spark.createDataFrame(
        [("A", 1.0, 2.0, dt.date(2000, 1, 1), dt.date(2000, 12, 31)),
         ("A", 1.0, 2.0, dt.date(2001, 1, 1), dt.date(2002, 1, 1)),
         ("A", 1.0, 2.0, dt.date(2002, 1, 2), dt.date(2002, 6, 1)),
         ("B", 3.0, 4.0, dt.date(2000, 1, 1), dt.date(2000, 12, 31))],
        "province_name string, lat double, lon double, block_start date, block_end date")
    replies = {"2000-01-01": [(200, "{}")] * 2, "2001-01-01": [(502, None)] * 6, "2002-01-02": [(200, "{}")]}
    out = A.fetch_blocks(blocks, lambda: Script(replies), partitions=1, sleep=lambda s: None).collect()
    got = sorted((r["province_name"], str(r["block_start"]), r["status"], r["attempts"]) for r in out)
    assert got == [("A", "2000-01-01", "ok", 1), ("A", "2001-01-01", "exhausted", 6), ("B", "2000-01-01", "ok", 1)]
