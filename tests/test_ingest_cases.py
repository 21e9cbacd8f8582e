"""Crawl planning, commit and merge cases on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.operators import history as H
from skyledger.operators import ingest as I

from .helpers import observation_rows, sorted_rows


@pytest.fixture(scope="module")
def locations(spark):
    return spark.createDataFrame([("A", 10.0, 100.0), ("B", 11.0, 101.0)], "province_name string, lat double, lon double")


def test_no_history_gives_three_blocks(spark, locations):
    obs = observation_rows(spark, [(1, "B", "2002-06-01 05:00:00", 1.0, 0.0, 1.0, 1.0)])
    ranges = I.pending_ranges(locations, obs, as_of=dt.date(2002, 6, 2))
    blocks = sorted_rows(I.plan_blocks(ranges).select("province_name", "block_start", "block_end"), "block_start")
    assert blocks == [
        ("A", dt.date(2000, 1, 1), dt.date(2000, 12, 31)),
        ("A", dt.date(2001, 1, 1), dt.date(2002, 1, 1)),
        ("A", dt.date(2002, 1, 2), dt.date(2002, 6, 1)),
    ]


def test_blocks_tile_their_range(spark, locations):
    obs = observation_rows(spark, [(1, "B", "2000-03-01 05:00:00", 1.0, 0.0, 1.0, 1.0)])
    ranges = I.pending_ranges(locations, obs, as_of=dt.date(2026, 1, 1))
    blocks = I.plan_blocks(ranges)
    for r in ranges.collect():
        bs = sorted_rows(blocks.where(F.col("province_name") == r["province_name"]).select("block_start", "block_end"),
                         "block_start")
        assert bs[0][0] == r["range_start"] and bs[-1][1] == r["range_end"]
        for (s1, e1), (s2, _) in zip(bs, bs[1:]):
            assert (s2 - e1).days == 1 and (e1 - s1).days == 365


def _fetches(spark, statuses):
    rows = [(i + 1, 7, "A", 10.0, 100.0, dt.date(2000 + i, 1, 1), dt.date(2000 + i, 12, 31), st, 200, 1,
             dt.datetime(2025, 1, 1, 0, i), None) for i, st in enumerate(statuses)]
    return spark.createDataFrame(rows, "fetch_id long, run_id long, province_name string, lat double, lon double, "
                                       "block_start date, block_end date, status string, http_status int, "
                                       "attempts int, requested_at timestamp_ntz, payload string")


def test_commit_stops_at_exhausted(spark):
    got = [r["fetch_id"] for r in I.commit_partial(_fetches(spark, ["ok", "exhausted", "ok"])).collect()]
    assert got == [1]


def test_skipped_block_is_a_hole_but_later_blocks_commit(spark):
    fr = _fetches(spark, ["ok", "skipped", "ok"])
    assert sorted(r["fetch_id"] for r in I.commit_partial(fr).collect()) == [1, 3]
    reasons = {r["fetch_id"]: r["reason"] for r in I.skipped_blocks(fr).collect()}
    assert reasons[2] == "skipped"


def test_first_arrival_wins(spark):
    obs = observation_rows(spark, [
        (5, "A", "2024-01-01 00:00:00", 20.0, 0.0, 1.0, 1.0),
        (9, "A", "2024-01-01T00:00", 21.0, 0.0, 1.0, 1.0),
        (7, "A", "2024-01-01 00:00", 22.0, 0.0, 1.0, 1.0),
    ])
    d = H.deduplicate(obs).collect()
    assert [(r["ingest_seq"], r["copies"]) for r in d] == [(5, 3)]
    hist = H.deduplicated_history(obs).collect()[0]
    assert hist["temperature_2m"] == 20.0
    ic = H.ignored_corrections(obs).collect()
    assert [(r["copies"], r["first_seq"], r["differing"]) for r in ic] == [(3, 5, 2)]


def test_out_of_order_matches_brute_force(spark):
    times = ["2024-01-01 05:00:00", "2024-01-01 01:00:00", "2024-01-01 09:00:00", "2024-01-01 02:00:00",
             "bad", "2024-01-01 09:00:00", "2024-01-01 00:00:00"]
    rows = [(i + 1, "A", t, 1.0, 0.0, 1.0, 1.0) for i, t in enumerate(times)]
    obs = observation_rows(spark, rows)
    got = H.out_of_order_arrivals(obs, bucket=2).collect()[0]
    parsed = [dt.datetime.fromisoformat(t) for t in times if t != "bad"]
    late, worst = 0, 0
    for i, t in enumerate(parsed):
        prev = max(parsed[:i], default=None)
        if prev and prev > t:
            late += 1
            worst = max(worst, int((prev - t).total_seconds() // 3600))
    assert (got["rows"], got["late_rows"], got["max_delay_hours"]) == (len(parsed), late, worst)
