"""Soil water, suspect readings, forecasts and the compacted history, on made-up readings."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from skyledger.operators import climate as C
from skyledger.operators import forecast as FC
from skyledger.operators.neighbours import nearest_places, suspect_readings
from skyledger.sinks.year_store import YearStore
from tests.helpers import observation_rows, sorted_rows


def test_soil_fills_empties_and_overflows(spark):
    rows = [(1, "A", "2020-01-01 01:00", None, 5.0, None, None), (2, "A", "2020-01-01 02:00", None, None, None, None),
            (3, "A", "2020-01-02 01:00", None, 1.0, None, None), (4, "A", "2020-01-09 01:00", None, 0.0, None, None),
            (5, "A", "2020-01-10 01:00", None, 25.0, None, None), (6, "A", "2020-01-10 01:00", None, 99.0, None, None)]
    demand = F.when(F.col("ingest_seq") == 3, 4.0).when(F.col("ingest_seq") == 4, 9.0)
    obs = observation_rows(spark, rows).withColumn("et0_fao_evapotranspiration", demand)
    got = sorted_rows(C.soil_water_balance(obs, capacity=10.0), "date_key")
    assert [r[2:] for r in got] == [(5.0, 0.0, 10.0, 0.0, 5.0), (1.0, 4.0, 7.0, 0.0, 0.0), (0.0, 9.0, 0.0, 2.0, 0.0), (25.0, 0.0, 10.0, 0.0, 15.0)]


def test_suspect_readings_equal_brute_force(spark):
    places = {f"P{i}": (10.0 + i * 0.3, 105.0 + (i * 7 % 5) * 0.2) for i in range(8)}
    times = [f"2020-03-{d:02d} {h:02d}:00" for d in (1, 2) for h in range(24)]
    temp = {(p, t): round(20.0 + 3 * i + (k * (i + 3)) % 7 - (9 if (k + i) % 11 == 0 else 0), 1)
            for i, p in enumerate(places) for k, t in enumerate(times) if (k + 2 * i) % 6}
    obs = observation_rows(spark, [(n, p, t, v, 0.0, 1.0, 1.0) for n, ((p, t), v) in enumerate(temp.items())])
    listed = spark.createDataFrame([(p, *at) for p, at in places.items()], "province_name string, lat double, lon double")

    def km(a, b):
        (p, q), (r, s) = [tuple(map(math.radians, places[x])) for x in (a, b)]
        return 6371 * math.acos(min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))

    near = {p: sorted((o for o in places if o != p), key=lambda o: (round(km(p, o), 6), o))[:5] for p in places}
    assert sorted_rows(nearest_places(listed), "province_name", "neighbour") == sorted((p, o) for p in places for o in near[p])
    found = {}
    for (p, t), v in temp.items():
        around = [temp[o, t] for o in near[p] if (o, t) in temp]
        if len(around) >= 3:
            found[p, t] = (v, len(around), statistics.median(around))
    usual = {p: statistics.median([v - m for (o, _), (v, _, m) in found.items() if o == p]) for p in places}
    want = sorted((p, t + ":00", v, n) for (p, t), (v, n, m) in found.items() if round(abs(v - m - usual[p]), 6) > 6)
    got = suspect_readings(obs, listed).selectExpr("province_name", "string(ts)", "temperature_2m", "neighbours")
    assert want and sorted(map(tuple, got.collect())) == want


@pytest.fixture(scope="module")
def days(spark):
    """Two years of a made-up season with a slow wave on top."""
    start = dt.date(2019, 1, 1)
    rows = [(p, start + dt.timedelta(d), 20 + 8 * math.sin(d / 58) + 2 * math.sin(d * (i + 2) / 5)) for i, p in enumerate("AB")
            for d in range(730) if d != 500]
    return spark.createDataFrame(rows, "province_name string, date_key date, avg_temp_c double")


def test_forecasts_beat_the_previous_day_and_leave_no_day_out(days):
    ahead = FC.days_ahead(days)
    found = FC.forecasts(ahead, FC.fit(ahead))
    assert found.count() == 2 * 365 and found.where("forecast_temp_c is null").isEmpty()
    assert found.where("actual_temp_c is null").count() == 4
    error = FC.errors(found).first()
    assert error["error"] < 0.9 * error["previous_day_error"]


def test_later_days_have_no_influence(days):
    cut = dt.date(2020, 6, 1)
    run = lambda df: {(r[0], r[1]): r[2] for r in FC.forecasts(FC.days_ahead(df), FC.fit(FC.days_ahead(df))).collect()}
    before, after = run(days.where(F.col("date_key") < F.lit(cut))), run(days)
    assert all(after[k] == pytest.approx(v, abs=1e-9) for k, v in before.items())


def test_without_earlier_days_the_previous_one_is_forecast(days):
    ahead = FC.days_ahead(days.where("year(date_key) = 2020"))
    found = FC.forecasts(ahead, FC.fit(ahead, dt.date(2019, 1, 1)))
    assert found.where("forecast_temp_c <> previous").isEmpty()


def test_compaction_keeps_every_row_and_readers_whole(spark, scratch):
    rows = spark.range(4000).selectExpr("id as ingest_seq", "int(2000 + id % 3) as year", "id % 40 as batch", "uuid() as place")
    rows.write.parquet(scratch + "/rows")
    rows = spark.read.parquet(scratch + "/rows").unionByName(spark.read.parquet(scratch + "/rows").limit(5))
    store = YearStore(spark, scratch + "/store")
    store.write(rows, "batch")
    before = store.read()
    assert store.compact() == [2000, 2001, 2002]
    assert [r["files"] for r in store.files().collect()] == [1, 1, 1]
    columns = ["ingest_seq", "year", "place", "batch"]
    whole = store.read().select(columns)
    for other in (before.select(columns), rows.select(columns)):
        assert whole.exceptAll(other).isEmpty() and other.exceptAll(whole).isEmpty()
    assert store.compact() == []
    # A state without a manifest, as an interrupted run leaves it, is not opened.
    rows.limit(1).write.partitionBy("year").parquet(scratch + "/store/build-99990101T000000-cut/data")
    assert store.read().count() == 4005


def test_large_batches_are_written_by_several_tasks(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20000")
    try:
        rows = spark.range(0, 40000, 1, 8).select(F.col("id").alias("ingest_seq"), F.sha2(F.col("id").cast("string"), 256).alias("text"),
                                                  F.lit(2001).alias("year"), F.lit(1).alias("batch"))
        store = YearStore(spark, scratch + "/store")
        store.write(rows, "batch")
        assert store.files().first()["files"] > 1
    finally:
        spark.conf.set(size, before)
    assert store.compact() == [2001] and store.files().first()["files"] == 1
    assert store.read().select("ingest_seq").distinct().count() == store.read().count() == 40000
