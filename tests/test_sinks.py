"""Files and tables written by the sinks read back to the same rows."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from skyledger import schema as S
from skyledger.operators import history as H
from skyledger.sinks import chunks as CH
from skyledger.sinks import export as EX
from skyledger.sinks.csv import read_history_csv, write_history_csv
from skyledger.sinks.mart_store import MART_OBJECTS, write_mart
from skyledger.sources import snapshot as SN
from skyledger.sources import tables as TB


@pytest.fixture(scope="module")
def obs(spark, sf001):
    return TB.read_observations(spark, sf001)


def test_csv_round_trip_keeps_text(spark, obs, scratch):
    hist = H.deduplicated_history(obs)
    write_history_csv(hist, scratch + "/h", max_records=500)
    back = read_history_csv(spark, scratch + "/h").drop("_path")
    assert back.count() == hist.count()
    names = {r[0] for r in back.select(S.PROVINCE).distinct().collect()}
    assert names == {r[0] for r in hist.select(S.PROVINCE).distinct().collect()}
    with open(glob.glob(scratch + "/h/part-*.csv")[0], encoding="utf-8") as f:
        assert f.readline().strip().split(",")[1] == "Mã thời tiết"


def test_mart_build_counts_and_partitions(spark, obs, scratch):
    mart = write_mart(spark, obs, scratch + "/mart")
    counts = {r["object"]: r["row_count"] for r in mart.report().collect()}
    assert set(counts) == set(MART_OBJECTS)
    valid = H.valid_rows(obs).count()
    assert counts["raw_climate"] == valid
    assert mart.rows_dropped == obs.count() - valid
    facts = mart.objects["climate_daily_facts"]
    assert facts.agg(F.sum("record_count")).first()[0] == valid
    assert os.path.isdir(glob.glob(mart.build + "/climate_daily_facts/year=*")[0])
    years = spark.read.parquet(mart.build + "/climate_daily_facts").where("year = 2001")
    plan = years._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_rerun_can_keep_existing_tables(spark, obs, scratch):
    first = write_mart(spark, obs, scratch + "/mart")
    small = obs.limit(10)
    kept = write_mart(spark, small, scratch + "/mart", keep_existing=True)
    assert kept.build == first.build
    assert kept.objects["raw_climate"].count() == H.valid_rows(obs).count()
    replaced = write_mart(spark, small, scratch + "/mart")
    assert replaced.build > first.build and replaced.objects["raw_climate"].count() <= 10
    assert os.path.isdir(first.build + "/raw_climate")


def test_export_never_overwrites(spark, obs, scratch):
    mart = write_mart(spark, obs, scratch + "/mart")
    EX.export_mart(spark, mart, scratch + "/x", "parquet", dt.date(2026, 1, 2))
    again = EX.export_mart(spark, mart, scratch + "/x", "parquet", dt.date(2026, 1, 2)).collect()
    assert all(r["status"] == "failed" for r in again)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_export_reads_back(spark, obs, scratch, fmt):
    mart = write_mart(spark, obs, scratch + "/mart")
    status = {r["name"]: r for r in EX.export_mart(spark, mart, scratch + "/x", fmt, dt.date(2026, 1, 2)).collect()}
    assert [n for n, _ in EX.EXPORT_OBJECTS] == list(status)
    assert all(r["status"] == "ok" for r in status.values())
    for name, _ in EX.EXPORT_OBJECTS:
        assert status[name]["row_count"] == mart.objects[name].count()
    folder = EX.export_folder(scratch + "/x", fmt, dt.date(2026, 1, 2))
    back = EX.read_export(spark, f"{folder}/location_dim.{fmt}", fmt, mart.objects["location_dim"].schema)
    assert sorted(back.collect()) == sorted(mart.objects["location_dim"].collect())
    m = EX.read_export_manifest(spark, folder, fmt).collect()
    assert len(m) == 6 and all(r["file"].endswith(f"{fmt}/2026-01-02/{r['name']}.{fmt}") for r in m)
    assert m[0]["total_size_mb"] == pytest.approx(round(sum(r["size_mb"] for r in m), 2))


def test_unknown_format_is_rejected(spark, obs, scratch):
    mart = write_mart(spark, obs, scratch + "/mart")
    with pytest.raises(ValueError):
        EX.export_mart(spark, mart, scratch + "/x", "xlsx")


def test_snapshot_chunks_read_back_once(spark, obs, scratch):
    hist = H.deduplicated_history(obs)
    report, manifest = CH.write_snapshot_chunks(spark, hist, scratch, chunk_rows=700)
    rows = [r["rows"] for r in report.collect()]
    assert all(1 <= n <= 700 for n in rows) and sum(rows) == hist.count()
    with open(manifest, encoding="utf-8") as f:
        m = json.load(f)
    assert m["total_rows"] == sum(rows) and m["total_chunks"] == len(rows)
    back, missing = SN.read_snapshot_files(spark, manifest, scratch)
    assert missing == []
    assert back.count() == hist.count()
    assert back.select(S.PROVINCE, "obs_time").distinct().count() == hist.count()


def test_locations_csv_round_trip(spark, sf001, scratch):
    from skyledger.sinks.csv import read_locations_csv, write_locations_csv

    loc = TB.read_locations(spark, sf001)
    write_locations_csv(loc, scratch + "/loc")
    assert sorted(read_locations_csv(spark, scratch + "/loc").collect()) == sorted(loc.collect())


def test_sorted_history_orders_place_then_time(spark, obs):
    from skyledger.operators.clean import sorted_history

    rows = [(r[0], r[1]) for r in sorted_history(H.deduplicated_history(obs)).select(S.PROVINCE, S.TS).collect()]
    assert rows == sorted(rows)


def test_snapshot_reader_skips_and_reports_missing_chunks(spark, obs, scratch):
    hist = H.deduplicated_history(obs)
    report, manifest = CH.write_snapshot_chunks(spark, hist, scratch, chunk_rows=1000)
    with open(manifest, encoding="utf-8") as f:
        m = json.load(f)
    # A made-up manifest listing one chunk twice and one chunk that was never uploaded.
    first = m["chunks"][0]["filename"]
    m["chunks"] = m["chunks"] + [{"filename": first}, {"filename": first.rsplit("/", 1)[0] + "/lost.csv"}]
    edited = manifest.replace(".json", "_edited.json")
    with open(edited, "w", encoding="utf-8") as f:
        json.dump(m, f)
    back, missing = SN.read_snapshot_files(spark, edited, scratch)
    assert missing == [first.rsplit("/", 1)[0] + "/lost.csv"]
    first_rows = [r["rows"] for r in report.collect() if r["filename"] == first][0]
    assert back.count() == hist.count() + first_rows
