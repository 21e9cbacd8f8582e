"""What jobs store beside their results, and place names that hold line breaks."""

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.session import OUTPUT_DIR_CONF
from skyledger.sinks import csv


@pytest.fixture()
def outputs(spark, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    yield lambda name: spark.read.parquet(f"{scratch}/{name}/*")
    spark.conf.unset(OUTPUT_DIR_CONF)


def test_dropped_rows_are_counted(spark, sf001, outputs):
    kept = jobs.drop_invalid_times(spark, sf001).count()
    report = outputs("dropped_rows").first()
    assert report["rows_read"] == kept + report["rows_dropped"]


def test_rejected_answers_are_stored(spark, sf001, outputs):
    verdicts = jobs.validate_payloads(spark, sf001)
    rejected = outputs("rejected_payloads")
    assert 0 < rejected.count() < verdicts.count()
    assert rejected.join(verdicts, ["fetch_id", "verdict"], "left_anti").isEmpty()


def test_every_place_is_geocoded_or_reported(spark, sf001, outputs):
    found = jobs.geocode_locations(spark, sf001).select("province_name")
    assert outputs("geocoded_places").count() == found.count()
    names = spark.read.parquet(f"{sf001}/locations.parquet").select("province_name").distinct()
    assert names.exceptAll(found.union(outputs("unresolved_names"))).isEmpty()


def test_second_run_looks_up_no_place_again(spark, sf001, outputs):
    first = jobs.geocode_locations(spark, sf001).count()
    assert jobs.geocode_locations(spark, sf001).count() == first == outputs("geocoded_places").count()


def test_snapshot_counts_are_stored(spark, sf001, outputs):
    rows = jobs.load_latest_snapshot(spark, sf001).count()
    assert [r["rows_read"] for r in outputs("snapshot_report").collect()] == [rows]


def test_names_with_line_breaks_stay_in_one_row(spark, scratch):
    names = ["Two\nlines", 'A "quoted"\nname', "plain"]
    places = spark.createDataFrame([(n, 1.0, 2.0) for n in names], "province_name string, lat double, lon double")
    csv.write_locations_csv(places.where(F.col("lat") > 0), scratch + "/places")
    assert sorted(r[0] for r in csv.read_locations_csv(spark, scratch + "/places").collect()) == sorted(names)
