"""Snapshot fallback and geocoding, on the stored tables and made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.sources import geocode as G
from skyledger.sources import snapshot as SN
from skyledger.sources import tables as TB


def test_fallback_to_file_when_snapshot_has_no_rows(spark, sf001):
    obs = TB.read_observations(spark, sf001)
    manifests = spark.createDataFrame(
        [("climate_data/metadata_20990101_000000_x.json", dt.datetime(2099, 1, 1), 1, 5,
          [{"filename": "climate_data/chunks/missing.csv"}])],
        "manifest_name string, created_at timestamp_ntz, total_chunks long, total_rows long, "
        "chunks array<struct<filename:string>>")
    out = SN.read_with_fallback(manifests, obs, obs)
    assert out.count() == obs.count()
    assert {r[0] for r in out.select("source").distinct().collect()} == {"file"}
    rec = SN.snapshot_reconciliation(manifests, obs).collect()[0]
    assert (rec["failed"], rec["rows_read"], rec["rows_match"]) == (1, 0, False)


def test_geocoding_reuses_saved_result_and_reports_misses(spark, sf001, scratch):
    loc = TB.read_locations(spark, sf001)
    gaz = TB.read_gazetteer(spark, sf001)
    first = G.resolve_locations(spark, loc, gaz, scratch + "/geo")
    assert first.count() == G.geocode_locations(loc, gaz).count()
    empty_gaz = gaz.where(F.lit(False))
    again = G.resolve_locations(spark, loc, empty_gaz, scratch + "/geo")
    assert sorted(again.collect()) == sorted(first.collect())
    misses = {r[0] for r in G.unresolved_names(loc, gaz).collect()}
    resolved = {r[0] for r in first.collect()}
    assert misses.isdisjoint(resolved)
    assert misses | resolved == {r[0] for r in loc.collect()}
