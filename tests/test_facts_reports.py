"""Reports over daily facts, against values worked out by hand."""

import datetime as dt

import pytest

from skyledger.operators import climate as C
from skyledger.operators import mart as M
from skyledger.sinks.mart_store import FACTS, open_mart, restate_days, write_mart
from tests.helpers import observation_rows, sorted_rows


@pytest.fixture(scope="module")
def facts(spark):
    rows = [("A", "2020-01-30", 10.0, 12.0, 8.0, 0.0), ("A", "2020-01-31", 20.0, 25.0, 15.0, 4.0), ("A", "2020-02-01", 30.0, 33.0, 20.0, 2.0),
            ("A", "2020-02-03", 26.0, 33.0, 20.0, 1.0), ("A", "2021-01-05", 24.0, 30.0, 9.0, 0.0), ("B", "2020-07-01", 5.0, 6.0, 4.0, 0.0)]
    schema = ("province_name string, date_key date, avg_temp_c double, max_temp_c float, min_temp_c float, total_precipitation_mm double")
    return spark.createDataFrame([(p, dt.date.fromisoformat(d), *v) for p, d, *v in rows], schema)


def test_dashboard_measures(facts):
    assert sorted_rows(M.dashboard_measures(facts), "province_name", "year") == [
        ("A", 2020, 4, 21.5, 7.0, 3), ("A", 2021, 1, 24.0, 0.0, 0), ("B", 2020, 1, 5.0, 0.0, 0)]


def test_climate_normals(facts):
    assert sorted_rows(M.climate_normals(facts), "province_name", "month") == [
        ("A", 1, 3, 2, 18.0, pytest.approx(67 / 3), pytest.approx(32 / 3), pytest.approx(4 / 3)),
        ("A", 2, 2, 1, 28.0, 33.0, 20.0, 1.5), ("B", 7, 1, 1, 5.0, 6.0, 4.0, 0.0)]


def test_seasonal_rainfall(facts):
    assert sorted_rows(M.seasonal_rainfall(facts), "province_name", "year") == [
        ("A", 2020, "Khô", 4, 7.0, 3, 0.75), ("A", 2021, "Khô", 1, 0.0, 0, 0.0), ("B", 2020, "Mưa", 1, 0.0, 0, 0.0)]


def test_extreme_days(facts):
    top = sorted_rows(M.extreme_days(facts.where("province_name = 'A'"), top=2), "measure", "rank")
    assert [r[1:] for r in top] == [("max_temp", 1, dt.date(2020, 2, 1), 33.0), ("max_temp", 2, dt.date(2020, 2, 3), 33.0),
                                    ("rain", 1, dt.date(2020, 1, 31), 4.0), ("rain", 2, dt.date(2020, 2, 1), 2.0)]


def test_star_join(spark):
    obs = observation_rows(spark, [(1, "B", "2020-05-31 01:00", 10.0, 1.0, 12.0, 8.0), (2, "A", "2020-05-31 02:00", 20.0, 0.0, 22.0, 8.0),
                                   (3, "A", "2020-06-01 02:00", None, 0.0, 22.0, 8.0)])
    from skyledger.operators.clean import clean_observations

    clean = clean_observations(obs)
    daily = M.daily_facts(clean)
    wide = M.star_join(daily, M.location_dim(clean), M.date_dim(clean))
    got = wide.select("province_name", "date_key", "location_id", "place_record_count", "avg_temp_c", "day_of_week", "season")
    assert sorted_rows(got, "province_name", "date_key") == [
        ("A", dt.date(2020, 5, 31), 1, 2, 20.0, 0, "Mưa"), ("A", dt.date(2020, 6, 1), 1, 2, 0.0, 1, "Mưa"),
        ("B", dt.date(2020, 5, 31), 2, 1, 10.0, 0, "Mưa")]


def test_rain_spells_run_over_months_and_end_at_gaps(facts):
    got = [r[1:5] for r in sorted_rows(C.rain_spells(facts.where("year(date_key) = 2020 and province_name = 'A'")), "spell_start")]
    assert got == [("dry", dt.date(2020, 1, 30), dt.date(2020, 1, 30), 1), ("wet", dt.date(2020, 1, 31), dt.date(2020, 2, 1), 2),
                   ("wet", dt.date(2020, 2, 3), dt.date(2020, 2, 3), 1)]


def test_climate_anomalies(facts):
    got = [(r[1], r[2], r[4], r[6], r[8]) for r in sorted_rows(C.climate_anomalies(facts), "province_name", "year", "month")]
    assert got == [(2020, 1, 2, -3.0, 1.5), (2020, 2, 1, 0.0, 1.0), (2021, 1, 2, 6.0, 0.0), (2020, 7, 1, 0.0, None)]


def test_temperature_map_takes_listed_names_only(spark, facts):
    listed = spark.createDataFrame([("A", 1.5, 2.5), ("a", 0.0, 0.0), ("C", 0.0, 0.0)], "province_name string, lat double, lon double")
    assert sorted_rows(C.temperature_map(facts, listed), "province_name") == [("A", 1.5, 2.5, 5, 22.0)]


def test_restated_days_replace_no_others(spark, scratch):
    obs = observation_rows(spark, [(i, place, f"{year}-05-0{day} 01:00", 10.0 + day, 1.0, 12.0, 8.0) for i, (place, year, day) in enumerate(
        (p, y, d) for p in "AB" for y in (2019, 2020) for d in (1, 2))])
    before = write_mart(spark, obs, scratch + "/mart")
    new = observation_rows(spark, [(9, "A", "2020-05-02 01:00", 99.0, 5.0, 100.0, 8.0)])
    from skyledger.operators.clean import clean_observations

    after = restate_days(spark, scratch + "/mart", M.daily_aggregates(clean_observations(new)))
    changed = after.objects[FACTS].exceptAll(before.objects[FACTS]).collect()
    assert [(r["province_name"], str(r["date_key"]), r["avg_temp_c"], r["location_id"]) for r in changed] == [("A", "2020-05-02", 99.0, 1)]
    assert after.objects[FACTS].count() == 8
    assert before.paths[FACTS]["2019"] == after.paths[FACTS]["2019"] and before.paths[FACTS]["2020"] != after.paths[FACTS]["2020"]


def test_a_year_filter_reads_one_folder(spark, sf001, scratch):
    from skyledger.sources import tables as TB

    write_mart(spark, TB.read_observations(spark, sf001), scratch + "/mart")
    mart = open_mart(spark, scratch + "/mart")
    year = mart.objects[FACTS].first()["year"]
    for name in (FACTS, "climate_monthly_summary", "rainfall_patterns"):
        files = mart.objects[name].where(f"year = {year}")
        plan = files._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(year" in plan, plan


def test_mart_statistics(spark, sf001):
    from skyledger import jobs
    from skyledger.operators import history as H
    from skyledger.sources import tables as TB

    valid = H.valid_rows(TB.read_observations(spark, sf001)).toPandas()
    days = valid["ts"].dt.date
    got = jobs.mart_statistics(spark, sf001).first()
    assert tuple(got)[:5] == (len(valid), len(set(zip(valid["province_name"], days))), valid["province_name"].nunique(), days.min(), days.max())
    assert got["size_gib"] > 0
