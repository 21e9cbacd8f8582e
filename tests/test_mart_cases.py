"""Hand-computed mart cases on a few made-up rows of two places."""

import datetime as dt

import pytest

from skyledger.operators import clean as C
from skyledger.operators import mart as M

from .helpers import observation_rows, sorted_rows

ROWS = [
    (1, "Yên Bái", "2024-04-30 00:00:00", 20.0, 0.0, 41.0, 19.0),
    (2, "Yên Bái", "2024-04-30 01:00:00", None, 1.5, 41.0, 19.0),
    (3, "Yên Bái", "2024-04-30T02:00", 40.0, None, 41.0, 19.0),
    (4, "Yên Bái", "2024-05-01 00:00:00", 30.0, 0.0, 33.0, 25.0),
    (5, "Yên Bái", " 2024-05-03 00:00:00  ", 26.0, 2.25, 31.0, 24.0),
    (6, "Yên Bái", "not a time", 99.0, 9.0, 99.0, 99.0),
    (7, "Yên Bái", "2019-02-30 07:00:00", 99.0, 9.0, 99.0, 99.0),
    (8, "Yên Bái", "2020-06-15 24:00:00", 99.0, 9.0, 99.0, 99.0),
    (9, "Đà Nẵng", "2023-01-01 00:00:00", 10.0, 0.0, 12.0, 8.0),
    (10, "Đà Nẵng", None, 10.0, 0.0, 12.0, 8.0),
]


@pytest.fixture(scope="module")
def clean(spark):
    return C.clean_observations(observation_rows(spark, ROWS))


def test_cleaning_keeps_valid_times(clean):
    assert clean.count() == 6


def test_location_ids_follow_byte_order(clean):
    assert sorted_rows(M.location_dim(clean), "location_id") == [(1, "Yên Bái", 5), (2, "Đà Nẵng", 1)]


def test_date_dim_parts(clean):
    d = {r["date_key"]: r for r in M.date_dim(clean).collect()}
    assert len(d) == 4
    jan = d[dt.date(2023, 1, 1)]
    assert (jan["year"], jan["week_number"], jan["day_of_week"], jan["season"]) == (2023, 52, 0, "Khô")
    assert d[dt.date(2024, 5, 1)]["season"] == "Mưa"
    assert d[dt.date(2024, 4, 30)]["season"] == "Chuyển tiếp"


def test_daily_facts_fill_before_averaging(clean):
    f = {(r["province_name"], r["date_key"]): r for r in M.daily_facts(clean).collect()}
    apr30 = f[("Yên Bái", dt.date(2024, 4, 30))]
    assert apr30["avg_temp_c"] == pytest.approx(20.0)
    assert apr30["max_temp_c"] == 41.0 and apr30["min_temp_c"] == 19.0
    assert apr30["total_precipitation_mm"] == pytest.approx(1.5)
    assert apr30["record_count"] == 3
    assert sum(r["record_count"] for r in f.values()) == clean.count()


def test_moving_averages_count_rows(clean):
    facts = M.daily_facts(clean)
    t = M.temperature_trends(facts).where("province_name = 'Yên Bái'").orderBy("date_key").collect()
    assert [r["temp_30day_ma"] for r in t] == [20.0, 25.0, 25.33]
    assert [r["precip_30day_ma"] for r in t] == [1.5, 0.75, 1.25]


def test_rainfall_patterns_may(clean):
    facts = M.daily_facts(clean)
    r = M.rainfall_patterns(facts).where("province_name = 'Yên Bái' AND month = 5").collect()
    assert len(r) == 1
    r = r[0]
    assert (r["season"], r["num_days"], r["total_rainfall"], r["avg_daily_rainfall"], r["rainy_days"],
            r["rainy_days_pct"]) == ("Mưa", 2, 2.25, 1.13, 1, 50.0)


def test_monthly_summary_extremes_are_float(clean):
    facts = M.daily_facts(clean)
    ms = M.monthly_summary(facts)
    assert dict(ms.dtypes)["max_temperature"] == "float"
    apr = ms.where("province_name = 'Yên Bái' AND month = 4").collect()[0]
    assert apr["max_temperature"] == 41.0 and apr["num_days"] == 1


def test_latest_temperature(clean):
    facts = M.daily_facts(clean)
    got = {r["province_name"]: (r["latest_date"], r["avg_temp_c"]) for r in M.latest_temperature(facts).collect()}
    assert got["Yên Bái"] == (dt.date(2024, 5, 3), pytest.approx(26.0))


def test_fill_can_be_turned_off(spark):
    clean = C.clean_observations(observation_rows(spark, ROWS), fill=None)
    f = M.daily_facts(clean).where("date_key = DATE'2024-04-30'").collect()[0]
    assert f["avg_temp_c"] == pytest.approx(30.0)


def test_invalid_time_count(spark):
    obs = observation_rows(spark, ROWS)
    assert obs.agg(C.count_invalid_times()).first()[0] == 4
