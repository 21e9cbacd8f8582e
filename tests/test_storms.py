"""Storms on made-up rainfall, against a plain search through all pairs of rainy days."""

import datetime as dt
import random

import pytest

from skyledger.operators import storms
from tests.helpers import sorted_rows

#: Degrees along the equator, where one is about 111 km.
PLACES = {"A": 0.0, "B": 1.5, "C": 3.0, "Đ": 9.0, "a": 10.0, "E": 40.0}
COLUMNS = "province_name string, date_key date, total_precipitation_mm double"


def plain_storms(hits):
    left, found = set(hits), []
    while left:
        storm, new = set(), {left.pop()}
        while new:
            storm |= new
            new = {h for h in left if any(abs((h[1] - s[1]).days) <= 1 and abs(PLACES[h[0]] - PLACES[s[0]]) * 111.195 <= 200 for s in new)}
            left -= new
        start = min(d for _, d in storm)
        rain = [hits[h] for h in storm]
        found.append((start, min((p for p, d in storm if d == start), key=str.encode), max(d for _, d in storm),
                      len({p for p, _ in storm}), len(storm), sum(rain), max(rain)))
    return sorted(found)


@pytest.fixture
def listed(spark):
    rows = [(p, 0.0, lon) for p, lon in PLACES.items()]
    return spark.createDataFrame([*rows, rows[0], (None, 1.0, 1.0)], "province_name string, lat double, lon double")


@pytest.mark.parametrize("span", [2, 32])
def test_storms_equal_a_plain_search(spark, listed, scratch, monkeypatch, span):
    monkeypatch.setattr(storms, "SPAN", span)
    pick, start = random.Random(3), dt.date(2019, 11, 20)
    rain = {(p, start + dt.timedelta(d)): float(pick.choice([0, 3, 14, 15, 20, 31])) for p in PLACES for d in range(80)}
    # One storm that lasts over the end of the year, and a place that is not on the list.
    rain.update({("E", start + dt.timedelta(d)): 16.0 for d in range(5, 75)})
    rows = [(p, d, mm) for (p, d), mm in rain.items()] + [("X", start, 99.0)]
    got = storms.storm_events(spark.createDataFrame(rows, COLUMNS), listed, scratch + "/storms")
    want = plain_storms({h: mm for h, mm in rain.items() if mm >= 15})
    assert len(want) > 10 and sorted_rows(got, "storm_start", "first_place") == want


def test_no_rain_no_storms(spark, listed, scratch):
    dry = spark.createDataFrame([("A", dt.date(2020, 1, 1), 1.0)], COLUMNS)
    assert storms.storm_events(dry, listed, scratch + "/storms").isEmpty()
    assert storms.storm_events(dry, listed.limit(0), scratch + "/none").isEmpty()
