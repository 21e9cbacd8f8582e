"""Whole crawls against a made-up archive service that answers inside the tasks."""

import datetime as dt
import json

from skyledger import schema as S
from skyledger.operators import gaps
from skyledger.plans.crawl import crawl_history


class MadeUpService:
    """Holds every hour but noon; fails once for each block, refuses blocks of 2001 and never answers for 2003."""

    def __init__(self):
        self.asked = set()

    def __call__(self, lat, lon, start, end):
        if start.startswith("2001"):
            return 400, None
        if start.startswith("2003") or (lat, start) not in self.asked:
            self.asked.add((lat, start))
            return 503, None
        first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
        days = [(first + dt.timedelta(d)).isoformat() for d in range((last - first).days + 1)]
        hours = [f"{d}T{h:02d}:00" for d in days for h in range(24) if h != 12]
        if start.startswith("2002") and lat == 2.0:
            return 200, json.dumps({"hourly": {"time": hours, "precipitation": [1]}, "daily": {"time": days}})
        return 200, json.dumps({"hourly": {"time": hours, "temperature_2m": [lat] * len(hours)}, "daily": {"time": days}})


def places(spark, *names):
    return spark.createDataFrame([(n, float(i), 100.0) for i, n in enumerate(names, 1)], "province_name string, lat double, lon double")


def crawl(spark, store, folder, places, as_of, run_id):
    waits = {"sleep": lambda s: None}
    return {r["province_name"]: tuple(r)[1:] for r in crawl_history(spark, places, store, folder, MadeUpService, as_of, run_id, **waits).collect()}


def test_ranges_are_cut_where_days_lie_apart(spark):
    days = [dt.date(2020, 1, d) for d in (1, 2, 6, 20)]
    df = spark.createDataFrame([("A", d) for d in days], f"{S.PROVINCE} string, obs_date date")
    got = sorted((r["range_start"].day, r["range_end"].day) for r in gaps.date_ranges(df, apart=4).collect())
    assert got == [(1, 6), (20, 20)]
