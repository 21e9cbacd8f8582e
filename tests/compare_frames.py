import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


# Columns rounded to two places, which may differ by one unit in the last place at a tie.
ROUNDED = {"avg_temperature", "max_temperature", "min_temperature", "avg_humidity", "total_precipitation", "avg_wind_speed",
           "avg_cloud_cover", "total_rainfall", "avg_daily_rainfall", "rainy_days_pct", "temp_30day_ma", "precip_30day_ma",
           "temp_anomaly", "rain_ratio"}


def _same(a, b, rounded):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        diff = abs(float(a) - float(b))
        return diff <= 1e-9 * max(1.0, abs(float(a))) or (rounded and diff <= 0.0100001)
    return str(a) == str(b)


def frame_diff(got: pd.DataFrame, want: pd.DataFrame) -> str | None:
    cols = list(got.columns)
    if [c for c in cols if c not in want.columns]:
        return f"columns {cols} vs {list(want.columns)}"
    want = want[cols]
    # Whole numbers come as floats from one side only if pandas has no other place for nulls: one kind sorts alike.
    mixed = [c for c in cols if {got[c].dtype.kind, want[c].dtype.kind} in ({"i", "f"}, {"u", "f"})]
    got, want = got.astype(dict.fromkeys(mixed, "float64")), want.astype(dict.fromkeys(mixed, "float64"))
    if len(got) != len(want):
        return f"rows {len(got)} vs {len(want)}"

    def key(r):
        # Sums may differ in their last digits, so numbers are sorted after everything else, and by few of them.
        return [str(x) for x in r if not isinstance(x, float)] + [f"{x:.6g}" for x in r if isinstance(x, float)]

    a = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=key)
    b = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=key)
    for x, y in zip(a, b):
        if not all(_same(p, q, c in ROUNDED) for p, q, c in zip(x, y, cols)):
            return f"first difference {x} vs {y}"
    return None
