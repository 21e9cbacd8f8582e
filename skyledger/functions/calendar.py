"""Calendar parts, the local season and rounding used by the mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local season names (Vietnamese, NFC) and the months each covers.
RAINY_SEASON = "Mưa"
DRY_SEASON = "Khô"
TRANSITION_SEASON = "Chuyển tiếp"
RAINY_MONTHS = (5, 9)  # inclusive range, May to September
DRY_MONTHS = (11, 12, 1, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(month: Column | str) -> Column:
    """Season of a month number: rainy 5 to 9, dry 11 to 2, else transition."""
    m = _col(month)
    return (
        F.when(m.between(*RAINY_MONTHS), F.lit(RAINY_SEASON))
        .when(m.isin(*DRY_MONTHS), F.lit(DRY_SEASON))
        .otherwise(F.lit(TRANSITION_SEASON))
    )


def calendar_parts(date: Column | str) -> list[Column]:
    """year, month, day, quarter, ISO week, weekday (Sunday 0) and season of a date.

    The ISO week goes with the calendar year, so 2023-01-01 is week 52 of 2023.
    All numeric parts are long.
    """
    d = _col(date)
    return [
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.quarter(d).cast("long").alias("quarter"),
        F.weekofyear(d).cast("long").alias("week_number"),
        (F.dayofweek(d) - 1).cast("long").alias("day_of_week"),
        season(F.month(d)).alias("season"),
    ]


def round2(c: Column | str) -> Column:
    """Round half away from zero to 2 places, keeping the input type."""
    return F.round(_col(c), 2)
