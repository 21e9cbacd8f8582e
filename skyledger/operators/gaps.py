"""Hours that a history lacks: where they are, and estimates for short outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from .history import deduplicated_history

HOURS = 24
#: Missing days at most this far apart are requested together.
DAYS_APART = 4
#: Measures that change slowly enough to be drawn as a straight line over a few hours.
SMOOTH_MEASURES = ["temperature_2m", "relative_humidity_2m", "dew_point_2m", "apparent_temperature",
                   "pressure_msl", "surface_pressure"]
#: Longest outage that is estimated, in hours.
MAX_GAP = 6


def missing_hours(history: DataFrame) -> DataFrame:
    """Per place and day from its first to its last one: how many full hours have no row, where any has none.

    The hours of a day are the bits of one number, so a place takes one row a day
    whatever its history holds.
    """
    on_the_hour = (F.minute(S.TS) == 0) & (F.second(S.TS) == 0)
    mask = F.when(on_the_hour, F.expr(f"shiftleft(1, hour({S.TS}))")).otherwise(0)
    days = history.groupBy(S.PROVINCE, F.to_date(S.TS).alias("obs_date")).agg(F.bit_or(mask).alias("hours"))
    following = F.lead("obs_date").over(Window.partitionBy(S.PROVINCE).orderBy("obs_date"))
    absent = days.select(S.PROVINCE, "obs_date", following.alias("next")).where(F.datediff("next", "obs_date") > 1).select(
        S.PROVINCE, F.explode(F.sequence(F.date_add("obs_date", 1), F.date_sub("next", 1))).alias("obs_date"),
        F.lit(HOURS).cast("long").alias("missing_hours"))
    partial = days.select(S.PROVINCE, "obs_date", (HOURS - F.bit_count("hours")).cast("long").alias("missing_hours"))
    return partial.where("missing_hours > 0").unionByName(absent)


def date_ranges(days: DataFrame, apart: int = DAYS_APART) -> DataFrame:
    """Ranges ``range_start`` to ``range_end`` that hold all days of each place, cut where days lie further apart."""
    by_day = Window.partitionBy(S.PROVINCE).orderBy("obs_date")
    starts = F.coalesce(F.datediff("obs_date", F.lag("obs_date").over(by_day)) > apart, F.lit(True))
    marked = days.select(S.PROVINCE, "obs_date", starts.cast("int").alias("starts"))
    numbered = marked.withColumn("_range", F.sum("starts").over(by_day))
    return numbered.groupBy(S.PROVINCE, "_range").agg(
        F.min("obs_date").alias("range_start"), F.max("obs_date").alias("range_end")).drop("_range")


def _seconds(ts: Column) -> Column:
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def fill_short_gaps(observations: DataFrame, max_gap: int = MAX_GAP, measures: list[str] = SMOOTH_MEASURES) -> DataFrame:
    """Estimates for full hours without a value between two known ones: place, ``ts``, ``measure``, ``value``.

    Only outages of at most ``max_gap`` hours are filled, along the straight line
    between the values around them. An absent hour and an hour without a value are
    alike. One sort of each place's hours serves all measures.
    """
    first = deduplicated_history(observations).select(S.PROVINCE, _seconds(F.col(S.TS)).alias("at"), *measures)
    before = Window.partitionBy(S.PROVINCE).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    known = {m: F.when(F.col(m).isNotNull() & ~F.isnan(m), F.struct(F.col("at"), F.col(m).alias("value"))) for m in measures}
    ends = first.select(S.PROVINCE, *[F.struct(F.lit(m).alias("measure"), F.last(k, ignorenulls=True).over(before).alias("a"),
                                               k.alias("b")).alias(m) for m, k in known.items()])
    pairs = ends.select(S.PROVINCE, F.inline(F.array(*measures))).where("a is not null and b is not null")
    start, end = F.floor(F.col("a.at") / 3600) + 1, F.ceil(F.col("b.at") / 3600) - 1
    hours = pairs.where((end - start).between(0, max_gap - 1)).select("*", F.explode(F.sequence(start, end)).alias("hour"))
    share = (F.col("hour") * 3600 - F.col("a.at")) / (F.col("b.at") - F.col("a.at"))
    return hours.select(
        S.PROVINCE, F.expr("timestampadd(HOUR, hour, TIMESTAMP_NTZ '1970-01-01 00:00:00')").alias(S.TS), "measure",
        (F.col("a.value") + (F.col("b.value") - F.col("a.value")) * share).alias("value"))
