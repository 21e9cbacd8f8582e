"""The star-schema mart: two dimensions, daily facts and summary views.

All functions take the clean history (see :func:`skyledger.operators.clean.clean_observations`)
or the daily facts and return lazy DataFrames. Facts are computed by grouping
hourly rows by place and day first and attaching the place id afterwards: the
dimension then joins about 24 times fewer rows, and the grouping runs with a
map-side partial aggregate, so a hot place does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.calendar import calendar_parts, round2, season

# Largest estimated size of a dimension that is broadcast to every task. Stored tables are
# estimated by their compressed files, so they may take several times that in memory.
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024

# Window length of the moving averages, in fact rows (not calendar days).
MOVING_AVERAGE_ROWS = 30

FACT_COLUMNS = [
    "date_key", "province_name", "location_id", "avg_temp_c", "max_temp_c", "min_temp_c",
    "avg_humidity_pct", "total_precipitation_mm", "avg_wind_speed", "max_gust_speed",
    "avg_cloud_cover_pct", "avg_pressure_hpa", "condition_code", "record_count",
]


def location_dim(clean: DataFrame) -> DataFrame:
    """One row per place: ``location_id`` from 1 in byte order of the name, and its row count.

    The global numbering window only ever sees the aggregated places (one row
    each), never the history. Ids shift when a place is added.
    """
    counts = clean.groupBy(S.PROVINCE).agg(F.count(F.lit(1)).alias("record_count"))
    w = Window.orderBy(F.asc_nulls_last(S.PROVINCE))
    return counts.select(
        F.row_number().over(w).cast("long").alias("location_id"),
        S.PROVINCE,
        "record_count",
    )


def date_dim(clean: DataFrame) -> DataFrame:
    """One row per observed date, with calendar parts and the local season; gaps are not filled."""
    dates = clean.select(F.to_date(S.TS).alias("date_key")).distinct()
    return dates.select("date_key", *calendar_parts("date_key"))


def daily_aggregates(clean: DataFrame) -> DataFrame:
    """Per place and day: the ten measures and the row count, without the place id.

    Inputs narrow to 32-bit float first (the code to int); averages and sums are
    doubles, extremes stay float, and an empty result defaults to 0. The daily
    extremes come from the day's reported maximum and minimum columns, not from
    the hourly readings.
    """

    def f(c: str):
        return F.col(c).cast("float")

    return clean.groupBy(F.to_date(S.TS).alias("date_key"), S.PROVINCE).agg(
        F.coalesce(F.avg(f("temperature_2m")), F.lit(0.0)).alias("avg_temp_c"),
        F.coalesce(F.max(f("daily_temperature_2m_max")), F.lit(0.0).cast("float")).alias("max_temp_c"),
        F.coalesce(F.min(f("daily_temperature_2m_min")), F.lit(0.0).cast("float")).alias("min_temp_c"),
        F.coalesce(F.avg(f("relative_humidity_2m")), F.lit(0.0)).alias("avg_humidity_pct"),
        F.coalesce(F.sum(f("precipitation")), F.lit(0.0)).alias("total_precipitation_mm"),
        F.coalesce(F.avg(f("wind_speed_10m")), F.lit(0.0)).alias("avg_wind_speed"),
        F.coalesce(F.max(f("wind_gusts_10m")), F.lit(0.0).cast("float")).alias("max_gust_speed"),
        F.coalesce(F.avg(f("cloud_cover")), F.lit(0.0)).alias("avg_cloud_cover_pct"),
        F.coalesce(F.avg(f("pressure_msl")), F.lit(0.0)).alias("avg_pressure_hpa"),
        F.coalesce(F.max(F.col("daily_condition_code").cast("int")), F.lit(0)).alias("condition_code"),
        F.count(F.lit(1)).alias("record_count"),
    )


def location_dim_from_days(days: DataFrame) -> DataFrame:
    """The place dimension from daily aggregates or facts: the same places and row counts."""
    counts = days.groupBy(S.PROVINCE).agg(F.sum("record_count").cast("long").alias("record_count"))
    w = Window.orderBy(F.asc_nulls_last(S.PROVINCE))
    return counts.select(F.row_number().over(w).cast("long").alias("location_id"), S.PROVINCE, "record_count")


def date_dim_from_days(days: DataFrame) -> DataFrame:
    """The calendar dimension from daily aggregates or facts: their distinct dates."""
    return days.select("date_key").distinct().select("date_key", *calendar_parts("date_key"))


def daily_facts(clean: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Per place and day: ten measures, the place id and the number of hourly rows.

    The history is grouped once; without ``locations`` the place dimension is
    derived from that grouped result (one row per place and day), so the
    history is not scanned a second time.
    """
    days = daily_aggregates(clean)
    if locations is None:
        locations = location_dim_from_days(days)
    return attach_location(days, locations).select(*FACT_COLUMNS)


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan, an upper bound without running it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(dim: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Marks a dimension for broadcast when its estimated size is within ``limit``.

    A stored dimension is estimated from its files. A dimension derived in the
    same plan is estimated from its inputs, which over-states it; it then
    joins by shuffle, and adaptive execution may still broadcast it once its
    real size is known.
    """
    return F.broadcast(dim) if estimated_bytes(dim) <= limit else dim


def attach_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join of the place id by name, broadcasting the place dimension when small.

    The dimension has one row per place (tens to a few thousand), a size that
    does not grow with the history.
    """
    dim = locations.select(S.PROVINCE, "location_id")
    return df.join(broadcast_if_small(dim), S.PROVINCE, "left")


def attach_calendar(facts: DataFrame) -> DataFrame:
    """Adds year, month and season of ``date_key``, as in the date dimension; a stored ``year`` is used as it is."""
    year = F.col("year") if "year" in facts.columns else F.year("date_key")
    parts = {"year": year.cast("long"), "month": F.month("date_key").cast("long"),
             "season": season(F.month("date_key"))}
    return facts.withColumns(parts)


def star_join(facts: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Facts with the place dimension's row count and every calendar part."""
    loc = locations.select("location_id", F.col("record_count").alias("place_record_count"))
    return (
        facts.join(broadcast_if_small(loc), "location_id", "left")
        .join(broadcast_if_small(dates), "date_key", "left")
    )


def monthly_summary(facts: DataFrame) -> DataFrame:
    """Per year, month and place: days and seven measures, rounded to 2 places.

    Means are unweighted means of the daily values.
    """
    joined = attach_calendar(facts)
    return joined.groupBy("year", "month", S.PROVINCE).agg(
        F.count(F.lit(1)).alias("num_days"),
        round2(F.avg("avg_temp_c")).alias("avg_temperature"),
        round2(F.max("max_temp_c")).alias("max_temperature"),
        round2(F.min("min_temp_c")).alias("min_temperature"),
        round2(F.avg("avg_humidity_pct")).alias("avg_humidity"),
        round2(F.sum("total_precipitation_mm")).alias("total_precipitation"),
        round2(F.avg("avg_wind_speed")).alias("avg_wind_speed"),
        round2(F.avg("avg_cloud_cover_pct")).alias("avg_cloud_cover"),
    )


def rainfall_patterns(facts: DataFrame) -> DataFrame:
    """Per year, month, season and place: rainfall total, daily mean, rainy days and their share."""
    joined = attach_calendar(facts)
    rain = F.col("total_precipitation_mm")
    return joined.groupBy("year", "month", "season", S.PROVINCE).agg(
        F.count(F.lit(1)).alias("num_days"),
        round2(F.sum(rain)).alias("total_rainfall"),
        round2(F.avg(rain)).alias("avg_daily_rainfall"),
        F.count_if(rain > 0).alias("rainy_days"),
        round2(F.count_if(rain > 0) * 100.0 / F.count(F.lit(1))).alias("rainy_days_pct"),
    )


def temperature_trends(facts: DataFrame, rows: int = MOVING_AVERAGE_ROWS,
                       ordered: bool = True) -> DataFrame:
    """Daily temperatures with moving averages over the last ``rows`` facts of each place.

    The frame counts rows, so across gaps it reaches further back in time, and
    the first days of a place average fewer rows. Facts hold one row per place
    and day, so each window partition is bounded by the days of history.
    """
    joined = attach_calendar(facts)
    w = Window.partitionBy(S.PROVINCE).orderBy("date_key").rowsBetween(-(rows - 1), 0)
    out = joined.select(
        "date_key", "year", "month", S.PROVINCE, "avg_temp_c",
        round2(F.avg("avg_temp_c").over(w)).alias("temp_30day_ma"),
        "max_temp_c", "min_temp_c",
        round2(F.avg("total_precipitation_mm").over(w)).alias("precip_30day_ma"),
    )
    if ordered:
        out = out.orderBy(F.asc_nulls_last(S.PROVINCE), F.desc("date_key"))
    return out


def dashboard_measures(facts: DataFrame, keys: tuple[str, ...] = (S.PROVINCE, "year")) -> DataFrame:
    """Report measures for any grouping: mean daily temperature, total rain, rainy days."""
    joined = attach_calendar(facts)
    rain = F.col("total_precipitation_mm")
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("avg_temp_c").alias("avg_temperature"),
        F.sum(rain).alias("total_precipitation"),
        F.count_if(rain > 0).alias("rainy_days"),
    )


def latest_temperature(facts: DataFrame) -> DataFrame:
    """Each place's most recent daily mean temperature."""
    return facts.groupBy(S.PROVINCE).agg(
        F.max("date_key").alias("latest_date"),
        F.max_by("avg_temp_c", "date_key").alias("avg_temp_c"),
    )


def climate_normals(facts: DataFrame) -> DataFrame:
    """Long-run monthly climate per place over all observed years; every day weighs the same."""
    joined = attach_calendar(facts)
    return joined.groupBy(S.PROVINCE, "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_distinct("year").alias("years"),
        F.avg("avg_temp_c").alias("mean_temp"),
        F.avg("max_temp_c").alias("mean_max"),
        F.avg("min_temp_c").alias("mean_min"),
        F.avg("total_precipitation_mm").alias("mean_daily_rain"),
    )


def seasonal_rainfall(facts: DataFrame) -> DataFrame:
    """Per place, calendar year and season: days, total rain, rainy days and their share.

    The dry season of a year joins its January-February and November-December days.
    """
    joined = attach_calendar(facts)
    rain = F.col("total_precipitation_mm")
    return joined.groupBy(S.PROVINCE, "year", "season").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(rain).alias("total_rainfall"),
        F.count_if(rain > 0).alias("rainy_days"),
        (F.count_if(rain > 0) / F.count(F.lit(1))).alias("rainy_share"),
    )


def mart_statistics(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """One row: raw rows, fact rows, places, first and last fact date.

    Both sides are single-row aggregates, paired on a constant key.
    """
    r = raw.agg(F.count(F.lit(1)).alias("raw_rows")).withColumn("_one", F.lit(1))
    f = facts.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct(S.PROVINCE).alias("provinces"),
        F.min("date_key").alias("first_date"),
        F.max("date_key").alias("last_date"),
    )
    return r.join(f.withColumn("_one", F.lit(1)), "_one").drop("_one")


def extreme_days(facts: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` hottest days (by daily maximum) and wettest days (by rain) of each place.

    Ties go to the earlier date. The window runs over facts, one row per
    place and day, so each place's partition is bounded by its days.
    """
    measures = [("max_temp", F.col("max_temp_c").cast("double")), ("rain", F.col("total_precipitation_mm"))]
    parts = []
    for name, value in measures:
        ranked = facts.select(S.PROVINCE, "date_key", value.alias("value")).withColumn(
            "rank", F.row_number().over(Window.partitionBy(S.PROVINCE).orderBy(F.desc("value"), F.asc("date_key"))))
        parts.append(ranked.where(F.col("rank") <= top).select(
            S.PROVINCE, F.lit(name).alias("measure"), F.col("rank").cast("int"), "date_key", "value"))
    return parts[0].unionByName(parts[1])
