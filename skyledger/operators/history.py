"""Keys, first arrivals and profiles of the stored history.

The history is keyed by (place, local hour). Rows arrive in ``ingest_seq``
order and the first arrival of a key wins, even when a later delivery carries
corrected values. Every per-key result here is an aggregate with a map-side
partial step, so one key holding many copies, or one hot place, never ends up
whole in a single task; the first row of a key is taken with ``min`` over a
struct led by the arrival number rather than with a sorted window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.text import nfc
from .mart import broadcast_if_small
from .sketch import may_repeat
from ..functions.times import is_blank, local_time, trimmed

KEY = [S.PROVINCE, S.TS]
ARRIVAL = "ingest_seq"


def valid_rows(observations: DataFrame, text_col: str = "obs_time") -> DataFrame:
    """Rows with a valid local time, as ``ts``."""
    return observations.withColumn(S.TS, local_time(text_col)).where(F.col(S.TS).isNotNull())


def high_water_marks(observations: DataFrame) -> DataFrame:
    """Per place: the latest valid time and its date, where the next crawl resumes."""
    return (
        valid_rows(observations)
        .groupBy(S.PROVINCE)
        .agg(F.max(S.TS).alias("last_ts"))
        .withColumn("last_date", F.to_date("last_ts"))
    )


def first_arrivals(rows: DataFrame, key: list[str] = KEY, order: str = ARRIVAL,
                   keep: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` and the number of copies.

    ``keep`` lists the columns carried from the first row (default: all others).
    """
    if keep is None:
        keep = [c for c in rows.columns if c not in key and c != order]
    if not keep:
        agg = rows.groupBy(*key).agg(F.min(order).alias(order), F.count(F.lit(1)).alias("copies"))
        return agg.select(*key, order, "copies")
    first = F.min(F.struct(F.col(order).alias(order), *[F.col(c) for c in keep])).alias("_first")
    agg = rows.groupBy(*key).agg(first, F.count(F.lit(1)).alias("copies"))
    return agg.select(*key, *[F.col("_first")[c].alias(c) for c in [order, *keep]], "copies")


def deduplicate(observations: DataFrame) -> DataFrame:
    """Per (place, valid time): the first row's arrival number and the number of copies."""
    return first_arrivals(valid_rows(observations).select(*KEY, ARRIVAL), keep=[])


def one_row_per_key(rows: DataFrame, latest: bool = False, key: list[str] = KEY, order: str = ARRIVAL) -> DataFrame:
    """Whole rows, of each key the one that arrived first, or last with ``latest``.

    Arrival numbers alone decide which row of a repeated key stays. Few keys are
    repeated, so only their wide rows are brought together; all others stay where they lie.
    """
    pick = F.max if latest else F.min
    repeats = may_repeat(rows, key)
    several = rows.where(repeats)
    chosen = several.groupBy(*key).agg(pick(order).alias("_chosen"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    kept = several.join(chosen.drop("_copies"), key, "left").where(
        F.coalesce(F.col("_chosen") == F.col(order), F.lit(True))).drop("_chosen")
    return rows.where(~repeats).unionByName(kept)


def deduplicated_history(observations: DataFrame) -> DataFrame:
    """The 45-column history with one row per (place, valid time): the first to arrive."""
    rows = valid_rows(observations).select(*KEY, ARRIVAL, *[c for c in S.HISTORY_COLUMNS if c not in KEY])
    return one_row_per_key(rows)


def history_summary(observations: DataFrame) -> DataFrame:
    """Per place: first and last hour, rows, distinct hours and days, repeated rows.

    Distinct counts are exact and need no distinct aggregate: rows roll up
    to (place, hour), then to (place, day), then to the place, each step a
    partial aggregate over the one before.
    """
    per_hour = valid_rows(observations).groupBy(S.PROVINCE, S.TS).agg(F.count(F.lit(1)).alias("n"))
    per_day = per_hour.groupBy(S.PROVINCE, F.to_date(S.TS).alias("d")).agg(
        F.min(S.TS).alias("first_ts"), F.max(S.TS).alias("last_ts"),
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("hours"))
    out = per_day.groupBy(S.PROVINCE).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("hours").cast("long").alias("distinct_hours"),
        F.count(F.lit(1)).alias("distinct_days"),
    )
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_hours"))


def ignored_corrections(observations: DataFrame) -> DataFrame:
    """Place-hours delivered more than once where a later copy differs from the first.

    Two aggregates and no join: rows are first grouped by key and all compared
    values (nulls group together), giving each distinct version its count and
    earliest arrival; then, per key, the version holding the first arrival is
    found with ``min_by`` and every row outside it differs. Both steps combine
    map-side, so a key with very many copies stays cheap.
    """
    compared = S.NUMERIC_MEASURES + S.SUN_COLUMNS
    rows = valid_rows(observations).select(*KEY, ARRIVAL, *compared)
    versions = rows.groupBy(*KEY, *compared).agg(
        F.min(ARRIVAL).alias("first_seq"), F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(*KEY).agg(
        F.sum("n").alias("copies"),
        F.min("first_seq").alias("first_seq"),
        F.min_by("n", "first_seq").alias("n_first"),
    )
    out = per_key.select(*KEY, "copies", "first_seq", (F.col("copies") - F.col("n_first")).alias("differing"))
    return out.where(F.col("differing") > 0)


def incomplete_days(observations: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Place-days with fewer than 24 distinct valid hours."""
    hours = valid_rows(observations).select(S.PROVINCE, S.TS).distinct()
    per_day = hours.groupBy(S.PROVINCE, F.to_date(S.TS).alias("obs_date")).agg(
        F.count(F.lit(1)).alias("hours"))
    return per_day.where(F.col("hours") < hours_per_day)


def missing_date_ranges(observations: DataFrame) -> DataFrame:
    """Maximal runs of dates without a valid time between each place's first and last day.

    Distinct place-days are at most one per calendar day, so the window over a
    place's days is bounded by the length of its history, not by its rows.
    """
    days = valid_rows(observations).select(S.PROVINCE, F.to_date(S.TS).alias("d")).distinct()
    w = Window.partitionBy(S.PROVINCE).orderBy("d")
    with_next = days.withColumn("next_d", F.lead("d").over(w))
    gaps = with_next.where(F.datediff("next_d", "d") > 1)
    return gaps.select(
        S.PROVINCE,
        F.date_add("d", 1).alias("gap_start"),
        F.date_sub("next_d", 1).alias("gap_end"),
        (F.datediff("next_d", "d") - 1).cast("long").alias("gap_days"),
    )


def invalid_time_report(observations: DataFrame) -> DataFrame:
    """Per place: all rows, rows without a valid time, and rows whose time is blank."""
    return observations.groupBy(S.PROVINCE).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(local_time("obs_time").isNull()).alias("invalid_rows"),
        F.count_if(is_blank("obs_time")).alias("blank_rows"),
    )


def null_measure_profile(observations: DataFrame) -> DataFrame:
    """Null count of each history column (empty text and NaN are not null).

    One pass computes every count; the result is unpivoted into one row per column.
    """
    cols = [S.PROVINCE] + S.NUMERIC_MEASURES + S.SUN_COLUMNS + ["obs_time"]
    wide = observations.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = wide.unpivot("total_rows", cols, "column_name", "null_rows")
    return long.select("column_name", F.col("null_rows").cast("long"), F.col("total_rows").cast("long"))


def daily_bounds_violations(observations: DataFrame) -> DataFrame:
    """Place-days where an hourly temperature lies outside that row's daily maximum or minimum."""
    t = F.col("temperature_2m")
    bad = (t > F.col("daily_temperature_2m_max")) | (t < F.col("daily_temperature_2m_min"))
    out = valid_rows(observations).groupBy(S.PROVINCE, F.to_date(S.TS).alias("obs_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(bad, F.lit(False))).alias("violations"),
    )
    return out.where(F.col("violations") > 0)


# Arrival numbers per bucket of the lateness scan; bounds each sorted window task.
ARRIVAL_BUCKET = 1 << 20


def out_of_order_arrivals(observations: DataFrame, bucket: int = ARRIVAL_BUCKET) -> DataFrame:
    """Per place: rows, rows arriving after a later hour already landed, and the worst delay.

    A row is late when an earlier arrival of its place has a later time; its
    delay is the greatest such time minus its own, in whole hours. This is a
    running maximum in arrival order, computed in two levels so that no task
    sorts more than ``bucket`` arrivals, however hot a place is: arrivals are
    cut into buckets of consecutive arrival numbers; a small aggregate gives
    each bucket's greatest time and a window over buckets the maximum before
    each bucket; a window inside each bucket adds the earlier rows of the same
    bucket.
    """
    rows = valid_rows(observations).select(S.PROVINCE, ARRIVAL, S.TS).withColumn(
        "_bucket", F.floor(F.col(ARRIVAL) / bucket))
    per_bucket = rows.groupBy(S.PROVINCE, "_bucket").agg(F.max(S.TS).alias("_bmax"))
    wb = Window.partitionBy(S.PROVINCE).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(S.PROVINCE, "_bucket", F.max("_bmax").over(wb).alias("_before"))
    wi = Window.partitionBy(S.PROVINCE, "_bucket").orderBy(ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_inside", F.max(S.TS).over(wi))
    joined = inside.join(before, [S.PROVINCE, "_bucket"], "left")
    prev_max = F.greatest(F.col("_before"), F.col("_inside"))
    hours = F.timestamp_diff("HOUR", F.col(S.TS), prev_max)
    with_delay = joined.withColumn("delay", F.when(prev_max > F.col(S.TS), hours).cast("long"))
    return with_delay.groupBy(S.PROVINCE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("delay").alias("late_rows"),
        F.coalesce(F.max("delay"), F.lit(0).cast("long")).alias("max_delay_hours"),
    )


def unknown_places(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """History names not in the place list, with the listed name each seems to mean.

    A close match is equal after trimming white space and NFC normalisation;
    case is not folded. The place list is small and broadcast.
    """
    names = observations.groupBy(S.PROVINCE).agg(F.count(F.lit(1)).alias("rows"))
    listed = locations.select(S.PROVINCE).distinct()
    unknown = names.join(broadcast_if_small(listed), S.PROVINCE, "left_anti")
    norm = listed.select(
        nfc(trimmed(S.PROVINCE)).alias("_norm"),
        F.col(S.PROVINCE).alias("close_match"),
    )
    matched = unknown.withColumn("_norm", nfc(trimmed(S.PROVINCE))).join(
        broadcast_if_small(norm), "_norm", "left")
    return matched.groupBy(S.PROVINCE, "rows").agg(F.min("close_match").alias("close_match"))


def yearly_completeness(observations: DataFrame) -> DataFrame:
    """Per place and calendar year: distinct valid hours against the hours its span should hold.

    A place's span runs from its first to its last observed day; inside each
    year the expected hours are 24 per day of the span that falls in that
    year. Exact distinct counts come from a roll-up through (place, hour).
    """
    hours = valid_rows(observations).select(S.PROVINCE, S.TS).distinct()
    span = hours.groupBy(S.PROVINCE).agg(F.to_date(F.min(S.TS)).alias("first_day"), F.to_date(F.max(S.TS)).alias("last_day"))
    per_year = hours.groupBy(S.PROVINCE, F.year(S.TS).alias("year")).agg(F.count(F.lit(1)).alias("hours"))
    joined = per_year.join(span, S.PROVINCE)
    start = F.greatest(F.col("first_day"), F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    end = F.least(F.col("last_day"), F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    expected = ((F.datediff(end, start) + 1) * 24).cast("long")
    return joined.select(
        S.PROVINCE, F.col("year").cast("long").alias("year"), F.col("hours").cast("long").alias("hours"),
        expected.alias("expected_hours"), (F.col("hours") / expected).alias("completeness"),
    )
