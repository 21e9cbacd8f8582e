"""Incremental crawl: what to fetch, what a crawl run may commit, and the merge.

The crawl resumes from each place's high-water mark: the date of its latest
valid stored time. Holes before the mark are never refilled and a partial last
day is never completed, so a run that runs out of retries must not commit
blocks after the stop; otherwise the mark would jump over a hole.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from .history import ARRIVAL, KEY, high_water_marks, one_row_per_key, valid_rows
from .payloads import ACCEPTED_VERDICTS, attach_daily, classify_payloads

# First day the archive is crawled from, when a place has no history.
CRAWL_ORIGIN = _dt.date(2000, 1, 1)
# Default "today" of a run; yesterday is the last day requested.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)
# A block is its start day plus 365 days, inclusive: 366 days.
BLOCK_DAYS = 366

STORED = "stored"
FETCHED = "fetched"


def pending_ranges(locations: DataFrame, observations: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
                   origin: _dt.date = CRAWL_ORIGIN) -> DataFrame:
    """Per listed place: the inclusive range from the day after its mark (or the origin) to yesterday.

    Places already current do not appear.
    """
    return ranges_after(locations, high_water_marks(observations), as_of, origin)


def ranges_after(locations: DataFrame, marks: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
                 origin: _dt.date = CRAWL_ORIGIN) -> DataFrame:
    """The pending ranges of places whose history ends at ``last_date`` of ``marks``; others start at ``origin``."""
    joined = locations.select(S.PROVINCE, "lat", "lon").join(marks.select(S.PROVINCE, "last_date"), S.PROVINCE, "left")
    out = joined.select(
        S.PROVINCE, "lat", "lon",
        F.coalesce(F.date_add("last_date", 1), F.lit(origin)).alias("range_start"),
        F.date_sub(F.lit(as_of), 1).alias("range_end"),
    )
    return out.where(F.col("range_start") <= F.col("range_end"))


def plan_blocks(ranges: DataFrame, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Request blocks tiling each range: starts every ``block_days`` days, the last clipped."""
    valid = ranges.where(F.col("range_start") <= F.col("range_end"))
    starts = F.sequence(F.col("range_start"), F.col("range_end"), F.expr(f"INTERVAL {block_days} DAYS"))
    exploded = valid.select(S.PROVINCE, "lat", "lon", "range_end", F.explode(starts).alias("block_start"))
    return exploded.select(
        S.PROVINCE, "lat", "lon", "block_start",
        F.least(F.date_add("block_start", block_days - 1), F.col("range_end")).alias("block_end"),
    )


def _first_exhausted(fetch_results: DataFrame) -> DataFrame:
    """Per run and place: (requested_at, fetch_id) of its first exhausted request."""
    ex = fetch_results.where(F.col("status") == "exhausted")
    return ex.groupBy("run_id", S.PROVINCE).agg(
        F.min(F.struct("requested_at", "fetch_id")).alias("_stop"))


def first_exhausted(fetch_results: DataFrame) -> DataFrame:
    """Per run and place: ``_stop``, the (requested_at, fetch_id) of its first exhausted request."""
    return _first_exhausted(fetch_results)


def with_commit_flag(fetch_results: DataFrame, known_stops: DataFrame | None = None) -> DataFrame:
    """Adds ``committed``: status ok and no earlier exhausted request in the same run and place.

    ``known_stops`` adds stops seen before (same shape as :func:`first_exhausted`),
    for records that arrive in several batches.
    """
    stops = _first_exhausted(fetch_results)
    if known_stops is not None:
        stops = stops.unionByName(known_stops).groupBy("run_id", S.PROVINCE).agg(F.min("_stop").alias("_stop"))
    joined = fetch_results.join(stops, ["run_id", S.PROVINCE], "left")
    me = F.struct("requested_at", "fetch_id")
    before_stop = F.col("_stop").isNull() | (me < F.col("_stop"))
    return joined.withColumn("committed", (F.col("status") == "ok") & before_stop).drop("_stop")


def commit_partial(fetch_results: DataFrame) -> DataFrame:
    """Requests whose blocks a run may commit: ok and before the run's first exhausted one."""
    flagged = with_commit_flag(fetch_results).where(F.col("committed"))
    return flagged.select("fetch_id", "run_id", S.PROVINCE, "block_start", "block_end")


def fetch_outcomes(fetch_results: DataFrame) -> DataFrame:
    """Every request with its commit flag and its answer's verdict (null unless ok)."""
    flagged = with_commit_flag(fetch_results)
    verdicts = classify_payloads(fetch_results).select("fetch_id", "verdict")
    return flagged.join(verdicts, "fetch_id", "left")


def skipped_blocks(fetch_results: DataFrame) -> DataFrame:
    """Requests that added no hours, with the first reason that applies.

    Reasons: ``skipped``, ``exhausted``, ``after_exhausted`` (ok but after the
    stop), ``rejected`` (committed but malformed) and ``empty``.
    """
    o = fetch_outcomes(fetch_results)
    reason = (
        F.when(F.col("status") == "skipped", F.lit("skipped"))
        .when(F.col("status") == "exhausted", F.lit("exhausted"))
        .when((F.col("status") == "ok") & ~F.col("committed"), F.lit("after_exhausted"))
        .when(F.col("committed") & ~F.col("verdict").isin(*ACCEPTED_VERDICTS), F.lit("rejected"))
        .when(F.col("committed") & (F.col("verdict") == "empty"), F.lit("empty"))
    )
    out = o.select("fetch_id", "run_id", S.PROVINCE, "block_start", "block_end", reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def committed_increment(fetch_results: DataFrame, known_stops: DataFrame | None = None) -> DataFrame:
    """Hourly rows of committed, valid answers (the rows a crawl run adds)."""
    committed = with_commit_flag(fetch_results, known_stops).where(F.col("committed")).select("fetch_id")
    return attach_daily(fetch_results.join(committed, "fetch_id", "left_semi"))


def merge_increment(observations: DataFrame, increment: DataFrame) -> DataFrame:
    """One row per place-hour of the history or the increment, saying which row wins.

    A stored key keeps its first arrival (``origin`` ``stored``, ``source_id`` its
    ``ingest_seq``); a new key takes the increment row first by request time,
    request id and array position (``fetched``, ``source_id`` the ``fetch_id``).
    Each side is first reduced to one row per key, the history by a hash
    aggregate of its arrival number, so the outer join that decides every key
    pairs at most one row with one row and needs no further shuffle. Merging
    the same increment twice changes nothing.
    """
    stored = valid_rows(observations).groupBy(*KEY).agg(F.min(ARRIVAL).alias("_seq"))
    fetched = increment.where(F.col(S.TS).isNotNull()).groupBy(*KEY).agg(F.min(F.struct(
        F.col("requested_at").cast("timestamp_ntz").alias("requested_at"),
        F.col("fetch_id").cast("long").alias("fetch_id"),
        F.col("position").cast("int").alias("position"))).alias("_c"))
    decided = stored.join(fetched, KEY, "full")
    return decided.select(
        *KEY,
        F.when(F.col("_seq").isNotNull(), F.lit(STORED)).otherwise(F.lit(FETCHED)).alias("origin"),
        F.coalesce(F.col("_seq"), F.col("_c.fetch_id")).alias("source_id"),
    )


def first_answers(increment: DataFrame, derived: list[str] | None = None) -> DataFrame:
    """One increment row per key: the first by request time, request id and position in its answer.

    ``derived`` names columns that follow from the key and are kept. Rows that were
    already brought together by them are not moved again.
    """
    derived = derived or []
    carry = [c for c in S.HISTORY_COLUMNS if c not in KEY]
    firsts = increment.where(F.col(S.TS).isNotNull()).groupBy(*derived, *KEY).agg(F.min(F.struct(
        F.col("requested_at").cast("timestamp_ntz").alias("requested_at"), F.col("fetch_id").alias("fetch_id"),
        F.col("position").alias("position"), F.col("run_id").alias("run_id"), *[F.col(c) for c in carry])).alias("_c"))
    return firsts.select(S.PROVINCE, *[F.col("_c")[c].alias(c) for c in carry], S.TS,
                         F.lit(None).cast("long").alias(ARRIVAL), F.col("_c.fetch_id").alias("fetch_id"),
                         F.col("_c.run_id").alias("run_id"), *derived)


def new_rows(history_keys: DataFrame, increment: DataFrame) -> DataFrame:
    """Increment rows whose key the stored history lacks, one per key (request order)."""
    return first_answers(increment).join(history_keys.select(*KEY), KEY, "left_anti").drop("run_id")


def merged_history(history: DataFrame, increment: DataFrame) -> DataFrame:
    """The 45-column history after a merge: one row per key, stored rows winning.

    ``history`` holds the 45 columns with ``ts`` and an arrival column
    (``ingest_seq``); the output keeps ``ingest_seq`` for stored rows and
    ``fetch_id`` for fetched ones so the origin of every row stays traceable.
    """
    stored = one_row_per_key(history.where(F.col(S.TS).isNotNull()).select(*S.HISTORY_COLUMNS, ARRIVAL))
    both = stored.withColumn("fetch_id", F.lit(None).cast("long")).unionByName(new_rows(history, increment))
    return both.select(*S.HISTORY_COLUMNS, ARRIVAL, "fetch_id")


def fetch_status_summary(fetch_results: DataFrame) -> DataFrame:
    """Per run and place: requests by outcome, attempts spent, first and last request time."""
    st = F.col("status")
    return fetch_results.groupBy("run_id", S.PROVINCE).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(st == "ok").alias("ok"),
        F.count_if(st == "skipped").alias("skipped"),
        F.count_if(st == "exhausted").alias("exhausted"),
        F.sum(F.col("attempts").cast("long")).alias("attempts"),
        F.min(F.col("requested_at").cast("timestamp_ntz")).alias("first_request"),
        F.max(F.col("requested_at").cast("timestamp_ntz")).alias("last_request"),
    )


def duplicate_requests(fetch_results: DataFrame) -> DataFrame:
    """Blocks requested more than once for one place, and whether the answers differed.

    Answers are compared by a SHA-256 digest per distinct payload text after a
    first grouping by block and text, so large answers are hashed once and
    never kept whole in an aggregation buffer.
    """
    key = [S.PROVINCE, "block_start", "block_end"]
    digest = F.sha2(F.col("payload"), 256).alias("_digest")
    per_text = fetch_results.groupBy(*key, digest).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "ok").alias("ok_n"),
        F.min(F.struct("requested_at", "fetch_id")).alias("_first"),
    )
    out = per_text.groupBy(*key).agg(
        F.sum("n").alias("requests"),
        F.sum("ok_n").alias("ok_requests"),
        F.count("_digest").alias("distinct_payloads"),
        F.min("_first").alias("_first"),
    )
    return out.where(F.col("requests") > 1).select(
        *key, F.col("requests").cast("long"), F.col("ok_requests").cast("long"),
        F.col("distinct_payloads").cast("long"), F.col("_first.fetch_id").alias("first_fetch"))
