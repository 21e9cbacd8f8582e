"""Crawl runs: request what a stored history lacks, check the answers, and merge them.

Every request goes into a ledger before anything reads its answer, with its run,
outcome, attempts and payload. Later steps read the ledger, so no step asks the
service again, and a run can be examined or merged again afterwards.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import gaps as G
from ..operators import ingest as I
from ..operators import payloads as P
from ..sinks.history_store import HistoryStore
from ..sources.archive import RESULT_SCHEMA, fetch_blocks


#: Answers are texts of up to a megabyte, and Spark's reader holds those of one file at once.
ANSWERS_A_FILE = 16


def request_blocks(blocks: DataFrame, ledger: str, transport_factory: Callable[[], Callable], run_id: int,
                   **pacing) -> DataFrame:
    """Requests all blocks once and returns the run's entries in the ledger."""
    requests = fetch_blocks(blocks, transport_factory, run_id, **pacing)
    requests.write.option("maxRecordsPerFile", ANSWERS_A_FILE).partitionBy("run_id").mode("append").parquet(ledger)
    entries = blocks.sparkSession.read.schema(RESULT_SCHEMA).parquet(ledger)
    return entries.where(F.col("run_id") == run_id)


def _merge_run(requests: DataFrame, store: HistoryStore, folder: str, run_id: int) -> None:
    """Sets malformed answers aside and merges the hours that were fetched before a place's stop."""
    checked = P.with_verdicts(requests, f"{folder}/verdicts/run-{run_id}")
    P.rejected_payloads(checked).write.partitionBy("run_id").mode("append").parquet(f"{folder}/quarantine")
    store.merge(I.committed_increment(checked))


def crawl_history(spark: SparkSession, locations: DataFrame, store: HistoryStore, folder: str,
                  transport_factory: Callable[[], Callable], as_of: _dt.date | None = None,
                  run_id: int | None = None, **pacing) -> DataFrame:
    """Fetches what each listed place lacks from its last stored day to yesterday, and merges it into the store.

    ``folder`` keeps the ledger and the quarantine of all runs. A store that does
    not exist yet is started empty. ``pacing`` sets ``partitions``, the number of
    places asked at once, and ``block_pause`` and ``place_pause``, the least and
    most seconds to wait. Returns one row per place: ``blocks`` requested,
    ``skipped``, ``exhausted``, ``attempts``, ``hours_added`` and ``last_date``.
    """
    run_id = run_id or time.time_ns()
    if not store.exists():
        store.create()
    marks = store.read().groupBy(S.PROVINCE).agg(F.to_date(F.max(S.TS)).alias("last_date"))
    blocks = I.plan_blocks(I.ranges_after(locations, marks, as_of or _dt.date.today()))
    requests = request_blocks(blocks, f"{folder}/requests", transport_factory, run_id, **pacing)
    _merge_run(requests, store, folder, run_id)
    asked = requests.groupBy(S.PROVINCE).agg(
        F.count(F.lit(1)).alias("blocks"), F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "exhausted").alias("exhausted"), F.sum("attempts").alias("attempts"))
    held = store.read().groupBy(S.PROVINCE).agg(
        F.count_if(F.col("run_id") == run_id).alias("hours_added"), F.to_date(F.max(S.TS)).alias("last_date"))
    counts = ["blocks", "skipped", "exhausted", "attempts", "hours_added"]
    return locations.select(S.PROVINCE).join(asked, S.PROVINCE, "left").join(held, S.PROVINCE, "left").select(
        S.PROVINCE, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts], "last_date")


def refill_gaps(locations: DataFrame, store: HistoryStore, folder: str, transport_factory: Callable[[], Callable],
                run_id: int | None = None, **pacing) -> DataFrame:
    """Requests the days on which listed places lack hours inside their history, and merges what they lack.

    Returns one row per place and day: ``missing_hours`` before the run and ``hours_added`` by it.
    """
    run_id = run_id or time.time_ns()
    missing_at = f"{folder}/missing/run-{run_id}"
    G.missing_hours(store.read()).join(locations.select(S.PROVINCE), S.PROVINCE, "left_semi").write.parquet(missing_at)
    missing = locations.sparkSession.read.parquet(missing_at)
    ranges = G.date_ranges(missing).join(locations.select(S.PROVINCE, "lat", "lon"), S.PROVINCE)
    requests = request_blocks(I.plan_blocks(ranges), f"{folder}/requests", transport_factory, run_id, **pacing)
    _merge_run(requests, store, folder, run_id)
    added = store.read().where(F.col("run_id") == run_id).groupBy(S.PROVINCE, F.to_date(S.TS).alias("obs_date")).agg(
        F.count(F.lit(1)).alias("hours_added"))
    return missing.join(added, [S.PROVINCE, "obs_date"], "left").select(
        S.PROVINCE, "obs_date", "missing_hours", F.coalesce("hours_added", F.lit(0)).cast("long").alias("hours_added"))
