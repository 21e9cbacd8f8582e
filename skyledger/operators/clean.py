"""Cleaning of the stored history before it feeds the mart.

Cleaning drops rows whose time is not a valid local time, sets missing
measures to 0 and keeps text and repeated rows unchanged. Setting missing
measures to 0 happens before any averaging, so an hour without a reading
counts as 0 (20, null, 40 average to 20); pass ``fill=None`` to keep nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions.times import local_time


def with_valid_time(observations: DataFrame, text_col: str = "obs_time") -> DataFrame:
    """Adds ``ts``, the valid local time of ``text_col``, null when invalid."""
    return observations.withColumn(S.TS, local_time(text_col))


def drop_invalid_times(df: DataFrame, text_col: str = "obs_time") -> DataFrame:
    """Rows whose time text is a valid local time, with that time as ``ts``.

    Repeated rows stay. Count the rows dropped with ``df.agg(count_invalid_times())``
    or, while writing, with :func:`observed_drop_count`.
    """
    if text_col in df.columns:
        df = with_valid_time(df, text_col)
    return df.where(F.col(S.TS).isNotNull())


def count_invalid_times(text_col: str = "obs_time") -> Column:
    """Aggregate expression: rows whose time text is not a valid time."""
    return F.count_if(local_time(text_col).isNull())


def observed_drop_count(df: DataFrame, name: str, text_col: str = "obs_time"):
    """Cleans ``df`` and returns it with an ``Observation`` of rows kept and dropped.

    The counts are gathered while the cleaned rows are written, with no extra
    pass over the data; read them with ``observation.get`` after the action.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    tagged = with_valid_time(df, text_col)
    tagged = tagged.observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(S.TS).isNull()).alias("rows_dropped"),
    )
    return tagged.where(F.col(S.TS).isNotNull()), obs


def fill_numeric(df: DataFrame, value: float | None = 0) -> DataFrame:
    """Replaces nulls and NaN with ``value`` in every int and double column."""
    if value is None:
        return df
    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
    targets = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, numeric) and f.name not in ("ingest_seq",)
    ]

    def filled(c: str) -> Column:
        kind = df.schema[c].dataType
        known = F.nanvl(F.col(c), F.lit(None).cast(kind)) if isinstance(kind, (T.DoubleType, T.FloatType)) else F.col(c)
        return F.coalesce(known, F.lit(value).cast(kind))

    return df.withColumns({c: filled(c) for c in targets})


def clean_observations(observations: DataFrame, fill: float | None = 0, text_col: str = "obs_time") -> DataFrame:
    """The clean history: valid times as ``ts``, the 45 columns, missing measures filled.

    Bookkeeping columns present in the input are kept so later steps can still
    order by arrival. Rows are not deduplicated and not sorted: sorting is left
    to the writers that need ordered output.
    """
    extra = [c for c in ("ingest_seq", "landed_at", "chunk_file") if c in observations.columns]
    cols = [c for c in S.HISTORY_COLUMNS if c != S.TS]
    if text_col in observations.columns:
        base = observations.select(*extra, *cols, local_time(text_col).alias(S.TS))
    else:
        base = observations.select(*extra, *cols, S.TS)
    return fill_numeric(base.where(F.col(S.TS).isNotNull()), fill)


#: Rows that a task sorts with little memory, and those that it sorts when a history is very large.
ROWS_A_TASK, MOST_ROWS_A_TASK = 100_000, 1_000_000
#: Up to so many shares Spark writes what a task sends straight to disk; for more it collects and sorts the rows first.
DIRECT_SHARES = 200


def sort_tasks(rows: int) -> int:
    """Tasks that sort so many history rows in memory; wide rows take several times the room there that they take on disk."""
    return max(min(rows // ROWS_A_TASK + 1, DIRECT_SHARES), rows // MOST_ROWS_A_TASK + 1)


def sorted_history(df: DataFrame, rows: int | None = None) -> DataFrame:
    """The history ordered by place, then time, nulls last, for ordered output only.

    Rows are dealt by ranges of both columns, so one hot place spreads over many
    tasks instead of landing in one, and no task has to sort more than fits in memory.
    ``rows`` is about how many there are; without it they are counted.
    """
    order = [F.asc_nulls_last(S.PROVINCE), F.asc_nulls_last(S.TS)]
    tasks = sort_tasks(df.count() if rows is None else rows)
    return df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
