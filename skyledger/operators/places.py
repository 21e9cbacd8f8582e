"""Names of places in the history and the listed places they mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.text import nfc
from ..functions.times import trimmed
from .history import ARRIVAL, valid_rows
from .mart import broadcast_if_small


def true_names(names: DataFrame, locations: DataFrame) -> DataFrame:
    """``true_name`` and ``listed`` for each distinct ``province_name``.

    A listed name is its own; any other means the listed name that equals it once
    both are trimmed and in Unicode NFC, the first in byte order, or else itself.
    """
    plain = nfc(trimmed(S.PROVINCE))
    listed = locations.select(S.PROVINCE).distinct()
    meant = listed.groupBy(plain.alias("plain")).agg(F.min(S.PROVINCE).alias("meant"))
    exact = listed.withColumn("exact", F.lit(True))
    found = names.select(S.PROVINCE).distinct().withColumn("plain", plain).join(
        broadcast_if_small(exact), S.PROVINCE, "left").join(broadcast_if_small(meant), "plain", "left")
    return found.select(
        S.PROVINCE, F.when(F.col("exact"), F.col(S.PROVINCE)).otherwise(F.coalesce("meant", S.PROVINCE)).alias("true_name"),
        F.coalesce("exact", F.col("meant").isNotNull()).alias("listed"))


def under_true_names(observations: DataFrame, names: DataFrame) -> DataFrame:
    """Rows with a valid time under their true names; ``original_name`` keeps the stored one."""
    rows = valid_rows(observations).join(broadcast_if_small(names.select(S.PROVINCE, "true_name")), S.PROVINCE)
    return rows.withColumnRenamed(S.PROVINCE, "original_name").withColumnRenamed("true_name", S.PROVINCE)


def repaired_hours(renamed: DataFrame) -> DataFrame:
    """One row per true place and time: the first row to arrive, its stored name, and how many rows there are."""
    found = renamed.groupBy(S.PROVINCE, S.TS).agg(
        F.min(F.struct(ARRIVAL, "original_name")).alias("first"), F.count(F.lit(1)).alias("copies"))
    return found.select(S.PROVINCE, S.TS, f"first.{ARRIVAL}", "first.original_name", "copies")
