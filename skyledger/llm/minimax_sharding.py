"""Shards of near-equal size that never split a group of equal texts.

Texts are hashed into an ordered row of small atomic groups. The smallest
capacity with which the ordered groups fit into the wanted number of shards is
found by binary search, each candidate being checked by greedy filling; the
shards are cut where that filling ends them. The driver only sees one size per
atomic group, a fixed number. A group larger than an even share gets a shard to
itself, and the others are cut into the remaining shards as if it were not there.

Null texts count as empty, repeated rows count each time, and an empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.tables import stored

ATOMIC_GROUPS = 65_536


def greedy_cuts(sizes: Sequence[int], capacity: int) -> list[int]:
    """First group of every shard but the first, when shards are filled up to ``capacity`` in order."""
    cuts, held = [], 0
    for i, size in enumerate(sizes):
        if held + size > capacity and held:
            cuts.append(i)
            held = 0
        held += size
    return cuts


def minimax_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """Cuts of the ordered ``sizes`` into at most ``shards`` runs whose largest sum is as small as can be."""
    low = max([0, *sizes, -(-sum(sizes) // shards)])
    high = max(low, sum(sizes))
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return greedy_cuts(sizes, low)


def oversized(sizes: Sequence[int], shards: int) -> list[int]:
    """Groups larger than an even share of what the groups before them leave, largest first."""
    found, left = [], sum(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if len(found) + 1 >= shards or sizes[i] * (shards - len(found)) <= left:
            break
        found.append(i)
        left -= sizes[i]
    return found


def numbered_within(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows``, a stored table with ``part`` and ``seq``, numbered from 0 within each ``key``.

    Rows are counted by key and part, the counts before a part are added up, and
    each part numbers its own rows, so no task holds all rows of a key.
    """
    parts = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(key, "part").count()
              .select(key, "part", F.coalesce(F.sum("count").over(parts), F.lit(0)).alias("before")))
    own = F.row_number().over(Window.partitionBy(key, "part").orderBy("seq")) - 1
    return (rows.withColumn(name, own.cast("long")).join(before, [key, "part"])
            .withColumn(name, F.col(name) + F.col("before")).drop("before", "part", "seq"))


def text_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_documents(documents: DataFrame, shards: int = 16, groups: int = ATOMIC_GROUPS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id column, ``size``, ``text_crc32``, ``shard`` and its ``slot`` there."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(documents.select(
        F.col(id_col), text_size(F.col(text_col)).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("atom"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("seq")), "shard_rows")
    sizes = [0] * groups
    for atom, size in rows.groupBy("atom").agg(F.sum("size")).collect():
        sizes[atom] = size
    alone = oversized(sizes, shards)
    for atom in alone:
        sizes[atom] = 0
    shard = F.lit(len(alone))
    for cut in minimax_cuts(sizes, shards - len(alone)):
        shard = shard + (F.col("atom") >= cut).cast("int")
    for number, atom in enumerate(alone):
        shard = F.when(F.col("atom") == atom, number).otherwise(shard)
    return numbered_within(rows.withColumn("shard", shard).drop("atom"), "shard", "slot")
