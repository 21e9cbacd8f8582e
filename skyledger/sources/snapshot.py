"""Chunk snapshots of the history store and the fallback to the local file.

A snapshot is a set of CSV chunks plus manifests named
``<store>/metadata_YYYYMMDD_HHMMSS_<tag>.json``; the greatest name is the latest.
A manifest lists the chunks that existed when it was written. Listed chunks
that cannot be read (failed uploads) are skipped and reported; a chunk listed
twice is read twice, as its listing says. Declared totals are not trusted:
reconciliation compares them with what the chunks hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S


def latest_manifest(manifests: DataFrame) -> DataFrame:
    """The manifest with the greatest name (byte order)."""
    top = manifests.agg(F.max("manifest_name").alias("manifest_name"))
    return manifests.join(top, "manifest_name", "left_semi")


def listed_chunks(manifests: DataFrame) -> DataFrame:
    """One row per listed position of every manifest: name, position (from 0), file name."""
    return manifests.select("manifest_name", F.posexplode("chunks").alias("position", "chunk")).select(
        "manifest_name", F.col("position").cast("int"), F.col("chunk.filename").alias("chunk_file"))


def chunk_row_counts(stored: DataFrame) -> DataFrame:
    """Rows per chunk file of the stored rows (``chunk_file`` column)."""
    return stored.groupBy("chunk_file").agg(F.count(F.lit(1)).alias("rows"))


def snapshot_rows(manifests: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of the latest snapshot: every stored row once per listed position of its chunk.

    ``stored`` holds the landed rows with the ``chunk_file`` they came from.
    The listing is joined to the rows by file name; a failed chunk simply has
    no rows to match.
    """
    listing = listed_chunks(latest_manifest(manifests)).select("position", "chunk_file")
    return stored.join(listing, "chunk_file", "inner")


def load_latest_snapshot(manifests: DataFrame, stored: DataFrame) -> DataFrame:
    """``ingest_seq``, ``position``, ``chunk_file``, ``province_name``, ``obs_time`` of the latest snapshot."""
    return snapshot_rows(manifests, stored).select(
        "ingest_seq", "position", "chunk_file", S.PROVINCE, "obs_time")


def snapshot_report(manifests: DataFrame, stored: DataFrame) -> DataFrame:
    """Failed chunks and row counts of the latest snapshot: one row, for the load log."""
    rec = snapshot_reconciliation(manifests, stored).where(F.col("is_latest"))
    return rec.select("manifest_name", "failed", "rows_read", "total_rows", "rows_match")


def snapshot_reconciliation(manifests: DataFrame, stored: DataFrame) -> DataFrame:
    """Every manifest against the chunks present: failures, repeats, declared and readable rows."""
    listing = listed_chunks(manifests)
    counts = chunk_row_counts(stored)
    per_pos = listing.join(counts, "chunk_file", "left")
    agg = per_pos.groupBy("manifest_name").agg(
        F.count(F.lit(1)).alias("listed_positions"),
        F.count_distinct("chunk_file").alias("distinct_listed"),
        F.count_distinct(F.when(F.col("rows").isNull(), F.col("chunk_file"))).alias("failed"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_read"),
    )
    top = manifests.agg(F.max("manifest_name").alias("_top")).withColumn("_one", F.lit(1))
    base = manifests.withColumn("_one", F.lit(1)).join(F.broadcast(top), "_one")
    out = base.join(agg, "manifest_name", "left").select(
        "manifest_name",
        (F.col("manifest_name") == F.col("_top")).alias("is_latest"),
        F.size("chunks").cast("long").alias("listed"),
        F.coalesce(F.col("distinct_listed"), F.lit(0)).cast("long").alias("distinct_listed"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("long").alias("failed"),
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
        F.col("total_rows").cast("long"),
        F.col("total_chunks").cast("long"),
    )
    return out.withColumn("rows_match", F.col("rows_read") == F.col("total_rows"))


def read_with_fallback(manifests: DataFrame, stored: DataFrame, local_history: DataFrame) -> DataFrame:
    """The history from the latest snapshot when it yields rows, else from the local file.

    Output: ``ingest_seq``, ``copies`` (times the source holds the row) and
    ``source``. Looking for one row of the snapshot at run time decides which;
    both branches stay distributed.
    """
    snap = snapshot_rows(manifests, stored)
    if not snap.isEmpty():
        return snap.groupBy("ingest_seq").agg(F.count(F.lit(1)).alias("copies")).withColumn("source", F.lit("snapshot"))
    return local_history.select("ingest_seq", F.lit(1).cast("long").alias("copies"), F.lit("file").alias("source"))


def read_snapshot_files(spark: SparkSession, manifest_path: str, root: str | None = None) -> tuple[DataFrame, list[str]]:
    """Reads a written manifest and its chunk CSVs from any Hadoop file system.

    Returns the history (labelled CSV columns mapped back to names, time as
    text in ``obs_time``, the chunk name in ``chunk_file``, the listed position
    in ``position``) and the listed chunks that do not exist. Chunk names are
    relative to ``root`` (default: the folder holding the store folder). All
    present chunks are read in one multi-path scan; a chunk listed twice is
    joined to both of its positions.
    """
    from ..sinks.csv import read_history_csv

    manifest = spark.read.json(manifest_path, multiLine=True)
    listing = manifest.select(F.posexplode("chunks").alias("position", "c")).select(
        F.col("position").cast("int"), F.col("c.filename").alias("chunk_file"))
    names = sorted({r["chunk_file"] for r in listing.select("chunk_file").distinct().collect()})
    if root is None:
        root = manifest_path.rsplit("/", 2)[0]
    present, missing = _split_present(spark, root, names)
    if not present:
        empty = spark.createDataFrame([], S.history_schema(T.StringType()).add("chunk_file", T.StringType()))
        return empty.withColumn("position", F.lit(None).cast("int")), missing
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    qualified = []
    for n in present:
        p = jvm.org.apache.hadoop.fs.Path(f"{root}/{n}")
        qualified.append((p.getFileSystem(conf).makeQualified(p).toString(), n))
    paths = spark.createDataFrame(qualified, "_path string, chunk_file string")
    rows = read_history_csv(spark, [q for q, _ in qualified])
    located = rows.join(paths, "_path").drop("_path")
    return located.join(listing, "chunk_file"), missing


def _split_present(spark: SparkSession, root: str, names: list[str]) -> tuple[list[str], list[str]]:
    """Listed chunk names that exist and those that do not.

    Each chunk folder is listed once, so the cost is one listing per folder
    rather than one file-system call per chunk.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    by_folder: dict[str, list[str]] = {}
    for n in names:
        folder, _, _ = n.rpartition("/")
        by_folder.setdefault(folder, []).append(n)
    present, missing = [], []
    for folder, members in by_folder.items():
        path = jvm.org.apache.hadoop.fs.Path(f"{root}/{folder}" if folder else root)
        fs = path.getFileSystem(conf)
        found = set()
        if fs.exists(path):
            for st in fs.listStatus(path):
                if st.isFile():
                    found.add(st.getPath().getName())
        for n in members:
            (present if n.rpartition("/")[2] in found else missing).append(n)
    return present, missing
