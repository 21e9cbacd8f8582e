"""Publishing the mart as Parquet or CSV files in a dated folder, with a manifest.

Each of the six published objects is written to
``<root>/<format>/<YYYY-MM-DD>/<name>.<format>`` (a folder of part files, as
Spark writes them). Nothing is overwritten: an object whose folder already
exists is reported as failed, so each export run takes a new root. One object
failing does not stop the others; every object gets its own status. The manifest records the format, the export time, the
source mart, and each object's name, description, path and size in MiB,
measured by a distributed scan of the written files.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv import EXACT_TEXT
from .mart_store import DATE_DIM, FACTS, LOCATION_DIM, MONTHLY, RAINFALL, TRENDS, Mart

# Published objects, in publishing order, with their descriptions.
EXPORT_OBJECTS = [
    (LOCATION_DIM, "Dimension table: locations"),
    (DATE_DIM, "Dimension table: dates"),
    (FACTS, "Fact table: daily climate facts"),
    (MONTHLY, "View: monthly aggregated summary"),
    (TRENDS, "View: temperature trends with 30-day MA"),
    (RAINFALL, "View: monthly rainfall patterns"),
]
LOG = logging.getLogger(__name__)
FORMATS = ("parquet", "csv")
MIB = 1024 * 1024


def export_folder(root: str, fmt: str, export_date: _dt.date) -> str:
    return f"{root.rstrip('/')}/{fmt}/{export_date.isoformat()}"


def _write(df: DataFrame, path: str, fmt: str) -> None:
    w = df.write.mode("error")
    if fmt == "parquet":
        w.parquet(path)
    else:
        w.option("header", True).option("encoding", "UTF-8").options(**EXACT_TEXT).csv(path)


def read_export(spark: SparkSession, path: str, fmt: str, schema=None) -> DataFrame:
    """Reads one exported object back (CSV with the object's schema)."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.schema(schema).option("header", True).option("encoding", "UTF-8").options(**EXACT_TEXT).csv(path)


def export_mart(spark: SparkSession, mart: Mart, root: str, fmt: str = "parquet",
                export_date: _dt.date | None = None, objects=EXPORT_OBJECTS) -> DataFrame:
    """Writes the published objects and the manifest; returns name, description, row_count, status.

    ``row_count`` is counted over the written files, read back with the
    object's schema.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; use one of {FORMATS}")
    export_date = export_date or _dt.date.today()
    folder = export_folder(root, fmt, export_date)
    results = []
    for name, description in objects:
        path = f"{folder}/{name}.{fmt}"
        try:
            df = mart.objects[name].drop("year") if name == FACTS else mart.objects[name]
            _write(df, path, fmt)
            count = read_export(spark, path, fmt, df.schema).count()
            results.append((name, description, path, int(count), "ok"))
        except Exception:
            LOG.exception("%s was not exported", name)
            results.append((name, description, path, None, "failed"))
    written = [(n, d, p) for n, d, p, _, st in results if st == "ok"]
    if written:
        write_export_manifest(spark, fmt, folder, mart.root, written)
    status = spark.createDataFrame(
        [(n, d, c, st) for n, d, _, c, st in results],
        "name string, description string, row_count long, status string",
    )
    return status


def file_sizes(spark: SparkSession, objects: list[tuple[str, str, str]]) -> DataFrame:
    """Per written object: name, description, file and size in MiB (2 places).

    Sizes are summed over the object's part files by a ``binaryFile`` scan that
    reads only paths and lengths, never the contents.
    """
    if not objects:
        return spark.createDataFrame([], "name string, description string, file string, size_mb double")
    listing = spark.createDataFrame(objects, "name string, description string, file string")
    sizes = []
    for name, _, path in objects:
        scan = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "part-*").load(path).select("length"))
        sizes.append(scan.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).withColumn("name", F.lit(name)))
    all_sizes = sizes[0]
    for s in sizes[1:]:
        all_sizes = all_sizes.unionByName(s)
    return listing.join(all_sizes, "name").select(
        "name", "description", "file", F.round(F.col("bytes") / MIB, 2).alias("size_mb"))


def write_export_manifest(spark: SparkSession, fmt: str, folder: str, source: str,
                          objects: list[tuple[str, str, str]]) -> DataFrame:
    """Writes the manifest as JSON next to the exports and returns its per-object rows."""
    rows = file_sizes(spark, objects)
    exported_at = _dt.datetime.now().isoformat(timespec="seconds")
    manifest = rows.agg(
        F.collect_list(F.struct("name", "description", "file", "size_mb")).alias("files"),
        F.round(F.coalesce(F.sum("size_mb"), F.lit(0.0)), 2).alias("total_size_mb"),
    ).select(F.lit(fmt).alias("format"), F.lit(exported_at).alias("export_date"),
             F.lit(source).alias("source"), "files", "total_size_mb")
    manifest.coalesce(1).write.mode("error").json(f"{folder}/export_manifest_{fmt}.json")
    return manifest


def read_export_manifest(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    """One row per object of a written manifest: format, name, description, file, size_mb, total_size_mb."""
    m = spark.read.json(f"{folder}/export_manifest_{fmt}.json")
    return m.select("format", "total_size_mb", F.explode("files").alias("f")).select(
        "format", "f.name", "f.description", "f.file", F.col("f.size_mb").cast("double").alias("size_mb"),
        F.col("total_size_mb").cast("double"))
