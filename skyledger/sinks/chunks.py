"""Publishing the history as CSV chunks plus a manifest, the layout the snapshot reader loads.

Chunks are written first, in parallel, each holding at most ``chunk_rows``
rows (Spark's ``maxRecordsPerFile``); the manifest is written only after every
chunk is in place, and lists exactly the chunks that hold rows, with counts
read back from the written files.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists
from .csv import read_history_csv, write_history_csv

DEFAULT_CHUNK_ROWS = 100_000
STORE_FOLDER = "climate_data"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _chunk_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of the chunks in a folder, as many as a manifest may list."""
    fs, path = _fs(spark, folder)
    return {s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().endswith(".csv")}


def write_snapshot_chunks(spark: SparkSession, history: DataFrame, root: str, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                          store: str = STORE_FOLDER, now: _dt.datetime | None = None) -> tuple[DataFrame, str]:
    """Writes ``history`` as chunks under ``<root>/<store>/chunks`` and a manifest beside them.

    Returns the per-chunk report (``filename`` relative to ``root``, ``rows``)
    and the manifest path. Chunk names are unique, so a new snapshot never
    overwrites chunks that an older manifest still lists.
    """
    now = now or _dt.datetime.now()
    stamp = now.strftime("%Y%m%d_%H%M%S")
    root = root.rstrip("/")
    folder = f"{root}/{store}/chunks"
    earlier = _chunk_names(spark, folder) if path_exists(spark, folder) else set()
    write_history_csv(history, folder, mode="append", max_records=chunk_rows)
    names = sorted(_chunk_names(spark, folder) - earlier)
    rows = {}
    if names:
        counted = read_history_csv(spark, [f"{folder}/{n}" for n in names]).groupBy("_path").agg(F.count(F.lit(1)).alias("rows"))
        rows = {r["_path"].rsplit("/", 1)[-1]: r["rows"] for r in counted.collect()}
    listing = [{"filename": f"{store}/chunks/{n}", "rows": rows[n]} for n in names if n in rows]
    manifest = {
        "total_chunks": len(listing),
        "total_rows": int(sum(r["rows"] for r in listing)),
        "created_at": now.isoformat(timespec="seconds"),
        "chunks": [{"filename": r["filename"]} for r in listing],
    }
    manifest_path = f"{root}/{store}/metadata_{stamp}.json"
    mfs, mp = _fs(spark, manifest_path)
    out = mfs.create(mp, False)
    try:
        out.write(bytearray(json.dumps(manifest, ensure_ascii=False).encode("utf-8")))
    finally:
        out.close()
    report = spark.createDataFrame([(r["filename"], r["rows"]) for r in listing], "filename string, rows long")
    return report, manifest_path
