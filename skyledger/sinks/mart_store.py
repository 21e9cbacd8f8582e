"""Storing the mart: raw table, dimensions and facts as tables, summaries as views.

A mart lives under a root folder as a series of builds. Each build writes only
into its own new folder ``<root>/build-<stamp>-<id>`` and finishes by writing
``_manifest.json``, which lists the table paths that make up that version of
the mart. Readers open the greatest build name that has a manifest, so a new
build replaces the mart for readers without anything being overwritten or
deleted, and a build that fails half way is simply never opened. Removing old
builds is left to the store's retention policy.

Facts are stored partitioned by year and sorted by place and date inside each
file, so reading a year reads only its folder and a filter on place or date
skips row groups through Parquet statistics. The three summaries are views
over the stored facts, never stored themselves. An incremental build (see
:func:`append_to_mart`) stores only the new raw rows and the re-aggregated
years, and lists the earlier paths for everything else.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import clean as C
from ..operators import mart as M

RAW = "raw_climate"
LOCATION_DIM = "location_dim"
DATE_DIM = "date_dim"
FACTS = "climate_daily_facts"
MONTHLY = "climate_monthly_summary"
TRENDS = "temperature_trends"
RAINFALL = "rainfall_patterns"

# Stored clean rows carry the year that their folder is named for.
RAW_SCHEMA = S.history_schema().add("year", "integer")

BUILD_LOG = "_build_log"
MANIFEST = "_manifest.json"
BUILD_PREFIX = "build-"

STORED_OBJECTS = [RAW, LOCATION_DIM, DATE_DIM, FACTS]
VIEW_OBJECTS = [MONTHLY, TRENDS, RAINFALL]
MART_OBJECTS = STORED_OBJECTS + VIEW_OBJECTS


@dataclass
class Mart:
    """Handles to one build of a stored mart: every object as a DataFrame, plus the build counts."""

    root: str
    build: str | None = None
    paths: dict = field(default_factory=dict)
    objects: dict[str, DataFrame] = field(default_factory=dict)
    rows_read: int | None = None
    rows_dropped: int | None = None

    def report(self) -> DataFrame:
        """One row per mart object with its row count, counted over what is stored."""
        parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("object"), "row_count")
                 for name, df in self.objects.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    """A small text file read through the Hadoop file system (Spark's readers skip ``_`` names)."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _new_build(root: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{BUILD_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def latest_build(spark: SparkSession, root: str) -> str | None:
    """The build folder with the greatest name that holds a manifest, or None."""
    fs, p = _fs(spark, root.rstrip("/"))
    if not fs.exists(p):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(p)
                    if st.isDirectory() and st.getPath().getName().startswith(BUILD_PREFIX)), reverse=True)
    for name in names:
        build = f"{root.rstrip('/')}/{name}"
        mfs, mp = _fs(spark, f"{build}/{MANIFEST}")
        if mfs.exists(mp):
            return build
    return None


def read_raw(spark: SparkSession, raw_paths: list[str]) -> DataFrame:
    """The raw rows of every stored part, each a year-partitioned folder, with ``year``.

    Each part is scanned on its own (with its own year pruning) and the scans
    are stacked by name.
    """
    parts = [spark.read.schema(RAW_SCHEMA).parquet(p) for p in raw_paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_facts(spark: SparkSession, paths: dict) -> DataFrame:
    """The facts of the given year folders, with ``year``, so that a filter on it opens only that year's folder."""
    folders: dict[str, list[str]] = {}
    for path in paths.values():
        folders.setdefault(path.rsplit("/", 1)[0], []).append(path)
    parts = [spark.read.option("basePath", base).parquet(*years) for base, years in folders.items()]
    return reduce(DataFrame.unionByName, parts).select(*M.FACT_COLUMNS, "year")


def _open(spark: SparkSession, root: str, build: str, paths: dict, register_views: bool) -> Mart:
    raw = read_raw(spark, paths[RAW]).select(*S.HISTORY_COLUMNS)
    loc = spark.read.parquet(paths[LOCATION_DIM])
    dates = spark.read.parquet(paths[DATE_DIM])
    facts = (read_facts(spark, paths[FACTS]) if paths[FACTS]
             else spark.createDataFrame([], M.daily_facts(raw).schema.add("year", "integer")))
    objects = {
        RAW: raw, LOCATION_DIM: loc, DATE_DIM: dates, FACTS: facts,
        MONTHLY: M.monthly_summary(facts),
        TRENDS: M.temperature_trends(facts),
        RAINFALL: M.rainfall_patterns(facts),
    }
    if register_views:
        for name, df in objects.items():
            df.createOrReplaceTempView(name)
    return Mart(root=root, build=build, paths=paths, objects=objects)


def open_mart(spark: SparkSession, root: str, register_views: bool = True) -> Mart:
    """Opens the latest complete build of a stored mart and defines the summary views."""
    build = latest_build(spark, root)
    if build is None:
        raise FileNotFoundError(f"no complete mart build under {root}")
    paths = json.loads(_read_text(spark, f"{build}/{MANIFEST}"))
    return _open(spark, root, build, paths, register_views)


def stored_bytes(spark: SparkSession, mart: Mart) -> int:
    """Bytes of all files that make up a stored mart; only their lengths are read."""
    paths = [p for part in mart.paths.values() for p in (part.values() if isinstance(part, dict) else [part] if isinstance(part, str) else part)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").load(paths)
    return files.agg(F.sum("length")).first()[0] or 0


def _write_raw(clean: DataFrame, path: str, rows: int | None = None) -> None:
    """Stores clean rows partitioned by year of their time, sorted by place and time in each file.

    ``rows`` is about how many there are, so that no task has to sort more than fits in memory; without it
    tasks get rows by their compressed size, which suits small additions.
    """
    order = ["year", S.PROVINCE, S.TS]
    dated = clean.withColumn("year", F.year(S.TS))
    dealt = dated.hint("rebalance", "year") if rows is None else dated.repartitionByRange(C.sort_tasks(rows), *order)
    dealt.sortWithinPartitions(*order).write.mode("error").partitionBy("year").parquet(path)


def _write_facts(facts: DataFrame, path: str) -> list[int]:
    """Stores facts partitioned by year, sorted by place and date inside each file; returns the years.

    Rows of a year are brought together, and large years are split over several tasks.
    """
    (facts.withColumn("year", F.year("date_key")).hint("rebalance", "year")
     .sortWithinPartitions("year", "province_name", "date_key")
     .write.mode("error").partitionBy("year").parquet(path))
    fs, p = _fs(facts.sparkSession, path)
    years = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("year="):
            years.append(int(name[len("year="):]))
    return sorted(years)


def _write_dims(spark: SparkSession, facts_paths: dict, build: str) -> dict:
    """Both dimensions from the facts (one row per place and day), written into the build."""
    if facts_paths:
        stored = spark.read.parquet(*[facts_paths[y] for y in sorted(facts_paths)])
    else:
        stored = M.daily_facts(spark.createDataFrame([], RAW_SCHEMA).select(*S.HISTORY_COLUMNS))
    M.location_dim_from_days(stored).write.mode("error").parquet(f"{build}/{LOCATION_DIM}")
    M.date_dim_from_days(stored).write.mode("error").parquet(f"{build}/{DATE_DIM}")
    return {LOCATION_DIM: f"{build}/{LOCATION_DIM}", DATE_DIM: f"{build}/{DATE_DIM}"}


def _finish(spark: SparkSession, root: str, build: str, paths: dict) -> Mart:
    text = json.dumps({k: ({str(y): p for y, p in v.items()} if k == FACTS else v) for k, v in paths.items()})
    _write_text(spark, f"{build}/{MANIFEST}", text)
    return open_mart(spark, root)


def write_mart(spark: SparkSession, history: DataFrame, root: str, keep_existing: bool = False,
               fill: float | None = 0) -> Mart:
    """Cleans ``history`` and stores a new build of the mart under ``root``; returns it opened.

    ``history`` is either the landed table (time text in ``obs_time``) or a
    merged history with ``ts``. With ``keep_existing=True`` an existing complete
    build is opened instead. Rows dropped for invalid times, the difference between
    the rows given and those stored, are noted in the build's ``_build_log``. The
    facts are then built from the stored raw table in one pass, and both
    dimensions from the stored facts, so the history is cleaned once and
    aggregated once.
    """
    if keep_existing and latest_build(spark, root) is not None:
        return open_mart(spark, root)
    build = _new_build(root)
    landed = "obs_time" in history.columns
    rows_read = history.count()
    clean = C.fill_numeric(C.drop_invalid_times(history).select(*S.HISTORY_COLUMNS), fill)
    raw_path = f"{build}/{RAW}"
    _write_raw(clean, raw_path, rows_read)
    rows_dropped = None
    if landed:
        rows_dropped = rows_read - read_raw(spark, [raw_path]).count()
        log = spark.createDataFrame([(rows_read, rows_dropped)], "rows_read long, rows_dropped long")
        log.write.mode("error").parquet(f"{build}/{BUILD_LOG}")
    raw = read_raw(spark, [raw_path]).select(*S.HISTORY_COLUMNS)
    facts_root = f"{build}/{FACTS}"
    years = _write_facts(M.daily_facts(raw), facts_root)
    facts_paths = {y: f"{facts_root}/year={y}" for y in years}
    paths = {RAW: [raw_path], FACTS: facts_paths, **_write_dims(spark, facts_paths, build)}
    mart = _finish(spark, root, build, paths)
    mart.rows_read, mart.rows_dropped = rows_read if landed else None, rows_dropped
    return mart


def append_to_mart(spark: SparkSession, root: str, new_rows: DataFrame, fill: float | None = 0) -> Mart:
    """Stores a new build that adds history rows to the latest one, re-aggregating only touched years.

    ``new_rows`` are history rows with ``ts`` whose keys the mart lacks. They
    are cleaned and stored as a raw delta inside the new build; the facts of
    every year that received rows are recomputed from that year's raw rows
    (partition pruning on every raw part) and stored in the new build, while
    the other years keep the earlier build's paths. The two small dimensions
    are rebuilt from the facts. A new place shifts every place id, so it
    makes all years be recomputed. Without new rows the current build stays.
    """
    current = open_mart(spark, root, register_views=False)
    build = _new_build(root)
    clean = C.fill_numeric(new_rows.where(F.col(S.TS).isNotNull()).select(*S.HISTORY_COLUMNS), fill)
    delta_path = f"{build}/{RAW}_delta"
    _write_raw(clean, delta_path)
    raw_paths = current.paths[RAW] + [delta_path]
    delta = read_raw(spark, [delta_path])
    years = sorted(r["year"] for r in delta.select("year").distinct().collect())
    if not years:
        return open_mart(spark, root)
    new_places = delta.select(S.PROVINCE).distinct().join(
        current.objects[LOCATION_DIM].select(S.PROVINCE), S.PROVINCE, "left_anti").limit(1).count() > 0
    raw = read_raw(spark, raw_paths)
    facts_root = f"{build}/{FACTS}"
    facts_paths = {int(y): p for y, p in current.paths[FACTS].items()}
    if new_places:
        written = _write_facts(M.daily_facts(raw.select(*S.HISTORY_COLUMNS)), facts_root)
        facts_paths = {y: f"{facts_root}/year={y}" for y in written}
    elif years:
        touched = raw.where(F.col("year").isin(*years)).select(*S.HISTORY_COLUMNS)
        written = _write_facts(M.daily_facts(touched, current.objects[LOCATION_DIM]), facts_root)
        facts_paths.update({y: f"{facts_root}/year={y}" for y in written})
    paths = {RAW: raw_paths, FACTS: facts_paths, **_write_dims(spark, facts_paths, build)}
    return _finish(spark, root, build, paths)


def restate_days(spark: SparkSession, root: str, days: DataFrame) -> Mart:
    """Stores a new build in which ``days`` replace the facts of the same places and dates, and no others.

    ``days`` are daily aggregates. Only the years they touch are written again, from
    the stored facts; all other parts are listed from the earlier build.
    """
    current = open_mart(spark, root, register_views=False)
    build = _new_build(root)
    key = ["date_key", S.PROVINCE]
    years = [r["year"] for r in days.select(F.year("date_key").alias("year")).distinct().collect()]
    facts = {int(y): p for y, p in current.paths[FACTS].items()}
    touched = {y: facts[y] for y in years if y in facts}
    if not touched:
        return open_mart(spark, root)
    new = M.attach_location(days, current.objects[LOCATION_DIM]).select(*M.FACT_COLUMNS)
    kept = read_facts(spark, touched).drop("year").join(new.select(key), key, "left_anti")
    written = _write_facts(kept.unionByName(new), f"{build}/{FACTS}")
    facts.update({y: f"{build}/{FACTS}/year={y}" for y in written})
    return _finish(spark, root, build, {**current.paths, FACTS: facts})
