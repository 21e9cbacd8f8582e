"""The interchange CSV of the history: labelled UTF-8 columns with a header.

Inside Spark columns have ASCII names; the CSV carries the Vietnamese labels
of :data:`skyledger.schema.CSV_LABELS` and the time as ``YYYY-MM-DD HH:MM:SS``
text. Reading always passes an explicit schema: inferring types would turn
``HH:MM`` sunrise texts into timestamps. Names may hold line breaks, so a file is
read by one task; ``max_records`` bounds the size of the files written.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..session import path_exists

# Text is kept byte for byte: surrounding spaces stay, and quotes inside a value are doubled.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def to_interchange(history: DataFrame) -> DataFrame:
    """The 45 history columns under their CSV labels, the time as text."""
    cols = []
    for c in S.HISTORY_COLUMNS:
        col = F.col(c).cast("string") if c == S.TS else F.col(c)
        cols.append(col.alias(S.CSV_LABELS[c]))
    return history.select(*cols)


def labelled_schema() -> T.StructType:
    """Schema of the interchange CSV: labels as names, the time as text."""
    fields = S.history_schema(T.StringType()).fields
    return T.StructType([T.StructField(S.CSV_LABELS[f.name], f.dataType) for f in fields])


def write_history_csv(history: DataFrame, path: str, mode: str = "error", max_records: int | None = None) -> None:
    """Writes the history as headered UTF-8 CSV parts, at most ``max_records`` rows per file."""
    w = to_interchange(history).write.mode(mode).option("header", True).option("encoding", "UTF-8").options(**EXACT_TEXT)
    if max_records:
        w = w.option("maxRecordsPerFile", int(max_records))
    w.csv(path)


def headers(spark: SparkSession, paths: str | list[str], names: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files below ``paths`` by their header, the first line of each.

    One scan of the text finds all headers, however many files there are. A header
    is known by its first column, one of ``names``; files without one are left out.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.regexp_replace("value", "[\ufeff\r]", "").alias("line"),
        F.monotonically_increasing_id().alias("place"), F.col("_metadata.file_block_start").alias("block"))
    first = F.replace(F.substring_index("line", ",", 1), F.lit('"'), F.lit(""))
    found = lines.where((F.col("block") == 0) & first.isin(names)).groupBy("path").agg(F.min_by("line", "place").alias("line"))
    files: dict[tuple[str, ...], list[str]] = {}
    for row in found.orderBy("path").collect():
        files.setdefault(tuple(next(csv.reader([row["line"]]))), []).append(row["path"])
    return files


def read_by_header(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """CSV files whose headers differ as one table with the columns of ``schema`` and the file in ``_path``.

    Files with equal headers are read together, and their values go to the columns
    that the header names. Columns that a file lacks are null there, those that the
    schema lacks are left out, and empty text is null. Without files the table is empty.
    """
    table = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("_path", T.StringType())]))
    kinds = {f.name: f.dataType for f in schema.fields}
    for header, files in headers(spark, paths, schema.names).items():
        fields = T.StructType([T.StructField(name, kinds.get(name, T.StringType())) for name in header])
        part = (spark.read.schema(fields).option("header", True).options(**EXACT_TEXT).option("enforceSchema", False)
                .option("multiLine", True).option("lineSep", "\n").csv(files))
        known = [F.nullif(F.col(f"`{n}`"), F.lit("")).alias(n) if isinstance(kinds[n], T.StringType) else F.col(f"`{n}`")
                 for n in header if n in kinds]
        table = table.unionByName(part.select(*known, F.col("_metadata.file_path").alias("_path")), allowMissingColumns=True)
    return table


def read_history_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Reads interchange CSV back: ASCII names, time text in ``obs_time``, file in ``_path``.

    A history that does not exist yet is an empty one.
    """
    schema = labelled_schema()
    df = (read_by_header(spark, path, schema) if not isinstance(path, str) or path_exists(spark, path)
          else spark.createDataFrame([], schema.add("_path", T.StringType())))
    back = {S.CSV_LABELS[c]: c for c in S.HISTORY_COLUMNS}
    return df.select(*[F.col(f"`{label}`").alias("obs_time" if name == S.TS else name) for label, name in back.items()], "_path")


# CSV label of the place name column in the place list.
LOCATION_LABEL = "Tinh_thanh"


def write_locations_csv(locations: DataFrame, path: str, mode: str = "error") -> None:
    """Writes the place list (name, lat, lon) as headered UTF-8 CSV."""
    out = locations.select(F.col(S.PROVINCE).alias(LOCATION_LABEL), "lat", "lon")
    out.write.mode(mode).option("header", True).option("encoding", "UTF-8").options(**EXACT_TEXT).csv(path)


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a place list CSV back as ``province_name``, ``lat``, ``lon``."""
    schema = T.StructType([T.StructField(LOCATION_LABEL, T.StringType()), T.StructField("lat", T.DoubleType()),
                           T.StructField("lon", T.DoubleType())])
    df = (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8").options(**EXACT_TEXT)
          .option("enforceSchema", False).option("multiLine", True).csv(path))
    return df.select(F.col(LOCATION_LABEL).alias(S.PROVINCE), "lat", "lon")
