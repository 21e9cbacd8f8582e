"""The daily crawl as a stream of landed request records.

Records may land in any order and over many files. Each micro-batch flattens its
valid answers into a log beside the history and notes where retries ran out;
nothing reaches the history yet. When a run is over, its hours are merged as a
batch would merge them: only answers requested before the place's first exhausted
request, the earliest answer of an hour first. The order in which records landed
thus has no influence, and a batch that is written twice after a failure changes
nothing, since equal rows decide alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..operators import ingest as I
from ..operators import payloads as P
from ..session import path_exists
from ..sinks.history_store import HistoryStore


def fetch_record_schema() -> T.StructType:
    return T.StructType([
        T.StructField("fetch_id", T.LongType()), T.StructField("run_id", T.LongType()),
        T.StructField("province_name", T.StringType()), T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()), T.StructField("block_start", T.DateType()),
        T.StructField("block_end", T.DateType()), T.StructField("status", T.StringType()),
        T.StructField("http_status", T.IntegerType()), T.StructField("attempts", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()), T.StructField("payload", T.StringType()),
    ])


def log_batch(records: DataFrame, log: str) -> None:
    """Appends the hours of a batch's valid answers, and the places' stops, to the log."""
    I.first_exhausted(records).write.partitionBy("run_id").mode("append").parquet(f"{log}/stops")
    P.attach_daily(records).write.partitionBy("run_id").mode("append").parquet(f"{log}/answers")


def start_ingest_stream(spark: SparkSession, landing: str, log: str, checkpoint: str, glob: str | None = None,
                        available_now: bool = True, files_per_batch: int | None = None):
    """Starts the stream from the folder ``landing`` into ``log``; returns the running query."""
    reader = spark.readStream.schema(fetch_record_schema())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(landing).writeStream.foreachBatch(lambda batch, _: log_batch(batch, log))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merge_landed_runs(spark: SparkSession, log: str, store: HistoryStore, through_run: int | None = None) -> None:
    """Merges the logged answers of all runs that are over, which is up to ``through_run``, into the history."""
    if not path_exists(spark, f"{log}/answers"):
        return
    answers = spark.read.parquet(f"{log}/answers")
    stops = spark.read.parquet(f"{log}/stops").groupBy("run_id", S.PROVINCE).agg(F.min("_stop").alias("_stop"))
    if through_run is not None:
        answers, stops = answers.where(F.col("run_id") <= through_run), stops.where(F.col("run_id") <= through_run)
    request = F.struct("requested_at", "fetch_id")
    store.merge(answers.join(stops, ["run_id", S.PROVINCE], "left").where(
        F.col("_stop").isNull() | (request < F.col("_stop"))).drop("_stop"))
