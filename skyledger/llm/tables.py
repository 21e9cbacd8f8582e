"""Reading the corpus tables and storing the steps between two jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import new_run_dir


#: Rows that a Python worker gets at a time: texts are long, and several copies of a batch exist at once.
ROWS_AT_ONCE = 2000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder; from here on the session hands texts to Python in small batches."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ROWS_AT_ONCE:
        spark.conf.set(setting, str(ROWS_AT_ONCE))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    Later jobs read the files instead of repeating the work, also after an
    executor is lost, and see the same rows each time.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(key: str, df: DataFrame, name: str) -> DataFrame:
    """As ``stored``, in buckets of ``key``: later joins on it read the rows where they lie and move only the other side.

    The key must be spread evenly. The session's catalog gets a table for it, which is how Spark knows the buckets.
    """
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, key).write.option("compression", "zstd").option("path", new_run_dir(spark, name))
     .bucketBy(buckets, key).saveAsTable(table))
    return spark.table(table)
