"""A history stored by year, whose small files can be merged while it is read.

Every state of the store is a folder with a manifest, which is written last and
lists the folder of each year. Readers open the newest state with a manifest, so
they see the files from before or after a change, and a change that stops partway
is never opened. Files of earlier states stay until the store's owner removes them.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .mart_store import MANIFEST, _new_build, _read_text, _write_text, latest_build

TARGET_MB = 128
MIB = 1024 * 1024
#: Years whose files are merged at the same time, each by a Spark job of its own.
YEARS_AT_ONCE = 16


class YearStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def years(self) -> dict[int, str]:
        """The folder of each year in the newest state."""
        state = latest_build(self.spark, self.root)
        return {int(y): p for y, p in json.loads(_read_text(self.spark, f"{state}/{MANIFEST}")).items()} if state else {}

    def publish(self, state: str, years: dict[int, str]) -> None:
        _write_text(self.spark, f"{state}/{MANIFEST}", json.dumps(years))

    def write(self, rows: DataFrame, batch: str) -> None:
        """Starts the store with ``rows``, which have a ``year``; each value of the column ``batch`` gets files of its own.

        Large batches are split over several tasks.
        """
        state = _new_build(self.root)
        rows.hint("rebalance", "year", batch).write.partitionBy("year", batch).parquet(f"{state}/data")
        found = self.spark.read.parquet(f"{state}/data").select("year").distinct().collect()
        self.publish(state, {r["year"]: f"{state}/data/year={r['year']}" for r in found})

    def read(self) -> DataFrame:
        """All rows with their ``year``; a filter on it opens only that year's files."""
        parts = [self.spark.read.parquet(path).withColumn("year", F.lit(year)) for year, path in sorted(self.years().items())]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def files(self) -> DataFrame:
        """Data files and their bytes per ``year``; only names and lengths are read."""
        parts = [self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "part-*")
                 .load(path).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")).withColumn("year", F.lit(year))
                 for year, path in sorted(self.years().items())]
        return reduce(DataFrame.unionByName, parts)

    def compact(self, target_mb: int = TARGET_MB) -> list[int]:
        """Merges the files of years that have more than their size needs; returns the years written again.

        Files are joined where they lie, without a shuffle: a task reads whole files of one year,
        about as many as make one new file. Sizes are looked at again afterwards, as merged files take less room.
        """
        written: set[int] = set()
        while True:
            many = {r["year"]: max(1, r["bytes"] // (target_mb * MIB)) for r in self.files().collect()
                    if r["files"] > r["bytes"] / (target_mb * MIB) + 1}
            if not many:
                return sorted(written)
            state, years = _new_build(self.root), self.years()

            def merge(year: int) -> None:
                rows = self.spark.read.parquet(years[year])
                rows.coalesce(many[year]).write.parquet(f"{state}/data/year={year}")

            with ThreadPoolExecutor(YEARS_AT_ONCE) as pool:
                list(pool.map(merge, many))
            self.publish(state, years | {y: f"{state}/data/year={y}" for y in many})
            written |= set(many)
