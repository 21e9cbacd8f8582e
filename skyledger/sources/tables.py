"""Readers of the stored inputs: history, place list, fetch log, manifests, geocoder.

Every input is a Parquet table named after its content inside one data folder.
Reading goes through ``spark.read.parquet`` so filters and column selections of
later steps reach the scan (``PushedFilters``, ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S

OBSERVATIONS = "observations"
LOCATIONS = "locations"
FETCH_RESULTS = "fetch_results"
MANIFESTS = "manifests"
GAZETTEER = "gazetteer"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history as landed: one row per stored CSV line, time as text."""
    return read_table(spark, data_dir, OBSERVATIONS).withColumnsRenamed(S.STORED_NAMES)


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place list: ``province_name``, ``lat``, ``lon``."""
    return read_table(spark, data_dir, LOCATIONS)


def read_fetch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per archive request with its outcome and JSON answer."""
    return read_table(spark, data_dir, FETCH_RESULTS)


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk manifests of the history store."""
    return read_table(spark, data_dir, MANIFESTS)


def read_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoder answers: candidates per place query, ranked."""
    return read_table(spark, data_dir, GAZETTEER)

