"""Readings that neighbouring places contradict."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from .history import deduplicated_history

EARTH_RADIUS_KM = 6371.0


def distances(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Great-circle distances in km between all places."""
    lat, lon = np.radians(lat), np.radians(lon)
    a = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(a)))


def nearest_places(locations: DataFrame, neighbours: int = 5) -> DataFrame:
    """``province_name`` and its ``neighbours`` nearest other places as ``neighbour``, ties by name.

    The list of places to crawl is short, so it is compared at once.
    """
    places = sorted(locations.select(S.PROVINCE, "lat", "lon").distinct().collect(), key=lambda r: r[0].encode())
    apart = distances(*np.array([[r["lat"], r["lon"]] for r in places], float).reshape(-1, 2).T).round(9)
    np.fill_diagonal(apart, np.inf)
    order = np.argsort(apart, axis=1, kind="stable")[:, :min(neighbours, len(places) - 1)] if places else []
    rows = [(places[i][0], places[j][0]) for i, found in enumerate(order) for j in found]
    return locations.sparkSession.createDataFrame(rows, f"{S.PROVINCE} string, neighbour string")


def suspect_readings(observations: DataFrame, locations: DataFrame, limit: float = 6.0, least: int = 3) -> DataFrame:
    """Hourly temperatures that stray from their neighbours' median by over ``limit`` more than is usual for the place.

    A place that always reads warmer or colder than its neighbours is not suspect.
    Each reading is sent to the places it is a neighbour of, so no hour gathers more
    than a few rows.
    """
    near = nearest_places(locations)
    t = F.col("temperature_2m")
    readings = deduplicated_history(observations).select(S.PROVINCE, S.TS, t).where(t.isNotNull() & ~F.isnan(t))
    around = readings.withColumnsRenamed({S.PROVINCE: "neighbour", "temperature_2m": "_near"}).join(
        F.broadcast(near), "neighbour").groupBy(S.PROVINCE, S.TS).agg(
        F.count(F.lit(1)).alias("neighbours"), F.sort_array(F.collect_list("_near")).alias("_all")).where(F.col("neighbours") >= least)
    n = F.size("_all")
    median = (F.get("_all", F.floor((n - 1) / 2).cast("int")) + F.get("_all", F.floor(n / 2).cast("int"))) / 2
    compared = readings.join(around.select(S.PROVINCE, S.TS, "neighbours", median.alias("neighbour_temp")), [S.PROVINCE, S.TS])
    compared = compared.withColumn("_deviation", F.round(t - F.col("neighbour_temp"), 6))
    usual = compared.groupBy(S.PROVINCE).agg(F.median("_deviation").alias("usual_deviation"))
    return compared.join(usual, S.PROVINCE).where(
        F.round(F.abs(F.col("_deviation") - F.col("usual_deviation")), 6) > limit).select(
        S.PROVINCE, S.TS, "temperature_2m", "neighbours", "neighbour_temp", "usual_deviation")
