"""Coordinates of places from geocoder answers.

A place's query is its name followed by ``, Vietnam``. Its answer is the best
ranked candidate (ties by candidate id); coordinates are rounded to 4 places,
half to even. Places without an answer are left out and reported. A result
saved earlier is reused instead of looking up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..session import path_exists

COUNTRY_SUFFIX = ", Vietnam"


def best_candidates(gazetteer: DataFrame) -> DataFrame:
    """Per query text: the answer with the smallest rank, then smallest id."""
    best = gazetteer.groupBy("place_query").agg(
        F.min(F.struct("candidate_rank", "candidate_id", "lat", "lon")).alias("_b"))
    return best.select("place_query", F.col("_b.lat").alias("lat"), F.col("_b.lon").alias("lon"))


def geocode_locations(names: DataFrame, gazetteer: DataFrame, suffix: str = COUNTRY_SUFFIX) -> DataFrame:
    """``province_name``, ``lat``, ``lon`` for every name with an answer."""
    q = names.select(S.PROVINCE).distinct().withColumn("place_query", F.concat(F.col(S.PROVINCE), F.lit(suffix)))
    hit = q.join(best_candidates(gazetteer), "place_query", "inner")
    return hit.select(S.PROVINCE, F.bround("lat", 4).alias("lat"), F.bround("lon", 4).alias("lon"))


def unresolved_names(names: DataFrame, gazetteer: DataFrame, suffix: str = COUNTRY_SUFFIX) -> DataFrame:
    """Names with no geocoder answer."""
    q = names.select(S.PROVINCE).distinct().withColumn("place_query", F.concat(F.col(S.PROVINCE), F.lit(suffix)))
    return q.join(gazetteer.select("place_query"), "place_query", "left_anti").select(S.PROVINCE)


def resolve_locations(spark: SparkSession, names: DataFrame, gazetteer: DataFrame, saved_path: str) -> DataFrame:
    """Geocoded places; only names that earlier runs did not save at ``saved_path`` are looked up."""
    new = names
    if path_exists(spark, saved_path):
        new = names.join(spark.read.parquet(saved_path), S.PROVINCE, "left_anti")
    geocode_locations(new, gazetteer).write.mode("append").parquet(saved_path)
    return spark.read.parquet(saved_path).join(names.select(S.PROVINCE), S.PROVINCE, "left_semi")


# Mean Earth radius in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def coordinate_drift(locations: DataFrame, gazetteer: DataFrame, suffix: str = COUNTRY_SUFFIX) -> DataFrame:
    """Per listed place with an answer: listed and geocoded coordinates and their distance in km.

    The geocoded point is the best answer, unrounded; the distance is the
    haversine great-circle distance.
    """
    q = locations.select(S.PROVINCE, "lat", "lon").withColumn(
        "place_query", F.concat(F.col(S.PROVINCE), F.lit(suffix)))
    best = best_candidates(gazetteer).select("place_query", F.col("lat").alias("geo_lat"), F.col("lon").alias("geo_lon"))
    j = q.join(best, "place_query")
    p1, p2 = F.radians("lat"), F.radians("geo_lat")
    dphi, dlmb = F.radians(F.col("geo_lat") - F.col("lat")), F.radians(F.col("geo_lon") - F.col("lon"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    dist = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    return j.select(S.PROVINCE, F.col("lat").alias("listed_lat"), F.col("lon").alias("listed_lon"),
                    "geo_lat", "geo_lon", dist.alias("distance_km"))
