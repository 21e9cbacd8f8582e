"""Storms: rainy days of neighbouring places that belong together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from .mart import broadcast_if_small
from .neighbours import distances

#: Days whose links one task joins at first; each further pass joins as many of the spans before.
SPAN = 32


def places_within(locations: DataFrame, max_km: float) -> DataFrame:
    """Pairs of places at most ``max_km`` apart, each place with itself too.

    The list of places to crawl is short, so it is compared at once.
    """
    places = locations.select(S.PROVINCE, "lat", "lon").where(F.col(S.PROVINCE).isNotNull()).distinct().collect()
    apart = distances(*np.array([[r["lat"], r["lon"]] for r in places], float).reshape(-1, 2).T)
    pairs = {(places[i][0], places[j][0]) for i, j in np.argwhere(apart <= max_km)} | {(r[0], r[0]) for r in places}
    return locations.sparkSession.createDataFrame(sorted(pairs), f"{S.PROVINCE} string, neighbour string")


def _first_linked(links: pd.DataFrame) -> pd.DataFrame:
    """Each label that is linked to an earlier one, directly or through others, and the earliest of those."""
    above = {label: label for label in pd.concat([links["a"], links["b"]])}

    def top(label: str) -> str:
        while above[label] != label:
            above[label] = label = above[above[label]]
        return label

    for a, b in zip(links["a"], links["b"]):
        first, second = sorted((top(a), top(b)))
        above[second] = first
    found = [(label, top(label)) for label in above]
    return pd.DataFrame([f for f in found if f[0] != f[1]], columns=["label", "first"])


def storm_events(facts: DataFrame, locations: DataFrame, folder: str, min_rain: float = 15.0, max_km: float = 200.0) -> DataFrame:
    """One row per storm: days with ``min_rain`` mm or more, linked over places within ``max_km`` and over successive dates.

    A hit is labelled by its date and place, a storm by its first hit. Links inside
    a span of dates are joined first; what crosses its ends is left for the next
    pass over longer spans, so no task holds more than the links of ``SPAN`` days
    or ends. Steps are stored in the new ``folder``.
    """
    spark = facts.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    near = places_within(locations, max_km)
    rain = F.col("total_precipitation_mm")
    listed = broadcast_if_small(locations.select(S.PROVINCE).distinct())
    hits = stored(facts.where(rain >= min_rain).join(listed, S.PROVINCE, "left_semi").select(
        S.PROVINCE, "date_key", rain, F.concat_ws(" ", F.col("date_key").cast("string"), S.PROVINCE).alias("label")), "hits")
    reach = hits.join(F.broadcast(near), S.PROVINCE).select(
        F.col("label").alias("a"), F.col("neighbour").alias(S.PROVINCE),
        F.explode(F.array("date_key", F.date_add("date_key", 1))).alias("date_key"))
    links = stored(reach.join(hits.withColumnRenamed("label", "b"), [S.PROVINCE, "date_key"]).where("a < b").select("a", "b"), "links-0")

    def span(label: str, days: int) -> Column:
        return F.floor(F.datediff(F.substring(label, 1, 10).cast("date"), F.lit("0001-01-01").cast("date")) / days)

    storms, days, step = hits.withColumnRenamed("label", "storm"), SPAN, 0
    while not links.isEmpty():
        step += 1
        spans = links.select("a", "b", span("a", days).alias("span"), (span("a", days) == span("b", days)).alias("inside"))
        firsts = stored(spans.where("inside").groupBy("span").applyInPandas(_first_linked, "label string, first string"), f"firsts-{step}")

        def renamed(df: DataFrame, column: str) -> DataFrame:
            return df.join(firsts.withColumnRenamed("label", column), column, "left").withColumn(
                column, F.coalesce("first", column)).drop("first")

        storms = renamed(storms, "storm")
        links = stored(renamed(renamed(spans.where("not inside").select("a", "b"), "a"), "b").distinct(), f"links-{step}")
        days *= SPAN
    by_place = storms.groupBy("storm", S.PROVINCE).agg(
        F.min("date_key").alias("start"), F.max("date_key").alias("end"), F.count(F.lit(1)).alias("hits"),
        F.sum(rain).alias("total"), F.max(rain).alias("peak"))
    return by_place.groupBy("storm").agg(
        F.min("start").alias("storm_start"), F.min(F.struct("start", S.PROVINCE))[S.PROVINCE].alias("first_place"),
        F.max("end").alias("storm_end"), F.count(F.lit(1)).alias("places"), F.sum("hits").alias("hits"),
        F.sum("total").alias("total_rain"), F.max("peak").cast("double").alias("peak_rain")).drop("storm")
