"""Reports on the climate of places, from their daily facts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.calendar import round2
from .history import deduplicated_history
from .mart import attach_calendar, broadcast_if_small, climate_normals


def rain_spells(facts: DataFrame) -> DataFrame:
    """Longest runs of consecutive dates of a place that are all wet or all dry.

    Numbering the dates of one kind makes date minus number constant within a run.
    """
    wet = F.col("total_precipitation_mm") > 0
    days = facts.select(S.PROVINCE, "date_key", "total_precipitation_mm", F.when(wet, "wet").otherwise("dry").alias("kind"))
    number = F.row_number().over(Window.partitionBy(S.PROVINCE, "kind").orderBy("date_key"))
    runs = days.withColumn("_run", F.date_sub("date_key", number))
    return runs.groupBy(S.PROVINCE, "kind", "_run").agg(
        F.min("date_key").alias("spell_start"), F.max("date_key").alias("spell_end"), F.count(F.lit(1)).alias("days"),
        F.sum("total_precipitation_mm").alias("total_rain")).drop("_run")


def climate_anomalies(facts: DataFrame) -> DataFrame:
    """Each month of each place against the place's normal for that calendar month, over all observed years."""
    months = attach_calendar(facts).groupBy(S.PROVINCE, "year", "month").agg(
        F.count(F.lit(1)).alias("days"), F.avg("avg_temp_c").alias("mean_temp"),
        F.avg("total_precipitation_mm").alias("mean_daily_rain"))
    normals = climate_normals(facts).select(S.PROVINCE, "month", F.col("years").alias("normal_years"),
                                            F.col("mean_temp").alias("_temp"), F.col("mean_daily_rain").alias("_rain"))
    return months.join(normals, [S.PROVINCE, "month"]).select(
        S.PROVINCE, "year", "month", "days", "normal_years", "mean_temp",
        round2(F.col("mean_temp") - F.col("_temp")).alias("temp_anomaly"), "mean_daily_rain",
        round2(F.try_divide("mean_daily_rain", "_rain")).alias("rain_ratio"))


def temperature_map(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean daily temperature of each listed place that has facts, with its coordinates."""
    means = facts.groupBy(S.PROVINCE).agg(F.count(F.lit(1)).alias("days"), F.avg("avg_temp_c").alias("avg_temperature"))
    listed = locations.select(S.PROVINCE, "lat", "lon")
    return means.join(broadcast_if_small(listed), S.PROVINCE).select(S.PROVINCE, "lat", "lon", "days", "avg_temperature")


def soil_water_balance(observations: DataFrame, capacity: float = 100.0) -> DataFrame:
    """Water in each place's soil day by day, in mm: rain, demand, storage, shortage and runoff.

    The soil is full at first. Rain fills it up to ``capacity``, what is above runs
    off; evaporation empties it, what it lacks is the shortage. A day depends on the
    one before, so a place's days, one row each, are followed in one task.
    """
    amount = lambda c: F.coalesce(F.sum(F.nanvl(F.col(c), F.lit(0.0))), F.lit(0.0))
    days = deduplicated_history(observations).groupBy(S.PROVINCE, F.to_date(S.TS).alias("date_key")).agg(
        amount("precipitation").alias("rain"), amount("et0_fao_evapotranspiration").alias("demand"))

    def follow(place: pd.DataFrame) -> pd.DataFrame:
        place = place.sort_values("date_key")
        held, found = capacity, []
        for change in place["rain"] - place["demand"]:
            balance = held + change
            held = min(max(balance, 0.0), capacity)
            found.append((held, max(-balance, 0.0), max(balance - capacity, 0.0)))
        return place.assign(**dict(zip(("storage", "shortage", "runoff"), map(list, zip(*found)))))

    return days.groupBy(S.PROVINCE).applyInPandas(follow, f"{S.PROVINCE} string, date_key date, rain double, demand double, "
                                                          "storage double, shortage double, runoff double")
