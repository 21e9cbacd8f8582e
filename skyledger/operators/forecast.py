"""Forecasts of the next day's mean temperature from the days before it.

A linear model weighs the previous day, the means of the last week and month and
the time of year. Its weights come from sums that Spark adds up over all days; only
these sums, a few dozen numbers, reach the driver.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S

CUTOFF = _dt.date(2020, 1, 1)
FEATURES = ["one", "previous", "week", "month", "yearly_sine", "yearly_cosine"]
#: Keeps the weights small where few days were learned from.
RIDGE = 1e-3


def days_ahead(facts: DataFrame) -> DataFrame:
    """Per place and date whose previous date has a fact: the model's inputs and the ``actual_temp_c``, if known."""
    by_date = Window.partitionBy(S.PROVINCE).orderBy("date_key")
    past = lambda days: F.avg("avg_temp_c").over(by_date.rowsBetween(1 - days, 0))
    following = F.date_add("date_key", 1)
    known = F.lead("date_key").over(by_date) == following
    angle = 2 * np.pi * F.dayofyear(following) / 365.25
    return facts.select(
        S.PROVINCE, following.alias("date_key"), F.when(known, F.lead("avg_temp_c").over(by_date)).alias("actual_temp_c"),
        F.lit(1.0).alias("one"), F.col("avg_temp_c").alias("previous"), past(7).alias("week"), past(30).alias("month"),
        F.sin(angle).alias("yearly_sine"), F.cos(angle).alias("yearly_cosine"))


def fit(days: DataFrame, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """The model as a table of ``feature`` and ``weight``, learned from days before ``cutoff``.

    It learns the change from the previous day, so without days it forecasts none.
    """
    change = F.col("actual_temp_c") - F.col("previous")
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    sums = days.where((F.col("date_key") < F.lit(cutoff)) & F.col("actual_temp_c").isNotNull()).agg(
        *[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a, b in pairs],
        *[F.coalesce(F.sum(F.col(a) * change), F.lit(0.0)) for a in FEATURES]).first()
    square = np.zeros((len(FEATURES), len(FEATURES)))
    for (a, b), value in zip(pairs, sums):
        square[FEATURES.index(a), FEATURES.index(b)] = square[FEATURES.index(b), FEATURES.index(a)] = value
    weights = np.linalg.solve(square + RIDGE * np.eye(len(FEATURES)), np.array(sums[len(pairs):], float))
    return days.sparkSession.createDataFrame(list(zip(FEATURES, map(float, weights))), "feature string, weight double")


def _change(model: DataFrame) -> Column:
    return sum((F.col(r["feature"]) * r["weight"] for r in model.collect()), F.lit(0.0))


def forecasts(days: DataFrame, model: DataFrame, start: _dt.date = CUTOFF) -> DataFrame:
    """``forecast_temp_c`` beside the actual value for every day from ``start`` on."""
    return days.where(F.col("date_key") >= F.lit(start)).select(
        S.PROVINCE, "date_key", (F.col("previous") + _change(model)).alias("forecast_temp_c"), "actual_temp_c", "previous")


def errors(forecast: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts and of taking the previous day's value."""
    miss = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_temp_c")))
    return forecast.agg(F.count("actual_temp_c").alias("days"), miss("forecast_temp_c").alias("error"),
                        miss("previous").alias("previous_day_error"))
