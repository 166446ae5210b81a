"""Next-hour forecast of airport taxi supply and arriving seats.

Each series is modelled with a linear regression on its own recent past:
the values one and two clock hours earlier and the value 24 hours earlier
(falling back to the previous hour when that day is missing), plus the
hour of day as a sine/cosine pair.  Lags are built with equi-joins on
shifted hour keys, not with windows, so they work on gapped series and
parallelise over hours.  Spark ML fits the model with its normal-equation
solver, a single distributed aggregate.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.functions.columns import hour_key_to_timestamp, hour_of_key, timestamp_to_hour_key

LAGS = (1, 2, 24)


def _shift(hour_col, hours: int):
    return timestamp_to_hour_key(hour_key_to_timestamp(hour_col) + F.make_dt_interval(hours=F.lit(hours)))


def lag_features(series: DataFrame, value: str) -> DataFrame:
    """Rows per target hour (every observed hour and the hour after the last one) with lagged values.

    Columns: date_hour, actual (null for the future hour), lag_1, lag_2, lag_24, hod_sin, hod_cos.
    """
    s = series.select("date_hour", F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    targets = s.select("date_hour").unionByName(s.select(_shift("date_hour", 1).alias("date_hour"))).distinct()
    out = targets
    for lag in LAGS:
        shifted = s.select(_shift("date_hour", lag).alias("date_hour"), F.col("v").alias(f"lag_{lag}"))
        out = out.join(shifted, "date_hour", "left")
    out = out.join(s.withColumnRenamed("v", "actual"), "date_hour", "left")
    angle = hour_of_key("date_hour").cast("double") * F.lit(2 * math.pi / 24)
    return out.select(
        "date_hour", "actual",
        F.col("lag_1"), F.coalesce(F.col("lag_2"), F.col("lag_1")).alias("lag_2"),
        F.coalesce(F.col("lag_24"), F.col("lag_1")).alias("lag_24"),
        F.sin(angle).alias("hod_sin"), F.cos(angle).alias("hod_cos"),
    ).where(F.col("lag_1").isNotNull())


def forecast_series(series: DataFrame, value: str, reg_param: float = 0.1) -> DataFrame:
    """Fit on hours with an actual value and predict every target hour: date_hour, actual, predicted."""
    feats = lag_features(series, value)
    cols = ["lag_1", "lag_2", "lag_24", "hod_sin", "hod_cos"]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    train = assembled.where(F.col("actual").isNotNull())
    if train.isEmpty():
        raise ValueError(f"{value} needs two hours in a row to learn a forecast from")
    model = LinearRegression(featuresCol="features", labelCol="actual", predictionCol="predicted",
                             solver="normal", regParam=reg_param).fit(train)
    scored = model.transform(assembled)
    return scored.select("date_hour", "actual", F.greatest(F.col("predicted"), F.lit(0.0)).alias("predicted"))


def hourly_supply_forecast(taxi_supply: DataFrame, passengers: DataFrame) -> DataFrame:
    """Forecast per target hour: date_hour, nb_taxi, predicted_nb_taxi, nb_passenger, predicted_nb_passenger.

    Actual values are null for the hour after the last observed one, which is the forecast proper.
    """
    t = forecast_series(taxi_supply, "nb_taxi").select(
        "date_hour", F.col("actual").cast("long").alias("nb_taxi"), F.col("predicted").alias("predicted_nb_taxi"))
    p = forecast_series(passengers, "nb_passenger").select(
        "date_hour", F.col("actual").cast("long").alias("nb_passenger"),
        F.col("predicted").alias("predicted_nb_passenger"))
    return t.join(p, "date_hour", "full_outer")
