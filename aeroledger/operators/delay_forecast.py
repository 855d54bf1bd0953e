"""Forecast, at take-off, of how late a flight will arrive.

A linear model learns from past flights how the delay at departure, the taxi
time and the schedule's slack carry over to the arrival. It reads only what is
known when the wheels leave the ground.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.functions.columns import flight_date

ALWAYS_KNOWN = ["departure_delay", "taxi_out"]
MAY_BE_MISSING = ["scheduled_time", "distance"]


def _known_at_take_off() -> list[Column]:
    """Model inputs; a missing value counts as 0 and is marked as missing."""
    return [
        *[F.col(c).cast("double").alias(f"x_{c}") for c in ALWAYS_KNOWN],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"x_{c}") for c in MAY_BE_MISSING],
        *[F.col(c).isNull().cast("double").alias(f"x_no_{c}") for c in MAY_BE_MISSING],
    ]


def predict_arrival_delay(flights: DataFrame, score_from: dt.date) -> DataFrame:
    """Actual and forecast arrival delay of flights from `score_from` on, learned from the earlier ones.

    Cancelled flights and those without departure delay, taxi time or arrival
    delay are left out. With nothing to learn from, a flight is expected to
    arrive as late as it left.
    """
    usable = flights.where(~F.col("cancelled")).dropna(subset=[*ALWAYS_KNOWN, "arrival_delay"])
    usable = usable.select(
        "flight_id", flight_date("flight_year", "flight_month", "flight_day").alias("flight_date"),
        F.col("arrival_delay").cast("double").alias("arrival_delay"), *_known_at_take_off(),
    )
    inputs = [c for c in usable.columns if c.startswith("x_")]
    rows = VectorAssembler(inputCols=inputs, outputCol="known").transform(usable)
    past, to_score = rows.where(F.col("flight_date") < F.lit(score_from)), rows.where(F.col("flight_date") >= F.lit(score_from))
    forecast = F.col("x_departure_delay")
    if not past.isEmpty():
        model = LinearRegression(featuresCol="known", labelCol="arrival_delay").fit(past)
        terms = F.zip_with(vector_to_array("known"), F.array(*map(F.lit, model.coefficients.tolist())), lambda x, w: x * w)
        forecast = F.aggregate(terms, F.lit(float(model.intercept)), lambda total, x: total + x)
    return to_score.select("flight_id", "arrival_delay", forecast.alias("predicted_delay"))
