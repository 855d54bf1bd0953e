"""Three-letter codes behind numeric airport ids, learned from where aircraft go on from.

An aircraft leaves from where it arrived. Where one of two neighbouring flights
names the airport by an id and the other by a code, the code gets a vote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.functions.columns import flight_date
from aeroledger.operators.turnaround import next_legs

LEAST_VOTES = 2


def is_id(airport: str) -> Column:
    return F.col(airport).rlike("^[0-9]+$")


def airport_codes(flights: DataFrame) -> DataFrame:
    """`airport_id`, its `airport_code` and the `votes` for it; ids without a clear winner are left out."""
    day = flight_date("flight_year", "flight_month", "flight_day")
    # Clock values serve as seconds of the day, which keeps their order and the date.
    legs = flights.filter("tail_number is not null and scheduled_departure is not null").select(
        "flight_id", "tail_number", "origin_airport", "destination_airport",
        F.timestamp_add("SECOND", F.col("scheduled_departure"), day.cast("timestamp_ntz")).alias("dep_ts")).filter("dep_ts is not null")
    pairs = next_legs(legs).select(F.col("destination_airport").alias("a"), F.col("next_leg.origin_airport").alias("b"))
    code = lambda airport: F.col(airport).rlike("^[A-Z]{3}$")
    votes = pairs.select(F.when(is_id("a") & code("b"), F.struct(F.col("a").alias("airport_id"), F.col("b").alias("airport_code")))
                         .when(is_id("b") & code("a"), F.struct(F.col("b").alias("airport_id"), F.col("a").alias("airport_code"))).alias("vote"))
    counted = votes.filter("vote is not null").select("vote.*").groupBy("airport_id", "airport_code").agg(F.count(F.lit(1)).alias("votes"))
    most = counted.withColumn("place", F.rank().over(Window.partitionBy("airport_id").orderBy(F.desc("votes")))).filter(f"place = 1 and votes >= {LEAST_VOTES}")
    return most.groupBy("airport_id").agg(F.min("airport_code").alias("airport_code"), F.min("votes").alias("votes"), F.count(F.lit(1)).alias("n")).filter("n = 1").drop("n")


def with_airport_codes(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """Flights with `origin_code` and `destination_code`: an id's code, or the airport text itself when it is no id."""
    for role in ("origin", "destination"):
        known = codes.select(F.col("airport_id").alias(f"{role}_airport"), F.col("airport_code").alias("found"))
        flights = flights.join(known, f"{role}_airport", "left").withColumn(
            f"{role}_code", F.when(is_id(f"{role}_airport"), F.col("found")).otherwise(F.col(f"{role}_airport"))).drop("found")
    return flights
