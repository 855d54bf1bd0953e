"""Aircraft on the ground at once, and delays handed from flight to flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.operators.facts import DELAY_THRESHOLD_MINS, LOSS_PER_MINUTE


def peak_ground_aircraft(turnarounds: DataFrame) -> DataFrame:
    """The most aircraft standing at each airport on each day, since when, and the minutes stood.

    Arrivals and departures are first netted per minute, so a day has at most
    1,440 changes to add up, however many aircraft an airport has.
    """
    day = F.col("ground_date").cast("timestamp_ntz")
    next_day = F.date_add("ground_date", 1).cast("timestamp_ntz")
    last = F.to_date(F.timestamp_add("SECOND", F.lit(-1), F.col("actual_departure_time")))
    stays = turnarounds.filter("outbound_flight_id is not null").select(
        "airport_code", "actual_arrival_time", "actual_departure_time",
        F.explode(F.sequence(F.to_date("actual_arrival_time"), last)).alias("ground_date"),
    ).select("airport_code", "ground_date", F.greatest("actual_arrival_time", day).alias("since"), F.least("actual_departure_time", next_day).alias("until"))
    mins = F.timestamp_diff("MINUTE", F.col("since"), F.col("until"))
    changes = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change"), mins.alias("mins")),
                      F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("mins")))
    key = ["airport_code", "ground_date"]
    netted = stays.select(*key, F.inline(changes)).groupBy(*key, "at").agg(F.sum("change").alias("change"), F.sum("mins").alias("mins"))
    standing = netted.withColumn("standing", F.sum("change").over(Window.partitionBy(*key).orderBy("at")))
    return standing.groupBy(*key).agg(
        F.max("standing").cast("int").alias("peak_aircraft"), F.min_by("at", F.struct(-F.col("standing"), "at")).alias("peak_from"),
        F.sum("mins").alias("ground_mins"))


def trace_delay_chains(flights: DataFrame, next_legs: DataFrame) -> DataFrame:
    """Chains of flights that handed their delay on, each with the flight where it began and what it cost.

    A chain starts with a pair whose inbound flight was not handed any delay.
    Starts are counted along each aircraft's pairs, first within a day and then
    over days, which numbers the chains without holding an aircraft in one task.
    """
    side = lambda name, *columns: flights.select(F.col("flight_id").alias(f"{name}_flight_id"), *[F.col(c).alias(f"{name}_{c}") for c in columns])
    pairs = (
        next_legs.select("inbound_flight_id", "outbound_flight_id", "tail_number", F.col("actual_departure_time").alias("at"))
        .join(side("inbound", "airline_code", "origin_airport", "arrival_delay").filter(F.col("inbound_arrival_delay") >= DELAY_THRESHOLD_MINS), "inbound_flight_id")
        .join(side("outbound", "arrival_delay", "late_aircraft_delay").filter(
            (F.col("outbound_arrival_delay") >= DELAY_THRESHOLD_MINS) & (F.col("outbound_late_aircraft_delay") > 0)), "outbound_flight_id")
    )
    handed = pairs.select(F.col("outbound_flight_id").alias("inbound_flight_id"), F.lit(0).alias("starts"))
    pairs = pairs.join(handed, "inbound_flight_id", "left").withColumns({"starts": F.coalesce("starts", F.lit(1)), "day": F.to_date("at")})
    in_day = Window.partitionBy("tail_number", "day").orderBy("at", "outbound_flight_id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("tail_number").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = pairs.groupBy("tail_number", "day").agg(F.sum("starts").alias("n"))
    days = days.select("tail_number", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = pairs.withColumn("so_far", F.sum("starts").over(in_day)).join(days, ["tail_number", "day"])
    place = F.struct("at", "outbound_flight_id")
    first = lambda column, name: F.min_by(column, place).alias(name)
    chains = numbered.groupBy("tail_number", (F.col("earlier") + F.col("so_far")).alias("chain")).agg(
        first("inbound_flight_id", "root_flight_id"), F.max_by("outbound_flight_id", place).alias("last_flight_id"),
        first("inbound_airline_code", "airline_code"), first("inbound_origin_airport", "origin_airport"),
        first("inbound_arrival_delay", "root_delay_mins"), (F.count(F.lit(1)) + 1).cast("int").alias("chain_flights"),
        F.sum("outbound_late_aircraft_delay").alias("knock_on_mins"))
    loss = (F.col("knock_on_mins") * F.lit(LOSS_PER_MINUTE).cast("double")).cast("decimal(14,2)")
    return chains.drop("tail_number", "chain").withColumn("knock_on_loss_usd", loss)
