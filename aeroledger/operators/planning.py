"""Planning questions over the typed flights: delay handed on between legs, and when aircraft are due for a check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHECK_HOURS = 500


def delay_propagation(flights: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per departure airport, the share of late-aircraft minutes that came with the aircraft's inbound leg.

    pairs: inbound and outbound flight ids of one aircraft at `airport_code`. A
    pair hands on the smaller of its inbound arrival delay and its outbound
    late-aircraft delay; missing and negative minutes count as 0.
    """
    minutes = lambda name: F.greatest(F.coalesce(name, F.lit(0.0)), F.lit(0.0))
    airports = flights.where(F.col("origin_airport").isNotNull()).groupBy(F.col("origin_airport").alias("airport_code")).agg(
        F.count("*").alias("departures"), F.sum(minutes("late_aircraft_delay")).alias("late_aircraft_mins"))
    inbound = flights.select(F.col("flight_id").alias("inbound_flight_id"), minutes("arrival_delay").alias("arrived_late"))
    outbound = flights.select(F.col("flight_id").alias("outbound_flight_id"), minutes("late_aircraft_delay").alias("left_late"))
    handed_on = pairs.select("inbound_flight_id", "outbound_flight_id", "airport_code").join(inbound, "inbound_flight_id").join(outbound, "outbound_flight_id")
    handed_on = handed_on.groupBy("airport_code").agg(
        F.sum("arrived_late").alias("inbound_delay_mins"), F.sum(F.least("arrived_late", "left_late")).alias("passed_mins"))
    joined = airports.join(handed_on, "airport_code", "left").na.fill(0.0, ["inbound_delay_mins", "passed_mins"])
    return joined.withColumn("passed_share", F.try_divide("passed_mins", "late_aircraft_mins"))


def maintenance_forecast(daily: DataFrame, check_hours: int = CHECK_HOURS) -> DataFrame:
    """Per aircraft, the checks due so far (one every `check_hours` flown), incidents since the last, and the next one's date.

    daily: minutes flown and incidents per tail and day. The next check falls
    when the aircraft, flying on at its mean daily hours, has used what is left.
    """
    every = F.lit(check_hours * 60).cast("long")
    tail = Window.partitionBy("tail_number")
    days = daily.where(F.col("tail_number").isNotNull()).select(
        "tail_number", "flight_date", F.col("tech_incident_count").alias("incidents"),
        F.sum("daily_air_time_mins").over(tail).alias("total"),
        F.sum("daily_air_time_mins").over(tail.orderBy(F.col("flight_date").asc_nulls_last())).alias("so_far"))
    days = days.withColumn("checks", F.greatest(F.floor(F.col("total") / every), F.lit(0)))
    reached = F.when((F.col("checks") > 0) & (F.col("so_far") >= F.col("checks") * every), F.col("flight_date"))
    days = days.withColumn("last_check_date", F.min(reached).over(tail))
    since = F.when(F.col("last_check_date").isNull() | (F.col("flight_date") > F.col("last_check_date")), F.col("incidents"))
    tails = days.groupBy("tail_number", "total", "checks", "last_check_date").agg(
        F.coalesce(F.sum(since), F.lit(0)).cast("bigint").alias("incidents_since"), F.min("flight_date").alias("first_day"), F.max("flight_date").alias("last_day"))
    left = (F.col("checks") + 1) * every - F.col("total")
    span = F.datediff("last_day", "first_day") + 1
    wait = F.when(F.col("total") > 0, F.ceil((left * span).cast("decimal(20,0)") / F.col("total").cast("decimal(20,0)")))
    hours = lambda minutes: F.round(minutes.cast("decimal(20,0)") / 60, 2).cast("decimal(12,2)")
    in_calendar = wait <= F.datediff(F.lit("9999-12-31").cast("date"), "last_day")
    return tails.select(
        "tail_number", hours(F.col("total")).alias("flight_hours"), F.col("checks").cast("int").alias("checks_due"), "last_check_date",
        "incidents_since", hours(left).alias("hours_left"),
        F.when(in_calendar, F.date_add("last_day", F.when(in_calendar, wait).cast("int"))).alias("next_check_date"))
