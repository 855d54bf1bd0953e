"""What became of delivered flight rows, and how late ones restate punctuality.

A flight is delivered in versions, some of them twice. Both jobs first reduce
the export to narrow rows per version, so copies never travel as whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.functions.columns import flight_date, parse_number
from aeroledger.operators.cleanse import one_per_version, type_flights
from aeroledger.operators.facts import DELAY_THRESHOLD_MINS


def reconcile_deliveries(raw: DataFrame, missed: DataFrame) -> DataFrame:
    """Delivered rows and their arrival delay per month of delivery and outcome.

    Each row is rejected, a repeated copy, superseded by a later version of its
    flight, dropped because a lookup failed (`missed` lists such flights), or loaded.
    """
    rows = raw.select(
        "flight_id", "updated_date", parse_number("flight_year", "smallint").isNull().alias("rejected"),
        F.coalesce(parse_number("arrival_delay", "double"), F.lit(0.0)).alias("delay"),
    )
    versions = rows.groupBy("flight_id", "updated_date", "rejected").agg(F.count(F.lit(1)).alias("copies"), F.max("delay").alias("delay"))
    newest = F.max(F.when(~F.col("rejected"), F.col("updated_date"))).over(Window.partitionBy("flight_id"))
    misses = missed.select("flight_id", F.lit(True).alias("missed"))
    versions = versions.withColumn("newest", newest).join(misses, "flight_id", "left")
    own = (
        F.when(F.col("updated_date") < F.col("newest"), "superseded")
        .when(F.col("missed"), "dropped")
        .otherwise("loaded")
    )
    outcome = lambda name, count: F.struct(name.alias("outcome"), count.cast("bigint").alias("n"))
    split = F.when(F.col("rejected"), F.array(outcome(F.lit("rejected"), F.col("copies")))).otherwise(
        F.array(outcome(own, F.lit(1)), outcome(F.lit("repeated"), F.col("copies") - 1)))
    month = F.trunc("updated_date", "month").alias("delivered_month")
    return versions.select(month, "delay", F.inline(split)).filter("n > 0").groupBy("delivered_month", "outcome").agg(
        F.sum("n").alias("delivered_rows"), F.sum(F.col("delay") * F.col("n")).alias("arr_delay_mins"))


def restated_punctuality(raw: DataFrame) -> DataFrame:
    """Each carrier's monthly punctuality as first known at the month's end, and as known now.

    A version counts in the first view when it was its flight's newest at the
    end of its own month, and in the final view when none followed it.
    """
    typed = one_per_version(type_flights(raw).filter("flight_year is not null").select(
        "flight_id", "updated_date", "airline_code", "flight_year", "flight_month", "cancelled", "arrival_delay",
        flight_date("flight_year", "flight_month", "flight_day").alias("day")))
    following = F.lead("updated_date").over(Window.partitionBy("flight_id").orderBy("updated_date"))
    month_end = F.add_months(F.trunc("day", "month"), 1).cast("timestamp_ntz")
    versions = typed.withColumns({"following": following, "month_end": month_end})
    first = (F.col("updated_date") < F.col("month_end")) & (F.col("following").isNull() | (F.col("following") >= F.col("month_end")))
    on_time = ~F.col("cancelled") & (F.coalesce("arrival_delay", F.lit(0.0)) < DELAY_THRESHOLD_MINS)
    key = ["airline_code", "flight_year", "flight_month"]
    flights = versions.filter("day is not null and airline_code is not null").groupBy(*key, "flight_id").agg(
        F.max(F.when(first, on_time)).alias("first"), F.max(F.when(F.col("following").isNull(), on_time)).alias("final"))
    flights = flights.filter("first is not null or final is not null")
    rate = lambda view: F.when(F.count(view) > 0, F.count_if(F.col(view)) / F.count(view))
    return flights.groupBy(*key).agg(
        F.count("first").alias("first_flights"), F.count("final").alias("final_flights"),
        rate("first").alias("first_on_time_rate"), rate("final").alias("final_on_time_rate"),
        F.count_if(F.col("first").isNull()).alias("added_flights"),
        F.count_if(F.col("first") != F.col("final")).alias("changed_flights"),
    )
