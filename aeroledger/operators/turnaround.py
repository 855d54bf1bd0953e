"""Turnaround jobs: all inbound/outbound pairs, next-leg pairs and the turnaround fact.

All-pairs: an outbound leg qualifies when it leaves the inbound's destination
later the same day, or any time the next day. Instead of a self-join on tail
and airport with that OR as a residual (quadratic per aircraft and airport),
days are put into spans of a few days, which become part of the equi-join key.
An inbound leg is copied to the next span only on the last day of its own.

Next leg: the per-tail successor is found with a window partitioned by tail
and departure day, and the last leg of each day looks up the first leg of the
tail's next flying day through a one-row-per-(tail, day) summary. No task ever
has to hold all legs of one aircraft.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.functions.columns import flight_date, time_key_of, timestamp_at
from aeroledger.functions.parts import deal
from aeroledger.operators.dimensions import UNKNOWN_KEY
from aeroledger.operators.lookups import bounded, lookup_active, lookup_key

PLANNED_TURNAROUND_MINS = 45
BOTTLENECK_TOLERANCE_MINS = 30
# Arrivals of one tail at one airport and span of days beyond which their pairs are worked out in slices.
SLICE_ROWS = 1000
# Days whose legs meet in one join key. A longer span copies fewer arrivals but compares more legs.
SPAN_DAYS = 4


def _legs(flights: DataFrame) -> DataFrame:
    return flights.select(
        "flight_id",
        "tail_number",
        "airline_code",
        "flight_number",
        "flight_year",
        "flight_month",
        "flight_day",
        "origin_airport",
        "destination_airport",
        "departure_time",
        "arrival_time",
        "cancelled",
        flight_date("flight_year", "flight_month", "flight_day").alias("leg_date"),
    )


def _date_parts(day: str) -> list[Column]:
    return [F.year(day), F.month(day), F.day(day)]


def _span(day: Column) -> Column:
    return F.floor(F.unix_date(day) / SPAN_DAYS).cast("int")


def spans_of_arrival(day: str) -> Column:
    """Spans in which an arrival's departures can lie: that of its day and, if it is another one, that of the next day."""
    return F.array_distinct(F.array(_span(F.col(day)), _span(F.date_add(day, 1))))


def turnaround_pairs(flights: DataFrame, include_cancelled: bool = False, count: int = 0) -> DataFrame:
    """Every (inbound, outbound) pair of one tail at one airport.

    Same non-null tail, inbound destination = outbound origin, inbound arrival
    and outbound departure known, and the outbound on the inbound's date with
    a later HHmm, or on the next date. Cancelled legs take part only when
    `include_cancelled`. Times are the leg's date plus HHmm (2400 is the next
    day's 00:00); an arrival keeps the inbound's date even after midnight.

    A placeholder tail that many aircraft share can have very many legs at a
    hub. Its arrivals are counted first and dealt into slices, and only for
    such keys the departures are copied to every slice, so that no task has to
    pair them all. There is at most one such key for `SLICE_ROWS` arrivals, so
    they are broadcast and the legs are shuffled only once, to be paired.

    count: number of flights of a large table, by which the legs are dealt to more tasks.
    """
    legs = _legs(flights).filter(F.col("tail_number").isNotNull() & F.col("leg_date").isNotNull())
    if not include_cancelled:
        legs = legs.filter(~F.col("cancelled"))
    inbound = legs.filter(F.col("arrival_time").isNotNull()).select(
        F.col("flight_id").alias("inbound_flight_id"),
        F.col("tail_number").alias("tail_number"),
        F.col("airline_code").alias("airline_code"),
        F.col("flight_number").alias("in_number"),
        F.col("destination_airport").alias("turnaround_airport"),
        F.col("arrival_time").alias("in_hhmm"),
        F.col("leg_date").alias("in_date"),
        F.explode(spans_of_arrival("leg_date")).alias("span"),
    )
    outbound = legs.filter(F.col("departure_time").isNotNull()).select(
        F.col("flight_id").alias("outbound_flight_id"),
        F.col("tail_number").alias("out_tail"),
        F.col("airline_code").alias("out_airline"),
        F.col("flight_number").alias("out_number"),
        F.col("origin_airport").alias("out_airport"),
        F.col("departure_time").alias("out_hhmm"),
        F.col("leg_date").alias("out_date"),
        _span(F.col("leg_date")).alias("out_span"),
    )
    place = ["tail_number", "turnaround_airport", "span"]
    crowded = inbound.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).cast("int").alias("slices")).filter("slices > 1")
    inbound = inbound.join(F.broadcast(crowded), place, "left").withColumn(
        "slice", F.pmod(F.xxhash64("inbound_flight_id"), F.coalesce("slices", F.lit(1))).cast("int")).drop("slices")
    crowded = crowded.toDF("out_tail", "out_airport", "out_span", "slices")
    outbound = outbound.join(F.broadcast(crowded), crowded.columns[:3], "left").withColumn(
        "out_slice", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))).drop("slices")
    cond = (
        (F.col("tail_number") == F.col("out_tail"))
        & (F.col("turnaround_airport") == F.col("out_airport"))
        & (F.col("span") == F.col("out_span"))
        & (F.col("slice") == F.col("out_slice"))
        & (
            ((F.col("out_date") == F.col("in_date")) & (F.col("out_hhmm") > F.col("in_hhmm")))
            | (F.col("out_date") == F.date_add(F.col("in_date"), 1))
        )
    )
    inbound = deal(inbound, count, *place, "slice")
    outbound = deal(outbound, count, "out_tail", "out_airport", "out_span", "out_slice")
    pairs = inbound.join(outbound, cond, "inner")
    return pairs.select(
        "inbound_flight_id",
        "outbound_flight_id",
        "tail_number",
        "airline_code",
        "turnaround_airport",
        timestamp_at(F.col("in_date"), F.col("in_hhmm")).alias("inbound_arrival_time"),
        timestamp_at(F.col("out_date"), F.col("out_hhmm")).alias("outbound_departure_time"),
        F.concat_ws("-", "airline_code", "in_number", *_date_parts("in_date")).alias("bk_inbound_flight_id"),
        F.concat_ws("-", "out_airline", "out_number", *_date_parts("out_date")).alias("bk_outbound_flight_id"),
        F.col("in_date").alias("inbound_date"),
    )


def _turnaround_measures(arrival: str, departure: str) -> list:
    actual = F.timestamp_diff("MINUTE", F.col(arrival), F.col(departure)).cast("int")
    variance = actual - F.lit(PLANNED_TURNAROUND_MINS)
    return [
        actual.alias("actual_turnaround_mins"),
        variance.cast("int").alias("turnaround_variance_mins"),
        (variance > BOTTLENECK_TOLERANCE_MINS).alias("is_bottleneck"),
    ]


def build_fact_turnaround(
    pairs: DataFrame, dim_date: DataFrame, dim_airport: DataFrame, dim_airline: DataFrame, dim_aircraft: DataFrame,
    keep_source: bool = False,
) -> DataFrame:
    """Turnaround fact from all pairs: calendar roles (pairs off the calendar are dropped), keys, measures.

    keep_source: also keep each pair's tail and inbound date, by which later loads replace it.
    """
    dates = bounded(dim_date.filter(F.col("date_key") != UNKNOWN_KEY).select("date_key", "full_date"))
    p = pairs.withColumns(
        {
            "_arr_day": F.to_date("inbound_arrival_time"),
            "_dep_day": F.to_date("outbound_departure_time"),
        }
    )
    p = p.join(
        dates.select(F.col("full_date").alias("_arr_day"), F.col("date_key").alias("arrival_date_key")),
        "_arr_day",
        "inner",
    ).join(
        dates.select(F.col("full_date").alias("_dep_day"), F.col("date_key").alias("departure_date_key")),
        "_dep_day",
        "inner",
    )
    p = lookup_key(p, dim_airport, "turnaround_airport", "bk_airport_code", "airport_key", "airport_key")
    p = lookup_key(p, dim_airline, "airline_code", "bk_airline_code", "airline_key", "airline_key")
    p = lookup_active(p, dim_aircraft, "tail_number", "aircraft_key")
    return p.select(
        "bk_inbound_flight_id",
        "bk_outbound_flight_id",
        "inbound_flight_id",
        "outbound_flight_id",
        "arrival_date_key",
        "departure_date_key",
        time_key_of("inbound_arrival_time").alias("arrival_time_key"),
        time_key_of("outbound_departure_time").alias("departure_time_key"),
        F.coalesce("airport_key", F.lit(UNKNOWN_KEY)).cast("int").alias("airport_key"),
        F.coalesce("aircraft_key", F.lit(UNKNOWN_KEY)).cast("int").alias("aircraft_key"),
        F.coalesce("airline_key", F.lit(UNKNOWN_KEY)).cast("int").alias("airline_key"),
        F.col("inbound_arrival_time").alias("actual_arrival_time"),
        F.col("outbound_departure_time").alias("actual_departure_time"),
        F.lit(PLANNED_TURNAROUND_MINS).cast("int").alias("planned_turnaround_mins"),
        *_turnaround_measures("inbound_arrival_time", "outbound_departure_time"),
        *(["tail_number", "inbound_date"] if keep_source else []),
    )


# ---------------------------------------------------------------------------
# Next-leg pairing and the accumulating snapshot
# ---------------------------------------------------------------------------


def flown_legs(flights: DataFrame) -> DataFrame:
    """Flown legs with departure and arrival timestamps.

    Not cancelled, known tail, departure and arrival times. The arrival gets one
    more day when its HHmm is earlier than the departure's.
    """
    legs = _legs(flights).filter(
        ~F.col("cancelled")
        & F.col("tail_number").isNotNull()
        & F.col("departure_time").isNotNull()
        & F.col("arrival_time").isNotNull()
        & F.col("leg_date").isNotNull()
    )
    arr_day = F.when(F.col("arrival_time") < F.col("departure_time"), F.date_add("leg_date", 1)).otherwise(
        F.col("leg_date")
    )
    return legs.select(
        "flight_id",
        "tail_number",
        "origin_airport",
        "destination_airport",
        timestamp_at(F.col("leg_date"), F.col("departure_time")).alias("dep_ts"),
        timestamp_at(arr_day, F.col("arrival_time")).alias("arr_ts"),
    )


def next_legs(legs: DataFrame) -> DataFrame:
    """Each flown leg with the tail's next leg by (departure timestamp, flight_id), null when last.

    Successors inside one departure day come from a window over (tail, day);
    the last leg of a day takes the first leg of the tail's next flying day
    from a summary with one row per (tail, day), joined on the same keys the
    window is partitioned by.
    """
    nxt = F.struct(
        F.col("dep_ts").alias("dep_ts"),
        F.col("flight_id").alias("flight_id"),
        F.col("origin_airport").alias("origin_airport"),
    )
    d = legs.withColumn("_bucket", F.to_date("dep_ts"))
    in_day = Window.partitionBy("tail_number", "_bucket").orderBy("dep_ts", "flight_id")
    d = d.withColumn("_next", F.lead(nxt).over(in_day))
    firsts = d.groupBy("tail_number", "_bucket").agg(F.min(nxt).alias("_first"))
    next_day = firsts.select(
        "tail_number",
        "_bucket",
        F.lead("_first").over(Window.partitionBy("tail_number").orderBy("_bucket")).alias("_next_day_first"),
    )
    return (
        d.join(next_day, ["tail_number", "_bucket"], "left")
        .withColumn("next_leg", F.coalesce(F.col("_next"), F.col("_next_day_first")))
        .drop("_bucket", "_next", "_next_day_first")
    )


def turnaround_rows(legs: DataFrame) -> DataFrame:
    """One row per flown leg as inbound, completed by the tail's next departure among `legs`.

    A row is complete when the next leg leaves the arrival airport after the
    arrival; otherwise its outbound columns stay null (open). The leg's own
    origin and departure stay with it, so that a stored row can be paired again.
    """
    n = next_legs(legs)
    ok = (
        F.col("next_leg").isNotNull()
        & (F.col("next_leg.origin_airport") == F.col("destination_airport"))
        & (F.col("next_leg.dep_ts") > F.col("arr_ts"))
    )
    dep = F.when(ok, F.col("next_leg.dep_ts"))
    actual = F.timestamp_diff("MINUTE", F.col("arr_ts"), dep).cast("int")
    variance = actual - F.lit(PLANNED_TURNAROUND_MINS)
    return n.select(
        F.col("flight_id").alias("inbound_flight_id"),
        "tail_number",
        F.col("destination_airport").alias("airport_code"),
        F.col("arr_ts").alias("actual_arrival_time"),
        F.when(ok, F.col("next_leg.flight_id")).alias("outbound_flight_id"),
        dep.alias("actual_departure_time"),
        actual.alias("actual_turnaround_mins"),
        variance.cast("int").alias("turnaround_variance_mins"),
        F.when(ok, variance > BOTTLENECK_TOLERANCE_MINS).alias("is_bottleneck"),
        "origin_airport",
        F.col("dep_ts").alias("inbound_departure_time"),
    )


def stored_legs(rows: DataFrame) -> DataFrame:
    """The flown legs that stored turnaround rows were made from."""
    return rows.select(
        F.col("inbound_flight_id").alias("flight_id"), "tail_number", "origin_airport",
        F.col("airport_code").alias("destination_airport"), F.col("inbound_departure_time").alias("dep_ts"),
        F.col("actual_arrival_time").alias("arr_ts"),
    )


def accumulate_turnarounds(flights: DataFrame) -> DataFrame:
    """Accumulating snapshot: one row per flown arrival, completed by the tail's next departure."""
    return turnaround_rows(flown_legs(flights)).drop("origin_airport", "inbound_departure_time")


def turnaround_next_leg(flights: DataFrame) -> DataFrame:
    """Completed next-leg turnarounds only (each flight at most once per side)."""
    return accumulate_turnarounds(flights).filter(F.col("outbound_flight_id").isNotNull())
