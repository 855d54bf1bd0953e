"""Fact builds: flight transactions and the aircraft daily snapshot.

The flight fact is one projection plus broadcast lookups: the flight rows are
never shuffled. The snapshot aggregates to (tail, day) before any lookup, so
joins and windows run over at most one row per aircraft and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.functions.columns import flight_date, time_key
from aeroledger.operators.dimensions import UNKNOWN_KEY
from aeroledger.operators.lookups import bounded, lookup_as_of, lookup_key

# Cost model of the flight fact: per signed minute of arrival delay, and per cancellation.
LOSS_PER_MINUTE = "75"
LOSS_PER_CANCELLATION = "5000"
DELAY_THRESHOLD_MINS = 15

FACT_FLIGHT_COLUMNS = [
    "flight_id", "date_key", "dep_time_key", "arr_time_key", "origin_airport_key", "dest_airport_key",
    "airline_key", "aircraft_key", "bk_flight_id", "distance", "dep_delay_mins", "arr_delay_mins",
    "weather_delay_mins", "carrier_delay_mins", "nas_delay_mins", "security_delay_mins",
    "late_aircraft_delay_mins", "air_time_mins", "is_delayed", "is_cancelled", "cancellation_code",
    "estimated_financial_loss_usd",
]
LOOKUP_ROLES = [
    ("origin", "origin_airport_key"),
    ("destination", "dest_airport_key"),
    ("airline", "airline_key"),
    ("aircraft", "aircraft_key"),
]


def date_key(year: Column, month: Column, day: Column) -> Column:
    return (year.cast("int") * 10000 + month.cast("int") * 100 + day.cast("int")).cast("int")


def _mins(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0)).cast("int")


def flight_metrics(flights: DataFrame) -> DataFrame:
    """Null delays as 0, delay flag, loss (negative for early arrivals), calendar and clock keys."""
    arr = _mins("arrival_delay")
    loss = arr.cast("decimal(12,2)") * F.lit(LOSS_PER_MINUTE).cast("decimal(4,0)") + F.when(
        F.col("cancelled"), F.lit(LOSS_PER_CANCELLATION).cast("decimal(6,0)")
    ).otherwise(F.lit(0).cast("decimal(6,0)"))
    return flights.select(
        "flight_id",
        "airline_code",
        "tail_number",
        "origin_airport",
        "destination_airport",
        "updated_date",
        flight_date("flight_year", "flight_month", "flight_day").alias("flight_date"),
        date_key(F.col("flight_year"), F.col("flight_month"), F.col("flight_day")).alias("date_key"),
        time_key("scheduled_departure").alias("dep_time_key"),
        time_key("scheduled_arrival").alias("arr_time_key"),
        F.concat(F.col("airline_code"), F.lit("-"), F.col("flight_number").cast("string")).alias("bk_flight_id"),
        F.col("distance").cast("int").alias("distance"),
        _mins("departure_delay").alias("dep_delay_mins"),
        arr.alias("arr_delay_mins"),
        _mins("weather_delay").alias("weather_delay_mins"),
        _mins("airline_delay").alias("carrier_delay_mins"),
        _mins("air_system_delay").alias("nas_delay_mins"),
        _mins("security_delay").alias("security_delay_mins"),
        _mins("late_aircraft_delay").alias("late_aircraft_delay_mins"),
        _mins("air_time").alias("air_time_mins"),
        (arr >= DELAY_THRESHOLD_MINS).alias("is_delayed"),
        F.col("cancelled").alias("is_cancelled"),
        F.col("cancellation_reason").alias("cancellation_code"),
        loss.cast("decimal(12,2)").alias("estimated_financial_loss_usd"),
    )


def flight_lookups(
    flights: DataFrame, dim_airport: DataFrame, dim_airline: DataFrame, dim_aircraft: DataFrame,
    aircraft_small: bool = False,
) -> DataFrame:
    """Flight metrics with the four dimension keys looked up; a missed lookup leaves its key null."""
    m = flight_metrics(flights)
    m = lookup_key(m, dim_airport, "origin_airport", "bk_airport_code", "airport_key", "origin_airport_key")
    m = lookup_key(m, dim_airport, "destination_airport", "bk_airport_code", "airport_key", "dest_airport_key")
    m = lookup_key(m, dim_airline, "airline_code", "bk_airline_code", "airline_key", "airline_key")
    return lookup_as_of(m, dim_aircraft, "tail_number", F.col("flight_date"), "aircraft_key", aircraft_small)


def build_fact_flight(looked_up: DataFrame, keep_updated: bool = False) -> DataFrame:
    """Flights whose four lookups all succeed, in fact-table shape."""
    ok = F.lit(True)
    for _, c in LOOKUP_ROLES:
        ok = ok & F.col(c).isNotNull()
    cols = FACT_FLIGHT_COLUMNS + (["updated_date"] if keep_updated else [])
    return looked_up.filter(ok).select(*cols)


def declared_rows(looked_up: DataFrame) -> DataFrame:
    """Flights in the shape of the declared fact table: missing keys take the table's default, the unknown member."""
    keys = ["date_key", "insert_audit_key", *[c for _, c in LOOKUP_ROLES]]
    rows = looked_up.withColumn("insert_audit_key", F.lit(None).cast("int"))
    return rows.select(*FACT_FLIGHT_COLUMNS, "insert_audit_key").fillna(UNKNOWN_KEY, keys)


def fact_constraints(dim_date: DataFrame) -> dict[str, Column | tuple[DataFrame, str]]:
    """What the declared flight fact demands of its columns: a condition, or a dimension that must hold the key."""
    small = {c: F.col(c).between(-32768, 32767) for c in FACT_FLIGHT_COLUMNS if c.endswith("_mins")}
    return {
        "date_key": (dim_date, "date_key"),
        "bk_flight_id": F.col("bk_flight_id").isNotNull() & (F.char_length("bk_flight_id") <= 30),
        **small,
        "cancellation_code": F.col("cancellation_code").isNull() | (F.char_length("cancellation_code") <= 1),
    }


def flight_lookup_misses(looked_up: DataFrame) -> DataFrame:
    """Flights with at least one failed lookup and the failed roles, in role order."""
    missed = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(role)) for role, c in LOOKUP_ROLES])
    return (
        looked_up.withColumn("missed", missed)
        .filter(F.col("missed") != "")
        .select("flight_id", "airline_code", "tail_number", "origin_airport", "destination_airport", "missed")
    )


def with_month(fact: DataFrame, date_key_col: str = "date_key") -> DataFrame:
    """Adds `month_key` (yyyyMM) for partitioning a fact by month."""
    return fact.withColumn("month_key", (F.col(date_key_col) / 100).cast("int"))


# ---------------------------------------------------------------------------
# Aircraft daily snapshot
# ---------------------------------------------------------------------------


def aircraft_daily_rollup(flights: DataFrame) -> DataFrame:
    """Per (tail, flight date): flights (cancelled included), air minutes, carrier delay, incidents.

    A null tail forms its own group per day; nulls count as 0 in the sums.
    """
    return (
        flights.withColumn("flight_date", flight_date("flight_year", "flight_month", "flight_day"))
        .groupBy("tail_number", "flight_date")
        .agg(
            F.count(F.lit(1)).cast("int").alias("daily_flight_count"),
            F.sum(F.coalesce(F.col("air_time"), F.lit(0.0))).cast("int").alias("daily_air_time_mins"),
            F.sum(F.coalesce(F.col("airline_delay"), F.lit(0.0))).cast("int").alias("daily_airline_delay_mins"),
            F.count_if(F.col("airline_delay") > 0).cast("int").alias("tech_incident_count"),
        )
    )


def daily_snapshot_rows(
    daily: DataFrame, dim_aircraft: DataFrame, dim_airline: DataFrame, aircraft_small: bool = False
) -> DataFrame:
    """Snapshot rows per (day, aircraft version) without running hours: tail-days take the version valid that day, else -1.

    Unknown tails of a day fold into one -1 row. The carrier is the version's
    owner. `tail_group` names the aircraft that running hours add up over: the
    tail across all its versions, or '' for the -1 rows.
    """
    looked = lookup_as_of(daily, dim_aircraft, "tail_number", F.col("flight_date"), "_ak", aircraft_small)
    keyed = looked.select(
        (F.year("flight_date") * 10000 + F.month("flight_date") * 100 + F.dayofmonth("flight_date"))
        .cast("int")
        .alias("date_key"),
        F.coalesce(F.col("_ak"), F.lit(UNKNOWN_KEY)).alias("aircraft_key"),
        F.when(F.col("_ak").isNotNull(), F.col("tail_number")).alias("_tail"),
        "daily_flight_count",
        "daily_air_time_mins",
        "daily_airline_delay_mins",
        "tech_incident_count",
    )
    per_key = keyed.groupBy("date_key", "aircraft_key").agg(
        F.coalesce(F.max("_tail"), F.lit("")).alias("tail_group"),
        F.sum("daily_flight_count").cast("int").alias("daily_flight_count"),
        F.sum("daily_air_time_mins").cast("int").alias("daily_air_time"),
        F.sum("tech_incident_count").cast("int").alias("tech_incident_count"),
        F.sum("daily_airline_delay_mins").cast("int").alias("daily_delay_mins_total"),
    )
    owners = dim_aircraft.filter(F.col("aircraft_key") != UNKNOWN_KEY).select(
        F.col("aircraft_key").alias("_ak2"), F.col("airline_owner").alias("_owner")
    )
    airlines = bounded(
        dim_airline.filter(F.col("airline_key") != UNKNOWN_KEY).select(
            F.col("bk_airline_code").alias("_owner"), F.col("airline_key").alias("_al")
        )
    )
    if aircraft_small:
        owners = F.broadcast(owners)
    with_owner = per_key.join(owners, F.col("aircraft_key") == F.col("_ak2"), "left").join(airlines, "_owner", "left")
    return with_owner.select(
        "date_key",
        F.col("aircraft_key").cast("int").alias("aircraft_key"),
        F.coalesce(F.col("_al"), F.lit(UNKNOWN_KEY)).cast("int").alias("airline_key"),
        "daily_flight_count",
        "daily_air_time",
        "tech_incident_count",
        "daily_delay_mins_total",
        "tail_group",
        (F.col("date_key") / 100).cast("int").alias("month_key"),
    )


def with_flight_hours(rows: DataFrame, earlier_mins: Column | None = None) -> DataFrame:
    """Snapshot rows with the hours flown up to and including their day, after `earlier_mins` flown before the first row."""
    run = Window.partitionBy("tail_group").orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0)
    mins = F.sum(F.col("daily_air_time").cast("bigint")).over(run)
    if earlier_mins is not None:
        mins = mins + earlier_mins
    return rows.withColumn("cumulative_flight_hours", F.round(mins.cast("decimal(20,0)") / F.lit(60), 2).cast("decimal(10,2)"))


def build_fact_aircraft_daily(
    daily: DataFrame, dim_aircraft: DataFrame, dim_airline: DataFrame, aircraft_small: bool = False
) -> DataFrame:
    """Aircraft daily snapshot as it is stored, with `tail_group` and `month_key`."""
    return with_flight_hours(daily_snapshot_rows(daily, dim_aircraft, dim_airline, aircraft_small))
