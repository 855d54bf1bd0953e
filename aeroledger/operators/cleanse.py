"""Cleansing of the raw extracts into typed operational tables, and the dirty-data repairs.

Every function is a projection or a keyed reduction; reductions use aggregates
with map-side combining (`max_by`), never a sort of all versions of a key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.functions.columns import clean_text, local_timestamp, parse_number, trim_spaces
from aeroledger.functions.parts import deal

# Typed flight columns in export order, with their Spark types.
FLIGHT_TYPES: list[tuple[str, str]] = [
    ("flight_id", "bigint"),
    ("flight_year", "smallint"),
    ("flight_month", "smallint"),
    ("flight_day", "smallint"),
    ("day_of_week", "smallint"),
    ("airline_code", "string"),
    ("flight_number", "int"),
    ("tail_number", "string"),
    ("origin_airport", "string"),
    ("destination_airport", "string"),
    ("scheduled_departure", "int"),
    ("departure_time", "int"),
    ("departure_delay", "double"),
    ("taxi_out", "double"),
    ("wheels_off", "int"),
    ("scheduled_time", "double"),
    ("elapsed_time", "double"),
    ("air_time", "double"),
    ("distance", "double"),
    ("wheels_on", "int"),
    ("taxi_in", "double"),
    ("scheduled_arrival", "int"),
    ("arrival_time", "int"),
    ("arrival_delay", "double"),
    ("diverted", "boolean"),
    ("cancelled", "boolean"),
    ("cancellation_reason", "string"),
    ("air_system_delay", "double"),
    ("security_delay", "double"),
    ("airline_delay", "double"),
    ("late_aircraft_delay", "double"),
    ("weather_delay", "double"),
    ("created_date", "timestamp_ntz"),
    ("updated_date", "timestamp_ntz"),
]
FLIGHT_COLUMNS = [n for n, _ in FLIGHT_TYPES]

REJECT_UNPARSABLE_YEAR = "unparsable year"


def _latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest `order_col`, ties broken by the greatest row values.

    `max` over a struct led by `order_col` combines map-side, so all versions of
    a key never meet in one task, and the choice among ties is deterministic.
    """
    keys = [key] if isinstance(key, str) else key
    others = [c for c in df.columns if c not in keys and c != order_col]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(F.col(order_col).alias(order_col), *others)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [order_col, *others]])
    )


def clean_airlines(raw: DataFrame) -> DataFrame:
    """Trimmed, upper-cased carrier rows with a code; exact repeats count once."""
    return (
        raw.select(
            F.upper(trim_spaces("iata_code")).alias("iata_code"),
            F.trim("airline_name").alias("airline_name"),
            "extract_date",
        )
        .filter(F.col("iata_code").isNotNull())
        .dropDuplicates()
    )


def load_airlines(raw: DataFrame) -> DataFrame:
    """Typed carrier table: one row per code, named by the latest extract listing it."""
    return _latest_per_key(clean_airlines(raw), "iata_code", "extract_date").select(
        "iata_code", "airline_name", "extract_date"
    )


def clean_airports(raw: DataFrame) -> DataFrame:
    """Trimmed airport rows with a code, coordinates parsed to decimal(9,6) (null when unparsable)."""
    return (
        raw.select(
            F.upper(trim_spaces("iata_code")).alias("iata_code"),
            F.trim("airport_name").alias("airport_name"),
            F.trim("city").alias("city"),
            F.trim("state").alias("state"),
            F.trim("country").alias("country"),
            trim_spaces("latitude").try_cast("decimal(9,6)").alias("latitude"),
            trim_spaces("longitude").try_cast("decimal(9,6)").alias("longitude"),
            "extract_date",
        )
        .filter(F.col("iata_code").isNotNull())
        .dropDuplicates()
    )


def load_airports(raw: DataFrame) -> DataFrame:
    """Typed airport table: one row per code, taken from the latest extract listing it."""
    return _latest_per_key(clean_airports(raw), "iata_code", "extract_date").select(
        "iata_code", "airport_name", "city", "state", "country", "latitude", "longitude", "extract_date"
    )


def _typed_flight_columns() -> list[Column]:
    cols: list[Column] = []
    for name, typ in FLIGHT_TYPES:
        if name in ("flight_id", "created_date", "updated_date"):
            cols.append(F.col(name).cast(typ).alias(name))
        elif name in ("airline_code", "origin_airport", "destination_airport"):
            cols.append(F.upper(clean_text(name)).alias(name))
        elif name in ("tail_number", "cancellation_reason"):
            cols.append(clean_text(name).alias(name))
        elif name in ("diverted", "cancelled"):
            cols.append(F.coalesce(clean_text(name) == F.lit("1"), F.lit(False)).alias(name))
        elif name == "departure_time":
            t = parse_number(name, "int")
            cols.append(F.when(t == 0, F.lit(None).cast("int")).otherwise(t).alias(name))
        else:
            cols.append(parse_number(name, typ).alias(name))
    return cols


def type_flights(raw: DataFrame) -> DataFrame:
    """Every delivered flight row typed (all versions, unparsable years kept as null)."""
    return raw.select(*_typed_flight_columns())


def rejected_flights(raw: DataFrame) -> DataFrame:
    """Raw flight rows the load rejects, with the reason (year that is not an integer)."""
    return raw.filter(parse_number("flight_year", "smallint").isNull()).withColumn(
        "reject_reason", F.lit(REJECT_UNPARSABLE_YEAR)
    )


# Flights are counted in this many groups to find those delivered very often.
FLIGHT_GROUPS = 65536
CROWDED_ROWS = 1000


def _crowded_groups(raw: DataFrame, group: Column) -> list[int]:
    """Groups of flights with far more delivered rows than the average group (bounded by FLIGHT_GROUPS, mostly none)."""
    counts = raw.groupBy(group.alias("flight_group")).agg(F.count(F.lit(1)).alias("n"))
    usual = F.broadcast(counts.agg(F.avg("n").alias("usual")))
    return [r[0] for r in counts.join(usual, F.col("n") > 2 * F.col("usual") + CROWDED_ROWS).select("flight_group").collect()]


def load_flights(raw: DataFrame) -> DataFrame:
    """Typed flight table: rows with an integer year, one per flight_id, its latest version.

    Nearly every flight is delivered once, so rows are shuffled as they come and
    sorted only in the small partitions after it: sorting before the shuffle
    would hold a whole input split in memory and drop hardly a row. Flights
    delivered very many times are found by counting, and only they are cut to
    one version in each task first, so that their rows never meet in one task.
    Rows equal in (flight_id, updated_date) are copies, so any one of them is kept.
    """
    group = F.pmod(F.xxhash64(F.col("flight_id").cast("bigint")), F.lit(FLIGHT_GROUPS)).cast("int")
    crowded = _crowded_groups(raw, group)
    versions = Window.partitionBy("flight_id")
    typed = type_flights(raw).filter(F.col("flight_year").isNotNull())
    usual = typed.filter(~group.isin(crowded)) if crowded else typed
    later = F.lead(F.lit(True)).over(versions.orderBy("updated_date"))
    latest = deal(usual, raw.count(), "flight_id").withColumn("_later", later).filter(F.col("_later").isNull()).select(*FLIGHT_COLUMNS)
    if not crowded:
        return latest
    # Spark cuts a top-1 by row number down before the shuffle.
    newest = F.row_number().over(versions.orderBy(F.col("updated_date").desc()))
    often = typed.filter(group.isin(crowded)).withColumn("_rn", newest).filter(F.col("_rn") == 1)
    return latest.unionByName(often.select(*FLIGHT_COLUMNS))


def one_per_version(df: DataFrame) -> DataFrame:
    """One row per (flight_id, updated_date): rows sharing both are copies of one delivered version.

    Callers project the few columns they need first, so the de-duplication
    shuffles narrow rows.
    """
    return df.dropDuplicates(["flight_id", "updated_date"])


# ---------------------------------------------------------------------------
# Dirty-data repairs. Each is idempotent: applying it twice changes nothing.
# ---------------------------------------------------------------------------


def null_zero_departure(raw: DataFrame) -> DataFrame:
    """Departure time 0 (unknown) becomes null on every delivered flight version."""
    parsed = clean_text("departure_time").try_cast("int")
    return one_per_version(raw.select(
        "flight_id",
        "updated_date",
        F.when(parsed == 0, F.lit(None).cast("int")).otherwise(parsed).alias("departure_time"),
        F.coalesce(F.trim("departure_time") == F.lit("0"), F.lit(False)).alias("was_zero"),
    ))


def repaired_tail(c: Column) -> Column:
    """A tail that starts with a digit gets its leading 'N' back; others stay as they are."""
    return F.when(c.rlike("^[0-9]"), F.concat(F.lit("N"), c)).otherwise(c)


def repair_tail_number(raw: DataFrame) -> DataFrame:
    """Restore the leading N of tails that lost it, and null out blank tails, per delivered version."""
    tail = trim_spaces("tail_number")
    return one_per_version(raw.select(
        "flight_id",
        "updated_date",
        repaired_tail(tail).alias("tail_number"),
        F.coalesce(tail.rlike("^[0-9]"), F.lit(False)).alias("repaired"),
    ))


def clamped_delay(c: Column) -> Column:
    """Negative delay becomes 0; null stays null."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def clamp_negative_delay(raw: DataFrame) -> DataFrame:
    """Negative carrier delays become zero per delivered version; missing ones stay missing."""
    delay = parse_number("airline_delay", "double")
    return one_per_version(raw.select(
        "flight_id",
        "updated_date",
        clamped_delay(delay).alias("airline_delay"),
        F.coalesce(delay < 0, F.lit(False)).alias("clamped"),
    ))


CONTRADICTION_REASON = "cancelled with arrival time"


def split_contradictory(flights: DataFrame) -> DataFrame:
    """Route each typed flight 'clean' or 'rejected' (cancelled yet carrying an arrival time)."""
    bad = F.coalesce(F.col("cancelled") & F.col("arrival_time").isNotNull(), F.lit(False))
    return flights.select(
        "flight_id",
        "cancelled",
        "arrival_time",
        F.when(bad, F.lit("rejected")).otherwise(F.lit("clean")).alias("route"),
        F.when(bad, F.lit(CONTRADICTION_REASON)).alias("reason"),
    )


def repair_dirty_flights(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the four documented repairs to typed flights; returns (remaining, removed)."""
    bad = F.coalesce(F.col("cancelled") & F.col("arrival_time").isNotNull(), F.lit(False))
    repaired = flights.withColumns(
        {
            "departure_time": F.when(F.col("departure_time") == 0, F.lit(None).cast("int")).otherwise(
                F.col("departure_time")
            ),
            "tail_number": repaired_tail(F.col("tail_number")),
            "airline_delay": clamped_delay(F.col("airline_delay")),
        }
    )
    return repaired.filter(~bad), repaired.filter(bad).withColumn("reason", F.lit(CONTRADICTION_REASON))


def _minutes_text(c: Column) -> Column:
    """Whole-minute doubles as plain integers ('15', '-3'); other values as Spark renders them."""
    return F.when(c == F.floor(c), F.floor(c).cast("bigint").cast("string")).otherwise(c.cast("string"))


def stage_flights(flights: DataFrame, staged_at: dt.datetime) -> DataFrame:
    """Typed flights rendered as text, plus the staging timestamp."""
    return flights.select(
        F.col("flight_id").cast("string").alias("flight_id"),
        F.date_format(
            F.try_make_timestamp_ntz("flight_year", "flight_month", "flight_day", F.lit(0), F.lit(0), F.lit(0)),
            "yyyy-MM-dd",
        ).alias("flight_date"),
        "airline_code",
        F.col("flight_number").cast("string").alias("flight_number"),
        "tail_number",
        "origin_airport",
        "destination_airport",
        F.col("departure_time").cast("string").alias("departure_time"),
        F.col("arrival_time").cast("string").alias("arrival_time"),
        _minutes_text(F.col("arrival_delay")).alias("arrival_delay"),
        F.when(F.col("cancelled"), F.lit("1")).otherwise(F.lit("0")).alias("cancelled"),
        local_timestamp(staged_at).alias("staging_date"),
    )


def stage_table(df: DataFrame, staged_at: dt.datetime) -> DataFrame:
    """Any table cast to text, plus the staging timestamp."""
    return df.select(
        *[F.col(c).cast("string").alias(c) for c in df.columns],
        local_timestamp(staged_at).alias("staging_date"),
    )


def delayed_only_loss(flights: DataFrame, per_minute: str = "74.24", threshold: int = 15) -> DataFrame:
    """Alternative delay cost: `per_minute` per arrival-delay minute for delayed flights, else 0."""
    delay = F.coalesce(F.col("arrival_delay"), F.lit(0.0)).cast("int")
    delayed = delay >= threshold
    loss = F.when(delayed, delay.cast("decimal(10,0)") * F.lit(per_minute).cast("decimal(6,2)")).otherwise(
        F.lit(0)
    )
    return flights.select(
        "flight_id",
        delay.alias("arr_delay_mins"),
        delayed.alias("is_delayed"),
        loss.cast("decimal(12,2)").alias("loss_usd"),
    )
