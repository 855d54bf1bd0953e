"""Dimension maintenance: calendar and clock builds, surrogate keys, type 1 and type 2 merges.

A merge takes the current dimension and one source issue and returns the new
dimension as a DataFrame; the caller writes it. Keys of existing members never
move; new members are numbered after the highest key, in business-key order.
Numbering is distributed: rows are range-partitioned by the business key,
numbered within each partition, and shifted by the counts of the partitions
before them, so no single task has to see every new member.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroledger.functions.columns import age_band
from aeroledger.sources.sinks import freeze

UNKNOWN_KEY = -1
UNKNOWN_DATE = dt.date(1900, 1, 1)
OPEN_END = dt.date(9999, 12, 31)

# Day and month names of the calendar dimension.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

AIRPORT_COLUMNS = ["airport_key", "bk_airport_code", "airport_name", "city", "state", "latitude", "longitude"]
AIRLINE_COLUMNS = ["airline_key", "bk_airline_code", "airline_name"]
AIRCRAFT_COLUMNS = [
    "aircraft_key", "bk_tail_number", "manufacturer", "model_name", "year_manufactured",
    "aircraft_age_band", "engine_type", "airline_owner", "valid_from", "valid_to", "is_active",
]
# Attributes whose change opens a new aircraft version, as the load packages compare them.
AIRCRAFT_VERSIONED = ["model_name", "engine_type", "airline_owner"]
# Attributes the documented mixed rule overwrites on every version instead.
AIRCRAFT_OVERWRITTEN = ["manufacturer", "model_name", "year_manufactured"]
AIRCRAFT_MIXED_VERSIONED = ["engine_type", "airline_owner"]


# ---------------------------------------------------------------------------
# Calendar and clock
# ---------------------------------------------------------------------------


def build_dim_date(
    spark: SparkSession, start: dt.date = dt.date(2015, 1, 1), end: dt.date = dt.date(2015, 12, 31)
) -> DataFrame:
    """One row per calendar day from start to end, plus the unknown day (key -1, 1900-01-01)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("d")
    )
    d = F.col("d")
    dow = F.dayofweek(d)
    cal = days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("full_date"),
        dow.cast("smallint").alias("day_number_of_week"),
        F.date_format(d, "EEEE").alias("day_name_of_week"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        F.month(d).cast("smallint").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("smallint").alias("calendar_quarter"),
        F.year(d).cast("smallint").alias("calendar_year"),
        dow.isin(1, 7).alias("is_weekend"),
    )
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast("int").alias("date_key"),
        F.lit(UNKNOWN_DATE).alias("full_date"),
        *[F.lit(-1).cast("smallint").alias(c) if c != "day_name_of_week" else F.lit("Unknown").alias(c)
          for c in ["day_number_of_week", "day_name_of_week", "day_of_month", "month_number"]],
        F.lit("Unknown").alias("month_name"),
        F.lit(-1).cast("smallint").alias("calendar_quarter"),
        F.lit(-1).cast("smallint").alias("calendar_year"),
        F.lit(False).alias("is_weekend"),
    )
    return cal.unionByName(unknown)


def time_period(hour: Column) -> Column:
    """Part of day: Morning 6-11, Afternoon 12-17, Evening 18-23, else Night."""
    return (
        F.when(hour.between(6, 11), F.lit("Morning"))
        .when(hour.between(12, 17), F.lit("Afternoon"))
        .when(hour.between(18, 23), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def build_dim_time(spark: SparkSession) -> DataFrame:
    """One row per minute of the day (key HHmm, text 'HH:MM'), plus the unknown minute (key -1)."""
    m = F.col("id")
    hour = (m / 60).cast("int")
    minute = (m % 60).cast("int")
    clock = spark.range(1440).select(
        (hour * 100 + minute).cast("smallint").alias("time_key"),
        F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.lpad(minute.cast("string"), 2, "0")).alias(
            "time_value"
        ),
        hour.cast("smallint").alias("hour_number"),
        minute.cast("smallint").alias("minute_number"),
        time_period(hour).alias("time_period"),
    )
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast("smallint").alias("time_key"),
        F.lit("00:00").alias("time_value"),
        F.lit(-1).cast("smallint").alias("hour_number"),
        F.lit(-1).cast("smallint").alias("minute_number"),
        F.lit("Unknown").alias("time_period"),
    )
    return clock.unionByName(unknown)


# ---------------------------------------------------------------------------
# Unknown members and surrogate keys
# ---------------------------------------------------------------------------


def unknown_airport(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast("int").alias("airport_key"),
        F.lit("UNK").alias("bk_airport_code"),
        F.lit("Unknown Airport").alias("airport_name"),
        F.lit("Unknown City").alias("city"),
        F.lit("UN").alias("state"),
        F.lit(None).cast("decimal(8,4)").alias("latitude"),
        F.lit(None).cast("decimal(9,4)").alias("longitude"),
    )


def unknown_airline(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast("int").alias("airline_key"),
        F.lit("UN").alias("bk_airline_code"),
        F.lit("Unknown Airline").alias("airline_name"),
    )


def unknown_aircraft(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast("int").alias("aircraft_key"),
        F.lit("UNKNOWN").alias("bk_tail_number"),
        F.lit("Unknown Manufacturer").alias("manufacturer"),
        F.lit("Unknown Model").alias("model_name"),
        F.lit(None).cast("smallint").alias("year_manufactured"),
        F.lit("Unknown").alias("aircraft_age_band"),
        F.lit("Unknown").alias("engine_type"),
        F.lit("UN").alias("airline_owner"),
        F.lit(UNKNOWN_DATE).alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_active"),
    )


def highest_key(dim: DataFrame, key: str) -> int:
    """Highest surrogate key of a dimension, 0 when it has no positive key (a single scalar)."""
    row = dim.agg(F.max(F.when(F.col(key) > 0, F.col(key))).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_surrogate_keys(new_rows: DataFrame, order_by: Sequence[str], key: str, after: int) -> DataFrame:
    """Number `new_rows` after + 1, after + 2, ... in `order_by` order (which must be unique).

    Range-partitions by the order, numbers rows within each partition, and adds
    the row counts of all earlier partitions; the per-partition counts (one row
    per shuffle partition) are the only thing broadcast. The numbered rows are
    written once, so that counts and rows come from the same partitions.
    """
    order_cols = [F.col(c).asc_nulls_first() for c in order_by]
    local = (
        new_rows.repartitionByRange(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
    )
    local = freeze(local, "numbered")
    counts = local.groupBy("_pid").agg(F.max("_rn").alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_off"
        ),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(key, (F.lit(after) + F.col("_off") + F.col("_rn")).cast("int"))
        .drop("_pid", "_rn", "_off")
    )


# ---------------------------------------------------------------------------
# Type 1 merges (airport, carrier)
# ---------------------------------------------------------------------------


def scd1_merge(
    dim: DataFrame,
    source: DataFrame,
    key: str,
    bk: str,
    attrs: Sequence[str],
    unknown: DataFrame,
    compare: Sequence[str] | None = None,
    overwritten: Sequence[str] | None = None,
    stamps: dict[str, Column] | None = None,
) -> DataFrame:
    """Type 1 merge: a present business key overwrites all `attrs` (nulls too); new keys are inserted.

    `source` holds one row per business key. With `compare`, a stored member is
    touched only when one of those columns differs null-safely. A touched member
    takes the source's values in the columns `overwritten` (by default all
    `attrs`) and those of `stamps` in theirs. Nothing is deleted; the unknown member is kept exactly once.
    """
    stamps = stamps or {}
    known = dim.filter(F.col(key) != UNKNOWN_KEY)
    src = source.select(F.col(bk), *[F.col(a).alias(f"_src_{a}") for a in attrs], F.lit(True).alias("_hit"))
    if compare:
        src = src.join(known.select(bk, *[F.col(c).alias(f"_dim_{c}") for c in compare]), bk, "left").withColumn(
            "_hit",
            reduce(lambda a, b: a | b, [~F.col(f"_src_{c}").eqNullSafe(F.col(f"_dim_{c}")) for c in compare]),
        ).drop(*[f"_dim_{c}" for c in compare])
    value = lambda a: stamps[a] if a in stamps else F.col(f"_src_{a}") if a in (overwritten or attrs) else F.col(a)
    merged = known.join(src, bk, "left").select(
        key, bk, *[F.when(F.col("_hit"), value(a)).otherwise(F.col(a)).alias(a) for a in attrs]
    )
    fresh = source.join(known.select(bk), bk, "left_anti").select(bk, *attrs)
    numbered = assign_surrogate_keys(fresh, [bk], key, highest_key(dim, key))
    columns = [key, bk, *attrs]
    return merged.select(*columns).unionByName(numbered.select(*columns)).unionByName(unknown.select(*columns))


def build_type1_dimension(
    issues: DataFrame, key: str, bk: str, attrs: Sequence[str], unknown: DataFrame
) -> DataFrame:
    """Type 1 dimension built from every extract at once; equal to merging them one by one.

    `issues` holds one row per (business key, extract_date). Each key takes its
    attributes from the latest extract listing it and its surrogate key from
    the order (first extract listing it, business key). Only for dimensions
    whose size is bounded by their key domain (three-letter airport codes,
    two-character carrier codes): the numbering window runs in one task.
    """
    per_key = issues.groupBy(bk).agg(
        F.min("extract_date").alias("_first"),
        F.max_by(F.struct(*attrs), F.col("extract_date")).alias("_r"),
    )
    numbered = per_key.select(
        F.row_number().over(Window.orderBy("_first", bk)).cast("int").alias(key),
        bk,
        *[F.col(f"_r.{a}").alias(a) for a in attrs],
    )
    return numbered.unionByName(unknown.select(key, bk, *attrs))


AIRPORT_ATTRS = ["airport_name", "city", "state", "latitude", "longitude"]


def airport_issues(cleaned: DataFrame) -> DataFrame:
    """Cleaned airport rows reduced to one per (code, extract), shaped as dimension attributes."""
    one = cleaned.groupBy("iata_code", "extract_date").agg(F.max(F.struct(*AIRPORT_ATTRS)).alias("r"))
    return one.select(
        F.col("iata_code").alias("bk_airport_code"),
        "extract_date",
        F.col("r.airport_name").alias("airport_name"),
        F.col("r.city").alias("city"),
        F.col("r.state").alias("state"),
        F.col("r.latitude").cast("decimal(8,4)").alias("latitude"),
        F.col("r.longitude").cast("decimal(9,4)").alias("longitude"),
    )


def airline_issues(cleaned: DataFrame) -> DataFrame:
    """Cleaned carrier rows reduced to one per (code, extract)."""
    return cleaned.groupBy("iata_code", "extract_date").agg(F.max("airline_name").alias("airline_name")).select(
        F.col("iata_code").alias("bk_airline_code"), "extract_date", "airline_name"
    )


def build_dim_airport(cleaned: DataFrame) -> DataFrame:
    return build_type1_dimension(
        airport_issues(cleaned), "airport_key", "bk_airport_code", AIRPORT_ATTRS,
        unknown_airport(cleaned.sparkSession),
    )


def build_dim_airline(cleaned: DataFrame) -> DataFrame:
    return build_type1_dimension(
        airline_issues(cleaned), "airline_key", "bk_airline_code", ["airline_name"],
        unknown_airline(cleaned.sparkSession),
    )


def airport_source(extract: DataFrame) -> DataFrame:
    """One cleaned airport extract shaped as dimension attributes (coordinates to 4 places)."""
    one = extract.groupBy("iata_code").agg(F.max(F.struct(*AIRPORT_ATTRS)).alias("r"))
    return one.select(
        F.col("iata_code").alias("bk_airport_code"),
        F.col("r.airport_name").alias("airport_name"),
        F.col("r.city").alias("city"),
        F.col("r.state").alias("state"),
        F.col("r.latitude").cast("decimal(8,4)").alias("latitude"),
        F.col("r.longitude").cast("decimal(9,4)").alias("longitude"),
    )


def airline_source(extract: DataFrame) -> DataFrame:
    """One cleaned carrier extract shaped as dimension attributes."""
    return extract.groupBy("iata_code").agg(F.max("airline_name").alias("airline_name")).select(
        F.col("iata_code").alias("bk_airline_code"), "airline_name"
    )


def merge_airport(dim: DataFrame, extract: DataFrame) -> DataFrame:
    return scd1_merge(
        dim, airport_source(extract), "airport_key", "bk_airport_code",
        ["airport_name", "city", "state", "latitude", "longitude"], unknown_airport(dim.sparkSession),
    )


def merge_airline(dim: DataFrame, extract: DataFrame) -> DataFrame:
    return scd1_merge(
        dim, airline_source(extract), "airline_key", "bk_airline_code", ["airline_name"],
        unknown_airline(dim.sparkSession),
    )


# ---------------------------------------------------------------------------
# Aircraft: type 2, mixed rule, inferred members, change labels
# ---------------------------------------------------------------------------


def aircraft_source(registry: DataFrame, as_of_year: int = 2015) -> DataFrame:
    """Typed aircraft rows shaped as dimension attributes (owner null as 'UN')."""
    return registry.select(
        F.col("tail_number").alias("bk_tail_number"),
        "manufacturer",
        "model_name",
        "year_manufactured",
        age_band(F.col("year_manufactured"), as_of_year).alias("aircraft_age_band"),
        "engine_type",
        F.coalesce(F.col("airline_owner"), F.lit("UN")).alias("airline_owner"),
    )


def _differs(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"_src_{c}"))
    return cond


def scd2_merge(
    dim: DataFrame,
    source: DataFrame,
    effective: dt.date,
    versioned: Sequence[str] = AIRCRAFT_VERSIONED,
    overwritten: Sequence[str] = (),
    as_of_year: int = 2015,
) -> DataFrame:
    """Type 2 merge of one registry issue effective on `effective`.

    A new tail gets a version valid 1900-01-01 to 9999-12-31. A tail whose
    active version differs null-safely in `versioned` has that version closed
    the day before `effective` and a new, active version opened on it (a version
    opened that same day is replaced in place instead). Differences in
    `overwritten` are written onto every version of the tail. Absent tails and
    other differences are left alone.
    """
    spark = dim.sparkSession
    key, bk = "aircraft_key", "bk_tail_number"
    attrs = ["manufacturer", "model_name", "year_manufactured", "aircraft_age_band", "engine_type", "airline_owner"]
    known = dim.filter(F.col(key) != UNKNOWN_KEY)
    src = source.select(bk, *[F.col(a).alias(f"_src_{a}") for a in attrs])
    active = known.filter("is_active").select(bk, *versioned, *overwritten, F.col("valid_from").alias("_active_from"))
    cmp = active.join(src, bk, "inner")
    flags = cmp.select(
        bk,
        (_differs(versioned) if versioned else F.lit(False)).alias("_version"),
        (_differs(overwritten) if overwritten else F.lit(False)).alias("_overwrite"),
        (F.col("_active_from") == F.lit(effective)).alias("_same_day"),
    ).filter(F.col("_version") | F.col("_overwrite"))

    touched = known.join(flags, bk, "left").join(src, bk, "left")
    over = F.coalesce(F.col("_overwrite"), F.lit(False))
    version = F.coalesce(F.col("_version"), F.lit(False))
    same_day = F.coalesce(F.col("_same_day"), F.lit(False))
    replace_in_place = version & F.col("is_active") & same_day
    close = version & F.col("is_active") & ~same_day
    band = age_band(F.col("_src_year_manufactured"), as_of_year)

    def attr(a: str) -> Column:
        if a in overwritten or (a == "aircraft_age_band" and "year_manufactured" in overwritten):
            src_val = band if a == "aircraft_age_band" else F.col(f"_src_{a}")
            base = F.when(over, src_val).otherwise(F.col(a))
        else:
            base = F.col(a)
        return F.when(replace_in_place, F.col(f"_src_{a}")).otherwise(base).alias(a)

    kept = touched.select(
        key,
        bk,
        *[attr(a) for a in attrs],
        "valid_from",
        F.when(close, F.lit(effective - dt.timedelta(days=1))).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(close, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
    )

    opened = (
        flags.filter(F.col("_version") & ~F.col("_same_day"))
        .join(src, bk)
        .select(bk, *[F.col(f"_src_{a}").alias(a) for a in attrs],
                F.lit(effective).alias("valid_from"))
    )
    fresh = source.join(known.select(bk).distinct(), bk, "left_anti").select(
        bk, *attrs, F.lit(UNKNOWN_DATE).alias("valid_from")
    )
    new_rows = opened.unionByName(fresh).select(
        bk, *attrs, "valid_from", F.lit(OPEN_END).alias("valid_to"), F.lit(True).alias("is_active")
    )
    numbered = assign_surrogate_keys(new_rows, [bk], key, highest_key(dim, key))
    return (
        kept.select(*AIRCRAFT_COLUMNS)
        .unionByName(numbered.select(*AIRCRAFT_COLUMNS))
        .unionByName(unknown_aircraft(spark))
    )


def scd_hybrid_merge(dim: DataFrame, source: DataFrame, effective: dt.date, as_of_year: int = 2015) -> DataFrame:
    """Documented mixed rule: build facts overwrite every version; engine and owner open versions."""
    return scd2_merge(
        dim, source, effective, versioned=AIRCRAFT_MIXED_VERSIONED, overwritten=AIRCRAFT_OVERWRITTEN,
        as_of_year=as_of_year,
    )


def infer_missing_aircraft(dim: DataFrame, flights: DataFrame) -> DataFrame:
    """Placeholder members for flying tails absent from every version of the dimension."""
    missing = (
        flights.filter(F.col("tail_number").isNotNull())
        .select(F.col("tail_number").alias("bk_tail_number"))
        .distinct()
        .join(dim.select("bk_tail_number").distinct(), "bk_tail_number", "left_anti")
    )
    placeholders = missing.select(
        "bk_tail_number",
        F.lit("Unknown Manufacturer").alias("manufacturer"),
        F.lit("Unknown Model").alias("model_name"),
        F.lit(None).cast("smallint").alias("year_manufactured"),
        F.lit("Unknown").alias("aircraft_age_band"),
        F.lit("Unknown").alias("engine_type"),
        F.lit("UN").alias("airline_owner"),
        F.lit(UNKNOWN_DATE).alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_active"),
        F.lit(True).alias("is_inferred"),
    )
    return assign_surrogate_keys(placeholders, ["bk_tail_number"], "aircraft_key", highest_key(dim, "aircraft_key"))


def resolve_inferred_aircraft(dim: DataFrame, source: DataFrame) -> DataFrame:
    """Placeholder members listed by `source`, overwritten in place (same key, validity and flag)."""
    attrs = ["manufacturer", "model_name", "year_manufactured", "aircraft_age_band", "engine_type", "airline_owner"]
    placeholders = dim.filter(F.col("is_inferred")).select(
        "aircraft_key", "bk_tail_number", "valid_from", "valid_to", "is_active"
    )
    return placeholders.join(source.select("bk_tail_number", *attrs), "bk_tail_number", "inner").select(
        "aircraft_key", "bk_tail_number", *attrs, "valid_from", "valid_to", "is_active",
        F.lit(False).alias("is_inferred"),
    )


PLACEHOLDER_DATES = ["inferred_on", "resolved_on"]


def merge_issue_over_placeholders(dim: DataFrame, source: DataFrame, issue: dt.date, as_of_year: int = 2015) -> DataFrame:
    """Type 2 merge of a registry issue into a dimension with placeholders, which it fills in place without a new version.

    `inferred_on` and `resolved_on` tell when a member became a placeholder and
    when the registry listed it; both stay with the member's key.
    """
    flagged = dim.withColumn("is_inferred", F.col("inferred_on").isNotNull() & F.col("resolved_on").isNull())
    filled = resolve_inferred_aircraft(flagged, source).withColumn("resolved_on", F.lit(issue))
    dates = freeze(dim.select("aircraft_key", "inferred_on", F.col("resolved_on").alias("_resolved")).filter("inferred_on is not null").join(
        filled.select("aircraft_key", "resolved_on"), "aircraft_key", "left").select(
        "aircraft_key", "inferred_on", F.coalesce("_resolved", "resolved_on").alias("resolved_on")), "placeholders")
    current = dim.join(filled.select("aircraft_key"), "aircraft_key", "left_anti").select(*AIRCRAFT_COLUMNS)
    merged = scd2_merge(freeze(current.unionByName(filled.select(*AIRCRAFT_COLUMNS)), "filled"), source, issue, as_of_year=as_of_year)
    return merged.join(dates, "aircraft_key", "left")


def add_placeholders(dim: DataFrame, flights: DataFrame, on: dt.date) -> DataFrame:
    """The dimension with a placeholder, dated `on`, for every flying tail that it lacks."""
    missing = infer_missing_aircraft(dim, flights).select(*AIRCRAFT_COLUMNS, F.lit(on).alias("inferred_on"), F.lit(None).cast("date").alias("resolved_on"))
    return dim.unionByName(missing)


# Order in which change labels list the differing columns.
CHANGE_COLUMNS = ["model_name", "engine_type", "airline_owner", "manufacturer", "year_manufactured"]


def classify_aircraft_changes(dim: DataFrame, source: DataFrame) -> DataFrame:
    """Label each source tail new, unchanged, changing (in place) or historical (new version)."""
    active = dim.filter((F.col("aircraft_key") != UNKNOWN_KEY) & F.col("is_active")).select(
        "bk_tail_number", *[F.col(c).alias(f"_dim_{c}") for c in CHANGE_COLUMNS], F.lit(True).alias("_found")
    )
    j = source.join(active, "bk_tail_number", "left")
    diff = {c: ~F.col(c).eqNullSafe(F.col(f"_dim_{c}")) for c in CHANGE_COLUMNS}
    historical = diff["model_name"] | diff["engine_type"] | diff["airline_owner"]
    changing = diff["manufacturer"] | diff["year_manufactured"]
    found = F.coalesce(F.col("_found"), F.lit(False))
    label = (
        F.when(~found, F.lit("new"))
        .when(historical, F.lit("historical"))
        .when(changing, F.lit("changing"))
        .otherwise(F.lit("unchanged"))
    )
    listed = F.concat_ws(",", *[F.when(diff[c], F.lit(c)) for c in CHANGE_COLUMNS])
    return j.select(
        F.col("bk_tail_number").alias("tail_number"),
        label.alias("change_type"),
        F.when(found, listed).otherwise(F.lit("")).alias("changed_columns"),
    )


def latest_members(dim: DataFrame, key: str, bk: str, name: str, k: int = 10) -> DataFrame:
    """The k members with the highest surrogate keys, ranked from 1."""
    top = dim.select(key, bk).orderBy(F.desc(key)).limit(k)
    return top.select(
        F.lit(name).alias("dimension"),
        F.col(key).cast("int").alias("member_key"),
        F.col(bk).alias("business_key"),
        F.row_number().over(Window.orderBy(F.desc(key))).cast("int").alias("key_rank"),
    )


def member_history(dim: DataFrame, tail: str) -> DataFrame:
    """Every version of one aircraft, numbered 1, 2, ... by valid_from."""
    versions = dim.filter(F.col("bk_tail_number") == F.lit(tail))
    return versions.select(
        F.row_number().over(Window.partitionBy("bk_tail_number").orderBy("valid_from", "aircraft_key"))
        .cast("int")
        .alias("version"),
        "aircraft_key", "bk_tail_number", "engine_type", "model_name", "airline_owner",
        "valid_from", "valid_to", "is_active",
    )


# ---------------------------------------------------------------------------
# Change log of a type 1 merge
# ---------------------------------------------------------------------------


def merge_changes(
    before: DataFrame, after: DataFrame, dimension: str, key: str, bk: str, attrs: Sequence[str]
) -> DataFrame:
    """Every attribute value that a merge overwrote, and every attribute of the members it inserted, as text."""

    def values(dim: DataFrame, value: str) -> DataFrame:
        known = dim.filter(F.col(key) != UNKNOWN_KEY)
        cells = F.array(*[F.struct(F.lit(a).alias("column_name"), F.col(a).cast("string").alias(value)) for a in attrs])
        return known.select(F.col(bk).alias("business_key"), F.col(key).alias("member_key"), F.inline(cells))

    old = values(before, "old_value").withColumnRenamed("member_key", "_old_key")
    both = values(after, "new_value").join(old, ["business_key", "column_name"], "left")
    inserted = F.col("_old_key").isNull()
    return both.filter(inserted | ~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        F.lit(dimension).alias("dimension"), "business_key", "column_name",
        F.when(inserted, F.lit("inserted")).otherwise(F.lit("updated")).alias("change"),
        "member_key", "old_value", "new_value",
    )
