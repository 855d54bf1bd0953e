"""Dimension jobs: type 1 and type 2 loads, inferred members, change labels and member views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.operators import cleanse, dimensions
from aeroledger.operators.dimensions import AIRCRAFT_COLUMNS, UNKNOWN_KEY
from aeroledger.plans.warehouse import FIRST_ISSUE, SECOND_ISSUE, Warehouse, issue_dates
from aeroledger.sources.journal import finish_publishing, publish
from aeroledger.sources.sinks import freeze, new_run_dir, replace_table, table_exists


def _merge_type1(spark: SparkSession, source_dir: str, name: str, root: str | None) -> DataFrame:
    """Merges every extract of a type 1 dimension, in date order, into the one that stands under `root`; members not listed stay."""
    wh = Warehouse.shared(spark, source_dir)
    _, source, clean, build, merge, _, _ = next(row for row in TYPE1_DIMENSIONS if row[0] == name)
    path = f"{root or new_run_dir(spark, 'dimensions')}/dw/dim_{name}"
    rows = clean(wh.raw(source))
    finish_publishing(spark, path)
    if table_exists(spark, path):
        dim = spark.read.parquet(path)
        for issue in issue_dates(wh.raw(source)):
            dim = freeze(merge(dim, rows.filter(F.col("extract_date") == F.lit(issue))), f"dim-{name}")
    else:
        dim = build(rows)  # all extracts at once, with the same result
    publish(dim, path)
    return spark.read.parquet(path)


def load_dim_airport(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Airport dimension (type 1) after merging every extract in date order."""
    return _merge_type1(spark, source_dir, "airport", root).select(*dimensions.AIRPORT_COLUMNS)


def load_dim_airline(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Carrier dimension (type 1) after merging every extract in date order."""
    return _merge_type1(spark, source_dir, "airline", root).select(*dimensions.AIRLINE_COLUMNS)


def load_dim_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft dimension (type 2 on model, engine and owner) after every registry issue."""
    wh = Warehouse.shared(spark, source_dir)
    return wh.write_and_read(wh.dim_aircraft, "dim_aircraft").select(*AIRCRAFT_COLUMNS)


def load_dim_aircraft_hybrid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft dimension under the mixed rule: build facts overwrite, engine and owner version."""
    wh = Warehouse.shared(spark, source_dir)
    return wh.write_and_read(wh.build_dim_aircraft(hybrid=True), "dim_aircraft_hybrid").select(*AIRCRAFT_COLUMNS)


def _first_issue_dim(wh: Warehouse) -> DataFrame:
    return wh.build_dim_aircraft([FIRST_ISSUE])


PLACEHOLDER_COLUMNS = [
    "aircraft_key", "bk_tail_number", "manufacturer", "model_name", "engine_type", "airline_owner",
    "valid_from", "valid_to", "is_active", "is_inferred",
]


def _with_placeholders(spark: SparkSession, wh: Warehouse, path: str) -> int:
    """Appends a placeholder for every missing tail to the stored aircraft dimension; returns its highest key before.

    Where none is stored yet, the dimension starts from the first registry issue.
    """
    finish_publishing(spark, path)
    if not table_exists(spark, path):
        publish(_first_issue_dim(wh).withColumn("is_inferred", F.lit(False)), path)
    dim = spark.read.parquet(path)
    before = dimensions.highest_key(dim, "aircraft_key")
    publish(dim.unionByName(dimensions.infer_missing_aircraft(dim, wh.typed_flights).select(dim.columns)), path)
    return before


def infer_missing_aircraft(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Placeholder members for flying tails missing from the aircraft dimension, appended to it; none when run again on one `root`."""
    wh, path = Warehouse.shared(spark, source_dir), f"{root or new_run_dir(spark, 'placeholders')}/dw/dim_aircraft"
    before = _with_placeholders(spark, wh, path)
    return spark.read.parquet(path).filter(F.col("is_inferred") & (F.col("aircraft_key") > before)).select(*PLACEHOLDER_COLUMNS)


def resolve_inferred_aircraft(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Placeholders listed by the second registry issue, overwritten in place in the stored aircraft dimension."""
    wh, path = Warehouse.shared(spark, source_dir), f"{root or new_run_dir(spark, 'placeholders')}/dw/dim_aircraft"
    _with_placeholders(spark, wh, path)
    dim = spark.read.parquet(path)
    resolved = freeze(dimensions.resolve_inferred_aircraft(dim, wh.aircraft_source(SECOND_ISSUE)), "resolved")
    others = dim.join(resolved.select("aircraft_key"), "aircraft_key", "left_anti")
    publish(others.unionByName(resolved.select(dim.columns)), path)
    return resolved


def classify_aircraft_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change label of each tail of the second registry issue against the first-issue dimension."""
    wh = Warehouse.shared(spark, source_dir)
    return dimensions.classify_aircraft_changes(_first_issue_dim(wh), wh.aircraft_source(SECOND_ISSUE))


def latest_dimension_members(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k newest members of the airport, carrier and aircraft dimensions."""
    wh = Warehouse.shared(spark, source_dir)
    return (
        dimensions.latest_members(wh.dim_airport, "airport_key", "bk_airport_code", "airport", k)
        .unionByName(dimensions.latest_members(wh.dim_airline, "airline_key", "bk_airline_code", "airline", k))
        .unionByName(dimensions.latest_members(wh.dim_aircraft, "aircraft_key", "bk_tail_number", "aircraft", k))
    )


def aircraft_member_history(spark: SparkSession, source_dir: str, tail: str | None = None) -> DataFrame:
    """Every version of one aircraft by validity; by default the tail with the most versions."""
    wh = Warehouse.shared(spark, source_dir)
    dim = wh.dim_aircraft.filter(F.col("aircraft_key") != UNKNOWN_KEY)
    if tail is None:
        top = (
            dim.groupBy("bk_tail_number").count()
            .orderBy(F.desc("count"), F.asc("bk_tail_number"))
            .limit(1)
            .collect()
        )
        tail = top[0]["bk_tail_number"] if top else ""
    return dimensions.member_history(dim, tail)


# Audit key of members that a merge has overwritten.
UPDATED_NAME = -2
TYPE1_DIMENSIONS = [
    ("airport", "airports", cleanse.clean_airports, dimensions.build_dim_airport, dimensions.merge_airport,
     "bk_airport_code", dimensions.AIRPORT_ATTRS),
    ("airline", "airlines", cleanse.clean_airlines, dimensions.build_dim_airline, dimensions.merge_airline,
     "bk_airline_code", ["airline_name"]),
]


def merge_dimension_extracts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merges the newest airport and carrier extracts into the stored dimensions; returns the log of changed values.

    The dimensions stand under `root`; where one is missing, it is first built
    from the earlier extracts. Stored members keep their surrogate keys.
    """
    wh = Warehouse.shared(spark, source_dir)
    root = root or new_run_dir(spark, "dimensions")
    logs = []
    for name, source, clean, build, merge, bk, attrs in TYPE1_DIMENSIONS:
        path, key = f"{root}/dw/dim_{name}", f"{name}_key"
        rows = freeze(clean(wh.raw(source)), f"cleaned-{source}")
        newest = rows.agg(F.max("extract_date")).first()[0]
        is_newest = F.col("extract_date") == F.lit(newest)
        if not table_exists(spark, path):
            replace_table(build(rows.filter(~is_newest)), path)
        before = freeze(spark.read.parquet(path), f"dim-{name}-before")
        replace_table(merge(before, rows.filter(is_newest)), path)
        logs.append(dimensions.merge_changes(before, spark.read.parquet(path), name, key, bk, attrs))
    return logs[0].unionByName(logs[1])


def merge_compared_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport and carrier members after merges that touch a stored member only where its coordinates or its name differ.

    `update_audit_key` marks carriers whose name was ever overwritten.
    """
    wh = Warehouse.shared(spark, source_dir)
    merged = []
    for name, source, clean, shape, unknown, bk, attrs, compare, marked in [
        ("airport", "airports", cleanse.clean_airports, dimensions.airport_source, dimensions.unknown_airport(spark),
         "bk_airport_code", dimensions.AIRPORT_ATTRS, ["latitude", "longitude"], UNKNOWN_KEY),
        ("airline", "airlines", cleanse.clean_airlines, dimensions.airline_source, dimensions.unknown_airline(spark),
         "bk_airline_code", ["airline_name"], ["airline_name"], UPDATED_NAME),
    ]:
        key, first = f"{name}_key", F.lit(UNKNOWN_KEY).alias("update_audit_key")
        rows, dim = freeze(clean(wh.raw(source)), f"cleaned-{source}"), unknown.select("*", first)
        for issue in issue_dates(rows):
            extract = shape(rows.filter(F.col("extract_date") == F.lit(issue))).select("*", first)
            dim = freeze(dimensions.scd1_merge(dim, extract, key, bk, [*attrs, "update_audit_key"], unknown.select("*", first),
                                               compare=compare, overwritten=compare, stamps={"update_audit_key": F.lit(marked)}), f"dim-{name}")
        column = lambda c, kind: (F.col(c) if c in attrs else F.lit(None)).cast(kind).alias(c)
        merged.append(dim.filter(F.col(key) != UNKNOWN_KEY).select(
            F.lit(name).alias("dimension"), F.col(bk).alias("business_key"), F.col(f"{name}_name").alias("member_name"),
            column("city", "string"), column("state", "string"), column("latitude", "decimal(8,4)"),
            column("longitude", "decimal(9,4)"), F.col("update_audit_key").cast("int").alias("update_audit_key")))
    return merged[0].unionByName(merged[1])
