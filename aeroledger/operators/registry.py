"""Aircraft registry jobs: the typed aircraft table, dominant carriers and the busiest aircraft."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.functions.columns import trim_spaces

# Registry engine codes and their names; every other code is 'Other'.
ENGINE_NAMES = {1: "Reciprocating", 2: "Turbo-prop", 3: "Turbo-shaft", 4: "Turbo-jet", 5: "Turbo-fan"}

def engine_name(code_text) -> F.Column:
    code = trim_spaces(code_text).try_cast("int")
    expr = F.lit("Other")
    for k in sorted(ENGINE_NAMES, reverse=True):
        expr = F.when(code == k, F.lit(ENGINE_NAMES[k])).otherwise(expr)
    return expr


def dominant_carrier(flights: DataFrame) -> DataFrame:
    """Per non-null tail: the carrier flying it most often (ties: smallest code) and counts.

    Two aggregations, both combined map-side, so a tail with a huge share of the
    rows never lands in one task with all its flights.
    """
    per_pair = (
        flights.filter(F.col("tail_number").isNotNull())
        .groupBy("tail_number", "airline_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = per_pair.groupBy("tail_number").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("airline_code").alias("code"))).alias("best"),
        F.sum("n").alias("total_flights"),
    )
    return best.select(
        "tail_number",
        F.col("best.code").alias("airline_code"),
        (-F.col("best.neg_n")).cast("bigint").alias("carrier_flights"),
        F.col("total_flights").cast("bigint").alias("total_flights"),
    )


def registry_issue(master: DataFrame, issue: dt.date) -> DataFrame:
    """Cleaned records of one registry issue: trimmed, blank numbers dropped, one row per number."""
    cleaned = master.filter(F.col("extract_date") == F.lit(issue)).select(
        trim_spaces("n_number").alias("n_number"),
        trim_spaces("mfr_mdl_code").alias("mfr_mdl_code"),
        trim_spaces("year_mfr").alias("year_mfr"),
        trim_spaces("type_engine").alias("type_engine"),
    )
    return cleaned.filter(F.col("n_number").isNotNull()).dropDuplicates(["n_number"])


def enrich_registry(records: DataFrame, models: DataFrame) -> DataFrame:
    """Registry records joined to the model list (left, on the trimmed model code).

    The model list names aircraft models, not aircraft, and does not grow with
    traffic, so it is broadcast.
    """
    model_cols = F.broadcast(
        models.select(
            trim_spaces("code").alias("mfr_mdl_code"),
            trim_spaces("mfr").alias("manufacturer"),
            trim_spaces("model").alias("model_name"),
            trim_spaces("no_eng").try_cast("smallint").alias("no_engines"),
            trim_spaces("no_seats").try_cast("smallint").alias("no_seats"),
        ).dropDuplicates(["mfr_mdl_code"])
    )
    return records.join(model_cols, "mfr_mdl_code", "left").select(
        F.concat(F.lit("N"), F.col("n_number")).alias("tail_number"),
        "manufacturer",
        "model_name",
        F.col("year_mfr").try_cast("smallint").alias("year_manufactured"),
        engine_name(F.col("type_engine")).alias("engine_type"),
        "no_engines",
        "no_seats",
    )


def load_aircraft_registry(
    master: DataFrame, models: DataFrame, flights: DataFrame | None, issue: dt.date, dominant: DataFrame | None = None
) -> DataFrame:
    """Typed aircraft table of one registry issue, with each aircraft's dominant carrier as owner.

    `dominant` may pass precomputed `dominant_carrier(flights)` when several issues are loaded; flights are then not read.
    """
    owners = (dominant if dominant is not None else dominant_carrier(flights)).select(
        "tail_number", F.col("airline_code").alias("airline_owner")
    )
    return enrich_registry(registry_issue(master, issue), models).join(owners, "tail_number", "left").select(
        "tail_number",
        "manufacturer",
        "model_name",
        "year_manufactured",
        "engine_type",
        "no_engines",
        "no_seats",
        "airline_owner",
    )


def busiest_aircraft(flights: DataFrame, k: int = 5) -> DataFrame:
    """The k tails with the most flights (ties: ascending tail), ranked from 1."""
    counts = (
        flights.filter(F.col("tail_number").isNotNull())
        .groupBy("tail_number")
        .agg(F.count(F.lit(1)).alias("flight_count"))
    )
    top = counts.orderBy(F.desc("flight_count"), F.asc("tail_number")).limit(k)
    w = Window.orderBy(F.desc("flight_count"), F.asc("tail_number"))
    return top.select(
        "tail_number",
        F.col("flight_count").cast("bigint").alias("flight_count"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def busiest_aircraft_details(registry: DataFrame, busiest: DataFrame) -> DataFrame:
    """Registry rows of the busiest tails (semi-join; a busy tail not registered gives no row)."""
    return registry.join(F.broadcast(busiest.select("tail_number")), "tail_number", "left_semi").select(
        "tail_number", "manufacturer", "model_name", "year_manufactured", "engine_type", "airline_owner"
    )
