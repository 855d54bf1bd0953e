"""Ingest jobs: typed operational tables, staging, and the dirty-data repairs.

Each function takes a Spark session and the folder holding the raw extracts
and returns the resulting table as a DataFrame; jobs that write a table write
it under the shared folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.operators import cleanse, registry
from aeroledger.operators.incremental import MAX_REJECTS
from aeroledger.plans.warehouse import FIRST_ISSUE, Warehouse
from aeroledger.sources.sinks import RejectBudgetExceeded

DEFAULT_STAGED_AT = dt.datetime(2016, 7, 1)


def load_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed carrier table: trimmed upper-case codes, the latest extract's name per code."""
    wh = Warehouse.shared(spark, source_dir)
    return wh.write_and_read(wh.airlines, "airlines")


def load_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed airport table with parsed coordinates, the latest extract's row per code."""
    wh = Warehouse.shared(spark, source_dir)
    return wh.write_and_read(wh.airports, "airports")


def load_flights(spark: SparkSession, source_dir: str, max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Typed flight table: reject unparsable years (quarantined, failing beyond 2,000), latest version per flight.

    Rejected rows are written to a quarantine table first and counted there;
    the typed table is the warehouse's written flight layer.
    """
    wh = Warehouse.shared(spark, source_dir)
    quarantine = wh.write_and_read(cleanse.rejected_flights(wh.raw("flights")), "flights_rejected")
    n = quarantine.count()
    if n > max_rejects:
        raise RejectBudgetExceeded(f"{n} rejected flight rows exceed the budget of {max_rejects}")
    return wh.typed_flights


def load_aircraft_registry(spark: SparkSession, source_dir: str, issue: dt.date = FIRST_ISSUE) -> DataFrame:
    """Typed aircraft table of one registry issue with engine names and dominant carriers."""
    wh = Warehouse.shared(spark, source_dir)
    return wh.write_and_read(wh.registry(issue), "aircraft")


def stage_flights(spark: SparkSession, source_dir: str, staged_at: dt.datetime = DEFAULT_STAGED_AT) -> DataFrame:
    """Flight staging table: typed flights as text plus the staging timestamp (replaced each run)."""
    wh = Warehouse.shared(spark, source_dir)
    return wh.write_and_read(cleanse.stage_flights(wh.typed_flights, staged_at), "stg_flights")


def null_zero_departure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departure time 0 repaired to unknown, per delivered flight version."""
    return cleanse.null_zero_departure(Warehouse.shared(spark, source_dir).raw("flights"))


def repair_tail_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leading N restored and blank tails nulled, per delivered flight version."""
    return cleanse.repair_tail_number(Warehouse.shared(spark, source_dir).raw("flights"))


def clamp_negative_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative carrier delays set to 0 (missing stays missing), per delivered flight version."""
    return cleanse.clamp_negative_delay(Warehouse.shared(spark, source_dir).raw("flights"))


def split_contradictory_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every typed flight routed clean or rejected; rejected ones also go to a quarantine table."""
    wh = Warehouse.shared(spark, source_dir)
    routed = cleanse.split_contradictory(wh.typed_flights)
    wh.write_and_read(routed.filter(F.col("route") == "rejected"), "flights_contradictory")
    return routed


def repair_dirty_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed flights after the four repairs; removed contradictory flights go to quarantine."""
    wh = Warehouse.shared(spark, source_dir)
    remaining, removed = cleanse.repair_dirty_flights(wh.typed_flights)
    wh.write_and_read(removed, "flights_repair_quarantine")
    return remaining.select("flight_id", "tail_number", "departure_time", "arrival_time", "airline_delay", "cancelled")


def delayed_only_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alternative delay cost per flight: 74.24 per minute for delayed flights, else 0."""
    return cleanse.delayed_only_loss(Warehouse.shared(spark, source_dir).typed_flights)


def dominant_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flying tail, the carrier that flies it most (ties: smallest code)."""
    return registry.dominant_carrier(Warehouse.shared(spark, source_dir).typed_flights)


def busiest_aircraft(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k tails with the most flights."""
    return registry.busiest_aircraft(Warehouse.shared(spark, source_dir).typed_flights, k)


def busiest_aircraft_details(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Registry records (first issue) of the k busiest tails."""
    wh = Warehouse.shared(spark, source_dir)
    return registry.busiest_aircraft_details(wh.registry(FIRST_ISSUE), registry.busiest_aircraft(wh.typed_flights, k))
