"""Fact loads: full builds, incremental and streamed upserts, audit, and the whole warehouse run."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.operators import dimensions, facts, turnaround
from aeroledger.operators.cleanse import stage_flights as stage_typed_flights
from aeroledger.operators.dimensions import AIRCRAFT_COLUMNS, AIRLINE_COLUMNS, AIRPORT_COLUMNS
from aeroledger.operators.incremental import (
    WarehousePaths, catch_up, enforce_reject_budget, load_flights_incremental, take_in_flights,
)
from aeroledger.operators.quality import append_checked
from aeroledger.plans.warehouse import Warehouse
from aeroledger.functions.columns import local_timestamp
from aeroledger.sources.journal import finish_publishing, publish
from aeroledger.sources.sinks import freeze, is_folder, new_run_dir, replace_table, table_exists, temporary_tables
from aeroledger.streaming.flight_stream import start_flight_fact_stream

INCREMENTAL_COLUMNS = [
    "flight_id", "date_key", "origin_airport_key", "dest_airport_key", "airline_key", "aircraft_key",
    "arr_delay_mins", "is_delayed", "is_cancelled", "estimated_financial_loss_usd",
]
SNAPSHOT_COLUMNS = [
    "date_key", "aircraft_key", "airline_key", "daily_flight_count", "daily_air_time",
    "tech_incident_count", "daily_delay_mins_total", "cumulative_flight_hours",
]
TURNAROUND_COLUMNS = [
    "bk_inbound_flight_id", "bk_outbound_flight_id", "inbound_flight_id", "outbound_flight_id",
    "arrival_date_key", "departure_date_key", "arrival_time_key", "departure_time_key", "airport_key",
    "aircraft_key", "airline_key", "actual_arrival_time", "actual_departure_time", "planned_turnaround_mins",
    "actual_turnaround_mins", "turnaround_variance_mins", "is_bottleneck",
]
DEFAULT_RUN_AT = dt.datetime(2016, 7, 1)


def load_fact_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight transaction fact, written partitioned by month; flights missing a lookup are left out."""
    wh = Warehouse.shared(spark, source_dir)
    out = wh.write_and_read(facts.with_month(wh.fact_flight), "fact_flight", ["month_key"])
    return out.select(*facts.FACT_FLIGHT_COLUMNS)


def flight_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights the flight fact leaves out, with the failed lookup roles."""
    return facts.flight_lookup_misses(Warehouse.shared(spark, source_dir).flight_lookups)


def _dims_frozen(wh: Warehouse) -> dict[str, DataFrame]:
    """The warehouse's written dimensions (stable keys across a series of incremental runs)."""
    return {
        "airport": wh.dim_airport.select(*AIRPORT_COLUMNS),
        "airline": wh.dim_airline.select(*AIRLINE_COLUMNS),
        "aircraft": wh.dim_aircraft.select(*AIRCRAFT_COLUMNS),
        "date": wh.dim_date,
    }


def load_fact_flight_incremental(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One incremental run from the stored mark (1900-01-01 in a fresh warehouse); returns the fact."""
    wh = Warehouse.shared(spark, source_dir)
    paths = WarehousePaths(root or new_run_dir(spark, "incremental"))
    load_flights_incremental(spark, paths, wh.raw("flights"), _dims_frozen(wh))
    return spark.read.parquet(paths.fact_flight).select(*INCREMENTAL_COLUMNS)


def audit_load(
    spark: SparkSession, source_dir: str, package: str = "load_fact_flight", run_at: dt.datetime = DEFAULT_RUN_AT,
    root: str | None = None,
) -> DataFrame:
    """One audited incremental run: its audit row (rows inserted and updated); fact rows carry its key."""
    wh = Warehouse.shared(spark, source_dir)
    paths = WarehousePaths(root or new_run_dir(spark, "audited"))
    before = 0
    if table_exists(spark, paths.audit):
        before = spark.read.parquet(paths.audit).agg(F.max("audit_key")).first()[0] or 0
    load_flights_incremental(spark, paths, wh.raw("flights"), _dims_frozen(wh), audit=(package, run_at))
    return (
        spark.read.parquet(paths.audit)
        .filter(F.col("audit_key") > F.lit(max(before, 0)))
        .select("audit_key", "etl_package", "etl_run_date", "etl_rows_inserted", "etl_rows_updated")
    )


def stream_fact_flight(
    spark: SparkSession, source_dir: str, landing: str | None = None, root: str | None = None
) -> DataFrame:
    """Flight fact kept current by a file stream of the flight export; returns the fact once caught up."""
    wh = Warehouse.shared(spark, source_dir)
    paths = WarehousePaths(root or new_run_dir(spark, "stream"))
    if landing is None:
        export = f"{source_dir.rstrip('/')}/flights.parquet"
        landing, glob = (export, "*.parquet") if is_folder(spark, export) else (source_dir, "flights.parquet")
    else:
        glob = "*.parquet"
    query = start_flight_fact_stream(
        spark, landing, paths, _dims_frozen(wh), f"{paths.root}/_stream_checkpoint", glob
    )
    query.awaitTermination()
    return spark.read.parquet(paths.fact_flight).select(*INCREMENTAL_COLUMNS)


def aircraft_daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-tail, per-day staging aggregate (replaced each run)."""
    wh = Warehouse.shared(spark, source_dir)
    return wh.write_and_read(wh.daily_rollup, "stg_daily").select(
        "tail_number", "flight_date", "daily_flight_count", "daily_air_time_mins",
        "daily_airline_delay_mins", "tech_incident_count",
    )


def load_fact_aircraft_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft daily snapshot, written partitioned by month."""
    wh = Warehouse.shared(spark, source_dir)
    table = facts.build_fact_aircraft_daily(wh.daily_rollup, wh.dim_aircraft, wh.dim_airline)
    return wh.write_and_read(table, "fact_aircraft_daily", ["month_key"]).select(*SNAPSHOT_COLUMNS)


def refresh_daily_snapshot(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One incremental snapshot refresh from the stored mark; returns the snapshot."""
    wh = Warehouse.shared(spark, source_dir)
    paths = WarehousePaths(root or new_run_dir(spark, "snapshot"))
    load_flights_incremental(
        spark, paths, wh.raw("flights"), _dims_frozen(wh), target="fact_aircraft_daily"
    )
    return spark.read.parquet(paths.fact_aircraft_daily).select(*SNAPSHOT_COLUMNS)


def turnaround_pairs_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-pairs turnaround staging keyed by flight ids, cancelled legs kept (replaced each run)."""
    wh = Warehouse.shared(spark, source_dir)
    pairs = turnaround.turnaround_pairs(wh.typed_flights, include_cancelled=True)
    return wh.write_and_read(pairs, "stg_turnaround").select(
        "inbound_flight_id", "outbound_flight_id", "tail_number", "airline_code", "turnaround_airport",
        "inbound_arrival_time", "outbound_departure_time",
    )


def load_fact_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnaround fact from all pairs, replaced on each run."""
    wh = Warehouse.shared(spark, source_dir)
    return wh.write_and_read(wh.fact_turnaround, "fact_turnaround").select(*TURNAROUND_COLUMNS)


def turnaround_next_leg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flown arrival paired with the same aircraft's next departure from that airport."""
    return turnaround.turnaround_next_leg(Warehouse.shared(spark, source_dir).typed_flights).select(
        "inbound_flight_id", "outbound_flight_id", "tail_number", "airport_code", "actual_arrival_time",
        "actual_departure_time", "actual_turnaround_mins", "turnaround_variance_mins", "is_bottleneck",
    )


def accumulate_turnarounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accumulating turnaround snapshot (open rows for arrivals whose next departure is unknown)."""
    wh = Warehouse.shared(spark, source_dir)
    return wh.write_and_read(turnaround.accumulate_turnarounds(wh.typed_flights), "acc_turnaround")


# Facts of the standing warehouse: query that loads them whole, name of their mark, key and contents.
STANDING_FACTS = [
    ("load_fact_flight", "fact_flight", ["flight_id"], facts.FACT_FLIGHT_COLUMNS),
    ("load_fact_aircraft_daily", "fact_aircraft_daily", ["date_key", "aircraft_key"], SNAPSHOT_COLUMNS),
    ("load_fact_turnaround", "fact_turnaround", ["inbound_flight_id", "outbound_flight_id"], TURNAROUND_COLUMNS),
    ("accumulate_turnarounds", "open_turnarounds", ["inbound_flight_id"], [
        "inbound_flight_id", "tail_number", "airport_code", "actual_arrival_time", "outbound_flight_id",
        "actual_departure_time", "actual_turnaround_mins", "turnaround_variance_mins", "is_bottleneck"]),
]


def count_changes(before: DataFrame | None, after: DataFrame, key: list[str]) -> tuple[int, int, int, int]:
    """Rows added, changed and removed between two states of a table, and rows it now has."""
    if before is None:
        n = after.count()
        return n, 0, 0, n
    row = lambda df, name: df.select(*key, F.struct(*[c for c in after.columns if c not in key]).alias(name))
    both = row(before, "old").join(row(after, "new"), key, "full")
    counts = both.agg(
        F.count_if(F.col("old").isNull()), F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & (~F.col("old").eqNullSafe(F.col("new")))),
        F.count_if(F.col("new").isNull()), F.count("new"),
    ).first()
    return tuple(counts)


def warehouse_repeated_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Loads every fact of one standing warehouse after each quarter's delivery of flights; returns what each run changed.

    A delivery is taken in once. The facts then catch up side by side, since
    each reads only the typed flights and its own tables.
    """
    wh = Warehouse.shared(spark, source_dir)
    paths, dims, raw = WarehousePaths(root or new_run_dir(spark, "standing")), _dims_frozen(wh), wh.raw("flights")
    quarter = F.date_trunc("quarter", F.col("updated_date").cast("timestamp"))
    marks = [r[0] for r in raw.groupBy(quarter).agg(F.max("updated_date").alias("mark")).orderBy("mark").select("mark").collect()]

    def load(target: str, key: list[str], columns: list[str], mark: dt.datetime) -> tuple[int, int, int, int]:
        path = getattr(paths, target)
        with temporary_tables(spark):
            before = freeze(spark.read.parquet(path).select(*columns), f"{target}-before") if table_exists(spark, path) else None
            catch_up(spark, paths, dims, target, mark)
            return count_changes(before, spark.read.parquet(path).select(*columns), key) if table_exists(spark, path) else (0, 0, 0, 0)

    log = []
    with ThreadPoolExecutor(len(STANDING_FACTS)) as pool:
        for run, mark in enumerate([m for m in marks if m is not None], 1):
            with temporary_tables(spark):
                taken_in = take_in_flights(spark, paths, raw.filter(F.col("updated_date") <= local_timestamp(mark)))
            runs = [(name, pool.submit(load, target, key, columns, taken_in)) for name, target, key, columns in STANDING_FACTS]
            log += [(run, name, mark, *counts.result()) for name, counts in runs]
    return spark.createDataFrame(
        log, "run int, table_name string, load_mark timestamp_ntz, rows_added bigint, rows_changed bigint, rows_removed bigint, rows_after bigint")


def _differs(spark: SparkSession, path: str, table: DataFrame) -> bool:
    """True when the table stored at `path` is missing or holds other rows than `table`."""
    if not table_exists(spark, path):
        return True
    stored = spark.read.parquet(path).select(table.columns)
    return not (stored.exceptAll(table).isEmpty() and table.exceptAll(stored).isEmpty())


def warehouse_full_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The whole load in order. Every run refreshes every table, so it may be repeated, also after a failure.

    Ingest (typed flights, quarantine) -> dimensions -> flight fact, daily
    snapshot and turnaround fact -> staging. The facts are laid out and marked
    as incremental loads do it, which can go on from here. Returns one row per
    step with the rows its table holds.
    """
    wh = Warehouse.shared(spark, source_dir)
    root = root or new_run_dir(spark, "warehouse")
    paths = WarehousePaths(root)
    steps: list[tuple[str, str]] = []

    def step(name: str, path: str, build, partition_by: list[str] | None = None) -> DataFrame:
        replace_table(build(), path, partition_by)
        steps.append((name, path))
        return spark.read.parquet(path)

    raw = wh.raw("flights")
    step("flights_rejected", paths.rejected_flights, lambda: enforce_reject_budget(raw))
    step("airlines", f"{root}/oltp/airlines", lambda: wh.airlines)
    step("airports", f"{root}/oltp/airports", lambda: wh.airports)
    # Other members may match flights that are already loaded, so facts are then built anew.
    whole = table_exists(spark, paths.fact_flight) and any(
        _differs(spark, f"{root}/dw/dim_{name}", dim) for name, dim in wh.dims.items())
    dims = {
        "airport": step("dim_airport", f"{root}/dw/dim_airport", lambda: wh.dim_airport),
        "airline": step("dim_airline", f"{root}/dw/dim_airline", lambda: wh.dim_airline),
        "aircraft": step("dim_aircraft", f"{root}/dw/dim_aircraft", lambda: wh.dim_aircraft),
    }
    dims["date"] = step("dim_date", f"{root}/dw/dim_date", lambda: wh.dim_date)
    step("dim_time", f"{root}/dw/dim_time", lambda: wh.dim_time)
    load_flights_incremental(spark, paths, raw, dims, audit=("warehouse_full_load", DEFAULT_RUN_AT), whole=whole)
    for target in ["fact_aircraft_daily", "fact_turnaround"]:
        load_flights_incremental(spark, paths, raw, dims, target=target, whole=whole)
    steps += [(name, getattr(paths, name)) for name in ["fact_flight", "fact_aircraft_daily", "fact_turnaround"]]
    steps.append(("flights", paths.typed_flights))
    typed = spark.read.parquet(paths.typed_flights)
    step("stg_flights", f"{root}/stg/flights", lambda: stage_typed_flights(typed, DEFAULT_RUN_AT))
    steps.append(("audit", paths.audit))
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n, p in steps
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_facts_ahead_of_registry(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One load of a standing warehouse per registry issue, with the flights delivered before the next issue.

    Flying tails that the registry does not list yet join the aircraft dimension
    as placeholders, so no flight is lost; a later issue fills them in place and
    the facts keep their keys. Returns every tail that was a placeholder.
    """
    wh = Warehouse.shared(spark, source_dir)
    paths = WarehousePaths(root or new_run_dir(spark, "ahead-of-registry"))
    path, raw, issues = f"{paths.root}/dw/dim_aircraft", wh.raw("flights"), wh.aircraft_issues()
    dims = {"airport": wh.dim_airport, "airline": wh.dim_airline, "date": wh.dim_date}
    undated = [F.lit(None).cast("date").alias(c) for c in dimensions.PLACEHOLDER_DATES]
    finish_publishing(spark, path)
    if not table_exists(spark, path):
        publish(dimensions.unknown_aircraft(spark).select("*", *undated), path)
    for issue, following in zip(issues, [*issues[1:], None]):
        delivered = raw.filter(F.col("updated_date") < F.lit(following)) if following else raw
        with temporary_tables(spark):
            take_in_flights(spark, paths, delivered)
            merged = dimensions.merge_issue_over_placeholders(spark.read.parquet(path), wh.aircraft_source(issue), issue, wh.as_of_year)
            merged = freeze(merged, "merged-issue")
            publish(dimensions.add_placeholders(merged, spark.read.parquet(paths.typed_flights), issue), path)
        dims["aircraft"] = spark.read.parquet(path)
        for target in ["fact_flight", "fact_turnaround"]:
            load_flights_incremental(spark, paths, delivered, dims, target=target)
    dim = spark.read.parquet(path)
    tails = dim.select("aircraft_key", F.col("bk_tail_number").alias("tail_number"))
    out = dim.filter("inferred_on is not null").select(F.col("bk_tail_number").alias("tail_number"), *dimensions.PLACEHOLDER_DATES)
    for target, name in [("fact_flight", "flights"), ("fact_turnaround", "turnarounds")]:
        rows = spark.read.parquet(getattr(paths, target)).groupBy("aircraft_key").agg(F.count(F.lit(1)).alias("n")) if issues else tails.selectExpr("aircraft_key", "0 n")
        counts = rows.join(tails, "aircraft_key").groupBy("tail_number").agg(F.sum("n").alias(name))
        out = out.join(counts, "tail_number", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return out


def append_flights_checked(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Appends flights to the stored flight fact as its declared table takes them; returns every flight with what became of it."""
    wh = Warehouse.shared(spark, source_dir)
    root = root or new_run_dir(spark, "checked")
    rows = facts.declared_rows(facts.flight_lookups(wh.typed_flights, wh.dim_airport, wh.dim_airline, wh.dim_aircraft))
    checked = append_checked(rows, facts.fact_constraints(wh.dim_date), f"{root}/dw/fact_flight", f"{root}/quarantine/fact_flight", "flight_id")
    return checked.select("flight_id", F.col("violated").isNull().alias("appended"), "violated", "date_key", "origin_airport_key",
                          "dest_airport_key", "airline_key", "aircraft_key", "insert_audit_key")
