"""Laws of the incremental, streamed and audited loads, rollup totals, plan shape and profiles."""

import datetime as dt
from collections import Counter
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from aeroledger.operators import cleanse, cube, facts, quality, turnaround
from aeroledger.operators.incremental import WarehousePaths, load_flights_incremental
from aeroledger.plans.loads import SNAPSHOT_COLUMNS
from aeroledger.plans.warehouse import Warehouse
from aeroledger.sources.sinks import work_dir
from aeroledger.streaming.flight_stream import start_flight_fact_stream

CUTOFF = dt.datetime(2015, 6, 30)
FACT_COLS = ["flight_id", "date_key", "origin_airport_key", "dest_airport_key", "airline_key", "aircraft_key",
             "arr_delay_mins", "is_delayed", "is_cancelled", "estimated_financial_loss_usd"]


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return Warehouse(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def dims(wh):
    return {"airport": wh.dim_airport, "airline": wh.dim_airline, "aircraft": wh.dim_aircraft}


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def fresh_root():
    return tempfile.mkdtemp(prefix="aeroledger-load-")


def test_incremental_chain_equals_one_full_load(spark, wh, dims):
    raw = wh.raw("flights")
    paths = WarehousePaths(fresh_root())
    first = load_flights_incremental(spark, paths, raw.filter(F.col("updated_date") <= F.lit(CUTOFF)), dims)
    second = load_flights_incremental(spark, paths, raw, dims)
    third = load_flights_incremental(spark, paths, raw, dims)
    assert first.mark <= CUTOFF < second.mark and third.mark == second.mark
    assert (third.inserted, third.updated) == (0, 0)
    assert second.updated > 0
    full = facts.build_fact_flight(facts.flight_lookups(cleanse.load_flights(raw), dims["airport"],
                                                        dims["airline"], dims["aircraft"]))
    assert rows(spark.read.parquet(paths.fact_flight), FACT_COLS) == rows(full, FACT_COLS)


def test_snapshot_refresh_chain_equals_full_snapshot(spark, wh, dims):
    raw = wh.raw("flights")
    paths = WarehousePaths(fresh_root())
    for cut in [dt.datetime(2015, 3, 31), CUTOFF, dt.datetime(2015, 10, 1), None]:
        batch = raw if cut is None else raw.filter(F.col("updated_date") <= F.lit(cut))
        load_flights_incremental(spark, paths, batch, dims, target="fact_aircraft_daily")
    full = facts.build_fact_aircraft_daily(facts.aircraft_daily_rollup(cleanse.load_flights(raw)), dims["aircraft"], dims["airline"])
    assert rows(spark.read.parquet(paths.fact_aircraft_daily), SNAPSHOT_COLUMNS) == rows(full, SNAPSHOT_COLUMNS)


def _land(df, landing, name):
    scratch = tempfile.mkdtemp(prefix="aeroledger-land-")
    df.coalesce(1).write.mode("overwrite").parquet(scratch + "/out")
    part = glob.glob(scratch + "/out/part-*.parquet")[0]
    shutil.copy(part, os.path.join(landing, name))


def test_stream_out_of_order_with_restart_equals_batch(spark, wh, dims):
    raw = wh.raw("flights")
    landing = tempfile.mkdtemp(prefix="aeroledger-landing-")
    paths = WarehousePaths(fresh_root())
    ckpt = paths.root + "/_ckpt"
    # Newer versions land first, older ones later: the older ones must change nothing.
    _land(raw.filter(F.col("updated_date") > F.lit(CUTOFF)), landing, "a.parquet")
    start_flight_fact_stream(spark, landing, paths, dims, ckpt).awaitTermination()
    _land(raw.filter(F.col("updated_date") <= F.lit(CUTOFF)), landing, "b.parquet")
    start_flight_fact_stream(spark, landing, paths, dims, ckpt).awaitTermination()
    start_flight_fact_stream(spark, landing, paths, dims, ckpt).awaitTermination()
    full = facts.build_fact_flight(facts.flight_lookups(cleanse.load_flights(raw), dims["airport"],
                                                        dims["airline"], dims["aircraft"]))
    assert rows(spark.read.parquet(paths.fact_flight), FACT_COLS) == rows(full, FACT_COLS)


def test_audit_rows_and_stamps(spark, wh, dims):
    raw = wh.raw("flights")
    paths = WarehousePaths(fresh_root())
    run1 = dt.datetime(2016, 1, 1)
    r1 = load_flights_incremental(spark, paths, raw.filter(F.col("updated_date") <= F.lit(CUTOFF)), dims,
                                  audit=("pkg", run1))
    r2 = load_flights_incremental(spark, paths, raw, dims, audit=("pkg", run1))
    audit = {r.audit_key: r for r in spark.read.parquet(paths.audit).collect()}
    assert sorted(audit) == [-2, -1, 1, 2]
    assert (audit[1].etl_rows_inserted, audit[1].etl_rows_updated) == (r1.inserted, 0)
    assert (audit[2].etl_rows_inserted, audit[2].etl_rows_updated) == (r2.inserted, r2.updated)
    fact = spark.read.parquet(paths.fact_flight)
    stamped = {r.insert_audit_key for r in fact.select("insert_audit_key").distinct().collect()}
    assert stamped <= {1, 2}
    assert fact.filter("insert_audit_key = 2").count() == r2.inserted + r2.updated


def test_rollup_total_row_even_when_empty(spark, wh):
    empty = wh.fact_flight.limit(0)
    out = cube.rollup_calendar(empty, wh.dim_date).collect()
    assert [(r.grouping_level, r.flights, r.arr_delay_mins) for r in out] == [(4, 0, 0)]


def test_rollup_levels_add_up(spark, wh):
    out = cube.rollup_calendar(wh.fact_flight, wh.dim_date)
    sums = {r[0]: r[1] for r in out.groupBy("grouping_level").agg(F.sum("flights")).collect()}
    assert len(set(sums.values())) == 1 and sums[4] == wh.fact_flight.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_or_python(spark, wh):
    for df in [wh.fact_flight, turnaround.turnaround_pairs(wh.typed_flights), wh.fact_aircraft_daily]:
        plan = _plan(df)
        for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
            assert bad not in plan, bad


def test_lookups_partition_the_flights(spark, wh):
    kept = wh.fact_flight.select("flight_id")
    missed = facts.flight_lookup_misses(wh.flight_lookups).select("flight_id")
    assert kept.join(missed, "flight_id").count() == 0
    assert kept.count() + missed.count() == wh.typed_flights.count()


def test_approximate_profile_is_close(spark, wh):
    cols = dict(cleanse.FLIGHT_TYPES)
    exact = {r.column_name: r.distinct_values for r in quality.profile_columns(wh.typed_flights, cols).collect()}
    approx = {r.column_name: r.approx_distinct
              for r in quality.profile_columns_approx(wh.typed_flights, list(cols)).collect()}
    for c, n in exact.items():
        if n <= 100:
            assert approx[c] == n, c
        else:
            assert abs(approx[c] - n) <= 0.05 * n, c


def test_full_load_is_restartable(spark, data_root):
    from aeroledger.plans.loads import warehouse_full_load

    root = fresh_root() + "/wh"
    source = f"{data_root}/sf0.001"
    first = {r.table_name: r.row_count for r in warehouse_full_load(spark, source, root).collect()}
    again = {r.table_name: r.row_count for r in warehouse_full_load(spark, source, root).collect()}
    assert first.pop("audit") + 1 == again.pop("audit")
    assert first == again
    assert first["fact_flight"] > 0 and first["dim_aircraft"] > 0 and first["fact_turnaround"] > 0
    paths = WarehousePaths(root)
    audit = spark.read.parquet(paths.audit).filter("audit_key > 0").collect()
    assert [(a.etl_rows_inserted, a.etl_rows_updated) for a in sorted(audit, key=lambda a: a.audit_key)] == [
        (first["fact_flight"], 0), (0, 0)]


def test_flight_fact_does_not_shuffle_flights(spark, wh):
    plan = _plan(wh.fact_flight)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_every_subtotal_query_has_one_total_row_when_empty(spark, wh):
    empty = wh.fact_flight.limit(0)
    outs = {
        "time": (cube.rollup_time_of_day(empty, wh.dim_time), "grouping_level", 3),
        "geography": (cube.rollup_geography(empty, wh.dim_airport), "grouping_level", 3),
        "fleet": (cube.rollup_fleet(empty, wh.dim_aircraft), "grouping_level", 3),
        "cube": (cube.cube_airline_quarter_engine(empty, wh.dim_airline, wh.dim_date, wh.dim_aircraft),
                 "grouping_id", 7),
        "sets": (cube.flight_grouping_sets(cube.monthly_flight_totals(empty), wh.dim_airline, wh.dim_airport, wh.dim_date), "grouping_id", 7),
    }
    for name, (df, col, top) in outs.items():
        got = df.collect()
        assert [(r[col], r.flights) for r in got] == [(top, 0)], name


def test_profile_of_an_empty_table(spark, wh):
    cols = dict(cleanse.FLIGHT_TYPES)
    out = quality.profile_columns(wh.typed_flights.limit(0), cols).collect()
    assert len(out) == len(cols)
    assert {(r.rows, r.distinct_values, r.missing_count, float(r.missing_pct)) for r in out} == {(0, 0, 0, 0.0)}


def test_facts_of_one_warehouse_load_in_any_order(spark, wh, dims):
    raw, paths = wh.raw("flights"), WarehousePaths(fresh_root())
    early = raw.filter(F.col("updated_date") <= F.lit(CUTOFF))
    for batch, target in [(early, "fact_flight"), (raw, "fact_aircraft_daily"), (raw, "fact_flight"), (raw, "fact_aircraft_daily")]:
        load_flights_incremental(spark, paths, batch, dims, target=target)
    assert rows(spark.read.parquet(paths.fact_flight), FACT_COLS) == rows(wh.fact_flight, FACT_COLS)
    full = wh.fact_aircraft_daily
    assert rows(spark.read.parquet(paths.fact_aircraft_daily), SNAPSHOT_COLUMNS) == rows(full, SNAPSHOT_COLUMNS)


def test_repeated_loads_end_like_one_load(spark, data_root):
    from aeroledger.plans import loads

    source, root = f"{data_root}/sf0.001", fresh_root()
    log = loads.warehouse_repeated_load(spark, source, root).collect()
    for name, table, _, columns in loads.STANDING_FACTS:
        stored = spark.read.parquet(getattr(WarehousePaths(root), table))
        assert rows(stored, columns) == rows(getattr(loads, name)(spark, source), columns), name
        runs = [r for r in log if r.table_name == name]
        assert sum(r.rows_added - r.rows_removed for r in runs) == runs[-1].rows_after == stored.count()
        assert any(r.rows_changed for r in runs)
    again = loads.warehouse_repeated_load(spark, source, root).collect()
    assert all((r.rows_added, r.rows_changed, r.rows_removed) == (0, 0, 0) for r in again)
    copies = [name for name in os.listdir(work_dir(spark, "runs").removeprefix("file:")) if "-before-" in name]
    assert not copies, "the facts' states before each run are left behind"


def test_second_full_load_takes_in_new_flights_everywhere(spark, data_root, tmp_path):
    from aeroledger.plans.loads import warehouse_full_load

    source, part = f"{data_root}/sf0.001", str(tmp_path / "part")
    for name in ["airports", "airlines", "aircraft_master", "aircraft_models", "flights"]:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (table.filter(F.col("updated_date") <= F.lit(CUTOFF)) if name == "flights" else table).write.parquet(f"{part}/{name}.parquet")
    twice, once = fresh_root(), fresh_root()
    warehouse_full_load(spark, part, twice)
    warehouse_full_load(spark, source, twice)
    warehouse_full_load(spark, source, once)
    for table in ["dim_aircraft", "fact_flight", "fact_aircraft_daily", "fact_turnaround"]:
        a, b = (spark.read.parquet(f"{root}/dw/{table}").drop("insert_audit_key") for root in (twice, once))
        assert rows(a, b.columns) == rows(b, b.columns), table
