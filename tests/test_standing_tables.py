"""Tables that stand between runs: summaries, sketches, placeholders, checked appends; and plans of crowded keys and rollups."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aeroledger.operators import cleanse, cube, incremental, quality, turnaround
from aeroledger.operators.incremental import WarehousePaths, load_flights_incremental
from aeroledger.plans import analytics, dims, loads
from aeroledger.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def wh(spark, source):
    return Warehouse.shared(spark, source)


def rows(df, columns=None):
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def test_stored_summaries_and_sketches_follow_every_batch(spark, source, wh, tmp_path):
    root, raw, members = str(tmp_path), wh.raw("flights"), loads._dims_frozen(wh)
    paths, columns = WarehousePaths(root), [name for name, _ in cleanse.FLIGHT_TYPES]
    for name, dim in [("airline", wh.dim_airline), ("airport", wh.dim_airport), ("date", wh.dim_date)]:
        dim.write.parquet(f"{root}/dw/dim_{name}")
    for cut in [dt.datetime(2015, 6, 30), dt.datetime(2016, 12, 31)]:
        batch = raw.filter(F.col("updated_date") <= F.lit(cut))
        for target in ["fact_flight", "flight_profile"]:
            load_flights_incremental(spark, paths, batch, members, target=target)
    stored = analytics.materialize_aggregates(spark, source, root)
    assert rows(stored) == rows(analytics.materialize_aggregates(spark, source))
    assert rows(analytics.materialize_aggregates(spark, source, root)) == rows(analytics.materialize_aggregates(spark, source))
    merged = quality.profile_from_sketches(spark.read.parquet(paths.flight_profile), columns)
    whole = {r["column_name"]: r for r in quality.profile_columns_approx(wh.typed_flights, columns).collect()}
    for r in merged.collect():
        other = whole[r["column_name"]]
        assert (r["rows"], r["missing_count"]) == (other["rows"], other["missing_count"])
        assert abs(r["approx_distinct"] - other["approx_distinct"]) <= 0.05 * other["approx_distinct"]


def test_placeholders_stand_in_the_dimension_and_are_added_once(spark, source, tmp_path):
    root = str(tmp_path)
    added = dims.infer_missing_aircraft(spark, source, root).collect()
    assert added and dims.infer_missing_aircraft(spark, source, root).count() == 0
    filled = dims.resolve_inferred_aircraft(spark, source, root).collect()
    stored = {r["aircraft_key"]: r for r in spark.read.parquet(f"{root}/dw/dim_aircraft").collect()}
    assert all(stored[r["aircraft_key"]]["bk_tail_number"] == r["bk_tail_number"] for r in added)
    assert {k for k, r in stored.items() if r["is_inferred"]} == {r["aircraft_key"] for r in added} - {r["aircraft_key"] for r in filled}


def test_standing_dimension_keeps_members_that_extracts_no_longer_list(spark, source, tmp_path):
    root = str(tmp_path)
    first = dims.load_dim_airport(spark, source, root).collect()
    gone = spark.createDataFrame([(9999, "ZZZ", "Made up", "City", "TX", None, None)], dims.dimensions.unknown_airport(spark).schema)
    gone.write.mode("append").parquet(f"{root}/dw/dim_airport")
    again = dims.load_dim_airport(spark, source, root)
    assert rows(again.filter("airport_key <> 9999")) == Counter(map(tuple, first)) and again.count() == len(first) + 1


def test_appends_keep_out_rows_that_break_a_constraint(spark, tmp_path):
    fact, quarantine = str(tmp_path / "fact"), str(tmp_path / "quarantine")
    days = spark.createDataFrame([(20150101,), (-1,)], "date_key int")
    made_up = [(1, 20150101, 5), (2, 20150102, 99), (3, -1, None), (4, -1, 7), (5, None, 1)]
    flights = spark.createDataFrame(made_up, "id int, date_key int, mins int")
    rules = {"mins": F.col("mins").between(0, 9), "date_key": (days, "date_key")}
    for _ in range(2):  # a repeated append adds nothing
        checked = quality.append_checked(flights, rules, fact, quarantine, "id")
        assert dict(checked.select("id", "violated").collect()) == {1: None, 2: "date_key,mins", 3: "mins", 4: None, 5: "date_key"}
        assert sorted(r["id"] for r in spark.read.parquet(fact).collect()) == [1, 4]
        assert sorted(r["id"] for r in spark.read.parquet(quarantine).collect()) == [2, 3, 5]


def test_constraint_check_finds_a_planted_violation_of_each_rule(spark):
    dim = spark.createDataFrame([(1,), (2,)], "k int")
    fact = spark.createDataFrame([(1, 1), (1, 2), (2, None), (3, 7)], "id int, fk int")
    found = {(r["rule"], r["column_list"]): r["violations"] for r in quality.check_constraints({"fact": (fact, {"fk": (dim, "k")}, ["id"])}).collect()}
    assert found == {("not_null", "fk"): 1, ("foreign_key", "fk"): 1, ("unique", "id"): 1}


def test_crowded_turnarounds_are_paired_in_slices(spark, wh, monkeypatch):
    plain = rows(turnaround.turnaround_pairs(wh.typed_flights))
    monkeypatch.setattr(turnaround, "SLICE_ROWS", 1)
    shared = wh.typed_flights.withColumn("tail_number", F.lit("SHARED"))  # a placeholder that all aircraft share
    sliced = turnaround.turnaround_pairs(shared).select("inbound_flight_id", "outbound_flight_id")
    monkeypatch.setattr(turnaround, "SLICE_ROWS", 10**9)
    assert rows(sliced) == rows(turnaround.turnaround_pairs(shared).select("inbound_flight_id", "outbound_flight_id"))
    assert plain and sliced.count() == sliced.distinct().count() > len(plain)


def test_subtotals_multiply_totals_and_not_flights(spark, wh):
    fact = wh.fact_flight
    for out in [cube.rollup_calendar(fact, wh.dim_date), cube.rollup_time_of_day(fact, wh.dim_time), cube.rollup_geography(fact, wh.dim_airport),
                cube.rollup_fleet(fact, wh.dim_aircraft), cube.cube_airline_quarter_engine(fact, wh.dim_airline, wh.dim_date, wh.dim_aircraft),
                cube.flight_grouping_sets(cube.monthly_flight_totals(fact), wh.dim_airline, wh.dim_airport, wh.dim_date)]:
        plan = out._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" in plan[plan.index("Expand"):]  # operators further down the plan run earlier


@pytest.fixture
def kept(spark, source, monkeypatch):
    """Columns of the layers that a new warehouse writes while a query runs."""
    fresh, written, keep = Warehouse(spark, source), [], Warehouse._keep
    monkeypatch.setattr(Warehouse, "shared", lambda *_: fresh)
    monkeypatch.setattr(Warehouse, "_keep", lambda self, df: written.append(df.columns) or keep(self, df))
    return written


def test_forecast_types_only_the_flight_columns_it_reads(spark, source, kept):
    plan = analytics.maintenance_forecast(spark, source)._jdf.queryExecution().optimizedPlan().toString()
    assert not kept and "wheels_on" not in plan.split("Relation")[0]


def test_dimensions_do_not_write_the_typed_flights(spark, source, kept):
    loads._dims_frozen(Warehouse.shared(spark, source))
    assert kept and not any("flight_id" in columns for columns in kept)


def test_turnarounds_are_added_up_without_being_written(spark, source, kept):
    assert analytics.drill_across_airline_month(spark, source).agg(F.sum("turnarounds")).first()[0] > 0
    assert kept and not any("inbound_flight_id" in columns for columns in kept)


def test_utilisation_does_not_write_the_typed_flights(spark, source, kept):
    assert analytics.aircraft_utilisation(spark, source).count() > 0
    assert kept and not any("flight_id" in columns for columns in kept)


def test_facts_read_changed_flights_without_writing_them_again(spark, wh, tmp_path, monkeypatch):
    paths, raw, cut = WarehousePaths(str(tmp_path)), wh.raw("flights"), F.lit(dt.datetime(2015, 6, 30))
    incremental.take_in_flights(spark, paths, raw.filter(F.col("updated_date") <= cut))
    had = {r.flight_id: r.flight_month for r in spark.read.parquet(paths.typed_flights).collect()}
    incremental.take_in_flights(spark, paths, raw)
    monkeypatch.setattr(incremental, "freeze", None)
    now, before = incremental.changes_after(spark, paths, 1)
    changed = {r.flight_id for r in wh.typed_flights.filter(F.col("updated_date") > cut).select("flight_id").collect()}
    assert {r.flight_id for r in now.collect()} == changed
    assert {r.flight_id: r.month_key - 201500 for r in before.collect()} == {i: had[i] for i in changed & set(had)}
    assert rows(spark.read.parquet(paths.typed_flights), cleanse.FLIGHT_COLUMNS) == rows(wh.typed_flights, cleanse.FLIGHT_COLUMNS)
