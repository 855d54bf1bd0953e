"""Cube queries, reports and data checks over the star schema of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt

from aeroledger.operators import (
    airport_ids, cleanse, cube, delay_forecast, deliveries, facts, ground_time, planning, quality, reports, turnaround,
)
from aeroledger.operators.cleanse import FLIGHT_TYPES
from aeroledger.operators.incremental import WarehousePaths
from aeroledger.plans.warehouse import FIRST_ISSUE, SECOND_ISSUE, Warehouse, issue_dates
from aeroledger.sources.journal import finish_publishing, publish


# Staging timestamp stamped on staged copies made by the checks.
STAGED_AT = dt.datetime(2016, 7, 1)


def flight_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight measure group by carrier and month."""
    wh = Warehouse.shared(spark, source_dir)
    return cube.flight_measures(wh.fact_flight, wh.dim_airline, wh.dim_date)


def snapshot_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily-snapshot measure group by carrier and month."""
    wh = Warehouse.shared(spark, source_dir)
    return cube.snapshot_measures(wh.fact_aircraft_daily, wh.dim_airline, wh.dim_date)


def turnaround_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnaround measure group per airport."""
    wh = Warehouse.shared(spark, source_dir)
    return cube.turnaround_measures(wh.fact_turnaround, wh.dim_airport)


def state_to_state_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights sliced by origin state against destination state."""
    wh = Warehouse.shared(spark, source_dir)
    return cube.slice_by_roles(wh.fact_flight, wh.dim_airport)


def route_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delays and loss per route (origin airport to destination airport)."""
    wh = Warehouse.shared(spark, source_dir)
    return cube.route_delays(wh.fact_flight, wh.dim_airport)


def rollup_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights rolled up year > quarter > month > date."""
    wh = Warehouse.shared(spark, source_dir)
    return cube.rollup_calendar(wh.fact_flight, wh.dim_date)


def rollup_time_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights rolled up period > hour > minute of scheduled departure."""
    wh = Warehouse.shared(spark, source_dir)
    return cube.rollup_time_of_day(wh.fact_flight, wh.dim_time)


def rollup_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights rolled up origin state > city > airport."""
    wh = Warehouse.shared(spark, source_dir)
    return cube.rollup_geography(wh.fact_flight, wh.dim_airport)


def rollup_fleet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights rolled up manufacturer > engine type > aircraft version."""
    wh = Warehouse.shared(spark, source_dir)
    return cube.rollup_fleet(wh.fact_flight, wh.dim_aircraft)


def cube_airline_quarter_engine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every subtotal of carrier name x quarter x engine type."""
    wh = Warehouse.shared(spark, source_dir)
    return cube.cube_airline_quarter_engine(wh.fact_flight, wh.dim_airline, wh.dim_date, wh.dim_aircraft)


def drill_across_airline_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight, snapshot and turnaround measures side by side per carrier and month."""
    wh = Warehouse.shared(spark, source_dir)
    return cube.drill_across(wh.fact_flight, wh.fact_aircraft_daily, wh.fact_turnaround, wh.dim_airline, wh.dim_date)


def materialize_aggregates(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Flight summaries for fixed grouping sets, stored partitioned by grouping id (replaced each run).

    With the `root` of a standing warehouse they come from the monthly totals
    that its incremental loads keep, so flights are not added up again.
    """
    wh = Warehouse.shared(spark, source_dir)
    if root:
        totals, path = spark.read.parquet(WarehousePaths(root).by_month("fact_flight")), f"{root}/dw/agg_flight"
        airline, airport, date = (spark.read.parquet(f"{root}/dw/dim_{name}") for name in ["airline", "airport", "date"])
        finish_publishing(spark, path)
        publish(cube.flight_grouping_sets(totals, airline, airport, date), path, "grouping_id")
        stored = spark.read.parquet(path)
    else:
        sets = cube.flight_grouping_sets(cube.monthly_flight_totals(wh.fact_flight), wh.dim_airline, wh.dim_airport, wh.dim_date)
        stored = wh.write_and_read(sets, "agg_flight", ["grouping_id"])
    return stored.select("grouping_id", "bk_airline_code", "origin_state", "month_number", "flights", "arr_delay_mins", "loss_usd")


def loss_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin states ranked by total delay loss."""
    wh = Warehouse.shared(spark, source_dir)
    return reports.loss_by_state(wh.fact_flight, wh.dim_airport)


def delay_causes_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay minutes per carrier and cause, with shares."""
    wh = Warehouse.shared(spark, source_dir)
    return reports.delay_causes_by_airline(wh.fact_flight, wh.dim_airline)


def monthly_fleet_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights, carrier delay, air time and active aircraft per month, from the daily snapshot."""
    wh = Warehouse.shared(spark, source_dir)
    return reports.monthly_fleet_activity(wh.fact_aircraft_daily, wh.dim_date)


def top_turnaround_cities(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k cities with the largest summed turnaround variance."""
    wh = Warehouse.shared(spark, source_dir)
    return reports.top_turnaround_cities(wh.fact_turnaround, wh.dim_airport, k)


def on_time_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time, delayed and cancelled counts and rates per carrier."""
    wh = Warehouse.shared(spark, source_dir)
    return reports.on_time_performance(wh.fact_flight, wh.dim_airline)


def asset_health_by_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Technical incident rates by aircraft age band and engine type."""
    wh = Warehouse.shared(spark, source_dir)
    return reports.asset_health_by_band(wh.fact_aircraft_daily, wh.dim_aircraft)


def asset_health_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of aircraft age and flight hours with technical incidents."""
    wh = Warehouse.shared(spark, source_dir)
    return reports.asset_health_correlation(wh.fact_aircraft_daily, wh.dim_aircraft)


def aircraft_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days flown, flights, flown hours and incidents per aircraft version and month."""
    wh = Warehouse.shared(spark, source_dir)
    return reports.aircraft_utilisation(wh.fact_aircraft_daily, wh.dim_aircraft, wh.dim_date)


def carrier_hub_turnarounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean turnaround and bottleneck share per carrier and airport."""
    wh = Warehouse.shared(spark, source_dir)
    return reports.carrier_hub_turnarounds(wh.fact_turnaround, wh.dim_airport, wh.dim_airline)


def hub_bottlenecks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean turnaround and bottleneck share per airport."""
    wh = Warehouse.shared(spark, source_dir)
    return reports.hub_bottlenecks(wh.fact_turnaround, wh.dim_airport)


# ---------------------------------------------------------------------------
# Checks
# ---------------------------------------------------------------------------


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the raw inputs and of every built table."""
    wh = Warehouse.shared(spark, source_dir)
    tables = {name: wh.raw(name) for name in ["flights", "airports", "airlines", "aircraft_master", "aircraft_models"]}
    tables.update(
        {
            "load_flights": wh.typed_flights,
            "load_dim_airport": wh.dim_airport,
            "load_dim_airline": wh.dim_airline,
            "load_dim_aircraft": wh.dim_aircraft,
            "load_fact_flight": wh.fact_flight,
            "load_fact_aircraft_daily": wh.fact_aircraft_daily,
            "load_fact_turnaround": wh.fact_turnaround,
        }
    )
    return quality.table_row_counts(tables)


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport and carrier row counts across source, staging and dimension."""
    wh = Warehouse.shared(spark, source_dir)
    staged_airports = wh.write_and_read(cleanse.stage_table(wh.airports, STAGED_AT), "stg_airports")
    staged_airlines = wh.write_and_read(cleanse.stage_table(wh.airlines, STAGED_AT), "stg_airlines")
    return quality.reconcile_layers(
        {
            "airport": (wh.airports, staged_airports, wh.dim_airport, "airport_key"),
            "airline": (wh.airlines, staged_airlines, wh.dim_airline, "airline_key"),
        }
    )


def check_unknown_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dimension's unknown member, which must occur exactly once."""
    wh = Warehouse.shared(spark, source_dir)
    return quality.check_unknown_members(
        {
            "date": (wh.dim_date, "date_key", F.date_format("full_date", "yyyy-MM-dd"), F.col("day_name_of_week")),
            "time": (wh.dim_time, "time_key", F.col("time_value"), F.col("time_period")),
            "airport": (wh.dim_airport, "airport_key", F.col("bk_airport_code"), F.col("airport_name")),
            "airline": (wh.dim_airline, "airline_key", F.col("bk_airline_code"), F.col("airline_name")),
            "aircraft": (wh.dim_aircraft, "aircraft_key", F.col("bk_tail_number"), F.col("manufacturer")),
        }
    )


def check_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version-history checks of the aircraft dimension (0 violations when correct)."""
    return quality.check_scd2(Warehouse.shared(spark, source_dir).dim_aircraft)


def _flight_types() -> dict[str, str]:
    return dict(FLIGHT_TYPES)


def profile_flight_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact profile of every typed flight column."""
    return quality.profile_columns(Warehouse.shared(spark, source_dir).typed_flights, _flight_types())


def profile_flight_columns_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the typed flight columns with approximate distinct counts."""
    return quality.profile_columns_approx(Warehouse.shared(spark, source_dir).typed_flights, list(_flight_types()))


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null, foreign-key and unique violations on the three facts."""
    wh = Warehouse.shared(spark, source_dir)
    d_date = (wh.dim_date, "date_key")
    d_time = (wh.dim_time, "time_key")
    d_ap = (wh.dim_airport, "airport_key")
    d_al = (wh.dim_airline, "airline_key")
    d_ac = (wh.dim_aircraft, "aircraft_key")
    return quality.check_constraints(
        {
            "fact_flight": (
                wh.fact_flight,
                {"date_key": d_date, "dep_time_key": d_time, "arr_time_key": d_time, "origin_airport_key": d_ap,
                 "dest_airport_key": d_ap, "airline_key": d_al, "aircraft_key": d_ac},
                ["flight_id"],
            ),
            "fact_aircraft_daily": (
                wh.fact_aircraft_daily,
                {"date_key": d_date, "aircraft_key": d_ac, "airline_key": d_al},
                ["date_key", "aircraft_key"],
            ),
            "fact_turnaround": (
                wh.write_and_read(wh.fact_turnaround, "fact_turnaround"),
                {"arrival_date_key": d_date, "departure_date_key": d_date, "arrival_time_key": d_time,
                 "departure_time_key": d_time, "airport_key": d_ap, "aircraft_key": d_ac, "airline_key": d_al},
                ["inbound_flight_id", "outbound_flight_id"],
            ),
        }
    )


def conform_dimension_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension rows that would fail the declared types and widths, one row per failing column."""
    wh = Warehouse.shared(spark, source_dir)
    airport_rows = cleanse.clean_airports(wh.raw("airports")).select(
        F.col("iata_code").alias("bk_airport_code"), "airport_name", "city", "state",
        F.col("latitude").cast("decimal(10,4)").alias("latitude"),
        F.col("longitude").cast("decimal(11,4)").alias("longitude"),
    )
    airline_rows = cleanse.clean_airlines(wh.raw("airlines")).select(
        F.col("iata_code").alias("bk_airline_code"), "airline_name"
    )
    issues = issue_dates(wh.raw("aircraft_master")) or [FIRST_ISSUE, SECOND_ISSUE]
    aircraft_rows = wh.aircraft_source(issues[0])
    for issue in issues[1:]:
        aircraft_rows = aircraft_rows.unionByName(wh.aircraft_source(issue))
    return quality.conform_dimension_types(
        {
            "airport": (
                airport_rows, "bk_airport_code",
                {"bk_airport_code": 3, "airport_name": 100, "city": 50, "state": 2},
                ["airport_name", "city", "state"],
                {"latitude": "decimal(8,4)", "longitude": "decimal(9,4)"},
            ),
            "airline": (airline_rows, "bk_airline_code", {"bk_airline_code": 2, "airline_name": 100}, [], {}),
            "aircraft": (
                aircraft_rows, "bk_tail_number",
                {"bk_tail_number": 10, "manufacturer": 50, "model_name": 50, "engine_type": 30, "airline_owner": 2},
                [], {},
            ),
        }
    )



def delay_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of late-aircraft minutes handed on from inbound legs, per airport."""
    flights = Warehouse.shared(spark, source_dir).typed_flights
    return planning.delay_propagation(flights, turnaround.turnaround_next_leg(flights))


def maintenance_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each aircraft's next maintenance check from its flown hours."""
    flights = Warehouse.shared(spark, source_dir).flights_for_few_columns()
    return planning.maintenance_forecast(facts.aircraft_daily_rollup(flights))


FORECAST_FROM = dt.date(2015, 10, 1)


def predict_arrival_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival delay forecast at take-off for the flights of the last quarter, learned from the flights before it."""
    return delay_forecast.predict_arrival_delay(Warehouse.shared(spark, source_dir).typed_flights, FORECAST_FROM)


def reconcile_flight_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered flight row accounted for, from the export to the flight fact."""
    wh = Warehouse.shared(spark, source_dir)
    return deliveries.reconcile_deliveries(wh.raw("flights"), facts.flight_lookup_misses(wh.flight_lookups))


def restated_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late deliveries and corrections changed each carrier's monthly punctuality."""
    return deliveries.restated_punctuality(Warehouse.shared(spark, source_dir).raw("flights"))


def repair_airport_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights that name an airport by a numeric id, with the three-letter codes found for the ids."""
    wh = Warehouse.shared(spark, source_dir)
    codes = wh.write_and_read(airport_ids.airport_codes(wh.typed_flights), "airport_codes")
    repaired = wh.write_and_read(airport_ids.with_airport_codes(wh.typed_flights, codes), "flights_with_codes")
    named = repaired.filter(airport_ids.is_id("origin_airport") | airport_ids.is_id("destination_airport"))
    return named.select("flight_id", "origin_airport", "destination_airport", "origin_code", "destination_code")


def peak_ground_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest moment of every airport and day, for planning gates and ground crews."""
    return ground_time.peak_ground_aircraft(turnaround.accumulate_turnarounds(Warehouse.shared(spark, source_dir).typed_flights))


def trace_delay_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Knock-on delays traced back to the flight where they began."""
    flights = Warehouse.shared(spark, source_dir).typed_flights
    return ground_time.trace_delay_chains(flights, turnaround.turnaround_next_leg(flights))
