"""Cube-style queries over the star schema: measure groups, hierarchy rollups, cubes, drill-across.

Each query joins only the dimension roles it names (broadcast, bounded
dimensions). Subtotals start from totals by key: the fact is aggregated once by
the keys that a query needs, and only these few rows are joined to names and
multiplied by Spark's `rollup`, `cube` and grouping sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.operators.lookups import bounded

MINUTE_MEASURES = [
    "distance", "dep_delay_mins", "arr_delay_mins", "weather_delay_mins", "carrier_delay_mins",
    "nas_delay_mins", "security_delay_mins", "late_aircraft_delay_mins", "air_time_mins",
]


def _sum_long(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).cast("bigint").alias(c)


def _sum_money(c: str, alias: str) -> Column:
    return F.coalesce(F.sum(F.col(c)), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias(alias)


def _count(alias: str) -> Column:
    return F.count(F.lit(1)).cast("bigint").alias(alias)


def _count_if(cond: Column, alias: str) -> Column:
    return F.count_if(cond).cast("bigint").alias(alias)


def with_role(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, columns: dict[str, str]) -> DataFrame:
    """Join one role of a bounded dimension: `columns` maps dimension column -> output name."""
    d = bounded(dim.select(F.col(dim_key).alias(f"_{fact_key}"), *[F.col(k).alias(v) for k, v in columns.items()]))
    return fact.join(d, F.col(fact_key) == F.col(f"_{fact_key}"), "left").drop(f"_{fact_key}")


def calendar(fact: DataFrame, dim_date: DataFrame, fact_key: str = "date_key") -> DataFrame:
    return with_role(
        fact, dim_date, fact_key, "date_key",
        {"calendar_year": "calendar_year", "calendar_quarter": "calendar_quarter",
         "month_number": "month_number", "month_name": "month_name", "full_date": "full_date"},
    )


def carrier(fact: DataFrame, dim_airline: DataFrame, fact_key: str = "airline_key") -> DataFrame:
    return with_role(
        fact, dim_airline, fact_key, "airline_key",
        {"bk_airline_code": "bk_airline_code", "airline_name": "airline_name"},
    )


def ensure_total_row(rolled: DataFrame, group_cols: Sequence[str], total_flag: str, total_value: int) -> DataFrame:
    """Subtotal rows plus exactly one grand-total row, present even when the input had no rows.

    Spark's rollup, cube and grouping sets emit no grand total over an empty
    input. A zero row is added on the total level and the (already small)
    subtotal rows are re-summed, so the fact itself is scanned only once. All
    measures must be additive (counts and sums).
    """
    measures = [c for c in rolled.columns if c not in (*group_cols, total_flag)]
    types = {f.name: f.dataType for f in rolled.schema.fields}
    zero = rolled.sparkSession.range(1).select(
        F.lit(total_value).cast(types[total_flag]).alias(total_flag),
        *[F.lit(None).cast(types[c]).alias(c) for c in group_cols],
        *[F.lit(0).cast(types[m]).alias(m) for m in measures],
    )
    return (
        rolled.unionByName(zero)
        .groupBy(total_flag, *group_cols)
        .agg(*[F.sum(m).cast(types[m]).alias(m) for m in measures])
    )


def added_up(totals: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Sums of the additive columns `measures`, each in its own type."""
    return [F.sum(m).cast(totals.schema[m].dataType).alias(m) for m in measures]


def rollup_hierarchy(
    totals: DataFrame, levels: Sequence[str], measures: Sequence[str], level_col: str = "grouping_level"
) -> DataFrame:
    """Rollup over hierarchy `levels` (coarse to fine): one row per member of each level and a total.

    `level_col` counts the rolled-up levels (0 = finest). `measures` are additive
    columns of `totals`, which holds one row per key rather than per flight.
    """
    rolled_up = sum(F.grouping(c) for c in levels)
    body = totals.rollup(*levels).agg(*added_up(totals, measures), rolled_up.cast("int").alias(level_col))
    return ensure_total_row(body, levels, level_col, len(levels))


def cube_attributes(totals: DataFrame, attrs: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Every subtotal combination of `attrs` (Spark's grouping_id bits: first attribute highest)."""
    body = totals.cube(*attrs).agg(*added_up(totals, measures), F.grouping_id().cast("int").alias("grouping_id"))
    return ensure_total_row(body, attrs, "grouping_id", (1 << len(attrs)) - 1)


def summarise_grouping_sets(
    totals: DataFrame, attrs: Sequence[str], sets: Sequence[Sequence[str]], measures: Sequence[str]
) -> DataFrame:
    """Summaries for chosen grouping sets of `attrs`; the empty set gives the grand total."""
    cols = [F.col(a) for a in attrs]
    body = totals.groupingSets([[F.col(a) for a in g] for g in sets], *cols).agg(
        *added_up(totals, measures), F.grouping_id().cast("int").alias("grouping_id")
    )
    if any(len(g) == 0 for g in sets):
        return ensure_total_row(body, attrs, "grouping_id", (1 << len(attrs)) - 1)
    return body


# ---------------------------------------------------------------------------
# Measure groups
# ---------------------------------------------------------------------------


def flight_measures(fact: DataFrame, dim_airline: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The flight measure group's eleven measures and row count by carrier, year and month."""
    star = calendar(carrier(fact, dim_airline), dim_date)
    return star.groupBy("bk_airline_code", "calendar_year", "month_number").agg(
        *[_sum_long(c) for c in MINUTE_MEASURES],
        _sum_money("estimated_financial_loss_usd", "estimated_financial_loss_usd"),
        _count("flight_count"),
    )


def snapshot_measures(daily: DataFrame, dim_airline: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily-snapshot measures by carrier and month, with both day counts and totals.

    Cumulative hours are taken once per aircraft: its value on its last date in
    the month, then summed over the aircraft of the group.
    """
    star = calendar(carrier(daily, dim_airline), dim_date)
    keys = ["bk_airline_code", "calendar_year", "month_number"]
    per_aircraft = star.groupBy(*keys, "aircraft_key").agg(
        F.sum(F.col("daily_air_time").cast("bigint")).alias("air_time_mins"),
        F.sum(F.col("daily_delay_mins_total").cast("bigint")).alias("delay_mins"),
        F.count("daily_flight_count").alias("flight_days"),
        F.sum(F.col("daily_flight_count").cast("bigint")).alias("flights_total"),
        F.count("tech_incident_count").alias("incident_days"),
        F.sum(F.col("tech_incident_count").cast("bigint")).alias("incidents_total"),
        F.max_by("cumulative_flight_hours", "date_key").alias("last_hours"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return per_aircraft.groupBy(*keys).agg(
        *[_sum_long(c) for c in ["air_time_mins", "delay_mins", "flight_days", "flights_total",
                                 "incident_days", "incidents_total"]],
        F.coalesce(F.sum("last_hours"), F.lit(0)).cast("decimal(20,2)").alias("cumulative_hours"),
        _sum_long("row_count"),
    ).select(*keys, "air_time_mins", "delay_mins", "flight_days", "flights_total", "incident_days",
             "incidents_total", "cumulative_hours", "row_count")


def turnaround_measures(turn: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Planned, actual and variance minutes and pair count per airport code ('UNK' for -1)."""
    star = with_role(turn, dim_airport, "airport_key", "airport_key", {"bk_airport_code": "bk_airport_code"})
    return star.groupBy("bk_airport_code").agg(
        _sum_long("planned_turnaround_mins"),
        _sum_long("actual_turnaround_mins"),
        _sum_long("turnaround_variance_mins"),
        _count("turnaround_count"),
    )


def slice_by_roles(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Origin state against destination state through two roles of the airport dimension."""
    star = with_role(fact, dim_airport, "origin_airport_key", "airport_key", {"state": "origin_state"})
    star = with_role(star, dim_airport, "dest_airport_key", "airport_key", {"state": "dest_state"})
    return star.groupBy("origin_state", "dest_state").agg(
        _count("flights"),
        _count_if(F.col("is_delayed"), "delayed"),
        F.coalesce(F.sum(F.col("arr_delay_mins").cast("bigint")), F.lit(0)).cast("bigint").alias("arr_delay_mins"),
        _sum_money("estimated_financial_loss_usd", "loss_usd"),
    )


def route_delays(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Flights, delayed flights, arrival delay and loss per route (origin airport -> destination airport)."""
    star = with_role(fact, dim_airport, "origin_airport_key", "airport_key", {"bk_airport_code": "origin_airport"})
    star = with_role(star, dim_airport, "dest_airport_key", "airport_key", {"bk_airport_code": "dest_airport"})
    return star.groupBy("origin_airport", "dest_airport").agg(
        _count("flights"),
        _count_if(F.col("is_delayed"), "delayed"),
        F.coalesce(F.sum(F.col("arr_delay_mins").cast("bigint")), F.lit(0)).cast("bigint").alias("arr_delay_mins"),
        _sum_money("estimated_financial_loss_usd", "loss_usd"),
        F.avg("arr_delay_mins").alias("mean_arr_delay_mins"),
    )


# ---------------------------------------------------------------------------
# Hierarchy rollups
# ---------------------------------------------------------------------------


DELAY_LOSS = ["flights", "arr_delay_mins", "loss_usd"]


def _minutes(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).cast("bigint").alias(c)


def _flight_delay_loss() -> list[Column]:
    return [_count("flights"), _minutes("arr_delay_mins"), _sum_money("estimated_financial_loss_usd", "loss_usd")]


def rollup_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Year > quarter > month > date with every subtotal and a grand total (even when empty)."""
    totals = calendar(fact.groupBy("date_key").agg(*_flight_delay_loss()), dim_date)
    levels = ["calendar_year", "calendar_quarter", "month_number", "full_date"]
    return rollup_hierarchy(totals, levels, DELAY_LOSS).select("grouping_level", *levels, *DELAY_LOSS)


def rollup_time_of_day(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Period > hour > minute of scheduled departure, with subtotals and a grand total."""
    totals = with_role(
        fact.groupBy("dep_time_key").agg(_count("flights"), _minutes("dep_delay_mins"), _count_if(F.col("is_delayed"), "delayed")),
        dim_time, "dep_time_key", "time_key",
        {"time_period": "time_period", "hour_number": "hour_number", "minute_number": "minute_number"},
    )
    levels, measures = ["time_period", "hour_number", "minute_number"], ["flights", "dep_delay_mins", "delayed"]
    return rollup_hierarchy(totals, levels, measures).select("grouping_level", *levels, *measures)


def rollup_geography(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Origin state > city (within its state) > airport, with subtotals and a grand total."""
    totals = with_role(
        fact.groupBy("origin_airport_key").agg(*_flight_delay_loss()), dim_airport, "origin_airport_key", "airport_key",
        {"state": "state", "city": "city", "bk_airport_code": "bk_airport_code"},
    )
    levels = ["state", "city", "bk_airport_code"]
    return rollup_hierarchy(totals, levels, DELAY_LOSS).select("grouping_level", *levels, *DELAY_LOSS)


def with_aircraft(totals: DataFrame, dim_aircraft: DataFrame, *columns: str) -> DataFrame:
    """Join columns of the aircraft version; the dimension grows, so Spark chooses how."""
    d = dim_aircraft.select(F.col("aircraft_key").alias("_ak"), *columns)
    return totals.join(d, F.col("aircraft_key") == F.col("_ak"), "left").drop("_ak")


def rollup_fleet(fact: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Manufacturer > engine type > aircraft version, with subtotals and a grand total."""
    totals = fact.groupBy("aircraft_key").agg(_count("flights"), _minutes("arr_delay_mins"), _minutes("air_time_mins"))
    levels, measures = ["manufacturer", "engine_type", "aircraft_key"], ["flights", "arr_delay_mins", "air_time_mins"]
    totals = with_aircraft(totals, dim_aircraft, "manufacturer", "engine_type")
    return rollup_hierarchy(totals, levels, measures).select("grouping_level", *levels, *measures)


def cube_airline_quarter_engine(
    fact: DataFrame, dim_airline: DataFrame, dim_date: DataFrame, dim_aircraft: DataFrame
) -> DataFrame:
    """All eight subtotal combinations of carrier name, quarter and engine type."""
    dated = with_role(fact, dim_date, "date_key", "date_key", {"calendar_quarter": "calendar_quarter"})
    totals = dated.groupBy("airline_key", "calendar_quarter", "aircraft_key").agg(
        _count("flights"), _sum_money("estimated_financial_loss_usd", "loss_usd"))
    totals = with_aircraft(carrier(totals, dim_airline), dim_aircraft, "engine_type")
    attrs, measures = ["airline_name", "calendar_quarter", "engine_type"], ["flights", "loss_usd"]
    return cube_attributes(totals, attrs, measures).select("grouping_id", *attrs, *measures)


def drill_across(
    fact: DataFrame, daily: DataFrame, turn: DataFrame, dim_airline: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Flight, snapshot and turnaround measures side by side per carrier and month.

    Each fact is aggregated to (carrier, year, month) on its own first; the
    small results are then combined with full outer joins.
    """
    keys = ["bk_airline_code", "calendar_year", "month_number"]
    f = calendar(carrier(fact, dim_airline), dim_date).groupBy(*keys).agg(
        _count("flights"), F.sum(F.col("arr_delay_mins").cast("bigint")).alias("arr_delay_mins")
    )
    s = calendar(carrier(daily, dim_airline), dim_date).groupBy(*keys).agg(
        F.sum(F.col("daily_flight_count").cast("bigint")).alias("snapshot_flights"),
        F.sum(F.col("tech_incident_count").cast("bigint")).alias("incidents"),
    )
    t = calendar(carrier(turn, dim_airline), dim_date, "arrival_date_key").groupBy(*keys).agg(
        _count("turnarounds"), F.sum(F.col("turnaround_variance_mins").cast("bigint")).alias("variance_mins")
    )
    joined = f.join(s, keys, "full").join(t, keys, "full")
    return joined.select(
        *keys,
        *[F.col(c).cast("bigint").alias(c) for c in
          ["flights", "arr_delay_mins", "snapshot_flights", "incidents", "turnarounds", "variance_mins"]],
    )


def monthly_flight_totals(fact: DataFrame) -> DataFrame:
    """Flights, delay and loss per carrier, origin airport and month: the level that stored summaries are derived from."""
    month = (F.col("date_key") / 100).cast("int").alias("month_key")
    return fact.groupBy("airline_key", "origin_airport_key", month).agg(*_flight_delay_loss())


def flight_grouping_sets(
    totals: DataFrame, dim_airline: DataFrame, dim_airport: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Flight summaries for the grouping sets (carrier), (origin state), (month), (carrier, month), (), from monthly totals."""
    months = dim_date.select((F.col("date_key") / 100).cast("int").alias("month_key"), "month_number").distinct()
    star = with_role(totals, dim_airline, "airline_key", "airline_key", {"bk_airline_code": "bk_airline_code"})
    star = with_role(star, dim_airport, "origin_airport_key", "airport_key", {"state": "origin_state"})
    star = with_role(star, months, "month_key", "month_key", {"month_number": "month_number"})
    attrs = ["bk_airline_code", "origin_state", "month_number"]
    sets = [["bk_airline_code"], ["origin_state"], ["month_number"], ["bk_airline_code", "month_number"], []]
    return summarise_grouping_sets(star, attrs, sets, DELAY_LOSS).select("grouping_id", *attrs, *DELAY_LOSS)
