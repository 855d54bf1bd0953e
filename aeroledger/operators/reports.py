"""Dashboard reports: delay cost, delay causes, fleet activity, turnarounds, punctuality, asset health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.operators.cube import calendar, carrier, with_role
from aeroledger.operators.dimensions import UNKNOWN_KEY

# Delay causes shown per carrier, with the fact column holding their minutes.
DELAY_CAUSES = [
    ("Weather", "weather_delay_mins"),
    ("Carrier", "carrier_delay_mins"),
    ("NAS", "nas_delay_mins"),
    ("Late Aircraft", "late_aircraft_delay_mins"),
]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def loss_by_state(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Origin states ranked by total delay loss (largest first, ties by state)."""
    star = with_role(fact, dim_airport, "origin_airport_key", "airport_key", {"state": "state"})
    per_state = star.groupBy("state").agg(
        F.sum("estimated_financial_loss_usd").cast("decimal(22,2)").alias("loss_usd"),
        F.sum(F.col("arr_delay_mins").cast("bigint")).alias("arr_delay_mins"),
        F.count(F.lit(1)).cast("bigint").alias("flights"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("loss_usd"), F.asc("state")))
    return per_state.select("state", "loss_usd", "arr_delay_mins", "flights", rank.cast("int").alias("loss_rank"))


def delay_causes_by_airline(fact: DataFrame, dim_airline: DataFrame) -> DataFrame:
    """Minutes per carrier and cause (security left out) and each cause's share of the four."""
    star = carrier(fact, dim_airline)
    sums = star.groupBy("bk_airline_code", "airline_name").agg(
        *[F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).alias(name) for name, c in DELAY_CAUSES]
    )
    stack = "stack({n}, {pairs}) as (cause, minutes)".format(
        n=len(DELAY_CAUSES), pairs=", ".join(f"'{name}', `{name}`" for name, _ in DELAY_CAUSES)
    )
    total = sum(F.col(f"`{name}`") for name, _ in DELAY_CAUSES)
    long = sums.withColumn("_total", total).selectExpr("bk_airline_code", "airline_name", "_total", stack)
    return long.select(
        "bk_airline_code",
        "airline_name",
        "cause",
        F.col("minutes").cast("bigint").alias("minutes"),
        _ratio(F.col("minutes"), F.col("_total")).alias("share"),
    )


def monthly_fleet_activity(daily: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Flights, carrier delay, air time and active known aircraft per calendar month."""
    star = calendar(daily, dim_date)
    return star.groupBy("calendar_year", "month_number").agg(
        F.first("month_name").alias("month_name"),
        F.sum(F.col("daily_flight_count").cast("bigint")).alias("flights"),
        F.sum(F.col("daily_delay_mins_total").cast("bigint")).alias("delay_mins"),
        F.sum(F.col("daily_air_time").cast("bigint")).alias("air_time_mins"),
        F.count_distinct(F.when(F.col("aircraft_key") != UNKNOWN_KEY, F.col("aircraft_key")))
        .cast("bigint")
        .alias("aircraft"),
    )


def top_turnaround_cities(turn: DataFrame, dim_airport: DataFrame, k: int = 10) -> DataFrame:
    """The k (state, city) pairs with the largest summed turnaround variance."""
    star = with_role(turn, dim_airport, "airport_key", "airport_key", {"state": "state", "city": "city"})
    per_city = star.groupBy("state", "city").agg(
        F.sum(F.col("turnaround_variance_mins").cast("bigint")).alias("variance_mins"),
        F.count(F.lit(1)).cast("bigint").alias("turnarounds"),
    )
    order = [F.desc("variance_mins"), F.asc("state"), F.asc("city")]
    top = per_city.orderBy(*order).limit(k)
    return top.select(
        "state", "city", "variance_mins", "turnarounds", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )


def on_time_performance(fact: DataFrame, dim_airline: DataFrame) -> DataFrame:
    """Per carrier: on-time (neither delayed nor cancelled), delayed and cancelled counts and rates."""
    star = carrier(fact, dim_airline)
    counts = star.groupBy("bk_airline_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        F.count_if(~F.col("is_delayed") & ~F.col("is_cancelled")).cast("bigint").alias("on_time"),
        F.count_if(F.col("is_delayed")).cast("bigint").alias("delayed"),
        F.count_if(F.col("is_cancelled")).cast("bigint").alias("cancelled"),
    )
    return counts.select(
        "bk_airline_code", "flights", "on_time", "delayed", "cancelled",
        *[_ratio(F.col(c), F.col("flights")).alias(f"{c}_rate") for c in ["on_time", "delayed", "cancelled"]],
    )


def _with_aircraft(daily: DataFrame, dim_aircraft: DataFrame, cols: list[str]) -> DataFrame:
    d = dim_aircraft.select(F.col("aircraft_key").alias("_ak"), *cols)
    return daily.join(d, F.col("aircraft_key") == F.col("_ak"), "left").drop("_ak")


def asset_health_by_band(daily: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Technical incident rate by age band and engine type (unknown aircraft: 'Unknown', 'Unknown')."""
    star = _with_aircraft(daily, dim_aircraft, ["aircraft_age_band", "engine_type"])
    counts = star.groupBy("aircraft_age_band", "engine_type").agg(
        F.count_distinct("aircraft_key").cast("bigint").alias("aircraft"),
        F.sum(F.col("daily_flight_count").cast("bigint")).alias("flights"),
        F.sum(F.col("tech_incident_count").cast("bigint")).alias("incidents"),
    )
    return counts.withColumn("incident_rate", _ratio(F.col("incidents"), F.col("flights")))


def _corr_or_null(x: str, y: str) -> Column:
    """Correlation over the rows that have both values; null for fewer than two or without variance."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    a, b = F.when(both, F.col(x)), F.when(both, F.col(y))
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


def asset_health_correlation(daily: DataFrame, dim_aircraft: DataFrame, as_of_year: int = 2015) -> DataFrame:
    """Pearson correlation of aircraft age and of flight hours with technical incidents."""
    per_aircraft = (
        daily.filter(F.col("aircraft_key") != UNKNOWN_KEY)
        .groupBy("aircraft_key")
        .agg(
            (F.sum(F.col("daily_air_time").cast("bigint")) / F.lit(60.0)).alias("hours"),
            F.sum(F.col("tech_incident_count").cast("bigint")).cast("double").alias("incidents"),
        )
    )
    star = _with_aircraft(per_aircraft, dim_aircraft, ["year_manufactured"]).withColumn(
        "age", (F.lit(as_of_year) - F.col("year_manufactured")).cast("double")
    )
    return star.agg(
        _corr_or_null("age", "incidents").alias("age_incident_corr"),
        F.count(F.when(F.col("age").isNotNull(), F.lit(1))).cast("bigint").alias("age_pairs"),
        _corr_or_null("hours", "incidents").alias("hours_incident_corr"),
        F.count(F.when(F.col("hours").isNotNull(), F.lit(1))).cast("bigint").alias("hours_pairs"),
    )


def hub_bottlenecks(turn: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Mean turnaround minutes and bottleneck share per airport code ('UNK' for unknown)."""
    star = with_role(turn, dim_airport, "airport_key", "airport_key", {"bk_airport_code": "bk_airport_code"})
    counts = star.groupBy("bk_airport_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("turnarounds"),
        F.avg("actual_turnaround_mins").alias("mean_actual_mins"),
        F.count_if(F.col("is_bottleneck")).cast("bigint").alias("bottlenecks"),
    )
    return counts.withColumn("bottleneck_share", _ratio(F.col("bottlenecks"), F.col("turnarounds")))


def aircraft_utilisation(daily: DataFrame, dim_aircraft: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per known aircraft version and month: days flown, flights, air minutes, flown hours and incidents."""
    star = calendar(daily.filter(F.col("aircraft_key") != UNKNOWN_KEY), dim_date)
    per = star.groupBy("aircraft_key", "calendar_year", "month_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("days_flown"),
        F.sum(F.col("daily_flight_count").cast("bigint")).alias("flights"),
        F.sum(F.col("daily_air_time").cast("bigint")).alias("air_time_mins"),
        F.sum(F.col("tech_incident_count").cast("bigint")).alias("incidents"),
    )
    tails = dim_aircraft.select(F.col("aircraft_key").alias("_ak"), "bk_tail_number")
    return per.join(tails, F.col("aircraft_key") == F.col("_ak"), "left").select(
        "aircraft_key", "bk_tail_number", "calendar_year", "month_number", "days_flown", "flights", "air_time_mins",
        F.round(F.col("air_time_mins").cast("decimal(20,0)") / F.lit(60), 2).cast("decimal(12,2)").alias("flown_hours"),
        "incidents",
    )


def carrier_hub_turnarounds(turn: DataFrame, dim_airport: DataFrame, dim_airline: DataFrame) -> DataFrame:
    """Mean turnaround and bottleneck share per (carrier, airport), to separate hub effects from carriers."""
    star = with_role(turn, dim_airport, "airport_key", "airport_key", {"bk_airport_code": "bk_airport_code"})
    star = with_role(star, dim_airline, "airline_key", "airline_key", {"bk_airline_code": "bk_airline_code"})
    counts = star.groupBy("bk_airline_code", "bk_airport_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("turnarounds"),
        F.avg("actual_turnaround_mins").alias("mean_actual_mins"),
        F.count_if(F.col("is_bottleneck")).cast("bigint").alias("bottlenecks"),
    )
    return counts.withColumn("bottleneck_share", _ratio(F.col("bottlenecks"), F.col("turnarounds")))
