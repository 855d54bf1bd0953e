"""Merging new extracts into standing dimensions, and the arrival delay forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeroledger.operators import cleanse, dimensions
from aeroledger.operators.delay_forecast import predict_arrival_delay
from aeroledger.plans import analytics, dims
from aeroledger.plans.warehouse import Warehouse


def test_merge_logs_overwritten_and_inserted_values(spark):
    schema = "iata_code string, airport_name string, city string, state string, country string, latitude string, longitude string, extract_date date"
    old, new = dt.date(2015, 1, 1), dt.date(2015, 7, 1)
    # Made-up extracts: AAA loses its state and moves, BBB is no longer listed, CCC is new.
    rows = [("AAA", "A", "X", "TX", "USA", "1.5", "-97.04", old), ("BBB", "B", "Y", "CA", "USA", "2", "3", old),
            ("AAA ", "A", "X", None, "USA", "1.5", "-97.05", new), ("CCC", "C", None, "NY", "USA", None, "5", new)]
    cleaned = cleanse.clean_airports(spark.createDataFrame(rows, schema))
    before = dimensions.build_dim_airport(cleaned.where(F.col("extract_date") == F.lit(old)))
    after = dimensions.merge_airport(before, cleaned.where(F.col("extract_date") == F.lit(new)))
    log = dimensions.merge_changes(before, after, "airport", "airport_key", "bk_airport_code", dimensions.AIRPORT_ATTRS)
    assert sorted(map(tuple, log.collect()), key=lambda r: r[1:3]) == [
        ("airport", "AAA", "longitude", "updated", 1, "-97.0400", "-97.0500"), ("airport", "AAA", "state", "updated", 1, "TX", None),
        ("airport", "CCC", "airport_name", "inserted", 3, None, "C"), ("airport", "CCC", "city", "inserted", 3, None, None),
        ("airport", "CCC", "latitude", "inserted", 3, None, None), ("airport", "CCC", "longitude", "inserted", 3, None, "5.0000"),
        ("airport", "CCC", "state", "inserted", 3, None, "NY")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_dimensions_equal_a_build_from_all_extracts(spark, data_root, tmp_path, folder):
    source = f"{data_root}/{folder}"
    assert dims.merge_dimension_extracts(spark, source, str(tmp_path)).count() > 0
    for name, built in [("airport", dims.load_dim_airport(spark, source)), ("airline", dims.load_dim_airline(spark, source))]:
        stored = spark.read.parquet(f"{tmp_path}/dw/dim_{name}").select(built.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, built.collect()))
    assert dims.merge_dimension_extracts(spark, source, str(tmp_path)).count() == 0


def test_forecast_beats_the_departure_delay_and_reads_nothing_later(spark, data_root):
    source = f"{data_root}/sf0.01"
    out = analytics.predict_arrival_delay(spark, source).toPandas()
    flights = Warehouse.shared(spark, source).typed_flights
    left = flights.select("flight_id", "departure_delay").toPandas()
    both = out.merge(left, on="flight_id")
    error = (both.arrival_delay - both.predicted_delay).abs().mean()
    assert len(both) == len(out) > 1000 and error <= 0.7 * (both.arrival_delay - both.departure_delay).abs().mean()
    later = F.col("flight_month") >= 10
    changed = flights.withColumns({c: F.when(later, F.col(c) + 7).otherwise(F.col(c)) for c in ["arrival_delay", "air_time", "weather_delay"]})
    again = predict_arrival_delay(changed, analytics.FORECAST_FROM).toPandas()
    assert (out.set_index("flight_id").predicted_delay - again.set_index("flight_id").predicted_delay).abs().max() < 1e-6


def test_forecast_without_past_flights(spark, data_root):
    flights = Warehouse.shared(spark, f"{data_root}/sf0.01").typed_flights.where("flight_month = 12")
    assert predict_arrival_delay(flights, analytics.FORECAST_FROM).where("predicted_delay is null").count() == 0
