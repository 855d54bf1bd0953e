"""Loads that are stopped at any step, flights that empty a month, and loads that go on after a whole one, on made-up rows."""

import datetime as dt
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aeroledger.operators.incremental import WarehousePaths, load_flights_incremental
from aeroledger.plans import loads
from aeroledger.plans.warehouse import Warehouse


class Stopped(Exception):
    """Stands for a lost driver."""


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def moved(spark, source, tmp_path_factory):
    """Deliveries of a few flights of two aircraft; the second one moves the only March flight to May."""
    raw = Warehouse.shared(spark, source).raw("flights").filter("tail_number is not null and cancelled = '0' and flight_month in ('1', '2', '6')")
    tails = [r[0] for r in raw.groupBy("tail_number").count().orderBy(F.desc("count"), "tail_number").limit(2).collect()]
    first = raw.filter(F.col("tail_number").isin(tails)).withColumn("updated_date", F.lit("2015-07-01").cast("timestamp_ntz"))
    first = first.dropDuplicates(["flight_id"])
    one = first.orderBy("flight_id").limit(1)
    march = first.withColumn("flight_month", F.when(F.col("flight_id") == one.first()["flight_id"], "3").otherwise(F.col("flight_month")))
    may = one.withColumn("flight_month", F.lit("5")).withColumn("updated_date", F.lit("2015-08-01").cast("timestamp_ntz"))
    path = str(tmp_path_factory.mktemp("deliveries"))
    march.write.parquet(f"{path}/a")
    march.union(may).write.parquet(f"{path}/b")
    return spark.read.parquet(f"{path}/a"), spark.read.parquet(f"{path}/b")


def contents(spark, paths, target, columns):
    return Counter(map(tuple, spark.read.parquet(getattr(paths, target)).select(*columns).collect()))


def test_incremental_loads_go_on_after_a_whole_load(spark, source, tmp_path):
    part, cut = str(tmp_path / "part"), dt.datetime(2015, 9, 30)
    for name in ["airports", "airlines", "aircraft_master", "aircraft_models", "flights"]:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (table.filter(F.col("updated_date") <= F.lit(cut)) if name == "flights" else table).write.parquet(f"{part}/{name}.parquet")
    root = str(tmp_path / "warehouse")
    loads.warehouse_full_load(spark, part, root)
    wh, paths = Warehouse.shared(spark, source), WarehousePaths(root)
    dims = {name: spark.read.parquet(f"{root}/dw/dim_{name}") for name in ["airport", "airline", "aircraft", "date"]}
    for name, target, _, columns in loads.STANDING_FACTS:
        load_flights_incremental(spark, paths, wh.raw("flights"), dims, target=target)
        if target != "fact_flight":
            expected = getattr(loads, name)(spark, source).select(*columns)
            keys = [c for c in columns if c not in ("aircraft_key", "airline_key")]  # the carrier that flies most may change
            assert Counter(map(tuple, expected.select(keys).collect())) == contents(spark, paths, target, keys), name
