"""Loads the operational tables from the original text files of carriers, airports, flights and the aircraft registry."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroledger.operators import cleanse, registry
from aeroledger.operators.incremental import enforce_reject_budget
from aeroledger.operators.quality import profile_columns
from aeroledger.sources.raw import FLIGHT_TEXT_FIELDS, MODEL_FIELDS, REGISTRY_FIELDS, read_delimited, read_registry_text
from aeroledger.sources.sinks import new_run_dir, replace_table

# Columns that the text files don't carry.
NOT_IN_FILES = ["flight_id", "extract_date", "created_date", "updated_date"]


def _text_file(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    return read_delimited(spark, path, T.StructType([T.StructField(f, T.StringType()) for f in fields]))


def load_text_files(spark: SparkSession, folder: str, issue: dt.date, root: str | None = None) -> DataFrame:
    """Writes typed tables of airlines, airports, flights and aircraft under `root`; returns how full each column is.

    `folder` holds airlines.csv, airports.csv, flights.csv, MASTER.txt and
    ACFTREF.txt of one `issue`. Every flight line is a flight of its own. Lines
    without a valid year go to a quarantine table; too many of them fail the load.
    """
    root = root or new_run_dir(spark, "text-files")
    issued = F.lit(issue).alias("extract_date")
    airlines = _text_file(spark, f"{folder}/airlines.csv", ["iata_code", "airline_name"]).select("*", issued)
    airports = _text_file(spark, f"{folder}/airports.csv", [
        "iata_code", "airport_name", "city", "state", "country", "latitude", "longitude"]).select("*", issued)
    lines = _text_file(spark, f"{folder}/flights.csv", FLIGHT_TEXT_FIELDS).withColumns(
        {c: F.lit(None) for c in ["flight_id", "created_date", "updated_date"]})
    master = read_registry_text(spark, f"{folder}/MASTER.txt", REGISTRY_FIELDS).select("*", issued)
    models = read_registry_text(spark, f"{folder}/ACFTREF.txt", MODEL_FIELDS)

    def written(name: str, table: DataFrame) -> DataFrame:
        replace_table(table.drop(*NOT_IN_FILES), f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    rejected = written("flights_rejected", enforce_reject_budget(lines)).count()
    flights = written("flights", cleanse.type_flights(lines).filter(F.col("flight_year").isNotNull()))
    tables = {
        "airlines": written("airlines", cleanse.load_airlines(airlines)),
        "airports": written("airports", cleanse.load_airports(airports)),
        "aircraft": written("aircraft", registry.load_aircraft_registry(master, models, flights, issue)),
        "flights": flights,
    }
    profiles = [
        profile_columns(table, dict(table.dtypes)).select(
            F.lit(name).alias("table_name"), "column_name", F.col("rows").alias("rows_loaded"),
            F.lit(rejected if name == "flights" else 0).cast("bigint").alias("rows_rejected"),
            (F.col("rows") - F.col("missing_count")).alias("filled"), "distinct_values")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
