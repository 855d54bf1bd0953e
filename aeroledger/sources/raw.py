"""Raw extract readers with declared, all-text schemas.

Extracts arrive either as Parquet tables (one per source) or as the original
delimited text files. Either way every business field is read as text with a
declared schema, so nothing is inferred and cleansing decides what parses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S) for n in names]


FLIGHT_TEXT_FIELDS = [
    "flight_year", "flight_month", "flight_day", "day_of_week", "airline_code", "flight_number",
    "tail_number", "origin_airport", "destination_airport", "scheduled_departure", "departure_time",
    "departure_delay", "taxi_out", "wheels_off", "scheduled_time", "elapsed_time", "air_time",
    "distance", "wheels_on", "taxi_in", "scheduled_arrival", "arrival_time", "arrival_delay",
    "diverted", "cancelled", "cancellation_reason", "air_system_delay", "security_delay",
    "airline_delay", "late_aircraft_delay", "weather_delay",
]

# Fields of the public aircraft registry's files, in file order.
REGISTRY_FIELDS = [
    "n_number", "serial_number", "mfr_mdl_code", "eng_mfr_mdl", "year_mfr", "type_registrant", "registrant_name",
    "street", "street2", "city", "state", "zip_code", "region", "county", "country", "last_action_date",
    "cert_issue_date", "certification", "type_aircraft", "type_engine", "status_code", "mode_s_code", "fract_owner",
    "air_worth_date", "other_names_1", "other_names_2", "other_names_3", "other_names_4", "other_names_5",
    "expiration_date", "unique_id", "kit_mfr", "kit_model", "mode_s_code_hex",
]
MODEL_FIELDS = [
    "code", "mfr", "model", "type_acft", "type_eng", "ac_cat", "build_cert_ind", "no_eng", "no_seats", "ac_weight",
    "speed", "tc_data_sheet", "tc_data_holder",
]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "airlines": T.StructType(
        _text("iata_code", "airline_name") + [T.StructField("extract_date", T.DateType())]
    ),
    "airports": T.StructType(
        _text("iata_code", "airport_name", "city", "state", "country", "latitude", "longitude")
        + [T.StructField("extract_date", T.DateType())]
    ),
    "aircraft_models": T.StructType(
        _text("code", "mfr", "model", "type_acft", "type_eng", "ac_cat", "build_cert_ind",
              "no_eng", "no_seats", "ac_weight", "speed")
    ),
    "aircraft_master": T.StructType(
        _text("n_number", "serial_number", "mfr_mdl_code", "eng_mfr_mdl", "year_mfr",
              "type_registrant", "registrant_name", "city", "state", "type_aircraft",
              "type_engine", "status_code", "mode_s_code_hex", "cert_issue_date")
        + [T.StructField("unique_id", T.LongType()), T.StructField("extract_date", T.DateType())]
    ),
    "flights": T.StructType(
        [T.StructField("flight_id", T.LongType())]
        + _text(*FLIGHT_TEXT_FIELDS)
        + [T.StructField("created_date", T.TimestampNTZType()),
           T.StructField("updated_date", T.TimestampNTZType())]
    ),
}


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract stored as Parquet (`<source_dir>/<name>.parquet`) with its declared schema."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a comma-separated UTF-8 file with one header row, fields by position as text."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("lineSep", "\n")
        .csv(path)
    )


def read_with_error_budget(
    spark: SparkSession, path: str, schema: T.StructType, max_errors: int = 2000
) -> tuple[DataFrame, DataFrame]:
    """Read a delimited file, splitting malformed lines off; fail beyond `max_errors` of them.

    Returns (good rows, malformed rows). The parse is written once to the shared
    folder (Spark does not query the corrupt-record column of a raw file on its
    own); malformed rows are counted from it before the good rows are used.
    """
    from aeroledger.sources.sinks import RejectBudgetExceeded, freeze

    corrupt = "_corrupt_record"
    with_corrupt = T.StructType(schema.fields + [T.StructField(corrupt, _S)])
    df = (
        spark.read.schema(with_corrupt)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt)
        .csv(path)
    )
    df = freeze(df, "parsed")
    bad = df.filter(F.col(corrupt).isNotNull()).select(corrupt)
    n_bad = bad.count()
    if n_bad > max_errors:
        raise RejectBudgetExceeded(f"{n_bad} malformed rows exceed the budget of {max_errors}")
    good = df.filter(F.col(corrupt).isNull()).drop(corrupt)
    return good, bad


def read_registry_text(spark: SparkSession, path: str, field_names: list[str]) -> DataFrame:
    """Read a space-padded registry file whose lines end in a comma.

    The trailing comma yields one spare empty field, which is dropped; padding is
    kept so cleansing sees the text as delivered. Quotes carry no meaning there.
    """
    schema = T.StructType([T.StructField(n, _S) for n in field_names] + [T.StructField("_spare", _S)])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.drop("_spare")
