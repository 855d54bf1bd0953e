"""Readers of delimited and padded registry files, the error budget, and table writers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aeroledger.operators import dimensions as D
from aeroledger.sources.raw import RAW_SCHEMAS, read_delimited, read_registry_text, read_with_error_budget
from aeroledger.sources.sinks import RejectBudgetExceeded, freeze, overwrite_partitions, replace_table


def write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="aeroledger-src-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_delimited_reads_text_by_position(spark):
    # Made-up carrier extract lines.
    path = write("IATA_CODE,AIRLINE\nAA, Alpha Air \n BB,Béta Lines\n", "airlines.csv")
    from pyspark.sql import types as T

    schema = T.StructType([RAW_SCHEMAS["airlines"]["iata_code"], RAW_SCHEMAS["airlines"]["airline_name"]])
    rows = [tuple(r) for r in read_delimited(spark, path, schema).collect()]
    assert rows == [("AA", " Alpha Air "), (" BB", "Béta Lines")]


def test_error_budget(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    path = write("a,b\n1,2\nx,3\n4,5\ny,z\n", "f.csv")
    good, bad = read_with_error_budget(spark, path, schema, max_errors=2)
    assert sorted(tuple(r) for r in good.collect()) == [(1, 2), (4, 5)]
    assert bad.count() == 2
    with pytest.raises(RejectBudgetExceeded):
        read_with_error_budget(spark, path, schema, max_errors=1)


def test_registry_text_keeps_padding_and_drops_trailing_field(spark):
    # Made-up registry lines: space-padded fields, each line ending in a comma.
    path = write("N-NUMBER,MFR MDL CODE,YEAR MFR,\n100  ,2760404,    ,\n5838 ,1648015,2007,\n", "MASTER.txt")
    df = read_registry_text(spark, path, ["n_number", "mfr_mdl_code", "year_mfr"])
    assert df.columns == ["n_number", "mfr_mdl_code", "year_mfr"]
    assert sorted(tuple(r) for r in df.collect()) == [("100  ", "2760404", "    "), ("5838 ", "1648015", "2007")]


def test_partition_overwrite_touches_only_given_partitions(spark):
    path = tempfile.mkdtemp(prefix="aeroledger-tbl-") + "/t"
    base = spark.createDataFrame([(1, 201501, "a"), (2, 201502, "b")], "id int, month_key int, v string")
    replace_table(base, path, ["month_key"])
    overwrite_partitions(spark.createDataFrame([(3, 201502, "c")], "id int, month_key int, v string"), path,
                         ["month_key"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("id", "month_key", "v").collect())
    assert got == [(1, 201501, "a"), (3, 201502, "c")]
    assert freeze(base).count() == 2


def test_type1_merge_with_compared_columns(spark):
    unk = D.unknown_airport(spark)
    first = spark.createDataFrame(
        [("AAA", "Old Name", "City", "TX", 1.0, 2.0)],
        "bk_airport_code string, airport_name string, city string, state string, latitude double, longitude double",
    ).select("bk_airport_code", "airport_name", "city", "state",
             F.col("latitude").cast("decimal(8,4)").alias("latitude"),
             F.col("longitude").cast("decimal(9,4)").alias("longitude"))
    attrs = ["airport_name", "city", "state", "latitude", "longitude"]
    d1 = D.scd1_merge(unk, first, "airport_key", "bk_airport_code", attrs, unk)
    renamed = first.withColumn("airport_name", F.lit("New Name"))
    kept = D.scd1_merge(d1, renamed, "airport_key", "bk_airport_code", attrs, unk, compare=["latitude", "longitude"])
    assert kept.filter("airport_key = 1").first().airport_name == "Old Name"
    moved = renamed.withColumn("latitude", F.lit(3.0).cast("decimal(8,4)"))
    upd = D.scd1_merge(d1, moved, "airport_key", "bk_airport_code", attrs, unk, compare=["latitude", "longitude"])
    row = upd.filter("airport_key = 1").first()
    assert (row.airport_name, float(row.latitude)) == ("New Name", 3.0)


def test_padded_registry_record_end_to_end(spark):
    import datetime as dt

    from aeroledger.operators import registry

    # Made-up registry and model-list lines, padded as the registry files are.
    master_path = write("N-NUMBER,MFR MDL CODE,YEAR MFR,TYPE ENGINE,\n100  ,9999999,    ,5 ,\n200  ,1234567,1999,4 ,\n",
                        "MASTER.txt")
    models_path = write("CODE,MFR,MODEL,NO-ENG,NO-SEATS,\n1234567,ACME AERO   ,JET-1   ,02,150,\n", "ACFTREF.txt")
    master = read_registry_text(spark, master_path, ["n_number", "mfr_mdl_code", "year_mfr", "type_engine"])
    master = master.withColumn("extract_date", F.lit(dt.date(2015, 1, 1)))
    models = read_registry_text(spark, models_path, ["code", "mfr", "model", "no_eng", "no_seats"])
    out = registry.enrich_registry(registry.registry_issue(master, dt.date(2015, 1, 1)), models)
    got = {r.tail_number: (r.manufacturer, r.model_name, r.year_manufactured, r.engine_type, r.no_engines, r.no_seats)
           for r in out.collect()}
    assert got == {"N100": (None, None, None, "Turbo-fan", None, None),
                   "N200": ("ACME AERO", "JET-1", 1999, "Turbo-jet", 2, 150)}
