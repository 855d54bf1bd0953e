"""Hand-made cases for keys of large loads, checks that must find violations, number parsing and emptied months."""

from pyspark.sql import functions as F

from aeroledger.functions.columns import parse_number
from aeroledger.operators.dimensions import assign_surrogate_keys
from aeroledger.operators.quality import check_scd2, profile_columns_approx
from aeroledger.operators.reports import asset_health_correlation


def test_surrogate_keys_of_many_rows_are_whole_and_in_order(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = spark.range(300_000).select(F.format_string("N%06d", "id").alias("tail"), F.repeat(F.lit("x"), 40).alias("owner"))
        keyed = assign_surrogate_keys(rows, ["tail"], "key", 0)
        right = keyed.where(F.col("tail") == F.format_string("N%06d", F.col("key") - 1))
        assert (keyed.count(), right.count(), keyed.select("key").distinct().count()) == (300_000,) * 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_history_check_finds_planted_violations(spark):
    dim = spark.sql("""
        select * from values
            (1, 'N1', date'2015-01-01', cast(null as date), true),
            (2, 'N1', date'2015-02-01', cast(null as date), true),
            (3, 'N2', date'2015-01-01', date'2015-01-31', false),
            (4, 'N2', date'2015-03-01', date'9999-12-31', true)
        as t(aircraft_key, bk_tail_number, valid_from, valid_to, is_active)""")
    found = {r["check_name"]: r["violations"] for r in check_scd2(dim).collect()}
    assert found["active_without_end"] == 2
    assert found["active_count"] == 1
    assert found["gap"] == 1


def test_approximate_profile_of_an_empty_table_lists_its_columns(spark):
    rows = profile_columns_approx(spark.createDataFrame([], "a int, b string"), ["a", "b"]).collect()
    assert sorted((r["column_name"], r["rows"], r["approx_distinct"], r["missing_count"]) for r in rows) == [("a", 0, 0, 0), ("b", 0, 0, 0)]


def test_correlation_without_variance_is_null(spark):
    daily = spark.createDataFrame([(1, 60, 2), (2, 90, 2)], "aircraft_key int, daily_air_time int, tech_incident_count int")
    dim = spark.createDataFrame([(1, 2000), (2, 2005)], "aircraft_key int, year_manufactured int")
    row = asset_health_correlation(daily, dim).first().asDict()
    assert [v for name, v in row.items() if name.endswith("corr")] == [None, None], row


def test_only_decimal_numbers_parse(spark):
    texts = ["5d", "0x1p3", "NaN", "Infinity", " -4.5 ", "+3", ".5", "1e2", ""]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(parse_number("t", "double")).collect()
    assert [r[0] for r in got] == [None, None, None, None, -4.5, 3.0, 0.5, 100.0, None]


def test_white_space_around_numbers(spark):
    texts = [" \r12 \r", "12\n", "12\r\n", "12\n ", "12 \n", "\t12", "12\t", "1 2", "\r", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(parse_number("t", "int"))
    assert [r[0] for r in got.collect()] == [12, 12, 12, 12, None, None, None, None, None, None]
    # Trimming took longer than all other work on a wide table of numbers.
    assert "trim" not in got._jdf.queryExecution().optimizedPlan().toString().lower()
