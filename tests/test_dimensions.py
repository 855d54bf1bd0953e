"""Dimension merges: stable keys, type 1 overwrite, type 2 versions, the mixed rule and placeholders."""

import datetime as dt

from pyspark.sql import functions as F

from aeroledger.operators import dimensions as D
from aeroledger.operators.lookups import lookup_as_of, lookup_active
from aeroledger.operators.quality import check_scd2

SRC_SCHEMA = ("bk_tail_number string, manufacturer string, model_name string, year_manufactured smallint, "
              "aircraft_age_band string, engine_type string, airline_owner string")


def aircraft(spark, rows):
    """Registry rows shaped as dimension attributes; the tails and makers are made up for the tests."""
    return spark.createDataFrame(rows, SRC_SCHEMA)


def test_surrogate_keys_follow_order_across_partitions(spark):
    df = spark.range(0, 997).select(F.format_string("K%05d", (F.col("id") * 7919) % 997).alias("code")).repartition(7)
    keyed = D.assign_surrogate_keys(df, ["code"], "k", 40).collect()
    by_code = sorted((r.code, r.k) for r in keyed)
    assert [k for _, k in by_code] == list(range(41, 41 + 997))


def test_scd1_merge_keeps_keys_and_is_repeatable(spark):
    unk = D.unknown_airline(spark)
    e1 = spark.createDataFrame([("BB", "Bee", dt.date(2015, 1, 1)), ("AA", "Ay", dt.date(2015, 1, 1))],
                               "iata_code string, airline_name string, extract_date date")
    e2 = spark.createDataFrame([("AA", "Ay Two", dt.date(2015, 7, 1)), ("CC", "Cee", dt.date(2015, 7, 1))],
                               "iata_code string, airline_name string, extract_date date")
    d1 = D.merge_airline(unk, e1)
    d2 = D.merge_airline(d1, e2)
    d3 = D.merge_airline(d2, e2)
    rows = sorted(tuple(r) for r in d2.collect())
    assert rows == [(-1, "UN", "Unknown Airline"), (1, "AA", "Ay Two"), (2, "BB", "Bee"), (3, "CC", "Cee")]
    assert sorted(tuple(r) for r in d3.collect()) == rows


def test_scd2_engine_change_opens_a_version(spark):
    unk = D.unknown_aircraft(spark)
    first = aircraft(spark, [("N101DA", "BOEING", "737", 2000, ">15", "Turbo-jet", "AA")])
    second = aircraft(spark, [("N101DA", "BOEING", "737", 2000, ">15", "Turbo-fan (New)", "AA")])
    d1 = D.scd2_merge(unk, first, dt.date(2015, 1, 1))
    d2 = D.scd2_merge(d1, second, dt.date(2015, 7, 1))
    versions = sorted((r.aircraft_key, r.engine_type, r.valid_from, r.valid_to, r.is_active)
                      for r in d2.filter("aircraft_key > 0").collect())
    assert versions == [
        (1, "Turbo-jet", dt.date(1900, 1, 1), dt.date(2015, 6, 30), False),
        (2, "Turbo-fan (New)", dt.date(2015, 7, 1), dt.date(9999, 12, 31), True),
    ]
    again = D.scd2_merge(d2, second, dt.date(2015, 7, 1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, d2.collect()))
    days = spark.createDataFrame([("N101DA", dt.date(2015, 6, 30)), ("N101DA", dt.date(2015, 7, 1))],
                                 "tail string, d date")
    got = sorted((r.d, r.k) for r in lookup_as_of(days, d2, "tail", F.col("d"), "k", True).collect())
    assert got == [(dt.date(2015, 6, 30), 1), (dt.date(2015, 7, 1), 2)]
    assert {r.k for r in lookup_active(days, d2, "tail", "k").collect()} == {2}
    assert {r.check_name: r.violations for r in check_scd2(d2).collect()} == {
        "active_without_end": 0, "active_count": 0, "overlap": 0, "gap": 0, "open_not_last": 0}


def test_model_change_versions_in_type2_but_overwrites_in_mixed_rule(spark):
    unk = D.unknown_aircraft(spark)
    first = aircraft(spark, [("N1", "BOEING", "737", 2005, "5-15", "Turbo-fan", "AA")])
    second = aircraft(spark, [("N1", "AIRBUS", "A320", 2012, "<5", "Turbo-fan", "AA")])
    t2 = D.scd2_merge(D.scd2_merge(unk, first, dt.date(2015, 1, 1)), second, dt.date(2015, 7, 1))
    assert t2.filter("aircraft_key > 0").count() == 2
    mixed = D.scd_hybrid_merge(D.scd_hybrid_merge(unk, first, dt.date(2015, 1, 1)), second, dt.date(2015, 7, 1))
    rows = mixed.filter("aircraft_key > 0").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.manufacturer, r.model_name, r.year_manufactured, r.aircraft_age_band) == ("AIRBUS", "A320", 2012, "<5")
    owner_change = aircraft(spark, [("N1", "AIRBUS", "A321", 2012, "<5", "Turbo-fan", "BB")])
    both = D.scd_hybrid_merge(mixed, owner_change, dt.date(2015, 9, 1)).filter("aircraft_key > 0").collect()
    assert sorted((x.model_name, x.airline_owner, x.is_active) for x in both) == [
        ("A321", "AA", False), ("A321", "BB", True)]


def test_placeholders_and_resolution(spark):
    unk = D.unknown_aircraft(spark)
    dim = D.scd2_merge(unk, aircraft(spark, [("N1", "B", "737", 2005, "5-15", "Turbo-fan", "AA")]),
                       dt.date(2015, 1, 1))
    flights = spark.createDataFrame([("N1",), ("N9",), ("N9",), (None,), ("N5",)], "tail_number string")
    ph = D.infer_missing_aircraft(dim, flights)
    assert sorted((r.bk_tail_number, r.aircraft_key) for r in ph.collect()) == [("N5", 2), ("N9", 3)]
    full = dim.withColumn("is_inferred", F.lit(False)).unionByName(ph.select(*dim.columns, "is_inferred"))
    assert D.infer_missing_aircraft(full, flights).count() == 0
    src = aircraft(spark, [("N9", "E", "E190", 2010, "5-15", "Turbo-fan", "BB")])
    resolved = D.resolve_inferred_aircraft(full, src).collect()
    assert [(r.bk_tail_number, r.aircraft_key, r.model_name, r.is_inferred) for r in resolved] == [
        ("N9", 3, "E190", False)]


def test_calendar_and_clock(spark):
    dd = D.build_dim_date(spark)
    assert dd.count() == 366 and dd.filter("date_key = -1").count() == 1
    jan4 = dd.filter("date_key = 20150104").first()
    assert (jan4.day_number_of_week, jan4.day_name_of_week, jan4.is_weekend) == (1, "Sunday", True)
    tt = D.build_dim_time(spark)
    assert tt.count() == 1441
    assert {r.time_key: r.time_period for r in tt.filter("time_key in (559, 600, 1200, 1800, 2359)").collect()} == {
        559: "Night", 600: "Morning", 1200: "Afternoon", 1800: "Evening", 2359: "Evening"}


def test_second_change_on_one_day_replaces_that_days_version(spark):
    unk = D.unknown_aircraft(spark)
    first = aircraft(spark, [("N7", "B", "737", 2000, ">15", "Turbo-jet", "AA")])
    morning = aircraft(spark, [("N7", "B", "737", 2000, ">15", "Turbo-fan", "AA")])
    evening = aircraft(spark, [("N7", "B", "737", 2000, ">15", "Turbo-prop", "AA")])
    d = D.scd2_merge(unk, first, dt.date(2015, 1, 1))
    d = D.scd2_merge(d, morning, dt.date(2015, 7, 1))
    d = D.scd2_merge(d, evening, dt.date(2015, 7, 1))
    versions = sorted((r.aircraft_key, r.engine_type, r.valid_from, r.valid_to, r.is_active)
                      for r in d.filter("aircraft_key > 0").collect())
    assert versions == [
        (1, "Turbo-jet", dt.date(1900, 1, 1), dt.date(2015, 6, 30), False),
        (2, "Turbo-prop", dt.date(2015, 7, 1), dt.date(9999, 12, 31), True),
    ]
