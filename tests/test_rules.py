"""Hand-made cases for the column rules, cost metrics, repairs and dominant carriers."""

import datetime as dt
from decimal import Decimal

import pytest

from aeroledger.functions.columns import time_key, timestamp_at
from aeroledger.operators import cleanse, facts, registry
from aeroledger.operators.incremental import enforce_reject_budget
from aeroledger.sources.raw import FLIGHT_TEXT_FIELDS, RAW_SCHEMAS
from aeroledger.sources.sinks import RejectBudgetExceeded


def raw_flights(spark, rows):
    """Raw export rows from dicts of text fields (made up for the test)."""
    base = {f: None for f in FLIGHT_TEXT_FIELDS}
    base.update(flight_year="2015", flight_month="1", flight_day="5", day_of_week="1", airline_code="AA",
                flight_number="1", origin_airport="AAA", destination_airport="BBB", scheduled_departure="800",
                scheduled_arrival="900", distance="100", diverted="0", cancelled="0")
    out = []
    for i, r in enumerate(rows):
        d = dict(base)
        d.update(r)
        ts = d.pop("updated", dt.datetime(2015, 1, 6))
        fid = d.pop("flight_id", i + 1)
        out.append((fid, *[d[f] for f in FLIGHT_TEXT_FIELDS], ts, ts))
    return spark.createDataFrame(out, RAW_SCHEMAS["flights"])


def test_time_keys(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0, 2400, 2359, 960, -5, 2500, 615]], "t int")
    got = [r[0] for r in df.select(time_key("t")).collect()]
    assert got == [-1, 0, 0, 2359, -1, -1, -1, 615]


def test_clock_2400_rolls_to_next_day(spark):
    df = spark.createDataFrame([(dt.date(2015, 12, 31), 2400), (dt.date(2015, 1, 5), 30)], "d date, t int")
    got = [r[0] for r in df.select(timestamp_at("d", "t")).collect()]
    assert got == [dt.datetime(2016, 1, 1, 0, 0), dt.datetime(2015, 1, 5, 0, 30)]


def test_loss_examples(spark):
    raw = raw_flights(spark, [
        {"arrival_delay": "14"}, {"arrival_delay": "15"}, {"arrival_delay": "-10"},
        {"arrival_delay": None, "cancelled": "1"},
    ])
    typed = cleanse.load_flights(raw)
    m = {r.flight_id: r for r in facts.flight_metrics(typed).collect()}
    assert [m[i].estimated_financial_loss_usd for i in (1, 2, 3, 4)] == [
        Decimal("1050.00"), Decimal("1125.00"), Decimal("-750.00"), Decimal("5000.00")]
    assert [m[i].is_delayed for i in (1, 2, 3, 4)] == [False, True, False, False]
    alt = {r.flight_id: r.loss_usd for r in cleanse.delayed_only_loss(typed).collect()}
    assert [alt[i] for i in (1, 2, 3, 4)] == [Decimal("0.00"), Decimal("1113.60"), Decimal("0.00"), Decimal("0.00")]


def test_typing_and_cleaning(spark):
    raw = raw_flights(spark, [
        {"departure_time": "0", "weather_delay": "12\r", "tail_number": "  ", "airline_code": " aa "},
        {"flight_year": "abcd"},
        {"flight_id": 3, "arrival_delay": "5", "updated": dt.datetime(2015, 1, 6)},
        {"flight_id": 3, "arrival_delay": "25", "updated": dt.datetime(2015, 2, 6)},
        {"flight_id": 3, "arrival_delay": "25", "updated": dt.datetime(2015, 2, 6)},
    ])
    typed = {r.flight_id: r for r in cleanse.load_flights(raw).collect()}
    assert set(typed) == {1, 3}
    assert typed[1].departure_time is None and typed[1].weather_delay == 12.0
    assert typed[1].tail_number is None and typed[1].airline_code == "AA"
    assert typed[3].arrival_delay == 25.0
    assert cleanse.rejected_flights(raw).count() == 1


def test_repairs_are_idempotent(spark):
    raw = raw_flights(spark, [
        {"tail_number": "407AS"}, {"tail_number": "N407AS"}, {"tail_number": None},
        {"airline_delay": "-5"}, {"airline_delay": None}, {"cancelled": "1", "arrival_time": "1200"},
        {"departure_time": "0"},
    ])
    typed = cleanse.load_flights(raw)
    once, removed = cleanse.repair_dirty_flights(typed)
    twice, removed2 = cleanse.repair_dirty_flights(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert removed.count() == 1 and removed2.count() == 0
    rows = {r.flight_id: r for r in once.collect()}
    assert rows[1].tail_number == "N407AS" and rows[2].tail_number == "N407AS" and rows[3].tail_number is None
    assert rows[4].airline_delay == 0.0 and rows[5].airline_delay is None
    assert rows[7].departure_time is None
    assert once.count() + removed.count() == typed.count()
    tails = {r.flight_id: (r.tail_number, r.repaired) for r in cleanse.repair_tail_number(raw).collect()}
    assert tails[1] == ("N407AS", True) and tails[2] == ("N407AS", False) and tails[3] == (None, False)


def test_reject_budget(spark):
    raw = raw_flights(spark, [{"flight_year": "x"}] * 3)
    assert enforce_reject_budget(raw, max_rejects=3).count() == 3
    with pytest.raises(RejectBudgetExceeded):
        enforce_reject_budget(raw, max_rejects=2)


def test_dominant_carrier_ties_go_to_smallest_code(spark):
    raw = raw_flights(spark, [
        {"tail_number": "N1", "airline_code": "BB"}, {"tail_number": "N1", "airline_code": "AA"},
        {"tail_number": "N2", "airline_code": "CC"}, {"tail_number": "N2", "airline_code": "CC"},
        {"tail_number": "N2", "airline_code": "AA"}, {"tail_number": None, "airline_code": "AA"},
    ])
    got = {r.tail_number: tuple(r)[1:] for r in registry.dominant_carrier(cleanse.load_flights(raw)).collect()}
    assert got == {"N1": ("AA", 1, 2), "N2": ("CC", 2, 3)}
    top = registry.busiest_aircraft(cleanse.load_flights(raw), k=1).collect()
    assert [(r.tail_number, r.flight_count, r.rank) for r in top] == [("N2", 3, 1)]


def test_incremental_batch_budget(spark):
    from aeroledger.operators.incremental import check_batch

    raw = raw_flights(spark, [{"flight_year": "x"}, {"flight_year": "y"}, {"updated": dt.datetime(2015, 3, 1)}])
    assert check_batch(raw, dt.datetime(1900, 1, 1), max_rejects=2) == dt.datetime(2015, 3, 1)
    with pytest.raises(RejectBudgetExceeded):
        check_batch(raw, dt.datetime(1900, 1, 1), max_rejects=1)
    empty = raw.limit(0)
    assert check_batch(empty, dt.datetime(2015, 1, 1)) == dt.datetime(2015, 1, 1)


def test_flights_are_not_sorted_before_they_are_shuffled(spark, monkeypatch):
    versions = [{"flight_id": i % 3, "arrival_delay": str(i), "updated": dt.datetime(2015, 1, 6 + i)} for i in range(9)]
    raw = raw_flights(spark, versions)
    plan = cleanse.load_flights(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort ") == 1 and "WindowGroupLimit" not in plan
    latest = {0: 6.0, 1: 7.0, 2: 8.0}
    assert {r.flight_id: r.arrival_delay for r in cleanse.load_flights(raw).collect()} == latest
    monkeypatch.setattr(cleanse, "CROWDED_ROWS", -4)  # every flight now counts as delivered very often
    crowded = cleanse.load_flights(raw)
    assert "WindowGroupLimit" in crowded._jdf.queryExecution().executedPlan().toString()
    assert {r.flight_id: r.arrival_delay for r in crowded.collect()} == latest
