"""Turnaround pairing on one aircraft's hand-made day, and a brute-force check of the next-leg pairing."""

import datetime as dt
import random

from pyspark.sql import functions as F

from aeroledger.functions.columns import flight_date
from aeroledger.operators import cleanse, turnaround
from tests.test_rules import raw_flights

# One aircraft's made-up day: (flight, day, from, to, departs, arrives, cancelled)
LEGS = [
    (1, 5, "AAA", "BBB", "800", "900", "0"),
    (2, 5, "BBB", "AAA", "1015", "1115", "0"),
    (3, 5, "AAA", "BBB", "1231", "1330", "0"),
    (4, 5, "BBB", "CCC", "2300", "30", "0"),
    (5, 6, "CCC", "AAA", "600", "700", "0"),
    (6, 6, "AAA", "BBB", None, None, "1"),
]


def day_flights(spark):
    return cleanse.load_flights(raw_flights(spark, [
        {"flight_id": f, "flight_day": str(d), "origin_airport": o, "destination_airport": t, "departure_time": dep,
         "arrival_time": arr, "cancelled": c, "tail_number": "N100"} for f, d, o, t, dep, arr, c in LEGS
    ]))


def test_legs_are_shuffled_once_to_be_paired(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = turnaround.turnaround_pairs(day_flights(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 2


def test_all_pairs(spark):
    pairs = turnaround.turnaround_pairs(day_flights(spark))
    got = {(r.inbound_flight_id, r.outbound_flight_id):
           int((r.outbound_departure_time - r.inbound_arrival_time).total_seconds() // 60) for r in pairs.collect()}
    assert got == {(1, 2): 75, (2, 3): 76, (3, 4): 570, (1, 4): 840, (4, 5): 1770}


def test_next_leg_and_open_rows(spark):
    acc = {r.inbound_flight_id: r for r in turnaround.accumulate_turnarounds(day_flights(spark)).collect()}
    assert {k: (v.outbound_flight_id, v.actual_turnaround_mins) for k, v in acc.items()} == {
        1: (2, 75), 2: (3, 76), 3: (4, 570), 4: (5, 330), 5: (None, None)}
    assert acc[1].is_bottleneck is False and acc[2].is_bottleneck is True


def test_next_leg_matches_brute_force(spark):
    rng = random.Random(7)
    rows, legs = [], []
    airports = ["AAA", "BBB", "CCC"]
    for fid in range(1, 400):
        tail = f"N{rng.randint(1, 4)}"
        day = rng.randint(1, 6)
        dep = rng.randint(0, 23) * 100 + rng.choice([0, 15, 30, 45])
        arr = (dep + rng.choice([100, 200, 300, 1200])) % 2400
        o, t = rng.sample(airports, 2)
        rows.append({"flight_id": fid, "flight_day": str(day), "tail_number": tail, "origin_airport": o,
                     "destination_airport": t, "departure_time": str(dep), "arrival_time": str(arr)})
        dep_ts = dt.datetime(2015, 1, day) + dt.timedelta(minutes=(dep // 100) * 60 + dep % 100)
        arr_day = day + (1 if arr < dep else 0)
        arr_ts = dt.datetime(2015, 1, 1) + dt.timedelta(days=arr_day - 1, minutes=(arr // 100) * 60 + arr % 100)
        legs.append((tail, dep_ts, fid, o, t, arr_ts))
    expected = {}
    for tail in {leg[0] for leg in legs}:
        mine = sorted([leg for leg in legs if leg[0] == tail], key=lambda x: (x[1], x[2]))
        for a, b in zip(mine, mine[1:]):
            if b[3] == a[4] and b[1] > a[5]:
                expected[a[2]] = b[2]
    got = {r.inbound_flight_id: r.outbound_flight_id
           for r in turnaround.turnaround_next_leg(cleanse.load_flights(raw_flights(spark, rows))).collect()}
    assert got == expected


def test_few_arrivals_are_copied_to_be_paired(spark):
    """Legs of twelve days in a row, one arrival and one departure a day: all pairs are found with few copies."""
    flights = cleanse.load_flights(raw_flights(spark, [
        {"flight_id": 2 * d + back, "flight_day": str(d), "origin_airport": "BBB" if back else "AAA", "tail_number": "N100",
         "destination_airport": "AAA" if back else "BBB", "departure_time": "1200" if back else "800", "arrival_time": "1300" if back else "900"}
        for d in range(1, 13) for back in (0, 1)]))
    pairs = {tuple(r) for r in turnaround.turnaround_pairs(flights).select("inbound_flight_id", "outbound_flight_id").collect()}
    same_day = {(2 * d, 2 * d + 1) for d in range(1, 13)}
    next_day = {(2 * d + back, 2 * d + 2 + 1 - back) for d in range(1, 12) for back in (0, 1)}
    assert pairs == same_day | next_day
    days = flights.select(flight_date("flight_year", "flight_month", "flight_day").alias("day"))
    assert days.select(F.explode(turnaround.spans_of_arrival("day"))).count() <= 1.5 * days.count()
