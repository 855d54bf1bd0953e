"""Made-up flights whose handed-on delay and maintenance dates are worked out by hand."""

import datetime as dt
from decimal import Decimal

from aeroledger.operators.planning import delay_propagation, maintenance_forecast


def test_delay_handed_on_is_the_smaller_side(spark):
    flights = spark.createDataFrame(
        [(1, "AAA", 30.0, None), (2, "BBB", -5.0, 20.0), (3, "BBB", None, 10.0), (4, None, 1.0, 1.0)],
        "flight_id long, origin_airport string, arrival_delay double, late_aircraft_delay double")
    pairs = spark.createDataFrame([(1, 2, "BBB")], "inbound_flight_id long, outbound_flight_id long, airport_code string")
    rows = {r["airport_code"]: tuple(r)[1:] for r in delay_propagation(flights, pairs).collect()}
    assert rows == {"AAA": (1, 0.0, 0.0, 0.0, None), "BBB": (2, 30.0, 30.0, 20.0, 20 / 30)}


def test_next_check_follows_the_mean_daily_hours(spark):
    day = lambda n: dt.date(2015, 1, n)
    daily = spark.createDataFrame(
        [("N1", day(1), 300, 1), ("N1", day(2), 300, 2), ("N1", day(4), 100, 3), ("N2", day(1), 0, 1), (None, day(1), 900, 9)],
        "tail_number string, flight_date date, daily_air_time_mins int, tech_incident_count int")
    rows = {r["tail_number"]: tuple(r)[1:] for r in maintenance_forecast(daily, check_hours=10).collect()}
    # N1 flew 700 minutes in 4 days: one check on the 2nd, 500 minutes left at 175 a day.
    assert rows["N1"] == (Decimal("11.67"), 1, day(2), 3, Decimal("8.33"), day(7))
    assert rows["N2"] == (Decimal("0.00"), 0, None, 1, Decimal("10.00"), None)
