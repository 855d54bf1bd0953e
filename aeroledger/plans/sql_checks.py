"""DuckDB SQL that states what the queries return, used to test them independently of Spark.

Each statement reads the raw extracts registered as views under their table
names (flights, airports, airlines, aircraft_master, aircraft_models). The
shared prefix builds the typed tables and the dimensions in plain SQL; the
turnaround pairs are written in the original OR form of the pairing rule, so
they also check the day-keyed join used by the Spark job. The registry issues
are those of the extracts: 2015-01-01 and 2015-07-01.
"""

from __future__ import annotations


def _c(col: str) -> str:
    """Cleaned text: trimmed of spaces and carriage returns, blank as null."""
    return f"nullif(trim({col}, ' ' || chr(13)), '')"


_INT_COLS = {"flight_number": "INTEGER", "scheduled_departure": "INTEGER", "wheels_off": "INTEGER",
             "wheels_on": "INTEGER", "scheduled_arrival": "INTEGER", "arrival_time": "INTEGER"}
_SMALL = ["flight_year", "flight_month", "flight_day", "day_of_week"]
_DOUBLES = ["departure_delay", "taxi_out", "scheduled_time", "elapsed_time", "air_time", "distance", "taxi_in",
            "arrival_delay", "air_system_delay", "security_delay", "airline_delay", "late_aircraft_delay",
            "weather_delay"]
_ORDER = [
    "flight_id", "flight_year", "flight_month", "flight_day", "day_of_week", "airline_code", "flight_number",
    "tail_number", "origin_airport", "destination_airport", "scheduled_departure", "departure_time",
    "departure_delay", "taxi_out", "wheels_off", "scheduled_time", "elapsed_time", "air_time", "distance",
    "wheels_on", "taxi_in", "scheduled_arrival", "arrival_time", "arrival_delay", "diverted", "cancelled",
    "cancellation_reason", "air_system_delay", "security_delay", "airline_delay", "late_aircraft_delay",
    "weather_delay", "created_date", "updated_date",
]


def _typed_expr(col: str) -> str:
    if col in ("flight_id", "created_date", "updated_date"):
        return col
    if col in _SMALL:
        return f"TRY_CAST({_c(col)} AS SMALLINT) AS {col}"
    if col in _INT_COLS:
        return f"TRY_CAST({_c(col)} AS INTEGER) AS {col}"
    if col == "departure_time":
        return f"CASE WHEN TRY_CAST({_c(col)} AS INTEGER) = 0 THEN NULL ELSE TRY_CAST({_c(col)} AS INTEGER) END AS {col}"
    if col in _DOUBLES:
        return f"TRY_CAST({_c(col)} AS DOUBLE) AS {col}"
    if col in ("airline_code", "origin_airport", "destination_airport"):
        return f"upper({_c(col)}) AS {col}"
    if col in ("diverted", "cancelled"):
        return f"coalesce({_c(col)} = '1', false) AS {col}"
    return f"{_c(col)} AS {col}"


TYPED_FLIGHTS_CTE = (
    "typed_all AS (SELECT " + ", ".join(_typed_expr(c) for c in _ORDER) + " FROM flights),\n"
    "typed_flights AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY flight_id ORDER BY updated_date DESC) AS rn FROM typed_all WHERE flight_year IS NOT NULL) "
    "WHERE rn = 1),\n"
    "legs AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', flight_year, flight_month, flight_day) AS DATE) "
    "AS leg_date FROM typed_flights)"
)

CARRIERS_CTE = """
airlines_clean AS (
  SELECT DISTINCT upper(nullif(trim(iata_code, ' '), '')) AS iata_code, trim(airline_name, ' ') AS airline_name,
         extract_date
  FROM airlines WHERE nullif(trim(iata_code, ' '), '') IS NOT NULL),
airline_issue AS (
  SELECT iata_code, extract_date, max(airline_name) AS airline_name FROM airlines_clean GROUP BY ALL),
typed_airlines AS (
  SELECT iata_code, airline_name, extract_date FROM (
    SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY extract_date DESC, airline_name DESC NULLS LAST) rn
    FROM airlines_clean) WHERE rn = 1),
dim_airline AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seen, iata_code) AS INTEGER) AS airline_key,
         iata_code AS bk_airline_code, airline_name
  FROM (SELECT iata_code, min(extract_date) AS first_seen, arg_max(airline_name, extract_date) AS airline_name
        FROM airline_issue GROUP BY iata_code)
  UNION ALL SELECT -1, 'UN', 'Unknown Airline'),
airports_clean AS (
  SELECT DISTINCT upper(nullif(trim(iata_code, ' '), '')) AS iata_code, trim(airport_name, ' ') AS airport_name,
         trim(city, ' ') AS city, trim(state, ' ') AS state, trim(country, ' ') AS country,
         TRY_CAST(nullif(trim(latitude, ' '), '') AS DECIMAL(9,6)) AS latitude,
         TRY_CAST(nullif(trim(longitude, ' '), '') AS DECIMAL(9,6)) AS longitude, extract_date
  FROM airports WHERE nullif(trim(iata_code, ' '), '') IS NOT NULL),
typed_airports AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY extract_date DESC, airport_name DESC NULLS LAST,
      city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST, latitude DESC NULLS LAST,
      longitude DESC NULLS LAST) rn FROM airports_clean) WHERE rn = 1),
airport_issue AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY iata_code, extract_date ORDER BY airport_name DESC NULLS LAST,
      city DESC NULLS LAST, state DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) rn
    FROM airports_clean) WHERE rn = 1),
dim_airport AS (
  SELECT CAST(row_number() OVER (ORDER BY f.first_seen, f.iata_code) AS INTEGER) AS airport_key,
         f.iata_code AS bk_airport_code, a.airport_name, a.city, a.state,
         CAST(a.latitude AS DECIMAL(8,4)) AS latitude, CAST(a.longitude AS DECIMAL(9,4)) AS longitude
  FROM (SELECT iata_code, min(extract_date) AS first_seen, max(extract_date) AS last_seen
        FROM airport_issue GROUP BY iata_code) f
  JOIN airport_issue a ON a.iata_code = f.iata_code AND a.extract_date = f.last_seen
  UNION ALL SELECT -1, 'UNK', 'Unknown Airport', 'Unknown City', 'UN', NULL, NULL)"""


def _registry(issue: str, name: str) -> str:
    return f"""
{name}_rec AS (
  SELECT DISTINCT ON (n_number) nullif(trim(n_number, ' '), '') AS n_number,
         nullif(trim(mfr_mdl_code, ' '), '') AS mfr_mdl_code, nullif(trim(year_mfr, ' '), '') AS year_mfr,
         nullif(trim(type_engine, ' '), '') AS type_engine
  FROM aircraft_master WHERE extract_date = DATE '{issue}' AND nullif(trim(n_number, ' '), '') IS NOT NULL),
{name} AS (
  SELECT 'N' || r.n_number AS tail_number, nullif(trim(m.mfr, ' '), '') AS manufacturer,
         nullif(trim(m.model, ' '), '') AS model_name, TRY_CAST(r.year_mfr AS SMALLINT) AS year_manufactured,
         CASE TRY_CAST(r.type_engine AS INTEGER) WHEN 1 THEN 'Reciprocating' WHEN 2 THEN 'Turbo-prop'
           WHEN 3 THEN 'Turbo-shaft' WHEN 4 THEN 'Turbo-jet' WHEN 5 THEN 'Turbo-fan' ELSE 'Other' END AS engine_type,
         TRY_CAST(nullif(trim(m.no_eng, ' '), '') AS SMALLINT) AS no_engines,
         TRY_CAST(nullif(trim(m.no_seats, ' '), '') AS SMALLINT) AS no_seats, o.airline_code AS airline_owner
  FROM {name}_rec r
  LEFT JOIN aircraft_models m ON nullif(trim(m.code, ' '), '') = r.mfr_mdl_code
  LEFT JOIN dominant o ON o.tail_number = 'N' || r.n_number),
{name}_src AS (
  SELECT tail_number AS bk_tail_number, manufacturer, model_name, year_manufactured,
         CASE WHEN year_manufactured IS NULL THEN 'Unknown' WHEN 2015 - year_manufactured < 5 THEN '<5'
              WHEN 2015 - year_manufactured <= 15 THEN '5-15' ELSE '>15' END AS aircraft_age_band,
         engine_type, coalesce(airline_owner, 'UN') AS airline_owner
  FROM {name})"""


AIRCRAFT_CTE = (
    """
dominant AS (
  SELECT tail_number, arg_min(airline_code, (-n, airline_code)) AS airline_code,
         CAST(max(n) AS BIGINT) AS carrier_flights, CAST(sum(n) AS BIGINT) AS total_flights
  FROM (SELECT tail_number, airline_code, count(*) AS n FROM typed_flights WHERE tail_number IS NOT NULL GROUP BY ALL)
  GROUP BY tail_number),"""
    + _registry("2015-01-01", "reg1") + ","
    + _registry("2015-07-01", "reg2") + ""","""
    + """
dim1 AS (
  SELECT CAST(row_number() OVER (ORDER BY bk_tail_number) AS INTEGER) AS aircraft_key, *,
         DATE '1900-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_active FROM reg1_src),
changed AS (
  SELECT s.* FROM reg2_src s JOIN dim1 d ON d.bk_tail_number = s.bk_tail_number
  WHERE s.model_name IS DISTINCT FROM d.model_name OR s.engine_type IS DISTINCT FROM d.engine_type
     OR s.airline_owner IS DISTINCT FROM d.airline_owner),
new2 AS (
  SELECT *, DATE '2015-07-01' AS valid_from FROM changed
  UNION ALL
  SELECT *, DATE '1900-01-01' FROM reg2_src WHERE bk_tail_number NOT IN (SELECT bk_tail_number FROM dim1)),
dim_aircraft AS (
  SELECT aircraft_key, bk_tail_number, manufacturer, model_name, year_manufactured, aircraft_age_band, engine_type,
         airline_owner, valid_from,
         CASE WHEN bk_tail_number IN (SELECT bk_tail_number FROM changed) THEN DATE '2015-06-30' ELSE valid_to END
           AS valid_to,
         bk_tail_number NOT IN (SELECT bk_tail_number FROM changed) AS is_active
  FROM dim1
  UNION ALL
  SELECT CAST((SELECT max(aircraft_key) FROM dim1) + row_number() OVER (ORDER BY bk_tail_number) AS INTEGER),
         bk_tail_number, manufacturer, model_name, year_manufactured, aircraft_age_band, engine_type, airline_owner,
         valid_from, DATE '9999-12-31', true
  FROM new2
  UNION ALL
  SELECT -1, 'UNKNOWN', 'Unknown Manufacturer', 'Unknown Model', NULL, 'Unknown', 'Unknown', 'UN',
         DATE '1900-01-01', DATE '9999-12-31', true)"""
)

FACT_CTE = """
metrics AS (
  SELECT flight_id, airline_code, tail_number, origin_airport, destination_airport, leg_date AS flight_date,
    CAST(CAST(flight_year AS INTEGER) * 10000 + flight_month * 100 + flight_day AS INTEGER) AS date_key,
    CAST(CASE WHEN scheduled_departure IS NULL THEN -1 WHEN scheduled_departure = 2400 THEN 0
      WHEN scheduled_departure BETWEEN 0 AND 2359 AND scheduled_departure % 100 < 60 THEN scheduled_departure
      ELSE -1 END AS SMALLINT) AS dep_time_key,
    CAST(CASE WHEN scheduled_arrival IS NULL THEN -1 WHEN scheduled_arrival = 2400 THEN 0
      WHEN scheduled_arrival BETWEEN 0 AND 2359 AND scheduled_arrival % 100 < 60 THEN scheduled_arrival
      ELSE -1 END AS SMALLINT) AS arr_time_key,
    airline_code || '-' || CAST(flight_number AS VARCHAR) AS bk_flight_id,
    CAST(trunc(distance) AS INTEGER) AS distance,
    CAST(trunc(coalesce(departure_delay, 0)) AS INTEGER) AS dep_delay_mins,
    CAST(trunc(coalesce(arrival_delay, 0)) AS INTEGER) AS arr_delay_mins,
    CAST(trunc(coalesce(weather_delay, 0)) AS INTEGER) AS weather_delay_mins,
    CAST(trunc(coalesce(airline_delay, 0)) AS INTEGER) AS carrier_delay_mins,
    CAST(trunc(coalesce(air_system_delay, 0)) AS INTEGER) AS nas_delay_mins,
    CAST(trunc(coalesce(security_delay, 0)) AS INTEGER) AS security_delay_mins,
    CAST(trunc(coalesce(late_aircraft_delay, 0)) AS INTEGER) AS late_aircraft_delay_mins,
    CAST(trunc(coalesce(air_time, 0)) AS INTEGER) AS air_time_mins,
    trunc(coalesce(arrival_delay, 0)) >= 15 AS is_delayed, cancelled AS is_cancelled,
    cancellation_reason AS cancellation_code,
    CAST(trunc(coalesce(arrival_delay, 0)) * 75 + CASE WHEN cancelled THEN 5000 ELSE 0 END AS DECIMAL(12,2))
      AS estimated_financial_loss_usd
  FROM legs),
looked AS (
  SELECT m.*, o.airport_key AS origin_airport_key, d.airport_key AS dest_airport_key, al.airline_key,
         ac.aircraft_key
  FROM metrics m
  LEFT JOIN dim_airport o ON o.airport_key <> -1 AND o.bk_airport_code = m.origin_airport
  LEFT JOIN dim_airport d ON d.airport_key <> -1 AND d.bk_airport_code = m.destination_airport
  LEFT JOIN dim_airline al ON al.airline_key <> -1 AND al.bk_airline_code = m.airline_code
  LEFT JOIN dim_aircraft ac ON ac.aircraft_key <> -1 AND ac.bk_tail_number = m.tail_number
    AND m.flight_date BETWEEN ac.valid_from AND ac.valid_to),
fact_flight AS (
  SELECT flight_id, date_key, dep_time_key, arr_time_key, origin_airport_key, dest_airport_key, airline_key,
         aircraft_key, bk_flight_id, distance, dep_delay_mins, arr_delay_mins, weather_delay_mins,
         carrier_delay_mins, nas_delay_mins, security_delay_mins, late_aircraft_delay_mins, air_time_mins,
         is_delayed, is_cancelled, cancellation_code, estimated_financial_loss_usd
  FROM looked WHERE origin_airport_key IS NOT NULL AND dest_airport_key IS NOT NULL AND airline_key IS NOT NULL
    AND aircraft_key IS NOT NULL),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         CAST(dayofweek(d) + 1 AS SMALLINT) AS day_number_of_week, dayname(d) AS day_name_of_week,
         CAST(month(d) AS SMALLINT) AS month_number, monthname(d) AS month_name,
         CAST(quarter(d) AS SMALLINT) AS calendar_quarter, CAST(year(d) AS SMALLINT) AS calendar_year
  FROM range(DATE '2015-01-01', DATE '2016-01-01', INTERVAL 1 DAY) t(d)
  UNION ALL SELECT -1, DATE '1900-01-01', -1, 'Unknown', -1, 'Unknown', -1, -1),
dim_time AS (
  SELECT CAST((m // 60) * 100 + m % 60 AS SMALLINT) AS time_key, CAST(m // 60 AS SMALLINT) AS hour_number,
         CAST(m % 60 AS SMALLINT) AS minute_number,
         CASE WHEN m // 60 BETWEEN 6 AND 11 THEN 'Morning' WHEN m // 60 BETWEEN 12 AND 17 THEN 'Afternoon'
              WHEN m // 60 BETWEEN 18 AND 23 THEN 'Evening' ELSE 'Night' END AS time_period
  FROM range(0, 1440) t(m)
  UNION ALL SELECT -1, -1, -1, 'Unknown')"""

DAILY_CTE = """
daily_stage AS (
  SELECT tail_number, leg_date AS flight_date, CAST(count(*) AS INTEGER) AS daily_flight_count,
         CAST(sum(coalesce(air_time, 0)) AS INTEGER) AS daily_air_time_mins,
         CAST(sum(coalesce(airline_delay, 0)) AS INTEGER) AS daily_airline_delay_mins,
         CAST(count(*) FILTER (WHERE airline_delay > 0) AS INTEGER) AS tech_incident_count
  FROM legs GROUP BY tail_number, leg_date),
daily_keyed AS (
  SELECT CAST(year(s.flight_date) * 10000 + month(s.flight_date) * 100 + day(s.flight_date) AS INTEGER) AS date_key,
         coalesce(ac.aircraft_key, -1) AS aircraft_key, CASE WHEN ac.aircraft_key IS NOT NULL THEN s.tail_number END AS tail,
         s.*
  FROM daily_stage s LEFT JOIN dim_aircraft ac ON ac.aircraft_key <> -1 AND ac.bk_tail_number = s.tail_number
    AND s.flight_date BETWEEN ac.valid_from AND ac.valid_to
  WHERE s.flight_date IS NOT NULL),
daily_per_key AS (
  SELECT date_key, aircraft_key, max(tail) AS tail, CAST(sum(daily_flight_count) AS INTEGER) AS daily_flight_count,
         CAST(sum(daily_air_time_mins) AS INTEGER) AS daily_air_time,
         CAST(sum(tech_incident_count) AS INTEGER) AS tech_incident_count,
         CAST(sum(daily_airline_delay_mins) AS INTEGER) AS daily_delay_mins_total
  FROM daily_keyed GROUP BY date_key, aircraft_key),
fact_daily AS (
  SELECT p.date_key, CAST(p.aircraft_key AS INTEGER) AS aircraft_key, CAST(coalesce(al.airline_key, -1) AS INTEGER) AS airline_key,
         p.daily_flight_count, p.daily_air_time, p.tech_incident_count, p.daily_delay_mins_total,
         CAST(round(CAST(sum(p.daily_air_time) OVER (PARTITION BY coalesce(p.tail, '') ORDER BY p.date_key
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,0)) / 60, 2) AS DECIMAL(10,2))
           AS cumulative_flight_hours
  FROM daily_per_key p
  LEFT JOIN dim_aircraft ac ON ac.aircraft_key = p.aircraft_key AND p.aircraft_key <> -1
  LEFT JOIN dim_airline al ON al.bk_airline_code = ac.airline_owner AND al.airline_key <> -1)"""

TURN_CTE = """
pairs_all AS (
  SELECT a.flight_id AS inbound_flight_id, b.flight_id AS outbound_flight_id, a.tail_number, a.airline_code,
         a.destination_airport AS turnaround_airport,
         CAST(a.leg_date AS TIMESTAMP) + to_minutes(CAST((a.arrival_time // 100) * 60 + a.arrival_time % 100 AS BIGINT))
           AS inbound_arrival_time,
         CAST(b.leg_date AS TIMESTAMP) + to_minutes(CAST((b.departure_time // 100) * 60 + b.departure_time % 100 AS BIGINT))
           AS outbound_departure_time,
         a.airline_code || '-' || a.flight_number || '-' || a.flight_year || '-' || a.flight_month || '-' || a.flight_day
           AS bk_inbound_flight_id,
         b.airline_code || '-' || b.flight_number || '-' || b.flight_year || '-' || b.flight_month || '-' || b.flight_day
           AS bk_outbound_flight_id,
         a.cancelled AS a_cancelled, b.cancelled AS b_cancelled
  FROM legs a JOIN legs b
    ON a.tail_number = b.tail_number AND a.destination_airport = b.origin_airport
   AND a.arrival_time IS NOT NULL AND b.departure_time IS NOT NULL
   AND ((b.leg_date = a.leg_date AND b.departure_time > a.arrival_time) OR b.leg_date = a.leg_date + 1)
  WHERE a.tail_number IS NOT NULL),
fact_turn AS (
  SELECT p.bk_inbound_flight_id, p.bk_outbound_flight_id, p.inbound_flight_id, p.outbound_flight_id,
         da.date_key AS arrival_date_key, dd.date_key AS departure_date_key,
         CAST(hour(p.inbound_arrival_time) * 100 + minute(p.inbound_arrival_time) AS SMALLINT) AS arrival_time_key,
         CAST(hour(p.outbound_departure_time) * 100 + minute(p.outbound_departure_time) AS SMALLINT) AS departure_time_key,
         CAST(coalesce(ap.airport_key, -1) AS INTEGER) AS airport_key,
         CAST(coalesce(ac.aircraft_key, -1) AS INTEGER) AS aircraft_key,
         CAST(coalesce(al.airline_key, -1) AS INTEGER) AS airline_key,
         p.inbound_arrival_time AS actual_arrival_time, p.outbound_departure_time AS actual_departure_time,
         45 AS planned_turnaround_mins,
         CAST(date_diff('minute', p.inbound_arrival_time, p.outbound_departure_time) AS INTEGER) AS actual_turnaround_mins,
         CAST(date_diff('minute', p.inbound_arrival_time, p.outbound_departure_time) - 45 AS INTEGER) AS turnaround_variance_mins,
         date_diff('minute', p.inbound_arrival_time, p.outbound_departure_time) - 45 > 30 AS is_bottleneck
  FROM pairs_all p
  JOIN dim_date da ON da.date_key <> -1 AND da.full_date = CAST(p.inbound_arrival_time AS DATE)
  JOIN dim_date dd ON dd.date_key <> -1 AND dd.full_date = CAST(p.outbound_departure_time AS DATE)
  LEFT JOIN dim_airport ap ON ap.airport_key <> -1 AND ap.bk_airport_code = p.turnaround_airport
  LEFT JOIN dim_airline al ON al.airline_key <> -1 AND al.bk_airline_code = p.airline_code
  LEFT JOIN dim_aircraft ac ON ac.aircraft_key <> -1 AND ac.is_active AND ac.bk_tail_number = p.tail_number
  WHERE NOT p.a_cancelled AND NOT p.b_cancelled),
flown AS (
  SELECT flight_id, tail_number, origin_airport, destination_airport,
         CAST(leg_date AS TIMESTAMP) + to_minutes(CAST((departure_time // 100) * 60 + departure_time % 100 AS BIGINT)) AS dep_ts,
         CAST(CASE WHEN arrival_time < departure_time THEN leg_date + 1 ELSE leg_date END AS TIMESTAMP)
           + to_minutes(CAST((arrival_time // 100) * 60 + arrival_time % 100 AS BIGINT)) AS arr_ts
  FROM legs WHERE NOT cancelled AND tail_number IS NOT NULL AND departure_time IS NOT NULL
    AND arrival_time IS NOT NULL AND leg_date IS NOT NULL),
nexts AS (
  SELECT *, lead(flight_id) OVER w AS n_id, lead(dep_ts) OVER w AS n_dep, lead(origin_airport) OVER w AS n_origin
  FROM flown WINDOW w AS (PARTITION BY tail_number ORDER BY dep_ts, flight_id)),
acc_turn AS (
  SELECT flight_id AS inbound_flight_id, tail_number, destination_airport AS airport_code, arr_ts AS actual_arrival_time,
         CASE WHEN ok THEN n_id END AS outbound_flight_id, CASE WHEN ok THEN n_dep END AS actual_departure_time,
         CASE WHEN ok THEN CAST(date_diff('minute', arr_ts, n_dep) AS INTEGER) END AS actual_turnaround_mins,
         CASE WHEN ok THEN CAST(date_diff('minute', arr_ts, n_dep) - 45 AS INTEGER) END AS turnaround_variance_mins,
         CASE WHEN ok THEN date_diff('minute', arr_ts, n_dep) - 45 > 30 END AS is_bottleneck
  FROM (SELECT *, coalesce(n_id IS NOT NULL AND n_origin = destination_airport AND n_dep > arr_ts, false) AS ok FROM nexts))"""

PREFIX = (
    "WITH " + TYPED_FLIGHTS_CTE + "," + CARRIERS_CTE + "," + AIRCRAFT_CTE + "," + FACT_CTE + "," + DAILY_CTE
    + "," + TURN_CTE + "\n"
)


def _q(body: str) -> str:
    text = body.lstrip()
    if text.upper().startswith("WITH "):
        return PREFIX.rstrip() + ",\n" + text[5:]
    return PREFIX + body


FLIGHT_MEASURES_SQL = _q("""
SELECT al.bk_airline_code, d.calendar_year, d.month_number,
  CAST(sum(distance) AS BIGINT) distance, CAST(sum(dep_delay_mins) AS BIGINT) dep_delay_mins,
  CAST(sum(arr_delay_mins) AS BIGINT) arr_delay_mins, CAST(sum(weather_delay_mins) AS BIGINT) weather_delay_mins,
  CAST(sum(carrier_delay_mins) AS BIGINT) carrier_delay_mins, CAST(sum(nas_delay_mins) AS BIGINT) nas_delay_mins,
  CAST(sum(security_delay_mins) AS BIGINT) security_delay_mins,
  CAST(sum(late_aircraft_delay_mins) AS BIGINT) late_aircraft_delay_mins,
  CAST(sum(air_time_mins) AS BIGINT) air_time_mins,
  CAST(sum(estimated_financial_loss_usd) AS DECIMAL(22,2)) estimated_financial_loss_usd,
  CAST(count(*) AS BIGINT) flight_count
FROM fact_flight f JOIN dim_airline al USING (airline_key) JOIN dim_date d USING (date_key) GROUP BY ALL""")

LOSS_BY_STATE_SQL = _q("""
SELECT state, loss_usd, arr_delay_mins, flights,
  CAST(row_number() OVER (ORDER BY loss_usd DESC, state) AS INTEGER) AS loss_rank
FROM (SELECT a.state, CAST(sum(estimated_financial_loss_usd) AS DECIMAL(22,2)) loss_usd,
        CAST(sum(arr_delay_mins) AS BIGINT) arr_delay_mins, CAST(count(*) AS BIGINT) flights
      FROM fact_flight f JOIN dim_airport a ON a.airport_key = f.origin_airport_key GROUP BY a.state)""")

QUERY_SQL: dict[str, str] = {
    "load_flights": _q("SELECT * FROM typed_flights"),
    "load_airlines": _q("SELECT * FROM typed_airlines"),
    "load_airports": _q("SELECT * FROM typed_airports"),
    "load_dim_airline": _q("SELECT * FROM dim_airline"),
    "load_dim_airport": _q("SELECT * FROM dim_airport"),
    "load_dim_aircraft": _q("SELECT * FROM dim_aircraft"),
    "load_aircraft_registry": _q("SELECT * FROM reg1"),
    "dominant_carrier": _q("SELECT * FROM dominant"),
    "load_fact_flight": _q("SELECT * FROM fact_flight"),
    "load_fact_flight_incremental": _q(
        "SELECT flight_id, date_key, origin_airport_key, dest_airport_key, airline_key, aircraft_key, "
        "arr_delay_mins, is_delayed, is_cancelled, estimated_financial_loss_usd FROM fact_flight"),
    "stream_fact_flight": _q(
        "SELECT flight_id, date_key, origin_airport_key, dest_airport_key, airline_key, aircraft_key, "
        "arr_delay_mins, is_delayed, is_cancelled, estimated_financial_loss_usd FROM fact_flight"),
    "flight_lookup_misses": _q("""
SELECT flight_id, airline_code, tail_number, origin_airport, destination_airport,
  concat_ws(',', CASE WHEN origin_airport_key IS NULL THEN 'origin' END,
    CASE WHEN dest_airport_key IS NULL THEN 'destination' END, CASE WHEN airline_key IS NULL THEN 'airline' END,
    CASE WHEN aircraft_key IS NULL THEN 'aircraft' END) AS missed
FROM looked WHERE origin_airport_key IS NULL OR dest_airport_key IS NULL OR airline_key IS NULL
  OR aircraft_key IS NULL"""),
    "delayed_only_loss": _q("""
SELECT flight_id, CAST(trunc(coalesce(arrival_delay, 0)) AS INTEGER) arr_delay_mins,
  trunc(coalesce(arrival_delay, 0)) >= 15 is_delayed,
  CAST(CASE WHEN trunc(coalesce(arrival_delay, 0)) >= 15 THEN trunc(coalesce(arrival_delay, 0)) * 74.24 ELSE 0 END
    AS DECIMAL(12,2)) loss_usd
FROM typed_flights"""),
    "split_contradictory_flights": _q("""
SELECT flight_id, cancelled, arrival_time,
  CASE WHEN cancelled AND arrival_time IS NOT NULL THEN 'rejected' ELSE 'clean' END route,
  CASE WHEN cancelled AND arrival_time IS NOT NULL THEN 'cancelled with arrival time' END reason
FROM typed_flights"""),
    "repair_dirty_flights": _q("""
SELECT flight_id,
  CASE WHEN regexp_matches(tail_number, '^[0-9]') THEN 'N' || tail_number ELSE tail_number END tail_number,
  departure_time, arrival_time, CASE WHEN airline_delay < 0 THEN 0.0 ELSE airline_delay END airline_delay, cancelled
FROM typed_flights WHERE NOT (cancelled AND arrival_time IS NOT NULL)"""),
    "null_zero_departure": """
SELECT DISTINCT flight_id, updated_date,
  CASE WHEN TRY_CAST(nullif(trim(departure_time, ' ' || chr(13)), '') AS INTEGER) = 0 THEN NULL
       ELSE TRY_CAST(nullif(trim(departure_time, ' ' || chr(13)), '') AS INTEGER) END departure_time,
  coalesce(trim(departure_time) = '0', false) was_zero
FROM flights""",
    "repair_tail_number": """
SELECT DISTINCT flight_id, updated_date,
  CASE WHEN regexp_matches(nullif(trim(tail_number, ' '), ''), '^[0-9]') THEN 'N' || trim(tail_number, ' ')
       ELSE nullif(trim(tail_number, ' '), '') END tail_number,
  coalesce(regexp_matches(nullif(trim(tail_number, ' '), ''), '^[0-9]'), false) repaired
FROM flights""",
    "clamp_negative_delay": """
SELECT DISTINCT flight_id, updated_date,
  CASE WHEN d < 0 THEN 0.0 ELSE d END airline_delay, coalesce(d < 0, false) clamped
FROM (SELECT flight_id, updated_date, TRY_CAST(nullif(trim(airline_delay, ' ' || chr(13)), '') AS DOUBLE) d FROM flights)""",
    "busiest_aircraft": _q("""
SELECT tail_number, flight_count, CAST(rn AS INTEGER) AS rank FROM (
  SELECT tail_number, CAST(count(*) AS BIGINT) flight_count,
         row_number() OVER (ORDER BY count(*) DESC, tail_number) rn
  FROM typed_flights WHERE tail_number IS NOT NULL GROUP BY tail_number) WHERE rn <= 5"""),
    "busiest_aircraft_details": _q("""
SELECT tail_number, manufacturer, model_name, year_manufactured, engine_type, airline_owner FROM reg1
WHERE tail_number IN (SELECT tail_number FROM (
  SELECT tail_number, row_number() OVER (ORDER BY count(*) DESC, tail_number) rn
  FROM typed_flights WHERE tail_number IS NOT NULL GROUP BY tail_number) WHERE rn <= 5)"""),
    "aircraft_daily_rollup": _q("SELECT * FROM daily_stage"),
    "load_fact_aircraft_daily": _q("SELECT * FROM fact_daily"),
    "refresh_daily_snapshot": _q("SELECT * FROM fact_daily"),
    "flight_measures": FLIGHT_MEASURES_SQL,
    "loss_by_state": LOSS_BY_STATE_SQL,
    "state_to_state_delays": _q("""
SELECT o.state origin_state, d.state dest_state, CAST(count(*) AS BIGINT) flights,
  CAST(count(*) FILTER (WHERE is_delayed) AS BIGINT) delayed, CAST(sum(arr_delay_mins) AS BIGINT) arr_delay_mins,
  CAST(sum(estimated_financial_loss_usd) AS DECIMAL(22,2)) loss_usd
FROM fact_flight f JOIN dim_airport o ON o.airport_key = f.origin_airport_key
JOIN dim_airport d ON d.airport_key = f.dest_airport_key GROUP BY ALL"""),
    "on_time_performance": _q("""
SELECT bk_airline_code, flights, on_time, delayed, cancelled, on_time / flights on_time_rate,
  delayed / flights delayed_rate, cancelled / flights cancelled_rate FROM (
  SELECT al.bk_airline_code, CAST(count(*) AS BIGINT) flights,
    CAST(count(*) FILTER (WHERE NOT is_delayed AND NOT is_cancelled) AS BIGINT) on_time,
    CAST(count(*) FILTER (WHERE is_delayed) AS BIGINT) delayed,
    CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) cancelled
  FROM fact_flight JOIN dim_airline al USING (airline_key) GROUP BY ALL)"""),
    "delay_causes_by_airline": _q("""
WITH s AS (SELECT al.bk_airline_code, al.airline_name, sum(weather_delay_mins) w, sum(carrier_delay_mins) c,
  sum(nas_delay_mins) n, sum(late_aircraft_delay_mins) l FROM fact_flight JOIN dim_airline al USING (airline_key)
  GROUP BY ALL),
u AS (SELECT bk_airline_code, airline_name, 'Weather' cause, w m, w + c + n + l t FROM s
  UNION ALL SELECT bk_airline_code, airline_name, 'Carrier', c, w + c + n + l FROM s
  UNION ALL SELECT bk_airline_code, airline_name, 'NAS', n, w + c + n + l FROM s
  UNION ALL SELECT bk_airline_code, airline_name, 'Late Aircraft', l, w + c + n + l FROM s)
SELECT bk_airline_code, airline_name, cause, CAST(m AS BIGINT) AS "minutes",
  CASE WHEN t <> 0 THEN CAST(m AS DOUBLE) / t END share FROM u"""),
    "rollup_calendar": _q("""
SELECT CAST(grouping(calendar_year) + grouping(calendar_quarter) + grouping(month_number) + grouping(full_date)
  AS INTEGER) grouping_level, calendar_year, calendar_quarter, month_number, full_date,
  CAST(count(*) AS BIGINT) flights, CAST(coalesce(sum(arr_delay_mins), 0) AS BIGINT) arr_delay_mins,
  CAST(coalesce(sum(estimated_financial_loss_usd), 0) AS DECIMAL(22,2)) loss_usd
FROM fact_flight JOIN dim_date USING (date_key)
GROUP BY ROLLUP (calendar_year, calendar_quarter, month_number, full_date)"""),
    "rollup_geography": _q("""
SELECT CAST(grouping(state) + grouping(city) + grouping(bk_airport_code) AS INTEGER) grouping_level,
  state, city, bk_airport_code, CAST(count(*) AS BIGINT) flights,
  CAST(coalesce(sum(arr_delay_mins), 0) AS BIGINT) arr_delay_mins,
  CAST(coalesce(sum(estimated_financial_loss_usd), 0) AS DECIMAL(22,2)) loss_usd
FROM fact_flight f JOIN dim_airport a ON a.airport_key = f.origin_airport_key
GROUP BY ROLLUP (state, city, bk_airport_code)"""),
    "rollup_time_of_day": _q("""
SELECT CAST(grouping(time_period) + grouping(hour_number) + grouping(minute_number) AS INTEGER) grouping_level,
  time_period, hour_number, minute_number, CAST(count(*) AS BIGINT) flights,
  CAST(coalesce(sum(dep_delay_mins), 0) AS BIGINT) dep_delay_mins,
  CAST(count(*) FILTER (WHERE is_delayed) AS BIGINT) delayed
FROM fact_flight f JOIN dim_time t ON t.time_key = f.dep_time_key
GROUP BY ROLLUP (time_period, hour_number, minute_number)"""),
    "rollup_fleet": _q("""
SELECT CAST(grouping(manufacturer) + grouping(engine_type) + grouping(f.aircraft_key) AS INTEGER) grouping_level,
  manufacturer, engine_type, f.aircraft_key, CAST(count(*) AS BIGINT) flights,
  CAST(coalesce(sum(arr_delay_mins), 0) AS BIGINT) arr_delay_mins,
  CAST(coalesce(sum(air_time_mins), 0) AS BIGINT) air_time_mins
FROM fact_flight f JOIN dim_aircraft a ON a.aircraft_key = f.aircraft_key
GROUP BY ROLLUP (manufacturer, engine_type, f.aircraft_key)"""),
    "cube_airline_quarter_engine": _q("""
SELECT CAST(grouping(airline_name) * 4 + grouping(calendar_quarter) * 2 + grouping(engine_type) AS INTEGER) grouping_id,
  airline_name, calendar_quarter, engine_type, CAST(count(*) AS BIGINT) flights,
  CAST(coalesce(sum(estimated_financial_loss_usd), 0) AS DECIMAL(22,2)) loss_usd
FROM fact_flight f JOIN dim_airline USING (airline_key) JOIN dim_date USING (date_key)
JOIN dim_aircraft a ON a.aircraft_key = f.aircraft_key
GROUP BY CUBE (airline_name, calendar_quarter, engine_type)"""),
    "materialize_aggregates": _q("""
SELECT CAST(grouping(bk_airline_code) * 4 + grouping(state) * 2 + grouping(month_number) AS INTEGER) grouping_id,
  bk_airline_code, state AS origin_state, month_number, CAST(count(*) AS BIGINT) flights,
  CAST(coalesce(sum(arr_delay_mins), 0) AS BIGINT) arr_delay_mins,
  CAST(coalesce(sum(estimated_financial_loss_usd), 0) AS DECIMAL(22,2)) loss_usd
FROM fact_flight f JOIN dim_airline USING (airline_key) JOIN dim_date USING (date_key)
JOIN dim_airport a ON a.airport_key = f.origin_airport_key
GROUP BY GROUPING SETS ((bk_airline_code), (state), (month_number), (bk_airline_code, month_number), ())"""),
    "turnaround_pairs_by_id": _q("""
SELECT inbound_flight_id, outbound_flight_id, tail_number, airline_code, turnaround_airport, inbound_arrival_time,
  outbound_departure_time FROM pairs_all"""),
    "load_fact_turnaround": _q("SELECT * FROM fact_turn"),
    "turnaround_measures": _q("""
SELECT a.bk_airport_code, CAST(sum(planned_turnaround_mins) AS BIGINT) planned_turnaround_mins,
  CAST(sum(actual_turnaround_mins) AS BIGINT) actual_turnaround_mins,
  CAST(sum(turnaround_variance_mins) AS BIGINT) turnaround_variance_mins, CAST(count(*) AS BIGINT) turnaround_count
FROM fact_turn t JOIN dim_airport a ON a.airport_key = t.airport_key GROUP BY ALL"""),
    "hub_bottlenecks": _q("""
SELECT a.bk_airport_code, CAST(count(*) AS BIGINT) turnarounds, avg(actual_turnaround_mins) mean_actual_mins,
  CAST(count(*) FILTER (WHERE is_bottleneck) AS BIGINT) bottlenecks,
  count(*) FILTER (WHERE is_bottleneck) / count(*) bottleneck_share
FROM fact_turn t JOIN dim_airport a ON a.airport_key = t.airport_key GROUP BY ALL"""),
    "top_turnaround_cities": _q("""
SELECT state, city, variance_mins, turnarounds, CAST(rn AS INTEGER) AS rank FROM (
  SELECT a.state, a.city, CAST(sum(turnaround_variance_mins) AS BIGINT) variance_mins,
    CAST(count(*) AS BIGINT) turnarounds,
    row_number() OVER (ORDER BY sum(turnaround_variance_mins) DESC, a.state, a.city) rn
  FROM fact_turn t JOIN dim_airport a ON a.airport_key = t.airport_key GROUP BY a.state, a.city) WHERE rn <= 10"""),
    "accumulate_turnarounds": _q("SELECT * FROM acc_turn"),
    "turnaround_next_leg": _q("SELECT * FROM acc_turn WHERE outbound_flight_id IS NOT NULL"),
    "monthly_fleet_activity": _q("""
SELECT calendar_year, month_number, any_value(month_name) month_name,
  CAST(sum(daily_flight_count) AS BIGINT) flights, CAST(sum(daily_delay_mins_total) AS BIGINT) delay_mins,
  CAST(sum(daily_air_time) AS BIGINT) air_time_mins,
  CAST(count(DISTINCT aircraft_key) FILTER (WHERE aircraft_key <> -1) AS BIGINT) aircraft
FROM fact_daily JOIN dim_date USING (date_key) GROUP BY ALL"""),
    "asset_health_by_band": _q("""
SELECT aircraft_age_band, engine_type, CAST(count(DISTINCT f.aircraft_key) AS BIGINT) aircraft,
  CAST(sum(daily_flight_count) AS BIGINT) flights, CAST(sum(tech_incident_count) AS BIGINT) incidents,
  CASE WHEN sum(daily_flight_count) <> 0 THEN sum(tech_incident_count) / sum(daily_flight_count) END incident_rate
FROM fact_daily f JOIN dim_aircraft a ON a.aircraft_key = f.aircraft_key GROUP BY ALL"""),
    "snapshot_measures": _q("""
WITH per AS (
  SELECT al.bk_airline_code, d.calendar_year, d.month_number, f.aircraft_key,
    sum(daily_air_time) air, sum(daily_delay_mins_total) dl, count(daily_flight_count) fd,
    sum(daily_flight_count) ft, count(tech_incident_count) idays, sum(tech_incident_count) it,
    arg_max(cumulative_flight_hours, f.date_key) last_hours, count(*) n
  FROM fact_daily f JOIN dim_airline al USING (airline_key) JOIN dim_date d USING (date_key) GROUP BY ALL)
SELECT bk_airline_code, calendar_year, month_number, CAST(sum(air) AS BIGINT) air_time_mins,
  CAST(sum(dl) AS BIGINT) delay_mins, CAST(sum(fd) AS BIGINT) flight_days, CAST(sum(ft) AS BIGINT) flights_total,
  CAST(sum(idays) AS BIGINT) incident_days, CAST(sum(it) AS BIGINT) incidents_total,
  CAST(sum(last_hours) AS DECIMAL(20,2)) cumulative_hours, CAST(sum(n) AS BIGINT) row_count
FROM per GROUP BY ALL"""),
    "drill_across_airline_month": _q("""
WITH f AS (SELECT al.bk_airline_code, d.calendar_year, d.month_number, CAST(count(*) AS BIGINT) flights,
    CAST(sum(arr_delay_mins) AS BIGINT) arr_delay_mins
  FROM fact_flight JOIN dim_airline al USING (airline_key) JOIN dim_date d USING (date_key) GROUP BY ALL),
s AS (SELECT al.bk_airline_code, d.calendar_year, d.month_number, CAST(sum(daily_flight_count) AS BIGINT) snapshot_flights,
    CAST(sum(tech_incident_count) AS BIGINT) incidents
  FROM fact_daily JOIN dim_airline al USING (airline_key) JOIN dim_date d USING (date_key) GROUP BY ALL),
t AS (SELECT al.bk_airline_code, d.calendar_year, d.month_number, CAST(count(*) AS BIGINT) turnarounds,
    CAST(sum(turnaround_variance_mins) AS BIGINT) variance_mins
  FROM fact_turn x JOIN dim_airline al ON al.airline_key = x.airline_key
  JOIN dim_date d ON d.date_key = x.arrival_date_key GROUP BY ALL)
SELECT bk_airline_code, calendar_year, month_number, flights, arr_delay_mins, snapshot_flights, incidents,
  turnarounds, variance_mins FROM f FULL JOIN s USING (bk_airline_code, calendar_year, month_number)
  FULL JOIN t USING (bk_airline_code, calendar_year, month_number)"""),
    "latest_dimension_members": _q("""
SELECT 'airport' dimension, airport_key member_key, bk_airport_code business_key,
  CAST(row_number() OVER (ORDER BY airport_key DESC) AS INTEGER) key_rank FROM dim_airport
QUALIFY key_rank <= 10
UNION ALL SELECT 'airline', airline_key, bk_airline_code, CAST(row_number() OVER (ORDER BY airline_key DESC) AS INTEGER) r
FROM dim_airline QUALIFY r <= 10
UNION ALL SELECT 'aircraft', aircraft_key, bk_tail_number, CAST(row_number() OVER (ORDER BY aircraft_key DESC) AS INTEGER) r
FROM dim_aircraft QUALIFY r <= 10"""),
    "classify_aircraft_changes": _q("""
SELECT s.bk_tail_number tail_number,
  CASE WHEN d.bk_tail_number IS NULL THEN 'new'
       WHEN s.model_name IS DISTINCT FROM d.model_name OR s.engine_type IS DISTINCT FROM d.engine_type
         OR s.airline_owner IS DISTINCT FROM d.airline_owner THEN 'historical'
       WHEN s.manufacturer IS DISTINCT FROM d.manufacturer OR s.year_manufactured IS DISTINCT FROM d.year_manufactured
         THEN 'changing' ELSE 'unchanged' END change_type,
  CASE WHEN d.bk_tail_number IS NULL THEN '' ELSE concat_ws(',',
    CASE WHEN s.model_name IS DISTINCT FROM d.model_name THEN 'model_name' END,
    CASE WHEN s.engine_type IS DISTINCT FROM d.engine_type THEN 'engine_type' END,
    CASE WHEN s.airline_owner IS DISTINCT FROM d.airline_owner THEN 'airline_owner' END,
    CASE WHEN s.manufacturer IS DISTINCT FROM d.manufacturer THEN 'manufacturer' END,
    CASE WHEN s.year_manufactured IS DISTINCT FROM d.year_manufactured THEN 'year_manufactured' END) END changed_columns
FROM reg2_src s LEFT JOIN dim1 d ON d.bk_tail_number = s.bk_tail_number"""),
    "profile_flight_columns": None,
}
QUERY_SQL = {k: v for k, v in QUERY_SQL.items() if v is not None}


_FLIGHT_TYPE_NAMES = {
    "flight_id": "bigint", "created_date": "timestamp_ntz", "updated_date": "timestamp_ntz",
    **{c: "smallint" for c in _SMALL}, **{c: "int" for c in _INT_COLS}, "departure_time": "int",
    **{c: "double" for c in _DOUBLES}, "diverted": "boolean", "cancelled": "boolean",
}


def _profile_sql() -> str:
    parts = []
    for c in _ORDER:
        t = _FLIGHT_TYPE_NAMES.get(c, "string")
        parts.append(
            f"SELECT '{c}' AS column_name, '{t}' AS column_type, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, "
            f"CAST(count(*) - count({c}) AS BIGINT) AS missing_count, "
            f"CAST(round(CAST((count(*) - count({c})) * 100 AS DECIMAL(30,10)) / count(*), 2) AS DECIMAL(5,2)) "
            f"AS missing_pct FROM typed_flights"
        )
    return _q("\nUNION ALL ".join(parts))


def _text_minutes(col: str) -> str:
    return (f"CASE WHEN {col} = floor({col}) THEN CAST(CAST({col} AS BIGINT) AS VARCHAR) "
            f"ELSE CAST({col} AS VARCHAR) END")


QUERY_SQL.update({
    "profile_flight_columns": _profile_sql(),
    "table_row_counts": _q("""
SELECT 'flights' table_name, CAST(count(*) AS BIGINT) row_count FROM flights
UNION ALL SELECT 'airports', count(*) FROM airports
UNION ALL SELECT 'airlines', count(*) FROM airlines
UNION ALL SELECT 'aircraft_master', count(*) FROM aircraft_master
UNION ALL SELECT 'aircraft_models', count(*) FROM aircraft_models
UNION ALL SELECT 'load_flights', count(*) FROM typed_flights
UNION ALL SELECT 'load_dim_airport', count(*) FROM dim_airport
UNION ALL SELECT 'load_dim_airline', count(*) FROM dim_airline
UNION ALL SELECT 'load_dim_aircraft', count(*) FROM dim_aircraft
UNION ALL SELECT 'load_fact_flight', count(*) FROM fact_flight
UNION ALL SELECT 'load_fact_aircraft_daily', count(*) FROM fact_daily
UNION ALL SELECT 'load_fact_turnaround', count(*) FROM fact_turn"""),
    "check_unknown_members": _q("""
SELECT 'date' dimension, CAST(count(*) AS BIGINT) unknown_rows, min(strftime(full_date, '%Y-%m-%d')) business_key,
  min(day_name_of_week) label FROM dim_date WHERE date_key = -1
UNION ALL SELECT 'time', count(*), '00:00', min(time_period) FROM dim_time WHERE time_key = -1
UNION ALL SELECT 'airport', count(*), min(bk_airport_code), min(airport_name) FROM dim_airport WHERE airport_key = -1
UNION ALL SELECT 'airline', count(*), min(bk_airline_code), min(airline_name) FROM dim_airline WHERE airline_key = -1
UNION ALL SELECT 'aircraft', count(*), min(bk_tail_number), min(manufacturer) FROM dim_aircraft
  WHERE aircraft_key = -1"""),
    "check_scd2": _q("""
WITH v AS (
  SELECT bk_tail_number t, valid_from, valid_to, is_active,
    lead(valid_from) OVER (PARTITION BY bk_tail_number ORDER BY valid_from, aircraft_key) nxt,
    max(valid_from) OVER (PARTITION BY bk_tail_number) last_from
  FROM dim_aircraft WHERE aircraft_key <> -1),
per AS (
  SELECT t, count(*) FILTER (WHERE is_active AND valid_to IS NULL) a, count(*) FILTER (WHERE is_active) n,
    count(*) FILTER (WHERE nxt IS NOT NULL AND nxt <= valid_to) o,
    count(*) FILTER (WHERE nxt IS NOT NULL AND nxt > valid_to + 1) g,
    count(*) FILTER (WHERE is_active AND valid_from <> last_from) x
  FROM v GROUP BY t)
SELECT 'active_without_end' check_name, CAST(count(*) FILTER (WHERE a > 0) AS BIGINT) violations FROM per
UNION ALL SELECT 'active_count', count(*) FILTER (WHERE n <> 1) FROM per
UNION ALL SELECT 'overlap', count(*) FILTER (WHERE o > 0) FROM per
UNION ALL SELECT 'gap', count(*) FILTER (WHERE g > 0) FROM per
UNION ALL SELECT 'open_not_last', count(*) FILTER (WHERE x > 0) FROM per"""),
    "stage_flights": _q(f"""
SELECT CAST(flight_id AS VARCHAR) flight_id, strftime(leg_date, '%Y-%m-%d') flight_date, airline_code,
  CAST(flight_number AS VARCHAR) flight_number, tail_number, origin_airport, destination_airport,
  CAST(departure_time AS VARCHAR) departure_time, CAST(arrival_time AS VARCHAR) arrival_time,
  {_text_minutes('arrival_delay')} arrival_delay, CASE WHEN cancelled THEN '1' ELSE '0' END cancelled,
  TIMESTAMP '2016-07-01 00:00:00' staging_date
FROM legs"""),
    "asset_health_correlation": _q("""
WITH per AS (
  SELECT f.aircraft_key, sum(daily_air_time) / 60.0 AS "hours", CAST(sum(tech_incident_count) AS DOUBLE) AS incidents
  FROM fact_daily f WHERE f.aircraft_key <> -1 GROUP BY f.aircraft_key),
s AS (SELECT p.*, CAST(2015 - a.year_manufactured AS DOUBLE) age FROM per p
  JOIN dim_aircraft a ON a.aircraft_key = p.aircraft_key)
SELECT CASE WHEN count(age) >= 2 AND stddev_pop(age) > 0 AND stddev_pop(incidents) FILTER (WHERE age IS NOT NULL) > 0
         THEN corr(age, incidents) END age_incident_corr,
  CAST(count(age) AS BIGINT) age_pairs,
  CASE WHEN count("hours") >= 2 AND stddev_pop("hours") > 0 AND stddev_pop(incidents) > 0
       THEN corr("hours", incidents) END hours_incident_corr,
  CAST(count("hours") AS BIGINT) hours_pairs FROM s"""),
    "infer_missing_aircraft": _q("""
SELECT CAST((SELECT max(aircraft_key) FROM dim1) + row_number() OVER (ORDER BY tail_number) AS INTEGER) aircraft_key,
  tail_number bk_tail_number, 'Unknown Manufacturer' manufacturer, 'Unknown Model' model_name, 'Unknown' engine_type,
  'UN' airline_owner, DATE '1900-01-01' valid_from, DATE '9999-12-31' valid_to, true is_active, true is_inferred
FROM (SELECT DISTINCT tail_number FROM typed_flights WHERE tail_number IS NOT NULL
      AND tail_number NOT IN (SELECT bk_tail_number FROM dim1))"""),
    "resolve_inferred_aircraft": _q("""
WITH ph AS (
  SELECT CAST((SELECT max(aircraft_key) FROM dim1) + row_number() OVER (ORDER BY tail_number) AS INTEGER) aircraft_key,
    tail_number FROM (SELECT DISTINCT tail_number FROM typed_flights WHERE tail_number IS NOT NULL
      AND tail_number NOT IN (SELECT bk_tail_number FROM dim1)))
SELECT ph.aircraft_key, s.bk_tail_number, s.manufacturer, s.model_name, s.year_manufactured, s.aircraft_age_band,
  s.engine_type, s.airline_owner, DATE '1900-01-01' valid_from, DATE '9999-12-31' valid_to, true is_active,
  false is_inferred
FROM ph JOIN reg2_src s ON s.bk_tail_number = ph.tail_number"""),
    "reconcile_layers": _q("""
SELECT 'airport' entity, CAST((SELECT count(*) FROM typed_airports) AS BIGINT) source_rows,
  CAST((SELECT count(*) FROM typed_airports) AS BIGINT) staging_rows,
  CAST((SELECT count(*) FROM dim_airport WHERE airport_key <> -1) AS BIGINT) dim_rows,
  CAST((SELECT count(*) FROM typed_airports) - (SELECT count(*) FROM dim_airport WHERE airport_key <> -1) AS BIGINT)
    difference
UNION ALL
SELECT 'airline', (SELECT count(*) FROM typed_airlines), (SELECT count(*) FROM typed_airlines),
  (SELECT count(*) FROM dim_airline WHERE airline_key <> -1),
  (SELECT count(*) FROM typed_airlines) - (SELECT count(*) FROM dim_airline WHERE airline_key <> -1)"""),
})


def _constraints_sql() -> str:
    facts = [
        ("fact_flight", "fact_flight",
         {"date_key": ("dim_date", "date_key"), "dep_time_key": ("dim_time", "time_key"),
          "arr_time_key": ("dim_time", "time_key"), "origin_airport_key": ("dim_airport", "airport_key"),
          "dest_airport_key": ("dim_airport", "airport_key"), "airline_key": ("dim_airline", "airline_key"),
          "aircraft_key": ("dim_aircraft", "aircraft_key")}, ["flight_id"]),
        ("fact_aircraft_daily", "fact_daily",
         {"date_key": ("dim_date", "date_key"), "aircraft_key": ("dim_aircraft", "aircraft_key"),
          "airline_key": ("dim_airline", "airline_key")}, ["date_key", "aircraft_key"]),
        ("fact_turnaround", "fact_turn",
         {"arrival_date_key": ("dim_date", "date_key"), "departure_date_key": ("dim_date", "date_key"),
          "arrival_time_key": ("dim_time", "time_key"), "departure_time_key": ("dim_time", "time_key"),
          "airport_key": ("dim_airport", "airport_key"), "aircraft_key": ("dim_aircraft", "aircraft_key"),
          "airline_key": ("dim_airline", "airline_key")}, ["inbound_flight_id", "outbound_flight_id"]),
    ]
    parts = []
    for name, cte, fks, unique in facts:
        for col, (dim, key) in fks.items():
            parts.append(f"SELECT '{name}' table_name, 'not_null' rule, '{col}' column_list, "
                         f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) violations FROM {cte}")
            parts.append(f"SELECT '{name}', 'foreign_key', '{col}', CAST(count(*) AS BIGINT) FROM {cte} "
                         f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {dim})")
        parts.append(f"SELECT '{name}', 'unique', '{','.join(unique)}', CAST(coalesce(sum(n - 1), 0) AS BIGINT) "
                     f"FROM (SELECT count(*) n FROM {cte} GROUP BY {', '.join(unique)})")
    return _q("\nUNION ALL ".join(parts))


def _conform_sql() -> str:
    checks = []
    airport = ("airport", "airports_clean", "iata_code",
               {"iata_code": ("bk_airport_code", 3), "airport_name": ("airport_name", 100),
                "city": ("city", 50), "state": ("state", 2)})
    airline = ("airline", "airlines_clean", "iata_code",
               {"iata_code": ("bk_airline_code", 2), "airline_name": ("airline_name", 100)})
    aircraft = ("aircraft", "(SELECT * FROM reg1_src UNION ALL SELECT * FROM reg2_src)", "bk_tail_number",
                {"bk_tail_number": ("bk_tail_number", 10), "manufacturer": ("manufacturer", 50),
                 "model_name": ("model_name", 50), "engine_type": ("engine_type", 30),
                 "airline_owner": ("airline_owner", 2)})
    for dim, src, bk, widths in [airport, airline, aircraft]:
        for col, (out, width) in widths.items():
            checks.append(f"SELECT '{dim}' dimension, {bk} business_key, '{out}' column_name, 'too long' problem "
                          f"FROM {src} WHERE length(trim({col}, ' ')) > {width}")
    for col in ["airport_name", "city", "state"]:
        checks.append(f"SELECT 'airport', iata_code, '{col}', 'missing' FROM airports_clean WHERE {col} IS NULL")
    for col, typ in [("latitude", "DECIMAL(8,4)"), ("longitude", "DECIMAL(9,4)")]:
        checks.append(f"SELECT 'airport', iata_code, '{col}', 'out of range' FROM airports_clean "
                      f"WHERE {col} IS NOT NULL AND TRY_CAST(CAST({col} AS DECIMAL(11,4)) AS {typ}) IS NULL")
    return _q("SELECT DISTINCT * FROM (" + "\nUNION ALL ".join(checks) + ")")


QUERY_SQL.update({
    "check_constraints": _constraints_sql(),
    "conform_dimension_types": _conform_sql(),
    "load_dim_aircraft_hybrid": _q("""
WITH hv AS (
  SELECT s.* FROM reg2_src s JOIN dim1 d USING (bk_tail_number)
  WHERE s.engine_type IS DISTINCT FROM d.engine_type OR s.airline_owner IS DISTINCT FROM d.airline_owner),
ho AS (
  SELECT s.* FROM reg2_src s JOIN dim1 d USING (bk_tail_number)
  WHERE s.manufacturer IS DISTINCT FROM d.manufacturer OR s.model_name IS DISTINCT FROM d.model_name
     OR s.year_manufactured IS DISTINCT FROM d.year_manufactured),
fresh AS (
  SELECT *, DATE '2015-07-01' AS valid_from FROM hv
  UNION ALL SELECT *, DATE '1900-01-01' FROM reg2_src WHERE bk_tail_number NOT IN (SELECT bk_tail_number FROM dim1))
SELECT d.aircraft_key, d.bk_tail_number,
  CASE WHEN o.bk_tail_number IS NOT NULL THEN o.manufacturer ELSE d.manufacturer END manufacturer,
  CASE WHEN o.bk_tail_number IS NOT NULL THEN o.model_name ELSE d.model_name END model_name,
  CASE WHEN o.bk_tail_number IS NOT NULL THEN o.year_manufactured ELSE d.year_manufactured END year_manufactured,
  CASE WHEN o.bk_tail_number IS NOT NULL THEN o.aircraft_age_band ELSE d.aircraft_age_band END aircraft_age_band,
  d.engine_type, d.airline_owner, d.valid_from,
  CASE WHEN d.bk_tail_number IN (SELECT bk_tail_number FROM hv) THEN DATE '2015-06-30' ELSE d.valid_to END valid_to,
  d.bk_tail_number NOT IN (SELECT bk_tail_number FROM hv) is_active
FROM dim1 d LEFT JOIN ho o USING (bk_tail_number)
UNION ALL
SELECT CAST((SELECT max(aircraft_key) FROM dim1) + row_number() OVER (ORDER BY bk_tail_number) AS INTEGER),
  bk_tail_number, manufacturer, model_name, year_manufactured, aircraft_age_band, engine_type, airline_owner,
  valid_from, DATE '9999-12-31', true FROM fresh
UNION ALL
SELECT -1, 'UNKNOWN', 'Unknown Manufacturer', 'Unknown Model', NULL, 'Unknown', 'Unknown', 'UN',
  DATE '1900-01-01', DATE '9999-12-31', true"""),
    "aircraft_member_history": _q("""
WITH pick AS (
  SELECT bk_tail_number FROM dim_aircraft WHERE aircraft_key <> -1 GROUP BY bk_tail_number
  ORDER BY count(*) DESC, bk_tail_number LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY valid_from, aircraft_key) AS INTEGER) version, aircraft_key, bk_tail_number,
  engine_type, model_name, airline_owner, valid_from, valid_to, is_active
FROM dim_aircraft WHERE aircraft_key <> -1 AND bk_tail_number = (SELECT bk_tail_number FROM pick)"""),
    "audit_load": _q("""
SELECT 1 audit_key, 'load_fact_flight' etl_package, TIMESTAMP '2016-07-01 00:00:00' etl_run_date,
  CAST(count(*) AS BIGINT) etl_rows_inserted, CAST(0 AS BIGINT) etl_rows_updated FROM fact_flight"""),
})


QUERY_SQL["route_delays"] = _q("""
SELECT o.bk_airport_code origin_airport, d.bk_airport_code dest_airport, CAST(count(*) AS BIGINT) flights,
  CAST(count(*) FILTER (WHERE is_delayed) AS BIGINT) delayed, CAST(sum(arr_delay_mins) AS BIGINT) arr_delay_mins,
  CAST(sum(estimated_financial_loss_usd) AS DECIMAL(22,2)) loss_usd, avg(arr_delay_mins) mean_arr_delay_mins
FROM fact_flight f JOIN dim_airport o ON o.airport_key = f.origin_airport_key
JOIN dim_airport d ON d.airport_key = f.dest_airport_key GROUP BY ALL""")

QUERY_SQL["aircraft_utilisation"] = _q("""
SELECT f.aircraft_key, a.bk_tail_number, d.calendar_year, d.month_number, CAST(count(*) AS BIGINT) days_flown,
  CAST(sum(daily_flight_count) AS BIGINT) flights, CAST(sum(daily_air_time) AS BIGINT) air_time_mins,
  CAST(round(CAST(sum(daily_air_time) AS DECIMAL(20,0)) / 60, 2) AS DECIMAL(12,2)) flown_hours,
  CAST(sum(tech_incident_count) AS BIGINT) incidents
FROM fact_daily f JOIN dim_date d USING (date_key) JOIN dim_aircraft a ON a.aircraft_key = f.aircraft_key
WHERE f.aircraft_key <> -1 GROUP BY ALL""")

QUERY_SQL["warehouse_full_load"] = _q("""
SELECT 'flights_rejected' table_name, CAST(count(*) AS BIGINT) row_count FROM flights
  WHERE TRY_CAST(nullif(trim(flight_year, ' ' || chr(13)), '') AS SMALLINT) IS NULL
UNION ALL SELECT 'airlines', count(*) FROM typed_airlines
UNION ALL SELECT 'airports', count(*) FROM typed_airports
UNION ALL SELECT 'dim_airport', count(*) FROM dim_airport
UNION ALL SELECT 'dim_airline', count(*) FROM dim_airline
UNION ALL SELECT 'dim_aircraft', count(*) FROM dim_aircraft
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'fact_flight', count(*) FROM fact_flight
UNION ALL SELECT 'flights', count(*) FROM typed_flights
UNION ALL SELECT 'stg_flights', count(*) FROM typed_flights
UNION ALL SELECT 'fact_aircraft_daily', count(*) FROM fact_daily
UNION ALL SELECT 'fact_turnaround', count(*) FROM fact_turn
UNION ALL SELECT 'audit', 3""")

QUERY_SQL["carrier_hub_turnarounds"] = _q("""
SELECT al.bk_airline_code, a.bk_airport_code, CAST(count(*) AS BIGINT) turnarounds,
  avg(actual_turnaround_mins) mean_actual_mins, CAST(count(*) FILTER (WHERE is_bottleneck) AS BIGINT) bottlenecks,
  count(*) FILTER (WHERE is_bottleneck) / count(*) bottleneck_share
FROM fact_turn t JOIN dim_airport a ON a.airport_key = t.airport_key
JOIN dim_airline al ON al.airline_key = t.airline_key GROUP BY ALL""")

QUERY_SQL["append_flights_checked"] = _q("""
WITH declared AS (
  SELECT *, coalesce(date_key, -1) AS dk FROM looked),
judged AS (
  SELECT *, nullif(concat_ws(',',
    CASE WHEN dk NOT IN (SELECT date_key FROM dim_date) THEN 'date_key' END,
    CASE WHEN bk_flight_id IS NULL OR length(bk_flight_id) > 30 THEN 'bk_flight_id' END,
    CASE WHEN dep_delay_mins NOT BETWEEN -32768 AND 32767 THEN 'dep_delay_mins' END,
    CASE WHEN arr_delay_mins NOT BETWEEN -32768 AND 32767 THEN 'arr_delay_mins' END,
    CASE WHEN weather_delay_mins NOT BETWEEN -32768 AND 32767 THEN 'weather_delay_mins' END,
    CASE WHEN carrier_delay_mins NOT BETWEEN -32768 AND 32767 THEN 'carrier_delay_mins' END,
    CASE WHEN nas_delay_mins NOT BETWEEN -32768 AND 32767 THEN 'nas_delay_mins' END,
    CASE WHEN security_delay_mins NOT BETWEEN -32768 AND 32767 THEN 'security_delay_mins' END,
    CASE WHEN late_aircraft_delay_mins NOT BETWEEN -32768 AND 32767 THEN 'late_aircraft_delay_mins' END,
    CASE WHEN air_time_mins NOT BETWEEN -32768 AND 32767 THEN 'air_time_mins' END,
    CASE WHEN length(cancellation_code) > 1 THEN 'cancellation_code' END), '') AS violated FROM declared)
SELECT flight_id, violated IS NULL AS appended, violated, dk AS date_key, coalesce(origin_airport_key, -1) AS origin_airport_key,
  coalesce(dest_airport_key, -1) AS dest_airport_key, coalesce(airline_key, -1) AS airline_key,
  coalesce(aircraft_key, -1) AS aircraft_key, -1 AS insert_audit_key FROM judged""")

QUERY_SQL["merge_compared_columns"] = _q("""
WITH placed AS (
  SELECT iata_code, extract_date, airport_name, city, state, CAST(latitude AS DECIMAL(8,4)) latitude, CAST(longitude AS DECIMAL(9,4)) longitude
  FROM airport_issue),
named AS (SELECT *, lag(airline_name) OVER (PARTITION BY iata_code ORDER BY extract_date) AS was,
  row_number() OVER (PARTITION BY iata_code ORDER BY extract_date) AS n FROM airline_issue)
SELECT 'airport' AS dimension, iata_code AS business_key, arg_min(airport_name, extract_date) AS member_name,
  first(city ORDER BY extract_date) AS city, first(state ORDER BY extract_date) AS state,
  last(latitude ORDER BY extract_date) AS latitude, last(longitude ORDER BY extract_date) AS longitude, -1 AS update_audit_key
FROM placed GROUP BY iata_code
UNION ALL SELECT 'airline', iata_code, last(airline_name ORDER BY extract_date), NULL, NULL, NULL, NULL,
  CASE WHEN bool_or(n > 1 AND airline_name IS DISTINCT FROM was) THEN -2 ELSE -1 END FROM named GROUP BY iata_code""")

QUERY_SQL["load_facts_ahead_of_registry"] = _q("""
WITH before_second AS (
  SELECT DISTINCT tail_number FROM (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY updated_date DESC) rn
    FROM typed_all WHERE flight_year IS NOT NULL AND updated_date < TIMESTAMP '2015-07-01') WHERE rn = 1 AND tail_number IS NOT NULL),
early AS (SELECT tail_number FROM before_second WHERE tail_number NOT IN (SELECT bk_tail_number FROM dim1)),
late AS (
  SELECT DISTINCT tail_number FROM typed_flights WHERE tail_number IS NOT NULL AND tail_number NOT IN (SELECT tail_number FROM early)
    AND tail_number NOT IN (SELECT bk_tail_number FROM dim1) AND tail_number NOT IN (SELECT bk_tail_number FROM reg2_src)),
placeholders AS (
  SELECT tail_number, DATE '2015-01-01' AS inferred_on,
    CASE WHEN tail_number IN (SELECT bk_tail_number FROM reg2_src) THEN DATE '2015-07-01' END AS resolved_on FROM early
  UNION ALL SELECT tail_number, DATE '2015-07-01', NULL FROM late),
flown_by AS (SELECT tail_number, count(*) n FROM looked WHERE origin_airport_key IS NOT NULL AND dest_airport_key IS NOT NULL
  AND airline_key IS NOT NULL AND flight_date IS NOT NULL GROUP BY ALL),
turned AS (SELECT p.tail_number, count(*) n FROM pairs_all p JOIN fact_turn t USING (inbound_flight_id, outbound_flight_id) GROUP BY ALL)
SELECT p.*, coalesce(f.n, 0) AS flights, coalesce(t.n, 0) AS turnarounds
FROM placeholders p LEFT JOIN flown_by f USING (tail_number) LEFT JOIN turned t USING (tail_number)""")

QUERY_SQL["reconcile_flight_deliveries"] = _q("""
WITH delivered AS (
  SELECT *, row_number() OVER (PARTITION BY flight_id, updated_date) AS copy,
    max(updated_date) FILTER (WHERE flight_year IS NOT NULL) OVER (PARTITION BY flight_id) AS newest FROM typed_all)
SELECT CAST(date_trunc('month', updated_date) AS DATE) AS delivered_month,
  CASE WHEN flight_year IS NULL THEN 'rejected' WHEN copy > 1 THEN 'repeated' WHEN updated_date < newest THEN 'superseded'
    WHEN flight_id IN (SELECT flight_id FROM fact_flight) THEN 'loaded' ELSE 'dropped' END AS outcome,
  count(*) AS delivered_rows, sum(coalesce(arrival_delay, 0)) AS arr_delay_mins
FROM delivered GROUP BY ALL""")

QUERY_SQL["restated_punctuality"] = _q("""
WITH months AS (SELECT CAST(d AS TIMESTAMP) AS month_start, CAST(d + INTERVAL 1 MONTH AS TIMESTAMP) AS month_end
  FROM range(DATE '2014-01-01', DATE '2017-01-01', INTERVAL 1 MONTH) t(d)),
versions AS (SELECT *, NOT cancelled AND coalesce(arrival_delay, 0) < 15 AS on_time,
  TRY_CAST(printf('%04d-%02d-%02d', flight_year, flight_month, flight_day) AS DATE) AS day FROM typed_all WHERE flight_year IS NOT NULL),
seen_first AS (
  SELECT * FROM (SELECT v.*, m.month_start, row_number() OVER (PARTITION BY m.month_start, flight_id ORDER BY updated_date DESC) rn
    FROM versions v JOIN months m ON v.updated_date < m.month_end) WHERE rn = 1 AND date_trunc('month', day) = month_start),
seen_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY updated_date DESC) rn FROM versions) WHERE rn = 1 AND day IS NOT NULL),
both_views AS (
  SELECT coalesce(a.airline_code, b.airline_code) AS airline_code, coalesce(a.flight_year, b.flight_year) AS flight_year,
    coalesce(a.flight_month, b.flight_month) AS flight_month, a.on_time AS was, b.on_time AS is_now
  FROM (SELECT * FROM seen_first WHERE airline_code IS NOT NULL) a FULL JOIN (SELECT * FROM seen_last WHERE airline_code IS NOT NULL) b
    ON a.flight_id = b.flight_id AND a.airline_code = b.airline_code AND a.flight_year = b.flight_year AND a.flight_month = b.flight_month)
SELECT airline_code, flight_year, flight_month, count(was) AS first_flights, count(is_now) AS final_flights,
  count(*) FILTER (WHERE was) / nullif(count(was), 0) AS first_on_time_rate,
  count(*) FILTER (WHERE is_now) / nullif(count(is_now), 0) AS final_on_time_rate,
  count(*) FILTER (WHERE was IS NULL) AS added_flights, count(*) FILTER (WHERE was <> is_now) AS changed_flights
FROM both_views GROUP BY ALL""")

QUERY_SQL["repair_airport_ids"] = _q("""
WITH neighbours AS (
  SELECT destination_airport AS a, lead(origin_airport) OVER (PARTITION BY tail_number ORDER BY leg_date, scheduled_departure, flight_id) AS b
  FROM legs WHERE tail_number IS NOT NULL AND leg_date IS NOT NULL AND scheduled_departure IS NOT NULL),
votes AS (
  SELECT id, code, count(*) AS n FROM (SELECT a AS id, b AS code FROM neighbours UNION ALL SELECT b, a FROM neighbours)
  WHERE regexp_full_match(id, '[0-9]+') AND regexp_full_match(code, '[A-Z]{3}') GROUP BY ALL),
chosen AS (
  SELECT id, min(code) AS code FROM votes v WHERE n >= 2 AND n = (SELECT max(n) FROM votes w WHERE w.id = v.id)
  GROUP BY id HAVING count(*) = 1)
SELECT flight_id, origin_airport, destination_airport,
  CASE WHEN regexp_full_match(origin_airport, '[0-9]+') THEN o.code ELSE origin_airport END AS origin_code,
  CASE WHEN regexp_full_match(destination_airport, '[0-9]+') THEN d.code ELSE destination_airport END AS destination_code
FROM typed_flights LEFT JOIN chosen o ON o.id = origin_airport LEFT JOIN chosen d ON d.id = destination_airport
WHERE regexp_full_match(origin_airport, '[0-9]+') OR regexp_full_match(destination_airport, '[0-9]+')""")

QUERY_SQL["peak_ground_aircraft"] = _q("""
WITH stays AS (
  SELECT airport_code, CAST(d AS DATE) AS ground_date, greatest(actual_arrival_time, d) AS since,
    least(actual_departure_time, d + INTERVAL 1 DAY) AS until
  FROM (SELECT *, unnest(range(date_trunc('day', actual_arrival_time), actual_departure_time, INTERVAL 1 DAY)) AS d
    FROM acc_turn WHERE outbound_flight_id IS NOT NULL)),
moments AS (
  SELECT airport_code, ground_date, since AS moment, (SELECT count(*) FROM stays b WHERE b.airport_code = a.airport_code
    AND b.ground_date = a.ground_date AND b.since <= a.since AND b.until > a.since) AS standing,
    date_diff('minute', since, until) AS mins FROM stays a)
SELECT airport_code, ground_date, CAST(max(standing) AS INTEGER) AS peak_aircraft, arg_min(moment, (-standing, moment)) AS peak_from,
  CAST(sum(mins) AS BIGINT) AS ground_mins FROM moments GROUP BY ALL""")

QUERY_SQL["trace_delay_chains"] = _q("""
WITH handing AS (
  SELECT a.inbound_flight_id AS i, a.outbound_flight_id AS o, f.late_aircraft_delay AS mins FROM acc_turn a
  JOIN typed_flights e ON e.flight_id = a.inbound_flight_id AND e.arrival_delay >= 15
  JOIN typed_flights f ON f.flight_id = a.outbound_flight_id AND f.arrival_delay >= 15 AND f.late_aircraft_delay > 0),
walk AS (
  SELECT i AS root, o AS at, 2 AS flights, mins FROM handing WHERE i NOT IN (SELECT o FROM handing)
  UNION ALL SELECT w.root, h.o, w.flights + 1, w.mins + h.mins FROM walk w JOIN handing h ON h.i = w.at)
SELECT w.root AS root_flight_id, w.at AS last_flight_id, r.airline_code, r.origin_airport, r.arrival_delay AS root_delay_mins,
  w.flights AS chain_flights, w.mins AS knock_on_mins, CAST(w.mins * 75 AS DECIMAL(14,2)) AS knock_on_loss_usd
FROM walk w JOIN typed_flights r ON r.flight_id = w.root WHERE w.at NOT IN (SELECT i FROM handing)""").replace("WITH ", "WITH RECURSIVE ", 1)
