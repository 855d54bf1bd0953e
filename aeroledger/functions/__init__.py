"""Column expressions reused by the jobs (all JVM-side built-ins)."""

from aeroledger.functions.columns import (
    age_band,
    clean_text,
    clock_minutes,
    flight_date,
    local_timestamp,
    parse_number,
    time_key,
    time_key_of,
    timestamp_at,
    trim_spaces,
)

__all__ = [
    "age_band",
    "clean_text",
    "clock_minutes",
    "flight_date",
    "local_timestamp",
    "parse_number",
    "time_key",
    "time_key_of",
    "timestamp_at",
    "trim_spaces",
]
