"""Dimension lookups for fact loads.

Calendar, clock, airport and carrier dimensions have hard size bounds (366
days, 1,441 minutes, three-letter and two-character codes) and are broadcast.
The aircraft dimension grows with the registry, so Spark chooses by its size in
bytes whether to broadcast it or to shuffle both sides on the tail; the validity
range is a residual condition of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.operators.dimensions import UNKNOWN_KEY


def bounded(dim: DataFrame) -> DataFrame:
    """Broadcast hint for a dimension whose size is bounded by its key domain."""
    return F.broadcast(dim)


def known_members(dim: DataFrame, key: str) -> DataFrame:
    return dim.filter(F.col(key) != UNKNOWN_KEY)


def lookup_key(
    fact: DataFrame, dim: DataFrame, fact_col: str, dim_bk: str, dim_key: str, out: str
) -> DataFrame:
    """Left lookup of `dim_key` by whole business key; a miss leaves `out` null."""
    d = bounded(known_members(dim, dim_key).select(F.col(dim_bk).alias("_bk"), F.col(dim_key).alias(out)))
    return fact.join(d, F.col(fact_col) == F.col("_bk"), "left").drop("_bk")


def lookup_as_of(
    fact: DataFrame, aircraft: DataFrame, tail_col: str, date_col: Column, out: str, small: bool = False
) -> DataFrame:
    """Left lookup of the aircraft version valid on `date_col` (inclusive range), null on a miss."""
    d = known_members(aircraft, "aircraft_key").select(
        F.col("bk_tail_number").alias("_tail"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        F.col("aircraft_key").alias(out),
    )
    if small:
        d = F.broadcast(d)
    cond = (F.col(tail_col) == F.col("_tail")) & date_col.between(F.col("_from"), F.col("_to"))
    return fact.join(d, cond, "left").drop("_tail", "_from", "_to")


def lookup_active(fact: DataFrame, aircraft: DataFrame, tail_col: str, out: str) -> DataFrame:
    """Left lookup of the tail's active aircraft version, null on a miss."""
    d = known_members(aircraft, "aircraft_key").filter("is_active").select(
        F.col("bk_tail_number").alias("_tail"), F.col("aircraft_key").alias(out)
    )
    return fact.join(d, F.col(tail_col) == F.col("_tail"), "left").drop("_tail")
