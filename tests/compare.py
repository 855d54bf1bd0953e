"""Helpers for tests: run a query in Spark and its DuckDB statement, and compare the rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["flights", "airports", "airlines", "aircraft_master", "aircraft_models"]


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, int):
        return float(v) if False else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows, cols, order):
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def compare(spark_df, source_dir: str, sql: str, show: int = 5) -> tuple[bool, str]:
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(source_dir, sql)
    missing = [c for c in s_cols if c not in d_cols]
    if missing:
        return False, f"SQL lacks columns {missing}"
    a = normalise(s_rows, s_cols, s_cols)
    b = normalise(d_rows, d_cols, s_cols)
    if a == b:
        return True, f"{len(s_rows)} rows equal"
    only_s = list((a - b).elements())[:show]
    only_d = list((b - a).elements())[:show]
    return False, (
        f"spark {len(s_rows)} rows, sql {len(d_rows)} rows; {sum((a - b).values())} only in spark, "
        f"{sum((b - a).values())} only in sql\n  spark: {only_s}\n  sql: {only_d}"
    )
