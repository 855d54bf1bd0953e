"""Shuffles whose tasks stay the same size however large a table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame

TASK_ROWS = 1_000_000


def deal(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """`rows`, about `count` of them, shuffled by `keys` into parts of about `TASK_ROWS` rows.

    Spark's own number of shuffle partitions is fixed, so that with a larger table
    each task sorts more rows and spills them. Tables for which that number is
    enough are left to it.
    """
    parts = -(-count // TASK_ROWS)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys) if parts > usual else rows
