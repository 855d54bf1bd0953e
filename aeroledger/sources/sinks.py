"""Writers for warehouse tables and the shared working folder.

Tables are Parquet folders. A full rebuild replaces the folder; incremental
loads rewrite only the partitions they touch (dynamic partition overwrite),
so a rerun of the same load leaves the table as it was.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Takes about a quarter less space than Spark's default for nearly the same time.
COMPRESSION = "zstd"
# Folders that `freeze` made inside the current `temporary_tables` block.
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


class RejectBudgetExceeded(RuntimeError):
    """More input rows were rejected than the load allows."""


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    When a local session (as in tests) names none, a private temporary folder
    is created and registered as the checkpoint folder. A cluster session must
    name a shared folder: a machine-local one would not survive a lost executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="aeroledger-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), *parts]) if parts else base


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run's tables under the shared folder."""
    return work_dir(spark, "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def freeze(df: DataFrame, label: str = "frozen") -> DataFrame:
    """Write `df` once as a Parquet table in a fresh folder under the shared folder and read it back.

    Later steps start from the written files: the plan is computed exactly once,
    lineage is cut, and a rewrite of the tables `df` was read from cannot
    disturb it.
    """
    path = new_run_dir(df.sparkSession, label)
    if _TEMPORARY.get() is not None:
        _TEMPORARY.get().append(path)
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes what `freeze` writes inside the block when the block ends, so that repeated loads leave no copies."""
    made: list[str] = []
    token = _TEMPORARY.set(made)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        for path in made:
            delete_folder(spark, path)


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds `path`, and the path for it."""
    held = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return held.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), held


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a work folder that the same run made."""
    fs, held = hadoop_path(spark, path)
    fs.delete(held, True)


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Move a finished folder to where there is none yet; nothing happens when it has been moved before."""
    fs, held = hadoop_path(spark, path)
    _, goal = hadoop_path(spark, target)
    if fs.exists(held):
        fs.mkdirs(goal.getParent())
        if not fs.rename(held, goal):
            raise OSError(f"could not move {path} to {target}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when `path` is a folder (a table of part files) rather than a single file."""
    fs, held = hadoop_path(spark, path)
    return fs.exists(held) and fs.getFileStatus(held).isDirectory()


def table_exists(spark: SparkSession, path: str, by_partition: bool = False) -> bool:
    """True when `path` holds a committed Parquet table.

    A whole write leaves a success marker, a partition overwrite moves finished
    partition folders in; what a stopped write leaves has neither. With
    `by_partition`, only a table with partition folders counts.
    """
    fs, held = hadoop_path(spark, path)
    if not fs.exists(held):
        return False
    names = [status.getPath().getName() for status in fs.listStatus(held)]
    return "_SUCCESS" in names and not by_partition or any("=" in name and name[0] not in "_." for name in names)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at `path` with `df`."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path, compression=COMPRESSION)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Rewrite only the partitions present in `df`; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path, compression=COMPRESSION)
    )
