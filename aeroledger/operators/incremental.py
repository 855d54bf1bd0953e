"""Incremental loads of the facts of one standing warehouse.

A load takes new flight versions into the typed flight table, numbers them as one
change, notes where replaced flights were before, and brings facts up to date from
the changes they have not seen. Facts keep their own marks and can be loaded in any
order, whole at first and continued later.

Plain Parquet tables have no MERGE, so a load works out the new content of the
month partitions it touches and publishes it through a journal
(`sources/journal.py`). The journal also holds the run's mark and audit row, so
a run that was stopped is either finished by the next one or has changed nothing.
"""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.functions.columns import flight_date, local_timestamp, parse_number
from aeroledger.operators.cleanse import FLIGHT_COLUMNS, load_flights, rejected_flights
from aeroledger.operators.dimensions import UNKNOWN_KEY
from aeroledger.operators.refresh import FACTS, SUMMARIES, in_months, month_of, months_of, upsert_partitions
from aeroledger.sources.journal import finish_publishing, publish
from aeroledger.sources.sinks import RejectBudgetExceeded, freeze, replace_table, table_exists, temporary_tables

WATERMARK_SEED = dt.datetime(1900, 1, 1)
MAX_REJECTS = 2000
NOTE_COLUMNS = ["id flight_id", "cast(null as int) old_month", "cast(null as string) old_tail", "cast(null as date) old_date"]


@dataclass(frozen=True)
class WarehousePaths:
    """Table locations of one warehouse under a root folder."""

    root: str

    @property
    def typed_flights(self) -> str:
        return f"{self.root}/oltp/flights"

    @property
    def rejected_flights(self) -> str:
        return f"{self.root}/quarantine/flights_rejected"

    @property
    def fact_flight(self) -> str:
        return f"{self.root}/dw/fact_flight"

    @property
    def fact_aircraft_daily(self) -> str:
        return f"{self.root}/dw/fact_aircraft_daily"

    @property
    def fact_turnaround(self) -> str:
        return f"{self.root}/dw/fact_turnaround"

    @property
    def open_turnarounds(self) -> str:
        return f"{self.root}/dw/open_turnarounds"

    @property
    def flight_profile(self) -> str:
        return f"{self.root}/dw/flight_profile"

    def by_month(self, target: str) -> str:
        """Summary of a fact by month."""
        return f"{self.root}/dw/{target}_by_month"

    @property
    def changes(self) -> str:
        return f"{self.root}/control/changes"

    @property
    def watermark(self) -> str:
        return f"{self.root}/control/watermark"

    @property
    def audit(self) -> str:
        return f"{self.root}/control/audit"


# ---------------------------------------------------------------------------
# Watermarks
# ---------------------------------------------------------------------------

# Facts may be loaded side by side in threads, but all marks are in one table.
_MARKS_LOCK = threading.RLock()
MARK_SCHEMA = "table_name string, last_load_time timestamp_ntz, last_updated timestamp_ntz, last_change bigint, version bigint"


def _marks(spark: SparkSession, path: str) -> tuple[int, list]:
    """The newest version of the marks and its rows, one for each target."""
    with _MARKS_LOCK:
        found = [spark.read.parquet(f"{path}/copy{i}").collect() for i in (0, 1) if table_exists(spark, f"{path}/copy{i}")]
    rows = max(found, key=lambda rows: rows[0]["version"], default=[])
    return (rows[0]["version"] if rows else 0), rows


def read_watermark(spark: SparkSession, path: str, target: str) -> dt.datetime:
    """Stored mark of `target`, or 1900-01-01 when it has none."""
    return next((r["last_load_time"] for r in _marks(spark, path)[1] if r["table_name"] == target), WATERMARK_SEED)


def read_change(spark: SparkSession, path: str, target: str) -> int:
    """Number of the last change that `target` has taken in, 0 when it has none."""
    return next((r["last_change"] for r in _marks(spark, path)[1] if r["table_name"] == target), 0)


def write_watermark(
    spark: SparkSession, path: str, target: str, mark: dt.datetime, at: dt.datetime, change: int = 0
) -> None:
    """Set the mark of `target`.

    The table has two copies, of which the older is replaced: a write that stops
    half-way leaves the other with all marks.
    """
    with _MARKS_LOCK:
        version, rows = _marks(spark, path)
        kept = [tuple(r)[:-1] for r in rows if r["table_name"] != target]
        df = spark.createDataFrame([(*r, version + 1) for r in [*kept, (target, mark, at, change)]], MARK_SCHEMA)
        replace_table(df.coalesce(1), f"{path}/copy{(version + 1) % 2}")


def extract_incremental(raw_flights: DataFrame, mark: dt.datetime) -> DataFrame:
    """Flight rows updated strictly after `mark` (a literal filter pushed to the scan)."""
    return raw_flights.filter(F.col("updated_date") > local_timestamp(mark))


# ---------------------------------------------------------------------------
# New flight versions
# ---------------------------------------------------------------------------


def check_batch(batch: DataFrame, previous: dt.datetime, max_rejects: int = MAX_REJECTS) -> dt.datetime:
    """One pass over a raw batch: fail beyond `max_rejects` rejected rows, else return its new mark."""
    row = batch.agg(
        F.count_if(parse_number("flight_year", "smallint").isNull()).alias("rejected"),
        F.max("updated_date").alias("mark"),
    ).first()
    if row["rejected"] > max_rejects:
        raise RejectBudgetExceeded(f"{row['rejected']} rejected flight rows exceed the budget of {max_rejects}")
    return row["mark"] if row["mark"] is not None else previous


def enforce_reject_budget(raw: DataFrame, max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Rejected rows of a load; raises when more than `max_rejects` are rejected."""
    rejected = rejected_flights(raw)
    n = rejected.count()
    if n > max_rejects:
        raise RejectBudgetExceeded(f"{n} rejected flight rows exceed the budget of {max_rejects}")
    return rejected


def record_changes(spark: SparkSession, paths: WarehousePaths, batch_raw: DataFrame) -> None:
    """Take a batch of flight versions into the typed table and note which flights it changed.

    A version wins when its flight is new or it is newer than the stored one; an
    older or equal version changes nothing. Every typed row carries the number of
    the change that wrote it, and the notes keep the month, tail and day that a
    replaced flight had before, so that every fact can later catch up from the
    last change it has seen. They are written before the typed table: after a
    stop in between the same change is noted again in their place.
    """
    change = last_change(spark, paths) + 1
    noted = f"{paths.changes}/change={change}"
    batch = load_flights(batch_raw).withColumns({"month_key": month_of("flight_year", "flight_month"), "change": F.lit(change)})
    if not table_exists(spark, paths.typed_flights):
        replace_table(spark.range(0).selectExpr(*NOTE_COLUMNS), noted)
        publish(batch, paths.typed_flights, "month_key")
        return
    old = spark.read.parquet(paths.typed_flights).select(
        "flight_id", F.col("updated_date").alias("_old_updated"), F.col("month_key").alias("old_month"),
        F.col("tail_number").alias("old_tail"), flight_date("flight_year", "flight_month", "flight_day").alias("old_date"))
    # Only the batch's flights are looked up: its ids are few, so the typed table is scanned but not shuffled.
    old = old.join(freeze(batch_raw.select("flight_id"), "batch-ids"), "flight_id", "left_semi")
    newer = F.col("_old_updated").isNull() | (F.col("updated_date") > F.col("_old_updated"))
    winners = freeze(batch.join(old, "flight_id", "left").filter(newer), "winners")
    if winners.isEmpty():
        return
    replace_table(winners.filter("_old_updated is not null").select("flight_id", "old_month", "old_tail", "old_date"), noted)
    replaced = spark.read.parquet(noted)
    months = months_of(winners.select("month_key"), replaced.select("old_month"))
    upsert_partitions(spark, paths.typed_flights, winners.select(*FLIGHT_COLUMNS, "month_key", "change"), replaced.select("flight_id"), months)


def last_change(spark: SparkSession, paths: WarehousePaths) -> int:
    """Number of the last change of the typed flights, 0 when there is none."""
    if not table_exists(spark, paths.typed_flights):
        return 0
    return spark.read.parquet(paths.typed_flights).agg(F.max("change")).first()[0] or 0


def changes_after(spark: SparkSession, paths: WarehousePaths, seen: int) -> tuple[DataFrame, DataFrame]:
    """Flights changed after change `seen`: as they are now, and the month, tail and day that replaced ones had before."""
    now = spark.read.parquet(paths.typed_flights).filter(F.col("change") > seen)
    before = spark.read.parquet(paths.changes).filter(F.col("change") > seen).select(
        "flight_id", F.col("old_month").alias("month_key"), F.col("old_tail").alias("tail_number"),
        F.col("old_date").alias("flight_date"),
    )
    return now, before


# ---------------------------------------------------------------------------
# Runs of a fact
# ---------------------------------------------------------------------------


@dataclass
class BatchResult:
    """Outcome of one incremental run of a fact."""

    mark: dt.datetime
    inserted: int
    updated: int


def finish_run(spark: SparkSession, paths: WarehousePaths, note: dict) -> None:
    """What follows once a fact holds its new content: its summary by month, the audit row, then the mark."""
    target, path = note["target"], getattr(paths, note["target"])
    if target in SUMMARIES and note["published"]:
        months = note["months"]
        rows = spark.read.parquet(path).filter(in_months(months) if months is not None else F.lit(True))
        publish(SUMMARIES[target](rows), paths.by_month(target), "month_key", months)
    if note["audit"]:
        key, package, run_at = note["audit"]
        append_audit(spark, paths.audit, key, package, dt.datetime.fromisoformat(run_at), note["inserted"], note["updated"])
    mark = dt.datetime.fromisoformat(note["mark"])
    write_watermark(spark, paths.watermark, target, mark, mark, note["change"])


def finish_stopped_runs(spark: SparkSession, paths: WarehousePaths) -> None:
    """Complete what earlier loads of this warehouse had begun to put in place."""
    finish_publishing(spark, paths.typed_flights)
    for target in FACTS:
        finish_publishing(spark, getattr(paths, target), lambda note: finish_run(spark, paths, note))


def catch_up(
    spark: SparkSession, paths: WarehousePaths, dims: dict[str, DataFrame], target: str = "fact_flight",
    mark: dt.datetime | None = None, audit: tuple[str, dt.datetime] | None = None, whole: bool = False,
) -> tuple[int, int]:
    """Bring one fact up to the last noted change, then advance its mark; returns rows inserted and updated.

    A fact that is not stored yet is built whole, as with `whole`, which is for
    changed dimensions. Only the flight fact counts its rows.
    """
    if target not in FACTS:
        raise ValueError(f"unknown fact {target}")
    last = last_change(spark, paths)
    note = {
        "target": target, "mark": (mark or read_watermark(spark, paths.watermark, target)).isoformat(), "change": last, "months": None,
        "audit": [next_audit_key(spark, paths.audit), audit[0], audit[1].isoformat()] if audit else None,
        "inserted": 0, "updated": 0, "published": False,
    }
    path, seen = getattr(paths, target), read_change(spark, paths.watermark, target)
    counts: dict[str, int] = {}
    build, refresh = FACTS[target]
    stored = table_exists(spark, path)
    change = None
    if last and (whole or not stored):
        change = build(spark, paths, dims)
    elif last > seen:
        change = refresh(spark, paths, dims, *changes_after(spark, paths, seen))
    if change is None:
        finish_run(spark, paths, note)
        return 0, 0
    options = {}
    content, months = change
    if target == "fact_flight":
        stamped = note["audit"][0] if audit else UNKNOWN_KEY
        content = content.withColumn("insert_audit_key", F.when(F.col("written").isNull(), F.col("insert_audit_key")).otherwise(F.lit(stamped)).cast("int"))
        options = {"counts": {"inserted": F.count_if(F.col("written") == "new"), "updated": F.count_if(F.col("written") == "again")}, "uncounted": ["written"]}
    counts = publish(content, path, "month_key", months, **options, note=lambda seen: note | seen | {"published": True, "months": months},
                     then=lambda note: finish_run(spark, paths, note))
    return counts.get("inserted", 0), counts.get("updated", 0)


def apply_flight_batch(
    spark: SparkSession, paths: WarehousePaths, batch_raw: DataFrame, dims: dict[str, DataFrame]
) -> tuple[int, int]:
    """Upsert one batch of raw flight versions, in whatever order it comes, into the typed table and the flight fact."""
    with temporary_tables(spark):
        finish_stopped_runs(spark, paths)
        record_changes(spark, paths, batch_raw)
        return catch_up(spark, paths, dims)


def take_in_flights(spark: SparkSession, paths: WarehousePaths, raw_flights: DataFrame) -> dt.datetime:
    """Take the flight versions after the stored mark into the typed table; returns the new mark."""
    finish_stopped_runs(spark, paths)
    taken_in = read_watermark(spark, paths.watermark, "flights")
    batch_raw = extract_incremental(raw_flights, taken_in)
    new_mark = check_batch(batch_raw, taken_in)
    if new_mark > taken_in:
        record_changes(spark, paths, batch_raw)
        write_watermark(spark, paths.watermark, "flights", new_mark, new_mark)
    return new_mark


def load_flights_incremental(
    spark: SparkSession,
    paths: WarehousePaths,
    raw_flights: DataFrame,
    dims: dict[str, DataFrame],
    target: str = "fact_flight",
    audit: tuple[str, dt.datetime] | None = None,
    whole: bool = False,
) -> BatchResult:
    """One incremental run of a fact: take in rows after the stored mark, refresh the fact, then advance its mark.

    Facts of one warehouse share the typed flights but keep their own marks, so
    they can be loaded in any order and at different times. With `audit` =
    (package, run time), the run appends an audit row and stamps written flight
    fact rows with its key.
    """
    with temporary_tables(spark):
        new_mark = take_in_flights(spark, paths, raw_flights)
        return BatchResult(new_mark, *catch_up(spark, paths, dims, target, new_mark, audit, whole))


# ---------------------------------------------------------------------------
# Audit
# ---------------------------------------------------------------------------

AUDIT_SCHEMA = "audit_key int, etl_package string, etl_run_date timestamp_ntz, etl_rows_inserted bigint, etl_rows_updated bigint"


def seed_audit(spark: SparkSession, path: str) -> None:
    """Create the audit table with its two seeded members when it does not exist."""
    if not table_exists(spark, path):
        seed = spark.createDataFrame(
            [(-1, "Unknown", dt.datetime(1900, 1, 1), 0, 0), (-2, "Unknown", dt.datetime(1900, 1, 1), 0, 0)],
            AUDIT_SCHEMA,
        )
        replace_table(seed.coalesce(1), path)


def next_audit_key(spark: SparkSession, path: str) -> int:
    """1 + the highest audit key, starting at 1 when only the seeded keys exist."""
    seed_audit(spark, path)
    top = spark.read.parquet(path).agg(F.max("audit_key")).first()[0]
    return max(int(top), 0) + 1


def append_audit(
    spark: SparkSession, path: str, key: int, package: str, run_at: dt.datetime, inserted: int, updated: int
) -> None:
    """Log a run, once: a run that is finished after a stop may have been logged before it."""
    if not spark.read.parquet(path).filter(F.col("audit_key") == key).isEmpty():
        return
    row = spark.createDataFrame([(key, package, run_at, inserted, updated)], AUDIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(path)
