"""The warehouse built from a folder of raw extracts.

`Warehouse` composes the jobs in load order and keeps each layer as a lazy
DataFrame. Layers used by several later steps (typed flights, dimensions)
are materialised once per warehouse with a reliable checkpoint in the
cluster's shared checkpoint folder: later plans start from those files, so
lineage stays short, planning stays cheap, and a lost executor recomputes
nothing upstream of them.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aeroledger.operators import cleanse, dimensions, facts, registry, turnaround
from aeroledger.operators.incremental import enforce_reject_budget
from aeroledger.sources.raw import read_raw
from aeroledger.sources.sinks import new_run_dir, replace_table

FIRST_ISSUE = dt.date(2015, 1, 1)
SECOND_ISSUE = dt.date(2015, 7, 1)


def issue_dates(df: DataFrame) -> list[dt.date]:
    """Extract issues of a source in load order (a handful of dates)."""
    return sorted(r[0] for r in df.select("extract_date").distinct().collect() if r[0] is not None)


def source_fingerprint(spark: SparkSession, source_dir: str) -> tuple:
    """Modification times and sizes of the raw extracts (detects a changed source folder)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in SOURCE_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            out.append((name, fs.getFileStatus(path).getModificationTime(), summary.getLength(), summary.getFileCount()))
    return tuple(out)


SOURCE_TABLES = ["flights", "airports", "airlines", "aircraft_master", "aircraft_models"]
_SHARED: dict[tuple, "Warehouse"] = {}
_SHARED_LIMIT = 4
_SHARED_LOCK = threading.Lock()


class Warehouse:
    """Star schema of one source folder, built lazily layer by layer."""

    @classmethod
    def shared(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """The warehouse of `source_dir` in this session, built once and reused by later queries.

        Layers are written once and read by every later query, the way reports
        read a loaded star schema; a change to the source files starts a new build.
        """
        key = (id(spark), spark.sparkContext.applicationId, source_dir, source_fingerprint(spark, source_dir))
        with _SHARED_LOCK:
            wh = _SHARED.get(key)
            if wh is None:
                if len(_SHARED) >= _SHARED_LIMIT:
                    _SHARED.pop(next(iter(_SHARED)))
                wh = _SHARED[key] = cls(spark, source_dir)
        return wh

    def __init__(self, spark: SparkSession, source_dir: str, as_of_year: int = 2015):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of_year = as_of_year
        self._aircraft_dims: dict[tuple, DataFrame] = {}

    def _keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.layers_dir}/layer-{uuid.uuid4().hex[:12]}"
        replace_table(df, path)
        return self.spark.read.parquet(path)

    @cached_property
    def layers_dir(self) -> str:
        return new_run_dir(self.spark, "layers")

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    def write_and_read(self, df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the warehouse's table of this name and read it back: however often a job runs, one copy stands."""
        path = f"{self.layers_dir}/{label}"
        replace_table(df, path, partition_by)
        return self.spark.read.parquet(path)

    # -- operational layer -------------------------------------------------

    @cached_property
    def typed_flights(self) -> DataFrame:
        enforce_reject_budget(self.raw("flights"))
        return self._keep(cleanse.load_flights(self.raw("flights")))

    def flights_for_few_columns(self) -> DataFrame:
        """The typed flights for a step that reads a few of their columns once.

        Unless the typed table stands already, only the columns that are read are
        typed and shuffled, which takes far less than writing the whole table.
        """
        if "typed_flights" in self.__dict__:
            return self.typed_flights
        enforce_reject_budget(self.raw("flights"))
        return cleanse.load_flights(self.raw("flights"))

    @cached_property
    def airlines(self) -> DataFrame:
        return cleanse.load_airlines(self.raw("airlines"))

    @cached_property
    def airports(self) -> DataFrame:
        return cleanse.load_airports(self.raw("airports"))

    @cached_property
    def dominant_carriers(self) -> DataFrame:
        return self._keep(registry.dominant_carrier(self.flights_for_few_columns()))

    def registry(self, issue: dt.date = FIRST_ISSUE) -> DataFrame:
        return registry.load_aircraft_registry(
            self.raw("aircraft_master"), self.raw("aircraft_models"), None, issue, self.dominant_carriers,
        )

    def aircraft_source(self, issue: dt.date) -> DataFrame:
        return dimensions.aircraft_source(self.registry(issue), self.as_of_year)

    # -- dimensions --------------------------------------------------------

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._keep(dimensions.build_dim_date(self.spark))

    @cached_property
    def dim_time(self) -> DataFrame:
        return self._keep(dimensions.build_dim_time(self.spark))

    @cached_property
    def dim_airport(self) -> DataFrame:
        return self._keep(dimensions.build_dim_airport(cleanse.clean_airports(self.raw("airports"))))

    @cached_property
    def dim_airline(self) -> DataFrame:
        return self._keep(dimensions.build_dim_airline(cleanse.clean_airlines(self.raw("airlines"))))

    def aircraft_issues(self) -> list[dt.date]:
        return issue_dates(self.raw("aircraft_master"))

    def build_dim_aircraft(self, issues: list[dt.date] | None = None, hybrid: bool = False) -> DataFrame:
        """Aircraft dimension after merging the given registry issues in date order (built once)."""
        key = (tuple(issues) if issues is not None else None, hybrid)
        if key not in self._aircraft_dims:
            self._aircraft_dims[key] = self._fold_aircraft(issues, hybrid)
        return self._aircraft_dims[key]

    def _fold_aircraft(self, issues: list[dt.date] | None, hybrid: bool) -> DataFrame:
        dim = dimensions.unknown_aircraft(self.spark)
        merge = dimensions.scd_hybrid_merge if hybrid else dimensions.scd2_merge
        for issue in issues if issues is not None else self.aircraft_issues():
            source = self._keep(self.aircraft_source(issue))
            dim = self._keep(merge(dim, source, issue, as_of_year=self.as_of_year))
        return dim

    @cached_property
    def dim_aircraft(self) -> DataFrame:
        return self.build_dim_aircraft()

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {"airport": self.dim_airport, "airline": self.dim_airline, "aircraft": self.dim_aircraft}

    # -- facts -------------------------------------------------------------

    @cached_property
    def flight_lookups(self) -> DataFrame:
        return facts.flight_lookups(self.typed_flights, self.dim_airport, self.dim_airline, self.dim_aircraft)

    @cached_property
    def fact_flight(self) -> DataFrame:
        return facts.build_fact_flight(self.flight_lookups)

    @cached_property
    def daily_rollup(self) -> DataFrame:
        return facts.aircraft_daily_rollup(self.flights_for_few_columns())

    @cached_property
    def fact_aircraft_daily(self) -> DataFrame:
        return self._keep(facts.build_fact_aircraft_daily(self.daily_rollup, self.dim_aircraft, self.dim_airline))

    @cached_property
    def turnaround_pairs(self) -> DataFrame:
        return turnaround.turnaround_pairs(self.typed_flights, count=self.typed_flights.count())

    @cached_property
    def fact_turnaround(self) -> DataFrame:
        """Turnaround fact, not written: it can hold far more rows than there are flights, which reports add up as they are paired."""
        return turnaround.build_fact_turnaround(
            self.turnaround_pairs, self.dim_date, self.dim_airport, self.dim_airline, self.dim_aircraft
        )
