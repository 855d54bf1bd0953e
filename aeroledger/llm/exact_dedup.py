"""Exact deduplication of texts with keyed state on disk.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space. A first pass writes each document's digest, id and
content locator (file and row). A stream over these rows keeps one state entry
for each digest, without expiry, in RocksDB: the smallest id, its locator and
the number of documents seen. The stream stops when all rows are taken in; its
state is then read as a table.

Where a digest was hit more than once, the full texts are compared. Should two
different texts share a digest, the documents of that digest are grouped by the
texts themselves.

Defined results: a null text counts as empty; of repeated rows with one id the
first by file and row stays; an empty table gives no rows; columns other than
`doc_id` and `text` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.sources.sinks import freeze, new_run_dir

# Parts into which the copies of one text are spread while their bytes are compared.
SLICES = 16
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "300",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def with_locator(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and where the row lies. Rows that don't come from Parquet files are written to such first."""
    located = lambda df: df.select("doc_id", "text", F.struct("_metadata.file_path", "_metadata.row_index").alias("locator"))
    try:
        return located(docs)
    except Exception as e:
        if getattr(e, "getCondition", lambda: "")() not in ("UNRESOLVED_COLUMN.WITH_SUGGESTION", "UNRESOLVED_COLUMN.WITHOUT_SUGGESTION"):
            raise
        return located(freeze(docs.select("doc_id", "text"), "contents"))


def digest_state(digests: DataFrame) -> DataFrame:
    """Stream `digests` (`digest`, `doc_id`, `locator`) into keyed state and read it: `digest`, `first`, `seen`.

    `first` is the smallest id with its locator.
    """
    spark = digests.sparkSession
    checkpoint = new_run_dir(spark, "digest-state")
    with _settings(spark, STATE_SETTINGS):
        arriving = spark.readStream.schema(digests.schema).parquet(digests.inputFiles()[0].rsplit("/", 1)[0])
        state = arriving.groupBy("digest").agg(F.min(F.struct("doc_id", "locator")).alias("first"), F.count("*").alias("seen"))
        query = state.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
        query.trigger(availableNow=True).start().awaitTermination()
    stored = spark.read.format("statestore").load(checkpoint)
    return stored.select("key.digest", F.col("value.min").alias("first"), F.col("value.count").alias("seen"))


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: `doc_id`, `locator`, `digest`, `keep_id`, `group_size` and `kept`."""
    docs = with_locator(docs)
    text = normalised(F.col("text"))
    digests = freeze(docs.select(digest(text).alias("digest"), "doc_id", "locator"), "digests")
    state = digest_state(digests)
    grouped = digests.join(state, "digest")

    hits = docs.select(digest(text).alias("digest"), "doc_id", "locator", text.alias("content"))
    hits = hits.withColumn("slice", F.pmod(F.hash("locator"), F.lit(SLICES)))
    repeated = state.where("seen > 1").select("digest", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
    hits = hits.join(repeated, ["digest", "slice"], "left_semi").drop("slice")
    unlike = hits.groupBy("digest").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b").select("digest")
    unlike = freeze(unlike, "digests-of-unlike-texts")
    if not unlike.isEmpty():
        hits = hits.join(unlike, "digest", "left_semi")
        by_text = hits.groupBy("digest", "content").agg(F.min(F.struct("doc_id", "locator")).alias("first"), F.count("*").alias("seen"))
        parted = hits.join(by_text, ["digest", "content"]).select("digest", "doc_id", "locator", "first", "seen")
        grouped = grouped.join(unlike, "digest", "left_anti").unionByName(parted)
    return grouped.select("doc_id", "locator", "digest", F.col("first.doc_id").alias("keep_id"), F.col("seen").alias("group_size"),
                          (F.col("first") == F.struct("doc_id", "locator")).alias("kept"))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The documents without their later copies. `docs` must come from Parquet files."""
    dropped = duplicate_groups(docs).where("not kept").select("locator")
    located = docs.select(F.struct("*").alias("row"), F.struct("_metadata.file_path", "_metadata.row_index").alias("locator"))
    return located.join(dropped, "locator", "left_anti").select("row.*")
