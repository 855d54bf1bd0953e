"""Keep the flight fact current from newly landed flight export files.

The export is read as a file stream with the declared raw schema. Each
micro-batch goes through the same idempotent upsert as the batch incremental
load: a flight version replaces the stored one only when it is newer, so
batches may arrive in any order and a replayed batch (after a restart from the
stream checkpoint) changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aeroledger.operators.incremental import WarehousePaths, apply_flight_batch
from aeroledger.sources.raw import RAW_SCHEMAS


def flight_stream(spark: SparkSession, landing: str, file_glob: str = "*.parquet", max_bytes: int = 10 << 30) -> DataFrame:
    """Streaming DataFrame over Parquet flight files landing in `landing`, oldest first, at most about `max_bytes` a batch."""
    return (
        spark.readStream.schema(RAW_SCHEMAS["flights"])
        .option("pathGlobFilter", file_glob)
        .option("maxBytesPerTrigger", max_bytes)
        .option("latestFirst", False)
        .parquet(landing)
    )


def start_flight_fact_stream(
    spark: SparkSession,
    landing: str,
    paths: WarehousePaths,
    dims: dict[str, DataFrame],
    checkpoint: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with `available_now` it consumes everything landed so far and stops."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        apply_flight_batch(spark, paths, batch, dims)

    writer = flight_stream(spark, landing, file_glob).writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
