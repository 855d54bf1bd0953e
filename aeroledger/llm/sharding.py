"""Even shards by sampled splitters.

Documents are ordered by a hash of their text, so that equal texts lie side by
side, and cut into shards of nearly equal bytes. A sample in which a document's
chance grows with its size gives splitters at quantiles of that order; they
part the rows into ranges small enough to sort on their own. A range that holds
more than its share is subdivided into even slices of the hash, which keeps equal
texts together; only the copies of one text that are too many for a piece are
subdivided by id, and their pieces still follow each other. Exact sums over the ranges then place every document at its
offset in bytes, and the offset names the shard.

Defined results: a null text has no bytes and counts like an empty one; a
document is never split, so shards differ by one document's size at most;
repeated rows each get a place; an empty table gives no rows; columns other
than `doc_id` and `text` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.sources.sinks import freeze

OVERHEAD_BYTES = 8
RANGES_PER_SHARD = 4
SAMPLED_PER_RANGE = 200
PIECE_ROWS = 100_000


def locate(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted splitters lie below the key, by binary search."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key <= F.lit(splitters[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(splitters))


def sampled_splitters(rows: DataFrame, total_bytes: int, ranges: int) -> list[int]:
    """At most `ranges` - 1 quantiles of `key` from a sample weighted by `size`."""
    chance = F.col("size") * (ranges * SAMPLED_PER_RANGE / total_bytes)
    drawn = F.pmod(F.xxhash64("doc_id", "key", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    quantiles = [i / ranges for i in range(1, ranges)]
    found = rows.where(drawn < chance).agg(F.percentile_approx("key", quantiles, 10_000)).first()[0]
    return sorted(set(found or []))


def in_pieces(rows: DataFrame, piece_rows: int) -> DataFrame:
    """Adds `piece`, which subdivides each `range` in order of `key` into pieces of about `piece_rows` rows."""
    ranges = rows.groupBy("range").agg(F.ceil(F.count("*") / piece_rows).alias("slices"), F.min("key").cast("double").alias("low"), F.max("key").cast("double").alias("high"))
    along = F.coalesce(F.try_divide(F.col("key").cast("double") - F.col("low"), F.col("high") - F.col("low")), F.lit(0.0))
    rows = rows.join(F.broadcast(ranges), "range")  # one row a range, whatever the input
    rows = rows.withColumn("slice", F.least(F.floor(along * F.col("slices")), F.col("slices") - 1)).drop("slices", "low", "high")

    crowded = rows.groupBy("range", "slice").count().where(F.col("count") > piece_rows).select("range", "slice")
    common = rows.join(F.broadcast(crowded), ["range", "slice"]).groupBy("range", "slice", "key").agg(F.ceil(F.count("*") / piece_rows).alias("parts"))
    common = common.where("parts > 1").groupBy("range", "slice").agg(F.collect_list(F.struct("key", "parts")).alias("common"))
    rows = rows.join(F.broadcast(common), ["range", "slice"], "left")  # texts of more than `piece_rows` copies
    below = F.coalesce(F.size(F.filter("common", lambda c: c["key"] < F.col("key"))), F.lit(0))
    parts = F.get(F.filter("common", lambda c: c["key"] == F.col("key")), F.lit(0))["parts"]
    place = F.when(F.col("common").isNull(), 0).otherwise(2 * below + parts.isNotNull().cast("int"))
    copy = F.coalesce(F.pmod(F.xxhash64("doc_id"), parts), F.lit(0))
    return rows.withColumn("piece", F.struct("slice", place.alias("place"), copy.alias("copy"))).drop("slice", "common")


def even_shards(docs: DataFrame, shards: int) -> DataFrame:
    """`doc_id`, `size`, `text_crc32`, `shard` and `slot`, the place in the shard counted from 0."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = freeze(docs.select("doc_id", (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "sizes")
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    ranges = shards * RANGES_PER_SHARD
    rows = rows.withColumn("range", locate(F.col("key"), sampled_splitters(rows, total, ranges) if count else []))

    piece_rows = min(PIECE_ROWS, max(1, 2 * count // ranges))
    rows = in_pieces(rows, piece_rows)

    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = sums.select("range", "piece", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    inside = Window.partitionBy("range", "piece").orderBy("key", "doc_id", "size", "text_crc32")
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = rows.join(starts, ["range", "piece"]).select(
        "doc_id", "size", "text_crc32",
        F.least(F.floor(middle * shards / (total or 1)), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"))
    placed = freeze(placed, "placed")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row a shard
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
