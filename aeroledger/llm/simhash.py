"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the hashes of a text's
shingles have it. Fingerprints that differ in at most `radius` bits link, and
linked documents form groups.

The search embeds each distinct fingerprint by the number of ones in each of
its 32 two-bit segments. The Manhattan distance of two such count vectors never
exceeds the number of differing bits, so a range join on a grid over the counts
loses no pair: with the vector cut into `BLOCKS` blocks, vectors within `radius`
agree in all blocks but at most `radius`, and each choice of blocks to leave out,
with the counts in all others, is a grid cell. Pairs of a cell are first held
against the Manhattan bound, then checked exactly.

Cells fix three quarters of a vector, so only fingerprints that are nearly equal
share one. Copies of a text have one fingerprint and are searched once, and a
fingerprint has at most 2,080 others within two bits: links grow with the
number of fingerprints, however many lie close together.

All joins are sort-merge joins. Spark would judge these tables by their small
files, although each fingerprint becomes 28 cells, and broadcast them through
the driver.

Defined results: null and empty texts have fingerprint zero and link like any
other; repeated rows stay, each with its group; an empty table gives no rows;
columns other than `doc_id` and `text` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.components import connected_components
from aeroledger.sources.sinks import freeze

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
BLOCKS = 8
HASHES_AT_ONCE = 1 << 16
# The lower bit of each two-bit segment of a fingerprint.
LOWER_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles (XXH64), as a signed 64-bit integer. Only A-Z are lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - shingle_words + 1), np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        end = min(total, start + HASHES_AT_ONCE)
        columns = [words[start + i : end + i] for i in range(min(shingle_words, len(words)))]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x), SEED) for x in zip(*columns)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id` and `fingerprint` (long) of every document."""

    def hashed(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def segment_counts(fingerprint: Column) -> Column:
    """The ones in each two-bit segment, written as that many low bits set.

    In this form the Manhattan distance of two count vectors is the number of
    bits in which they differ.
    """
    above = F.shiftrightunsigned(fingerprint, 1)
    either = fingerprint.bitwiseOR(above).bitwiseAND(F.lit(LOWER_BITS))
    both = fingerprint.bitwiseAND(above).bitwiseAND(F.lit(LOWER_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def grid_cells(counts: Column, radius: int) -> Column:
    """Array of the cells of a count vector: which `radius` blocks are left out, and the counts in all others."""
    edges = [2 * round(32 * i / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    others = [~sum(left_out) for left_out in combinations(blocks, radius)]
    signed = [(x + (1 << 63)) % (1 << 64) - (1 << 63) for x in others]
    return F.array(*(F.struct(F.lit(i).alias("left_out"), counts.bitwiseAND(F.lit(x).cast("long")).alias("counts")) for i, x in enumerate(signed)))


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (`a`, `b`) between all of `prints` within `radius` bits of each other; a link can occur more than once.

    prints: distinct `fingerprint` with a distinct `node` id.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    cells = prints.select("node", "fingerprint", F.explode(grid_cells(segment_counts(F.col("fingerprint")), radius)).alias("cell"))
    cells = cells.select("node", "fingerprint", "cell.*")
    x, y = cells.alias("x").hint("merge"), cells.alias("y")
    differ = lambda of_x, of_y: F.bit_count(of_x.bitwiseXOR(of_y)) <= radius
    near = x.join(y, (F.col("x.left_out") == F.col("y.left_out")) & (F.col("x.counts") == F.col("y.counts")) & (F.col("x.node") < F.col("y.node"))
                  & differ(segment_counts(F.col("x.fingerprint")), segment_counts(F.col("y.fingerprint")))
                  & differ(F.col("x.fingerprint"), F.col("y.fingerprint")))
    return near.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id`, the smallest `doc_id` reachable over links."""
    every = freeze(fingerprints(docs, shingle_words), "fingerprints")
    prints = freeze(every.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints, radius))
    labelled = prints.join(groups.hint("merge"), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return every.join(labelled.hint("merge"), "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest `doc_id` stays."""
    groups = near_duplicates(docs, shingle_words, radius)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
