"""Token ids of a corpus in compressed shard files that can be searched without unpacking.

Documents are range-partitioned and sorted by `doc_id`, encoded, closed with an
end id and packed into shards of about `SHARD_TOKENS` ids. Each shard is a
wavelet matrix: one bit plane for each bit of the ids, every plane holding the
ids in an order that sorts them by the bits above. With counts of ones at every
`BLOCK` bits, a shard answers which id stands at a position (`access`), how
often an id occurs in a range (`rank`) and where (`select`), straight from its
planes. A shard is one row of a Parquet file that holds up to `FILE_SHARDS`, so
Spark's commit protocol covers the files, any store that Spark writes to can
hold them, and a large corpus doesn't end as very many small files.

Defined results: a null or empty text gives only the end id; repeated
`doc_id`s stand next to each other, by text; a document is never split between
shards, so one very long text makes a longer shard; an empty table gives no
rows; columns other than `doc_id` and `text` are ignored.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeroledger.llm.bpe import byte_letters

SHARD_TOKENS = 1_000_000
BLOCK = 512
# Shards in one file; a reader holds a file's shards at once, about 2 MB each.
FILE_SHARDS = 32
# tiktoken's pattern matcher runs out of stack in white space about ten times as long.
LONG_SPACE = 100_000
# The byte-level vocabulary's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelEncoder:
    """Encodes whole texts with a byte-level vocabulary in a `tokenizers` JSON file."""

    def __init__(self, vocabulary_file: str):
        self.vocabulary_file = vocabulary_file
        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[x] for x in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.bits = max([*ranks.values(), *self.special.values()]).bit_length()

    @cached_property
    def library(self) -> Tokenizer:
        """The slower encoder, which takes white space of any length."""
        return Tokenizer.from_file(self.vocabulary_file)

    def encode(self, text: str | None) -> array:
        """Ids of a whole text, special tokens in it included."""
        if len(text or "") >= LONG_SPACE and any(m.end() - m.start() >= LONG_SPACE for m in re.finditer(r"\s+", text)):
            return array("I", self.library.encode(text, add_special_tokens=False).ids)
        if any(token in (text or "") for token in self.special):
            return array("I", self.encoding.encode(text, allowed_special="all"))
        return array("I", self.encoding.encode_ordinary(text or ""))


class WaveletMatrix:
    """A sequence of ids below 2 ** bits as bit planes with block counts, searchable in place."""

    def __init__(self, length: int, planes: list[bytes], counts: list[bytes]):
        """planes: packed bits from the highest bit down; counts: ones before each block, as unsigned 32-bit integers."""
        self.length = length
        self.planes = [np.frombuffer(x, np.uint8) for x in planes]
        self.counts = [np.frombuffer(x, "<u4") for x in counts]
        self.zeros = [length - self._ones(p, length) for p in range(len(planes))]

    @staticmethod
    def build(ids: np.ndarray, bits: int) -> tuple[list[bytes], list[bytes]]:
        planes, counts = [], []
        for bit in range(bits - 1, -1, -1):
            ones = (ids >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            padded = np.zeros(-(-len(packed) // (BLOCK // 8)) * (BLOCK // 8), np.uint8)
            padded[: len(packed)] = packed
            per_block = np.bitwise_count(padded.view("<u8")).reshape(-1, BLOCK // 64).sum(1, dtype=np.uint32)
            planes.append(packed.tobytes())
            counts.append(np.concatenate([[0], np.cumsum(per_block)]).astype("<u4").tobytes())
            ids = np.concatenate([ids[~ones], ids[ones]])
        return planes, counts

    def _ones(self, plane: int, end: int) -> int:
        """Ones before position `end` of a plane."""
        block, rest = divmod(end, BLOCK)
        start = block * BLOCK // 8
        bits = np.unpackbits(self.planes[plane][start : start + BLOCK // 8], bitorder="little")[:rest]
        return int(self.counts[plane][block]) + int(bits.sum())

    def access(self, position: int) -> int:
        """The id at a position."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._ones(plane, position)
            bit = self._ones(plane, position + 1) - ones
            position = zeros + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the ids equal to `value` from start to end lie below the last plane."""
        for plane, zeros in enumerate(self.zeros):
            a, b = self._ones(plane, start), self._ones(plane, end)
            if value >> (len(self.zeros) - 1 - plane) & 1:
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs from position `start` up to `end`."""
        if value >> len(self.planes):
            return 0
        a, b = self._range(value, start, self.length if end is None else end)
        return b - a

    def select(self, value: int, nth: int) -> int:
        """The position of an id's occurrence number `nth`, counted from 0."""
        if not 0 <= nth < self.rank(value):
            raise IndexError(f"id {value} has no occurrence {nth}")
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(value, 0, middle) > nth else (middle, high)
        return low

    def unpack(self) -> np.ndarray:
        """All ids, undoing the order of each plane from the lowest up."""
        ids = np.zeros(self.length, np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | np.uint32(1 << bit)
            ids = above
        return ids


def write_token_shards(docs: DataFrame, path: str, vocabulary_file: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all documents and write their shards to a new folder, in ascending `doc_id` order by (part, shard)."""

    def pack(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(vocabulary_file)
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids, lengths, held, size = [], [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            bits = max(encoder.bits, end_id.bit_length())
            planes, counts = WaveletMatrix.build(ids.astype(np.uint16) if bits <= 16 else ids, bits)
            row = {"part": part, "shard": shard, "n_tokens": len(ids), "doc_ids": doc_ids, "lengths": lengths, "planes": planes, "counts": counts}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary()))]))

        for batch in rows:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py())
                ids.append(end_id)
                doc_ids.append(doc_id)
                lengths.append(len(ids))
                held.append(ids.tobytes())
                size += len(ids)
                if size >= shard_tokens:
                    yield closed()
                    shard += 1
                    doc_ids, lengths, held, size = [], [], [], 0
        if doc_ids:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(pack, "part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, "
                                      "planes array<binary>, counts array<binary>")
    shards.write.option("maxRecordsPerFile", FILE_SHARDS).parquet(path)


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards: where its ids start in the corpus, their number and their CRC-32."""

    def unpack(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in range(batch.num_rows):
                part, shard, n, doc_ids, lengths, planes, counts = (c[row].as_py() for c in batch.columns)
                ids = WaveletMatrix(n, planes, counts).unpack().astype("<u4").tobytes()
                stops = np.cumsum(lengths)
                starts = stops - lengths
                crcs = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), stops.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(doc_ids), pa.int32()), pa.array([shard] * len(doc_ids), pa.int32()),
                     pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(crcs, pa.int64())],
                    ["part", "shard", "doc_id", "inner_start", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(path)
    documents = shards.select("part", "shard", "n_tokens", "doc_ids", "lengths", "planes", "counts").mapInArrow(
        unpack, "part int, shard int, doc_id long, inner_start long, n_tokens long, ids_crc32 long")
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    parts = parts.select("part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("part_start"))
    in_part = Window.partitionBy("part").orderBy("shard")
    offsets = shards.select("part", "shard", (F.sum("n_tokens").over(in_part) - F.col("n_tokens")).alias("shard_start")).join(parts, "part")
    start = F.col("part_start") + F.col("shard_start") + F.col("inner_start")
    return documents.join(offsets, ["part", "shard"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
