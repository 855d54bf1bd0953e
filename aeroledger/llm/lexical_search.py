"""Ranked lexical search: the best documents for each of a set of queries, by exact whole-number scores.

A document's score for an item is a BM25-like sum over the item's terms, all in
whole numbers, so that ties are real ties. Only the terms of the items matter,
so each document shrinks to a bag: how often it holds each of them. Documents
with the same bag and the same length class `m` have the same score for every
item. They are found by a hash of the bag, verified by the bag itself, and
scored once. Since equal scores rank by ascending `doc_id`, of each class only
the `top` smallest ids can appear in a result; they are picked before the
shuffle, so a class that holds a third of all documents costs no more than
another.

Documents are read once for each block of items. A block holds items of up to
`BLOCK_ITEMS` ids and about `BLOCK_TERMS` terms, which bounds what every task
keeps in memory.

Defined results: a null text has no terms; rows of one `item_id` are one item
with the terms of all; documents without a `doc_id` count in the statistics but
are never returned, nor are items without an `item_id`; repeated documents each
count and rank; an empty table on either side gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.sources.sinks import freeze

TOP = 50
BLOCK_ITEMS = 512
BLOCK_TERMS = 16_384
CLASSES_AT_ONCE = 1024
RESULT = "item_id long, doc_id long, score long"

# Bytes that part terms become blanks, A-Z small letters; bytes from 0x80 on belong to letters beyond ASCII.
FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or b"").translate(FOLDED).split()


def item_blocks(items: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """Items (`item_id`, `text`) with their terms, in blocks of bounded size."""
    block: dict[int, set[bytes]] = {}
    held = 0
    for item, text in items.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary")).orderBy("item_id").toLocalIterator():
        own = set(terms(text))
        if item not in block and block and (len(block) >= BLOCK_ITEMS or held + len(own) > BLOCK_TERMS):
            yield block
            block, held = {}, 0
        held += len(own)
        block.setdefault(item, set()).update(own)
    if block:
        yield block


def document_bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """A row for each document with terms, and one for each task.

    The first have `doc_id`, the number `n` of terms and `bag`, the numbers of
    the vocabulary's terms in the text with how often each occurs (null without
    any). A task's row has in `holders` how many of its documents hold each term.
    """

    def bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(vocabulary), np.int64)
        rows = lambda ids, lengths, found, held: pa.RecordBatch.from_arrays(
            [ids, pa.array(lengths, pa.int64()), pa.array(found, pa.binary()), pa.array(held, pa.list_(pa.int64()))], ["doc_id", "n", "bag", "holders"])
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                own = terms(text.as_py())
                bag = sorted((vocabulary[t], n) for t, n in Counter(own).items() if t in vocabulary)
                pairs = np.array(bag, "<u4").reshape(-1, 2)
                holders[pairs[:, 0]] += 1
                lengths.append(len(own))
                found.append(pairs.tobytes() or None)
            some = pa.array([n > 0 for n in lengths], pa.bool_())
            yield rows(batch.column(0), lengths, found, [None] * len(found)).filter(some)
        yield rows(pa.array([None], pa.int64()), [None], [None], [holders.tolist()])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary"))
    return texts.mapInArrow(bags, "doc_id long, n long, bag binary, holders array<long>")


def term_weights(documents: int, holders: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)


def class_scores(bags: list[bytes], m: np.ndarray, weights: np.ndarray, item_terms: np.ndarray) -> np.ndarray:
    """Scores of classes for all items of a block (classes x items).

    item_terms: 1 where a term (row) belongs to an item (column). Terms' parts
    stay below 2^36, so sums over fewer than 100,000 terms are exact in doubles.
    """
    pairs = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64)
    rows = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
    parts = np.zeros((len(bags), len(weights)))
    parts[rows, pairs[:, 0]] = weights[pairs[:, 0]] * ((1_000_000_000 * pairs[:, 1]) // (1000 * pairs[:, 1] + 20 * m[rows]))
    return (parts @ item_terms).astype(np.int64)


def best_documents(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `top` rows of each item by descending score and ascending id."""
    order = np.lexsort((ids, -scores, items))
    items, ids, scores = items[order], ids[order], scores[order]
    place = np.arange(len(items)) - np.searchsorted(items, items)
    return items[place < top], ids[place < top], scores[place < top]


def search_block(docs: DataFrame, block: dict[int, set[bytes]], top: int) -> DataFrame:
    """`item_id`, `doc_id` and `score`: at least the `top` best documents of every item of a block."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
    bags = freeze(document_bags(docs, vocabulary), "bags")
    documents, length = bags.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in bags.select(F.posexplode("holders")).groupBy("pos").agg(F.sum("col")).collect():
        holders[term] = count
    weights = term_weights(documents, holders)
    item_ids = np.array(list(block), np.int64)
    item_terms = np.zeros((len(vocabulary), len(block)))
    for i, own in enumerate(block.values()):
        item_terms[[vocabulary[t] for t in own], i] = 1

    m = F.expr(f"50 + (50 * n * {documents}L) div {max(length, 1)}L")
    members = bags.where("bag is not null and doc_id is not null").select("doc_id", "bag", m.alias("m"), F.xxhash64("bag").alias("hash"))
    place = F.row_number().over(Window.partitionBy("hash", "m", "bag").orderBy("doc_id"))
    members = members.withColumn("place", place).where(F.col("place") <= top).select("hash", "m", "bag", "doc_id")

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, np.int64),) * 3
        least = np.ones(len(block), np.int64)  # what a document must reach to matter for an item
        for batch in batches:
            for start in range(0, batch.num_rows, CLASSES_AT_ONCE):
                hashes, m, bag, ids = batch.slice(start, CLASSES_AT_ONCE).columns
                classes: dict[tuple, int] = {}
                own = np.array([classes.setdefault(key, len(classes)) for key in zip(m.to_pylist(), bag.to_pylist())])
                scores = class_scores([b for _, b in classes], np.array([x for x, _ in classes]), weights, item_terms)
                rows, items = np.nonzero((scores >= least)[own])
                found = items, ids.to_numpy()[rows], scores[own[rows], items]
                best = best_documents(*(np.concatenate(pair) for pair in zip(best, found)), top)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(block)) == top)
                least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(item_ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["item_id", "doc_id", "score"])

    return members.mapInArrow(scored, RESULT)


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` documents for each item: `item_id`, `rank` from 1, `doc_id` and `score`, which is above 0."""
    found = docs.sparkSession.createDataFrame([], RESULT)
    for block in item_blocks(items):
        found = found.union(search_block(docs, block, top))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
