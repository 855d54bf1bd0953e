"""Embeddings within a cosine of each other, by traversing pairs of cover trees.

Vectors are scaled to length one, where a cosine is a distance. Each cover tree
has nested levels: the root covers all its vectors, and every level halves the
radius, with each node standing on one of its vectors. Two trees are compared
from their roots down. A pair of nodes is dropped when its centres are farther
apart than the covering radii and the threshold allow, and taken whole when
every vector of one must lie within the threshold of every vector of the other;
else its children are compared. The pairs found are exact.

Vectors are only compared when they have the same label. A label's vectors are
dealt into blocks of about `BLOCK_ROWS`, one tree each, and every pair of blocks
is one unit of work for the cluster, whatever the size of the label. A unit
returns a count for each vector and enough links to connect all it found, never
the pairs themselves, so a large group of copies stays linear.

Defined results: a vector that is null, zero, or has a null or non-finite
component, or whose label is null, links with nothing and is a component of its
own; so do vectors of unlike lengths; repeated rows (one id, one vector) count
as one; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.components import connected_components
from aeroledger.sources.sinks import freeze

COSINE = 0.93
BLOCK_ROWS = 4096
LEAF = 256
# Bounds are widened by this much, so that rounding never decides a pair without its exact cosine.
SLACK = 1e-7


class CoverTree:
    """Nested balls over unit vectors: `order` lists the rows so that each node holds a stretch of it."""

    def __init__(self, vectors: np.ndarray, limit: float):
        """limit: the distance that later traversals ask for; a narrower ball of mostly single vectors stays whole."""
        self.vectors, self.limit = vectors, limit
        self.order = np.arange(len(vectors))
        self.nodes: list[tuple[int, int, int, float]] = []  # centre row, start, end, covering radius
        self.children: list[list[int]] = []
        if len(vectors):
            # Unlike vectors are about sqrt(2) apart; wider balls around them would all overlap and prune nothing.
            self._grow(0, len(vectors), 0, (2**0.5 - limit) / 2)

    def _grow(self, start: int, end: int, centre: int, radius: float) -> int:
        rows = self.order[start:end].copy()
        reach = float(distance(self.vectors[rows] @ self.vectors[centre]).max())
        node = len(self.nodes)
        self.nodes.append((centre, start, end, reach))
        self.children.append([])
        if end - start > LEAF and reach > SLACK:
            while radius > reach:
                radius /= 2
            centres, own = separated(self.vectors[rows], radius)
            if reach <= self.limit and 4 * len(centres) > len(rows):
                return node
            self.order[start:end] = rows[np.argsort(own, kind="stable")]
            stops = start + np.cumsum(np.bincount(own, minlength=len(centres)))
            for c, a, b in zip(centres, [start, *stops], stops):
                self.children[node].append(self._grow(int(a), int(b), int(rows[c]), radius / 2))
        return node


def distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def separated(vectors: np.ndarray, radius: float, at_once: int = 256) -> tuple[list[int], np.ndarray]:
    """Centres more than `radius` apart that cover all vectors within it, and each vector's centre."""
    centres: list[int] = []
    own = np.full(len(vectors), -1)
    for start in range(0, len(vectors), at_once):
        block = vectors[start : start + at_once]
        if centres:
            apart = distance(block @ vectors[centres].T)
            nearest = apart.argmin(1)
            own[start : start + len(block)] = np.where(apart[np.arange(len(block)), nearest] <= radius, nearest, -1)
        within = distance(block @ block.T) <= radius
        for i in range(len(block)):
            if own[start + i] < 0:
                free = within[i] & (own[start : start + len(block)] < 0)
                free[i] = True
                own[start : start + len(block)][free] = len(centres)
                centres.append(start + i)
    return centres, own


def linked_pairs(a: CoverTree, b: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Groups of rows of `a` and `b` with a matrix of which link, or None when all do."""
    limit = float(distance(np.array(cosine)))
    stack = [(0, 0)] if a.nodes and b.nodes else []
    while stack:
        x, y = stack.pop()
        xs, ys = a.children[x] or [x], b.children[y] or [y]
        if xs == [x] and ys == [y]:
            rows, others = a.order[slice(*a.nodes[x][1:3])], b.order[slice(*b.nodes[y][1:3])]
            for start in range(0, len(rows), 1024):
                part = rows[start : start + 1024]
                yield part, others, a.vectors[part] @ b.vectors[others].T >= cosine
            continue
        radius = np.array([b.nodes[j][3] for j in ys])
        centres = b.vectors[[b.nodes[j][0] for j in ys]]
        for start in range(0, len(xs), 1024):
            part = xs[start : start + 1024]
            apart = distance(a.vectors[[a.nodes[i][0] for i in part]] @ centres.T)
            reach = np.array([a.nodes[i][3] for i in part])[:, None] + radius
            near = apart <= limit + reach + SLACK
            whole = near & (apart + reach < limit - SLACK)
            for i, j in np.argwhere(whole):
                yield a.order[slice(*a.nodes[part[i]][1:3])], b.order[slice(*b.nodes[ys[j]][1:3])], None
            stack += [(part[i], ys[j]) for i, j in np.argwhere(near & ~whole)]


def spanning_links(links: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Entries of a link matrix that connect all rows and columns which it connects, at most one for each."""
    rows_left, columns_left = links.any(1), links.any(0)
    while rows_left.any():
        rows = np.array([rows_left.argmax()])
        rows_left[rows] = False
        while len(rows):
            columns = np.flatnonzero(links[rows].any(0) & columns_left)
            yield rows[links[np.ix_(rows, columns)].argmax(0)], columns
            columns_left[columns] = False
            fresh = np.flatnonzero(links[:, columns].any(1) & rows_left)
            yield fresh, columns[links[np.ix_(fresh, columns)].argmax(1)] if len(columns) else fresh
            rows_left[fresh] = False
            rows = fresh


def compare_blocks(ids: np.ndarray, vectors: np.ndarray, other_ids: np.ndarray, others: np.ndarray, cosine: float) -> pd.DataFrame:
    """Links between two blocks (or within one, given twice): for each vector their number, and links that connect them all.

    Rows are (`vec_id`, `links`, `other`): a count has the vector itself as `other`, a link counts 0.
    """
    same = ids is other_ids
    limit = float(distance(np.array(cosine)))
    a = CoverTree(vectors, limit)
    b = a if same else CoverTree(others, limit)
    counts, other_counts = np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)
    held = []
    for rows, columns, links in linked_pairs(a, b, cosine):
        if links is None:
            counts[rows] += len(columns)
            other_counts[columns] += len(rows)
            held += [(ids[rows], np.full(len(rows), other_ids[columns[0]])), (np.full(len(columns), ids[rows[0]]), other_ids[columns])]
        elif links.any():
            counts[rows] += links.sum(1)
            other_counts[columns] += links.sum(0)
            held += [(ids[rows[x]], other_ids[columns[y]]) for x, y in spanning_links(links)]
    if same:
        counts -= 1  # each vector met itself
    counted = [(ids, counts)] if same else [(ids, counts), (other_ids, other_counts)]
    out = [pd.DataFrame({"vec_id": i[n > 0], "links": n[n > 0], "other": i[n > 0]}) for i, n in counted]
    named = pd.DataFrame({"vec_id": np.concatenate([x for x, _ in held]), "links": 0, "other": np.concatenate([y for _, y in held])}) if held else out[0][:0]
    return pd.concat([*out, named[named["vec_id"] != named["other"]].drop_duplicates()]).astype("int64")


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` (the smallest id reachable over links) and `kept` for every vector."""
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"), "label").dropDuplicates(["vec_id"])
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    sound = vectors.where(F.col("label").isNotNull()).withColumn("length", length).where("length > 0 and length < double('infinity')")
    sound = sound.select("vec_id", F.struct("label", F.size("v").alias("size")).alias("space"), F.transform("v", lambda x: x / F.col("length")).alias("v"))
    blocks = sound.groupBy("space").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = sound.join(blocks, "space").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    # Block i meets every block from i on; a vector goes to each unit that its block is part of.
    units = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, "block").alias("a"), F.greatest(x, "block").alias("b")))
    dealt = dealt.select("space", "block", "vec_id", "v", F.explode(units).alias("unit"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        first, last = rows["a"].iloc[0], rows["b"].iloc[0]
        parts = []
        for block in dict.fromkeys([first, last]):
            own = rows[rows["block"] == block]
            parts.append((own["vec_id"].to_numpy(), np.stack(own["v"]) if len(own) else np.zeros((0, 1))))
        return compare_blocks(*parts[0], *parts[-1], cosine)

    dealt = dealt.select("space", "block", "vec_id", "v", "unit.a", "unit.b")
    found = freeze(dealt.groupBy("space", "a", "b").applyInPandas(compare, "vec_id long, links long, other long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.where("vec_id <> other").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    every = vectors.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
