"""Clusters of vectors around centroids, by a progressive search in Walsh-Hadamard coefficients.

Vectors become whole numbers (`SCALE` times each component, rounded down), so
that every sum and distance is exact and no result depends on how the rows are
spread over the cluster. The Walsh-Hadamard transform keeps distances, up to a
fixed factor, and puts the coarse shape of a vector first. The search adds up
squared differences of coefficients from coarse to fine; as they only grow, a
centroid whose part already exceeds another one's whole distance is dropped.
What is left after all coefficients are in has its exact distance.

Each round reads the vectors once and returns one sum for each centroid and
component, whatever the number of vectors.

Defined results: vectors that are null, have another number of components, or
have one that is null, non-finite or not below `LARGEST` in size are left out;
repeated rows each count; with fewer vectors than centroids every vector starts
one; an empty table gives no rows; of equally near centroids the first is taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
# Below this, 64 squared differences of coefficients fit a 64-bit integer.
LARGEST = float(1 << 18)
ROWS_AT_ONCE = 4096
# Coefficients added up before each look at which centroids are still in.
STEPS = (8, 16, 32, SIZE)


def transformed(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, by rising number of sign changes (coarse to fine)."""
    return butterflies(vectors)[:, COARSE_FIRST]


def butterflies(vectors: np.ndarray) -> np.ndarray:
    half = 1
    while half < SIZE:
        pairs = vectors.reshape(-1, SIZE // (2 * half), 2, half)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, SIZE)
        half *= 2
    return vectors


COARSE_FIRST = np.argsort((np.diff(butterflies(np.eye(SIZE, dtype=np.int64)), axis=1) != 0).sum(1), kind="stable")


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of its nearest centroid and the squared distance, both given as coefficients."""
    apart = lambda rows, others, start, end: ((vectors[rows, start:end] - centroids[others, start:end]) ** 2).sum(-1)
    every = np.arange(len(vectors))
    coarse = apart(every[:, None], np.arange(len(centroids)), 0, STEPS[0])
    guess = coarse.argmin(1)
    bound = coarse[every, guess] + apart(every, guess, STEPS[0], SIZE)
    rows, left = np.nonzero(coarse <= bound[:, None])
    sums = coarse[rows, left]
    for start, end in zip(STEPS, STEPS[1:]):
        sums += apart(rows, left, start, end)
        stay = sums <= bound[rows]
        rows, left, sums = rows[stay], left[stay], sums[stay]
    order = np.lexsort((left, sums, rows))
    first = order[np.searchsorted(rows[order], every)]
    return left[first], sums[first] // SIZE


def whole_numbers(column: pa.ListArray) -> np.ndarray:
    components = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(components.reshape(-1, SIZE) * SCALE).astype(np.int64)


def assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the batches (id, vector) with their vectors as whole numbers, their centroids and distances."""
    goals = transformed(centroids)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            vectors = whole_numbers(part.column(1))
            yield part, vectors, *nearest_centroids(transformed(vectors), goals)


def starting_centroids(vectors: DataFrame, count: int) -> np.ndarray:
    """The `count` vectors whose ids have the smallest hashes; of one id's vectors, the smaller first."""
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(drawn.alias("drawn"), "v").orderBy(F.col("drawn").asc_nulls_last(), "v").limit(count).collect()
    return np.floor(np.array([r["v"] for r in rows], np.float64).reshape(-1, SIZE) * SCALE).astype(np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; a centroid without vectors stays."""

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), SIZE + 1), np.int64)
        for _, whole, cluster, _ in assigned(batches, centroids):
            for c in np.unique(cluster):
                own = whole[cluster == c]
                totals[c] += [*own.sum(0), len(own)]
        found = np.flatnonzero(totals[:, SIZE])
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(totals[found].tolist(), pa.list_(pa.int64()))], ["cluster", "totals"])

    parts = vectors.mapInArrow(summed, "cluster long, totals array<long>").select("cluster", F.posexplode("totals"))
    moved, sums = centroids.copy(), np.zeros((len(centroids), SIZE + 1), np.int64)
    for cluster, place, total in parts.groupBy("cluster", "pos").agg(F.sum("col")).collect():
        sums[cluster, place] = total
    filled = sums[:, SIZE] > 0
    moved[filled] = sums[filled, :SIZE] // sums[filled, SIZE:]
    return moved


def cluster_vectors(embeddings: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """`vec_id`, `cluster` and squared `distance` of every sound vector, and the final centroids as whole numbers."""
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    vectors = vectors.where((F.size("v") == SIZE) & F.forall("v", lambda x: F.abs(x) < LARGEST))
    centroids = starting_centroids(vectors, count)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(nearest, "vec_id long, cluster int, distance long"), centroids
