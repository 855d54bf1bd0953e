"""Language of whole texts by nearest centroid.

A text becomes a vector of its letter n-grams, hashed into `BINS` bins and
weighted by how rare each bin is among all learning texts (TF-IDF), then scaled
to length one. Every language has up to `CENTROIDS` centroids, found by
clustering a sample of its texts, so that different kinds of text in one
language keep a centroid each. A text takes the language of the nearest
centroid by cosine. It is an outlier when it lies farther from that centroid
than nearly all of the centroid's own texts did.

Document frequencies cover all learning texts. Centroids come from about
`TEXTS_PER_LANGUAGE` texts a language, clustered on the executors.

Defined results: texts without a letter, null and empty ones included, are
`und` with score 0, and so is every text when there is nothing to learn from;
rows without a language are not learned from; repeated rows count each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096
CENTROIDS = 4
TEXTS_PER_LANGUAGE = 400
OUTLIER_SHARE = 0.01
# Smaller clusters are dropped: they are mostly texts that carry a wrong language.
SMALLEST_CLUSTER = 0.1
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
# Bytes that stand for nothing but separators, digits and signs become spaces.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
AT_ONCE = 1 << 20


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of a text's two- and three-byte pieces, by bin; pieces may cross one space."""
    letters = np.frombuffer(b" %s " % b" ".join((text or "").lower().encode().translate(LETTERS_ONLY).split()), np.uint8)
    counts = np.zeros(BINS)
    for start in range(0, len(letters) - 2, AT_ONCE):
        x = letters[start : start + AT_ONCE + 2].astype(np.uint32)
        two = x[:-1] * np.uint32(0x9E3779B1) + x[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] * np.uint32(0xC2B2AE3D) + x[2:] * np.uint32(0x27D4EB2F)
        counts += np.bincount(two[:-1] >> np.uint32(20), minlength=BINS) + np.bincount(three >> np.uint32(20), minlength=BINS)
    return counts


def unit_vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * rarity
    length = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.where(length > 0, length, 1)


def cluster(vectors: np.ndarray, most: int = CENTROIDS, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by spherical k-means, started from vectors far apart, and the least similarity of their own texts."""
    centroids = vectors[:1]
    while len(centroids) < min(most, len(vectors)):
        nearest = (vectors @ centroids.T).max(1)
        if nearest.min() > 1 - 1e-9:
            break
        centroids = np.vstack([centroids, vectors[nearest.argmin()]])
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[own == i].sum(0) if (own == i).any() else centroids[i] for i in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    similarity = vectors @ centroids.T
    own = similarity.argmax(1)
    sizes = np.bincount(own, minlength=len(centroids))
    kept = np.flatnonzero(sizes >= min(SMALLEST_CLUSTER * len(vectors), sizes.max()))
    return centroids[kept], np.array([np.quantile(similarity[own == i, i], OUTLIER_SHARE) for i in kept])


def bin_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bin over all `texts`."""

    def found_in(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BINS, np.int64), 0
        for batch in rows:
            for text in batch.column(0):
                total += ngram_counts(text.as_py()) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, BINS), pa.int32()), pa.array([n, *total.tolist()], pa.int64())], ["bin", "texts"])

    sums = dict(texts.select("text").mapInArrow(found_in, "bin int, texts long").groupBy("bin").agg(F.sum("texts")).collect())
    n = sums.pop(-1, 0)
    return np.log((1 + n) / (1 + np.array([sums.get(i, 0) for i in range(BINS)]))) + 1


def train_centroids(learning: DataFrame, rarity: np.ndarray) -> pd.DataFrame:
    """`lang`, `centroid` and `least`, the similarity below which a text is an outlier, from `doc_id`, `text`, `lang`."""
    # A threshold on a hash draws the sample where the rows lie, so that a common language fills no task.
    share = learning.groupBy("lang").agg((TEXTS_PER_LANGUAGE / F.count(F.lit(1))).alias("share"))  # one row a language
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    texts = learning.join(F.broadcast(share), "lang").where(drawn < F.col("share")).select("doc_id", "text", "lang")

    def counted(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            counts = [ngram_counts(text.as_py()).astype("<f4").tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.binary())], ["doc_id", "lang", "counts"])

    def clustered(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack([np.frombuffer(x, "<f4") for x in rows.sort_values(["doc_id", "counts"])["counts"]])
        centroids, least = cluster(unit_vectors(counts, rarity))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [x.astype("<f4").tobytes() for x in centroids], "least": least})

    vectors = texts.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(counted, "doc_id long, lang string, counts binary")
    return vectors.groupBy("lang").applyInPandas(clustered, "lang string, centroid binary, least double").toPandas()


def identify_languages(docs: DataFrame, learning: DataFrame) -> DataFrame:
    """`doc_id`, `lang_pred`, `score` (cosine to the nearest centroid) and `outlier` for every document.

    learning: `doc_id`, `text` and `lang` to learn from.
    """
    learning = learning.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    rarity = bin_rarity(learning)
    learned = train_centroids(learning, rarity).sort_values(["lang", "centroid"])
    names, least = learned["lang"].tolist(), learned["least"].to_numpy()
    centroids = np.stack([np.frombuffer(x, "<f4") for x in learned["centroid"]]) if names else np.zeros((0, BINS), "f4")

    def identified(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            langs, scores, outliers = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                if not names or not LETTER.search(text):
                    langs.append(UNDETERMINED), scores.append(0.0), outliers.append(True)
                    continue
                similarity = centroids @ unit_vectors(ngram_counts(text)[None], rarity)[0]
                best = int(similarity.argmax())
                langs.append(names[best]), scores.append(min(1.0, float(similarity[best]))), outliers.append(bool(similarity[best] < least[best]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(outliers, pa.bool_())],
                                             ["doc_id", "lang_pred", "score", "outlier"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(identified, "doc_id long, lang_pred string, score double, outlier boolean")
