"""Text quality by compression.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text is compressed with each, block by block, so that the
dictionary counts throughout a long text. The difference of the two sizes,
relative to their sum, says which class the text resembles; a logistic
calibration on other labelled texts turns it, with how far the text shrinks at
all and how long it is, into the probability of being good.

The classifier learns from a bounded sample, the same in every run: one block
from each of `DICTIONARY_TEXTS` texts a class, and the sizes of
`CALIBRATION_TEXTS` whole texts. Lines that occur in several sampled texts are
left out of the dictionaries, since copied passages would mark their class.

Defined results: null and empty texts get the score of a text of length zero;
if the labels hold only one class, every text gets that class, and without
labels every text counts as good; extra columns pass through unread.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY_TEXTS = 2000
CALIBRATION_TEXTS = 4000
DICTIONARY_BYTES = 1 << 16
BLOCK_BYTES = 2048
LEVEL = 3


def build_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary; with too few samples to train one, the samples themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_checksum=False, write_dict_id=False)


def compression_measures(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> list[float]:
    """Size difference relative to the sum, log of the compressed share, and a term that falls with length."""
    content = (text or "").encode()
    blocks = [content[i : i + BLOCK_BYTES] for i in range(0, len(content), BLOCK_BYTES)] or [b""]
    g, b = (sum(len(c.compress(x)) for x in blocks) for c in (good, bad))
    return [(b - g) / (b + g), np.log((g + b + 2) / (2 * len(content) + 2)), 1 / np.sqrt(len(content) / 100 + 1)]


def calibration_terms(measures: np.ndarray) -> np.ndarray:
    """The measures, their products, and the difference once more where it is small."""
    d, shrunk, short = measures.T
    return np.column_stack([np.ones(len(d)), d, shrunk, short, d * d, shrunk * shrunk, d * shrunk, d * short, shrunk * short, np.clip(d, -0.02, 0.02)])


def fit_logistic(terms: np.ndarray, good: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> np.ndarray:
    weights = np.zeros(terms.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        slope = terms.T @ (p - good) + ridge * weights
        curve = (terms.T * (p * (1 - p))) @ terms + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def train_quality(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Learn from `docs` (`doc_id`, `text`) with `labels` (`doc_id`, `quality` 0 or 1); returns the score of a text column, from 0 to 1."""
    drawn = labels.where("quality in (0, 1)").select("doc_id", "quality", F.xxhash64("doc_id", F.lit("quality")).alias("draw"))
    pick = lambda rows, n: rows.orderBy("draw", "doc_id", "quality").limit(n).select("doc_id", "quality")
    for_dictionary = pick(drawn.where("quality = 1 and draw % 2 = 0"), DICTIONARY_TEXTS).union(pick(drawn.where("quality = 0 and draw % 2 = 0"), DICTIONARY_TEXTS))
    texts = docs.where("text is not null").select("doc_id", "text")
    blocks = F.ceil(F.length("text") / BLOCK_BYTES)
    block = F.substring("text", (F.pmod(F.xxhash64("doc_id"), F.greatest(blocks, F.lit(1))) * BLOCK_BYTES + 1).cast("int"), F.lit(BLOCK_BYTES))
    sampled = texts.join(F.broadcast(for_dictionary), "doc_id").select("doc_id", "quality", block.alias("block")).toPandas().sort_values(["doc_id", "block"])
    classes = sorted({int(x) for x in sampled["quality"]})
    if len(classes) < 2:
        known = classes or sorted(int(r[0]) for r in drawn.select("quality").distinct().limit(2).collect())
        constant = float(np.mean(known)) if known else 1.0
        return lambda text: F.lit(constant)

    seen = Counter(line for x in sampled["block"] for line in set(x.split("\n")))
    own = sampled["block"].map(lambda x: "\n".join(line for line in x.split("\n") if seen[line] == 1).encode())
    good, bad = (build_dictionary([x for x in own[sampled["quality"] == q] if x]) for q in (1, 0))

    @F.pandas_udf("array<double>")
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pair = compressor(good), compressor(bad)
        for batch in texts:
            yield batch.map(lambda text: compression_measures(text, *pair))

    for_calibration = pick(drawn.where("draw % 2 <> 0"), CALIBRATION_TEXTS)
    measured = texts.join(F.broadcast(for_calibration), "doc_id").select("doc_id", "quality", measure("text").alias("m")).toPandas().sort_values("doc_id")
    if measured["quality"].nunique() < 2:
        weights = np.array([0.0, 50.0] + [0.0] * 8)
    else:
        weights = fit_logistic(calibration_terms(np.stack(measured["m"])), measured["quality"].to_numpy(float))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pair = compressor(good), compressor(bad)
        for batch in texts:
            measures = np.array([compression_measures(text, *pair) for text in batch]).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(calibration_terms(measures) @ weights, -30, 30))))

    return score
