"""Prepares a training corpus from a folder of tables, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps,
with the columns of `documents`; the last returns token ids in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.llm import bpe, exact_dedup, mixing, queries, simhash
from aeroledger.sources.sinks import freeze


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality classifier."""
    score = queries.quality_score(spark, docs, sf_dir)
    return docs.where(score(F.col("text")) >= queries.LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the training mix takes, once for each copy, in training order."""
    return mixing.training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, with its `position` in the training order.

    A table of several files is not read back in the order it was written in,
    so the order comes from the names of its files and the rows in them. Texts are
    sorted before they are encoded, which encodes each only once.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    place = F.struct(part.alias("part"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = docs.select("doc_id", "text", place.alias("position"))
    return bpe.encode_documents(placed.orderBy("position"), queries.vocabulary(queries.WORD_VOCABULARY), keep=["position"])


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("tokenisation", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` of a folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs.orderBy("position")
