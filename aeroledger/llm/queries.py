"""The pipeline's operators over a folder of tables, as functions of (spark, source_dir)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.llm import (
    bpe, centroid_clusters, embedding_dedup, exact_dedup, html_text, language_id, lexical_search, mixing, quality,
    sharding, simhash, token_store,
)
from aeroledger.sources.sinks import freeze, new_run_dir

SHARDS = 24
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
LEAST_QUALITY = 0.7


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/labels.parquet")


def held_out(folds: int, fold: int) -> Column:
    """True for the documents of one fold, which no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, which every executor has."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, and when, in order of first use."""
    docs = documents(spark, source_dir).select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    mixed = mixing.mix_sources(freeze(docs, "word-counts"), size=F.col("words"))
    mixed = mixed.select(F.col("row_doc_id").alias("doc_id"), "size", "source_size", "target", "taken", "positions")
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(documents(spark, source_dir), vocabulary(WORD_VOCABULARY))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(documents(spark, source_dir))


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the copy that stays."""
    groups = exact_dedup.duplicate_groups(documents(spark, source_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def token_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as token shards and reads back where each one's ids lie."""
    path = new_run_dir(spark, "token-shards")
    token_store.write_token_shards(documents(spark, source_dir), path, vocabulary(BYTE_VOCABULARY), END_ID)
    return token_store.read_token_documents(spark, path)


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and slot, the shards being nearly equal in bytes."""
    placed = sharding.even_shards(documents(spark, source_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learned from the `lang` of four fifths of them."""
    docs = documents(spark, source_dir)
    unseen = held_out(5, 0)
    found = language_id.identify_languages(docs, docs.where(~unseen))
    return found.select("doc_id", unseen.alias("held_out"), "lang_pred", "score", "outlier")


def quality_score(spark: SparkSession, docs: DataFrame, source_dir: str) -> Callable[[Column], Column]:
    """The quality score of a text column, learned from the labels of three quarters of the documents."""
    return quality.train_quality(docs, labels(spark, source_dir).where(~held_out(4, 2)))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score and whether it passes."""
    docs = documents(spark, source_dir)
    score = quality_score(spark, docs, source_dir)
    scored = docs.select("doc_id", held_out(4, 2).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates under its label, and their group."""
    return embedding_dedup.near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def clustered_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's cluster and distance from its centroid, with how tight the clusters are."""
    found, centroids = centroid_clusters.cluster_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    found = freeze(found, "clusters")
    inertia = [0] * len(centroids)
    for cluster, total in found.groupBy("cluster").agg(F.sum("distance")).collect():
        inertia[cluster] = total
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    own = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.select("vec_id", "cluster", "distance", own(inertia, "long").alias("cluster_inertia"),
                        F.lit(sum(inertia)).cast("long").alias("inertia"), own(digests, "string").alias("centroid_sha256"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.search(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
