"""Columns, types and row counts of the corpus queries, each over its whole table."""

import pytest

from aeroledger.llm import queries

EXPECTED = {
    "mixed_documents": ("documents", {"doc_id": "bigint", "size": "bigint", "source_size": "bigint", "target": "double", "taken": "bigint"}),
    "near_duplicate_embeddings": ("embeddings", {"vec_id": "bigint", "n_links": "bigint", "component_id": "bigint", "kept": "boolean"}),
    "encoded_documents": ("documents", {"doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}),
    "document_languages": ("documents", {"doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"}),
    "near_duplicate_documents": ("documents", {"doc_id": "bigint", "fingerprint": "string", "component_id": "bigint"}),
    "exact_duplicate_documents": ("documents", {"doc_id": "bigint", "keep_id": "bigint", "group_size": "bigint", "kept": "boolean", "text_sha256": "string"}),
    "token_shards": ("documents", {"doc_id": "bigint", "start": "bigint", "n_tokens": "bigint", "ids_crc32": "bigint"}),
    "sharded_documents": ("documents", {"doc_id": "bigint", "size": "bigint", "text_crc32": "bigint", "law": "string", "shard": "int", "slot": "bigint", "grown_shard": "int"}),
    "document_quality": ("documents", {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}),
    "clustered_embeddings": ("embeddings", {"vec_id": "bigint", "cluster": "int", "distance": "bigint", "cluster_inertia": "bigint", "inertia": "bigint", "centroid_sha256": "string"}),
    "page_texts": ("pages", {"page_id": "bigint", "url": "string", "text": "string", "n_chars": "bigint"}),
    "benchmark_matches": (None, {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_its_columns_for_every_row(spark, data_root, name):
    source = f"{data_root}/sf0.001"
    table, columns = EXPECTED[name]
    found = getattr(queries, name)(spark, source)
    types = dict(found.dtypes)
    assert {c: types.get(c) for c in columns} == columns
    rows = found.collect()
    assert len(rows) == spark.read.parquet(f"{source}/{table}.parquet").count() if table else rows
