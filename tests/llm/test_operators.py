"""The corpus operators against brute force, round trips and held-out accuracy, on small rows made up for these tests."""

import hashlib
import os
import re
import textwrap
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from aeroledger.llm import bpe, embedding_dedup, exact_dedup, language_id, licenses, mixing, quality, sharding, simhash, token_store

# Made-up texts: nulls, blanks, copies, odd letters, special tokens, and one without any space.
TEXTS = [
    None, "", " \t\n", "The cat sat on the mat.", "The  cat\nsat on the mat.", "the cat sat on the mat.", "Don't STOP, we'll see 42 cats!",
    "ΑΣ Σ É é naïve café", "日本語 テスト 🎉", "a<|endoftext|>b <|startoftext|>", "x" * 3000, "one\x1ftwo\x85three", " lead and trail ",
    *[f"word{i} " * (i + 1) for i in range(20)],
]
SCHEMA = "doc_id long, text string, lang string, source string, size string, bucket string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_library(docs, nothing):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for row in bpe.encode_documents(docs, vocabulary("word_bpe_49k.json")).collect():
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encoding_digests(nothing, vocabulary("word_bpe_49k.json")).count() == 0


def test_every_character_is_encoded_as_by_the_library():
    file = vocabulary("word_bpe_49k.json")
    library, own = Tokenizer.from_file(file), bpe.BpeVocabulary(file)
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 4000):
        text = " ".join(f"A{c}b{c}" for c in characters[start : start + 4000])
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, hex(start)


def test_token_shards_round_trip(spark, docs, tmp_path):
    library, path = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), str(tmp_path / "shards")
    token_store.write_token_shards(docs, path, vocabulary("byte_bpe_50k.json"), end_id=2, shard_tokens=50)
    start = 0
    for row in token_store.read_token_documents(spark, path).orderBy("doc_id").collect():
        ids = [*library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_odd_and_very_long_texts_are_encoded_as_by_the_library():
    library, encoder = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), token_store.ByteLevelEncoder(vocabulary("byte_bpe_50k.json"))
    rng = np.random.default_rng(5)
    pieces = [" ", " ", " ", "  ", "\n", "\t", "\xa0", "\x85", "\x1f", "\u180e", "\u3000", "\u200b", "a", "Word", "é", "e\u0301", "日本", "42", "'s", "'", "!?", ".", ",", ")", "\r", "ÿ", "🎉", "<|endoftext|>"]
    texts = ["".join(rng.choice(pieces, 30)) for _ in range(4000)]
    for text in [*texts, "a" + " " * 1_500_000 + "b<|endoftext|>", "a" + "\n" * 99_999 + "b"]:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text[:100]


def test_wavelet_matrix_answers_without_unpacking():
    ids = np.random.default_rng(1).integers(0, 40, 3000).astype(np.uint16)
    held = token_store.WaveletMatrix(len(ids), *token_store.WaveletMatrix.build(ids, 6))
    assert (held.unpack() == ids).all()
    assert [held.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    assert held.rank(7, 100, 2000) == (ids[100:2000] == 7).sum()
    assert held.select(7, 5) == np.flatnonzero(ids == 7)[5]


def test_exact_groups_also_when_digests_collide(docs, nothing):
    expected = {}
    for i, t in enumerate(TEXTS):
        expected.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    expected = {i: (ids[0], len(ids), i == ids[0]) for ids in expected.values() for i in ids}
    for digest in (exact_dedup.sha256, lambda text: F.substring(exact_dedup.sha256(text), 1, 1)):
        rows = exact_dedup.duplicate_groups(docs, digest).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows} == expected
    assert exact_dedup.duplicate_groups(nothing).count() == 0


def test_simhash_links_equal_brute_force(spark, nothing):
    rng = np.random.default_rng(2)
    base = rng.integers(-(1 << 62), 1 << 62, 30)
    prints = np.unique([b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (12, 2))])
    table = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints)], "node long, fingerprint long")
    apart = np.bitwise_count((prints[:, None] ^ prints).astype(np.uint64))
    for radius in (0, 1, 2, 3):
        found = {tuple(x) for x in simhash.fingerprint_links(table, radius).collect()}
        assert found == {(int(i), int(j)) for i, j in np.argwhere(apart <= radius) if i < j}
    assert simhash.near_duplicates(nothing).count() == 0


def plain_fingerprint(text):
    """The fingerprint written out bit by bit."""
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_of_whole_texts(docs):
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in TEXTS]
    component = list(range(len(prints)))
    for _ in prints:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component))}


def test_fingerprints_are_not_broadcast(spark, docs):
    table = spark.createDataFrame([(1, 5), (2, 7)], "node long, fingerprint long")
    for found in [simhash.fingerprint_links(table), simhash.near_duplicates(docs)]:
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + rng.normal(size=8) * 0.25).tolist() for i in range(400)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(400, None, 0), (401, [0.0] * 8, 0), (402, [float("nan")] * 8, 1), (403, vectors[0], None), (404, [None] * 8, 1)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93, block_rows=60)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(400) % 2
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    component = np.arange(400)
    for _ in range(30):
        component = np.where(links, component, 1000).min(1)
    rows = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()}
    assert rows == {i: (int(links[i].sum()) - 1, int(component[i])) for i in range(400)} | {i: (0, i) for i in range(400, 405)}


def test_shards_are_even_and_slots_gapless(docs, nothing):
    rows = sharding.even_shards(docs, 4).toPandas()
    assert len(rows) == len(TEXTS)
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert rows.groupby("shard")["size"].sum().max() <= rows["size"].sum() / 4 + rows["size"].max()
    assert sharding.even_shards(nothing, 4).count() == 0


def test_equal_texts_stay_together_in_overfull_ranges(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_ROWS", 20)
    copies = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 500, "common").otherwise(F.concat(F.lit("text "), F.floor(F.col("id") / 2))).alias("text"))
    rows = sharding.even_shards(copies, 4).toPandas()
    assert len(rows) == 6000 and all(sorted(x["slot"]) == list(range(len(x))) for _, x in rows.groupby("shard"))
    parted = rows.groupby("text_crc32")["shard"].nunique()
    assert (parted > 1).sum() <= 3  # at most one text at each border


def test_mix_meets_targets_in_whole_documents(spark, docs, nothing):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.lit("big")).when(F.col("id") % 30 > 0, F.lit("mid")).alias("source"))
    rows = mixing.mix_sources(many).toPandas()
    sums = rows.groupby("row_source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(sums["taken"] - sums["target"]) <= 9).all()
    assert (sums["target"] <= 3 * sums["source_size"] + 1e-6).all()
    assert abs(sums["target"].sum() - rows["size"].sum()) < 1e-3
    assert all(0 <= p <= 1 and list(ps) == sorted(ps) for ps in rows["positions"] for p in ps)
    assert mixing.training_order(docs).columns == docs.columns
    assert mixing.training_order(nothing).count() == 0


def test_encoding_keeps_the_order_of_a_table_of_several_files(spark, tmp_path):
    # Later files are larger, and so are read first.
    mixed = spark.range(0, 400, 1, 8).select(F.col("id").alias("doc_id"), F.expr("repeat(uuid(), cast(id as int))").alias("text"))
    mixed.write.parquet(str(tmp_path / "mixed"))
    corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mixed")), "").write.parquet(str(tmp_path / "encoded"))
    rows = spark.read.parquet(str(tmp_path / "encoded")).orderBy("position").collect()
    assert [r["doc_id"] for r in rows] == list(range(400))


def test_classifiers_on_held_out_texts(spark, nothing):
    rng = np.random.default_rng(4)
    words = {"en": ["the", "thing", "with", "house", "over"], "de": ["der", "und", "nicht", "schule", "über"]}
    text = lambda i: " ".join(rng.choice(words["de" if i % 2 else "en"], 40)) if i % 3 else " ".join(f"{x}%%%" for x in rng.choice(["zq", "vx", "kj"], 40))
    rows = [(i, text(i), "de" if i % 2 else "en", int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    score = quality.train_quality(docs, docs.where("doc_id < 400").select("doc_id", "quality"))
    judged = docs.where("doc_id >= 400").select("quality", (score(F.col("text")) >= 0.7).cast("int").alias("p")).toPandas()
    assert (judged["quality"] == judged["p"]).mean() > 0.95
    found = language_id.identify_languages(docs, docs.where("doc_id < 400")).join(docs, "doc_id").where("doc_id >= 400 and quality = 1").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.95
    odd = spark.createDataFrame([(1, None, "en"), (2, "123 !", "en"), (3, "the house", "en")], "doc_id long, text string, lang string")
    assert dict(language_id.identify_languages(odd, odd).select("doc_id", "lang_pred").collect()) == {1: "und", 2: "und", 3: "en"}
    assert [r[0] for r in odd.select(quality.train_quality(odd, docs.select("doc_id", "quality").limit(0))(F.col("text"))).collect()] == [1.0] * 3


def test_licences_come_from_notices_then_the_nearest_folder(spark):
    files = spark.createDataFrame([
        (1, "r/LICENSE", "Released under the MIT License."), (2, "r/a/LICENSE", "Licensed under the Apache License, Version 2.0."),
        (3, "r/a/b/x.txt", "nothing here"), (4, "r/c/y.txt", None), (5, "r/a/z.txt", "All rights reserved.\nsome text"), (6, None, "text"), (7, "q/x", "text"),
    ], "file_id long, path string, text string")
    found = {r["file_id"]: (r["license"], r["origin"]) for r in licenses.scan_licenses(files).collect()}
    assert found == {1: ("MIT", "notice"), 2: ("Apache-2.0", "notice"), 3: ("Apache-2.0", "folder"), 4: ("MIT", "folder"),
                     5: ("LicenseRef-Proprietary", "notice"), 6: (None, None), 7: (None, None)}


def test_licence_texts_headers_and_tags_are_recognised(spark):
    texts = {name: text for name, (text,) in licenses.license_texts().items()}
    gnu = licenses.HEADERS["GPL-3.0-or-later"][0]
    comment = lambda text: "".join(f"# {line}\n" for line in textwrap.wrap(text, 70))
    made_up = "Copyright (c) 2020, Jo Doe\nAll rights reserved.\n\n"  # an invented owner
    cases = [(f"{name}/LICENSE", made_up + text, name) for name, text in texts.items()]
    cases += [(None, " ".join(text.split()), name) for name, text in texts.items()]
    cases += [
        (None, comment(gnu) + "#\n# This program is distributed in the hope that it will be useful.\nimport os\n", "GPL-3.0-or-later"),
        (None, comment(licenses.HEADERS["MPL-2.0"][0]) + "import os\nfrom sys import argv\n" + "print(argv, os.name)\n" * 9 + "a = [b for c in d]\n", "MPL-2.0"),
        (None, "/*\n * " + "\n * ".join(texts["BSD-3-Clause"].split("\n")) + "\n */\nint main() { return 0; }", "BSD-3-Clause"),
        (None, "// SPDX-License-Identifier: Apache-2.0\nint x;", "Apache-2.0"),
        (None, "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */", "(GPL-2.0-only WITH Linux-syscall-note) OR MIT"),
        (None, "Permission was given to walk in the garden.", None),
        ("BSD-3-Clause/src/a.c", "int y;", "BSD-3-Clause"),
    ]
    files = spark.createDataFrame([(i, path, text) for i, (path, text, _) in enumerate(cases)], "file_id long, path string, text string")
    found = {r["file_id"]: r["license"] for r in licenses.scan_licenses(files).collect()}
    assert found == {i: name for i, (_, _, name) in enumerate(cases)}


def test_text_digest_is_of_the_normalised_text(docs):
    row = exact_dedup.duplicate_groups(docs).where("doc_id = 4").first()
    assert row["digest"] == hashlib.sha256(b"The cat sat on the mat.").hexdigest()
