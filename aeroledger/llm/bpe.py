"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary file.

The vocabulary is a `tokenizers` JSON file whose words end in a suffix such as
`</w>`. White space separates words and is dropped, so a text's ids are the
concatenation of its words' ids. Each short word is merged on a contiguous array
of ranks beside its parts: a scan finds the smallest rank, the border between
its two parts is deleted, and the ranks to both sides are looked up again. The
new words of a batch take these steps together, one word a row. Words longer
than `SHORT_WORD` bytes keep the same order of merges on a heap, because
repeated scans would cost the square of their length. Words are normalised and
split by the `tokenizers` library itself, each distinct word once.

Defined results: a null text counts as empty and gives no ids and an empty
decoded text; an empty table gives an empty result; repeated rows are encoded
each on its own; columns other than `doc_id` and `text` are ignored
unless they are to be kept.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, pre_tokenizers

SHORT_WORD = 64
ROWS_AT_ONCE = 500
CACHED_WORDS = 400_000
NOT_MERGED = 1 << 60

# Separators that str.split() knows but the vocabulary's pattern treats as ordinary characters.
CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: printable Latin-1 stands for itself, others follow from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BpeVocabulary:
    """Encodes and decodes texts; remembers the ids of at most `CACHED_WORDS` words that it has merged."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.normalizer = Tokenizer.from_file(vocabulary_file).normalizer
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        self.splitter = pre_tokenizers.Split(Regex(split["pattern"]["Regex"]), split["behavior"].lower(), split["invert"])
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        names = {i: token for token, i in (*vocab.items(), *self.special.items())}
        self.token = [names.get(i, "").encode() for i in range(max(names, default=-1) + 1)]
        letters = byte_letters()
        self.inner = np.array([vocab[x] for x in letters], np.int64)
        self.last = np.array([vocab[x + suffix] for x in letters], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int64)
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in model["merges"]], np.int64)
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]
        self.words: dict[str, bytes] = {}

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbouring ids, `NOT_MERGED` where the vocabulary has no such merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at], NOT_MERGED)

    def merge_short(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many words at once: one word a row, ids of its parts from the left, then -1.

        Returns the merged rows and the number of parts left in each.
        """
        left = (parts >= 0).sum(1)
        ranks = np.where(parts[:, 1:] >= 0, self.ranks_of(parts[:, :-1], parts[:, 1:]), NOT_MERGED)
        done, rows, column = parts.copy(), np.arange(len(parts)), np.arange(parts.shape[1])
        while len(rows):
            at = ranks.argmin(1)
            line = np.arange(len(rows))
            least = ranks[line, at]
            more = least < NOT_MERGED
            if not more.all():
                done[rows[~more]] = parts[~more]
                rows, parts, ranks, at, least = rows[more], parts[more], ranks[more], at[more], least[more]
                line = line[: len(rows)]
                if not len(rows):
                    break
            left[rows] -= 1
            parts[line, at] = self.merged[least]
            np.copyto(parts[:, :-1], parts[:, 1:].copy(), where=column[:-1] > at[:, None])
            parts[:, -1] = -1
            np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=column[:-2] >= at[:, None])
            ranks[:, -1] = NOT_MERGED
            here = at < ranks.shape[1]
            here[here] = parts[line[here], at[here] + 1] >= 0
            ranks[line[here], at[here]] = self.ranks_of(parts[line[here], at[here]], parts[line[here], at[here] + 1])
            before = at > 0
            ranks[line[before], at[before] - 1] = self.ranks_of(parts[line[before], at[before] - 1], parts[line[before], at[before]])
        return done, left

    def merge_long(self, parts: np.ndarray) -> np.ndarray:
        """The same merges in the same order for one word, with the ranks on a heap and the parts in a linked list."""
        ids, n = parts.tolist(), len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.ranks_of(parts[:-1], parts[1:])
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first.tolist()) if r < NOT_MERGED]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.merged[r]), -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (r := int(self.ranks_of(np.array([ids[x]]), np.array([ids[y]]))[0])) < NOT_MERGED:
                    heapq.heappush(heap, (r, x, ids[x], ids[y]))
        return np.array([x for x in ids if x >= 0], np.int64)

    def learn(self, words: list[str]) -> None:
        """Normalise, split and merge words that are not remembered yet."""
        pieces, counts = [], []
        for word in words:
            if word.isascii() and word.isalpha():
                pieces.append(word.lower().encode())
                counts.append(1)
            else:
                parts = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))
                pieces += [x.encode() for x, _ in parts]
                counts.append(len(parts))
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        found: list[bytes] = [b""] * len(pieces)
        low = 0
        for width in (8, 16, 32, SHORT_WORD):
            which = np.flatnonzero((size > low) & (size <= width))
            low = width
            if len(which):
                held = np.arange(width) < size[which, None]
                parts = np.full(held.shape, -1, np.int64)
                symbols = np.frombuffer(b"".join([pieces[i] for i in which]), np.uint8)
                parts[held] = self.inner[symbols]
                ends = np.cumsum(size[which]) - 1
                parts[np.arange(len(which)), size[which] - 1] = self.last[symbols[ends]]
                parts, left = self.merge_short(parts)
                flat, stops = parts[parts >= 0].astype("<u4").tobytes(), (np.cumsum(left) * 4).tolist()
                for i, a, b in zip(which.tolist(), [0, *stops], stops):
                    found[i] = flat[a:b]
        for i in np.flatnonzero(size > SHORT_WORD).tolist():
            symbols = np.frombuffer(pieces[i], np.uint8)
            found[i] = self.merge_long(np.append(self.inner[symbols[:-1]], self.last[symbols[-1]])).astype("<u4").tobytes()
        at = 0
        for word, n in zip(words, counts):
            self.words[word] = found[at] if n == 1 else b"".join(found[at : at + n])
            at += n

    def words_of(self, text: str) -> list[str]:
        """Words of a text between white space, as they are; a special token in it becomes a word that begins with a space."""
        words: list[str] = []
        for i, part in enumerate(self.special_split.split(text) if self.special_split else [text]):
            if i % 2:
                words.append(" " + part)
                continue
            words += [x for x in WHITE_SPACE.split(part) if x] if CONTROL_SEPARATORS.search(part) else part.split()
        return words

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts, each as little-endian unsigned 32-bit integers."""
        split = [self.words_of(t or "") for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        self.words |= {" " + token: i.to_bytes(4, "little") for token, i in self.special.items()}
        self.learn(list(set().union(*split).difference(self.words)))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        """The tokens' strings in UTF-8, separated by spaces (the vocabulary file names no decoder)."""
        return b" ".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_batches(rows: Iterable[pa.RecordBatch], vocabulary_file: str) -> Iterator[tuple[pa.RecordBatch, list[bytes], BpeVocabulary]]:
    """Rows (id, text, ...) and encoded texts of `ROWS_AT_ONCE` documents at a time, which keeps memory small."""
    vocabulary = BpeVocabulary(vocabulary_file)
    for batch in rows:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, vocabulary.encode(part.column(1).to_pylist()), vocabulary


def encode_documents(docs: DataFrame, vocabulary_file: str, keep: Sequence[str] = ()) -> DataFrame:
    """`doc_id`, `ids` (binary, little-endian unsigned 32-bit) and `decoded` (text) for each document, and its columns named in `keep`."""

    def encode(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, vocabulary in encode_batches(rows, vocabulary_file):
            decoded = [vocabulary.decode(x).decode() for x in ids]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string()), *part.columns[2:]],
                                             ["doc_id", "ids", "decoded", *keep])

    kept = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select("doc_id", "text", *keep).mapInArrow(encode, f"doc_id {id_type(docs)}, ids binary, decoded string{kept}")


def encoding_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per document the number of ids and the SHA-256 of the ids and of the text decoded from them."""

    def digest(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, vocabulary in encode_batches(rows, vocabulary_file):
            columns = [
                part.column(0),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(vocabulary.decode(x)).hexdigest() for x in ids], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {id_type(docs)}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()
