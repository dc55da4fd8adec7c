"""Byte-level BPE encoding and decoding.

A piece of text is merged with a segment tree over the ranks of its adjacent
pairs. The root holds the leftmost pair of the lowest rank; merging it changes
three leaves, each updated in a logarithmic number of steps, until no pair can
be merged. Very long pieces thus take little more time per byte than short ones.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# In texts of these characters alone (Latin letters, no numbers but 0-9), the standard
# library's classes say the same as SPLIT, at twice the speed.
_PLAIN = re.compile(r"[\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027]*")
_PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_SPLIT = regex.compile(SPLIT)
_NONE = 1 << 62  # above every rank
_CACHED_PIECES = 1_000_000
_CACHED_CHARS = 40


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable ones for themselves, the rest for those from 256 on, in order."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class ByteBpe:
    """A vocabulary from a JSON tokenizer file of byte-level BPE kind."""

    def __init__(self, data: str) -> None:
        spec = json.loads(data)
        before = spec["pre_tokenizer"]
        plain = spec["model"]["type"] == "BPE" and before["type"] == "ByteLevel" and before["use_regex"]
        if not plain or before["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("not a byte-level BPE tokenizer without normalizer and prefix space")
        vocab = spec["model"]["vocab"]
        symbols = byte_symbols()
        self.byte_ids = [vocab[s] for s in symbols]
        self.merged: list[int] = []
        self.ranks: dict[int, int] = {}  # a pair's ids in one number: its rank, shifted for a position
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks.setdefault(vocab[a] << 32 | vocab[b], rank << 32)
            self.merged.append(vocab[a + b])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        values = {s: b for b, s in enumerate(symbols)}
        self.token_bytes = {i: bytes(values[c] for c in token) for token, i in vocab.items() if token not in self.added}
        self.token_bytes |= {i: token.encode() for token, i in self.added.items()}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ids = [self.byte_ids[b] for b in piece]
        count = len(ids)
        if count < 2:
            return ids
        ranks, merged = self.ranks, self.merged
        half = 1 << (count - 1).bit_length()
        tree = [_NONE] * (2 * half)
        for i in range(count - 1):
            rank = ranks.get(ids[i] << 32 | ids[i + 1])
            if rank is not None:
                tree[half + i] = rank | i
        for node in range(half - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))

        while tree[1] < _NONE:
            at = tree[1] & 0xFFFFFFFF
            ids[at] = merged[tree[1] >> 32]
            gone = after[at]
            end = after[at] = after[gone]
            ids[gone] = -1
            start = before[at] if at else at
            value = _NONE
            if end < count:
                before[end] = at
                rank = ranks.get(ids[at] << 32 | ids[end])
                if rank is not None:
                    value = rank | at
            a, b, c = half + start, half + at, half + gone
            tree[c] = _NONE
            tree[b] = value
            if at:
                rank = ranks.get(ids[start] << 32 | ids[at])
                tree[a] = _NONE if rank is None else rank | start
            while b > 1:  # the three paths to the root soon meet
                a, b, c = a >> 1, b >> 1, c >> 1
                left, right = tree[2 * b], tree[2 * b + 1]
                tree[b] = left if left < right else right
                if a != b:
                    left, right = tree[2 * a], tree[2 * a + 1]
                    tree[a] = left if left < right else right
                if c != b:
                    left, right = tree[2 * c], tree[2 * c + 1]
                    tree[c] = left if left < right else right
        return [i for i in ids if i >= 0]


def split(text: str) -> list[str]:
    """The pieces of ``text`` that are merged each on their own."""
    return (_PLAIN_SPLIT if _PLAIN.fullmatch(text) else _SPLIT).findall(text)


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


class _Pieces(dict):
    """Encoded pieces as packed ids; starts afresh when it is full."""

    def __init__(self, bpe: ByteBpe) -> None:
        super().__init__()
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        ids = _packed(self.bpe.merge(piece.encode()))
        if len(piece) <= _CACHED_CHARS:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class Codec:
    """Encodes and decodes texts; one for each task."""

    def __init__(self, data: str) -> None:
        self.bpe = ByteBpe(data)
        self.pieces = _Pieces(self.bpe)
        added = sorted(self.bpe.added, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.added = {t: _packed([i]) for t, i in self.bpe.added.items()}

    def encode(self, text: str) -> np.ndarray:
        """Token ids as little-endian unsigned 32-bit integers."""
        get = self.pieces.__getitem__
        if self.special is None or not self.special.search(text):
            return np.frombuffer(b"".join(map(get, split(text))), "<u4")
        parts = self.special.split(text)
        return np.frombuffer(
            b"".join(self.added[p] if i % 2 else b"".join(map(get, split(p))) for i, p in enumerate(parts)), "<u4"
        )

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bpe.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _tokenizer(docs: DataFrame, path: str | None):
    """The tokenizer file's text as a broadcast; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``token_ids`` (array of int) of every row; a NULL text counts as empty."""
    data = _tokenizer(docs, tokenizer)
    slim = docs.select(F.col(id_col), F.col(text_col).alias("token_ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(data.value)
        for batch in batches:
            ids = pa.array([codec.encode(t or "").view("<i4") for t in batch.column(1).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], batch.schema.names)

    return slim.mapInArrow(run, T.StructType([slim.schema[0], T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decode(
    rows: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", ids_col: str = "token_ids"
) -> DataFrame:
    """The id and ``text`` of every row of token ids; NULL ids give an empty text."""
    data = _tokenizer(rows, tokenizer)
    slim = rows.select(F.col(id_col), F.col(ids_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(data.value)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], "<i4")) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], batch.schema.names)

    return slim.mapInArrow(run, T.StructType([slim.schema[0], T.StructField("text", T.StringType())]))


def round_trip(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode and decode every text and return digests of both results.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text in
    UTF-8), in lower-case hex. A NULL text counts as empty.
    """
    data = _tokenizer(docs, tokenizer)
    slim = docs.select(F.col(id_col), F.col(text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(data.value)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1).to_pylist():
                ids = codec.encode(text or "")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            columns = [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    schema = T.StructType(
        [slim.schema[0], T.StructField("n_tokens", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in ("ids_sha256", "decoded_sha256")]
    )
    return slim.mapInArrow(run, schema)
