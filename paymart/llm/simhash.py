"""Near copies of documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits. Each shingle of words has a 64-bit hash, and a bit
of the fingerprint is set when it is set in over half of the hashes. Documents
are linked when their fingerprints differ in at most ``max_distance`` bits.

To find links without comparing all fingerprints, the bits are arranged as a
ring of segments. If two fingerprints differ in at most t bits over m segments,
some segment starts a chain in which the first l segments together differ in at
most l * t / m bits, for every l. The leading segments whose budget is below
one bit must agree exactly, so they serve as the key of an index; the rest of
the chain is tested before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.llm.components import connected_components
from paymart.llm.storage import stored

BITS = 64
#: Fingerprints under one index key that are compared with each other in one go.
BUCKET_SIZE = 1024
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of ``text``; 0 for a text without words or NULL.

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    with fewer words than a shingle has one shingle of all its words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, _CHUNK):
        part = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (its 64 bits as a signed long) of every row."""
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
            longs = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), longs], ["id", "fingerprint"])

    return slim.mapInArrow(run, T.StructType([slim.schema["id"], T.StructField("fingerprint", T.LongType())]))


def _bounds(segments: int) -> list[int]:
    return [BITS * i // segments for i in range(segments + 1)]


def _index_keys(print_: Column, segments: int, max_distance: int) -> Column:
    """One (start, key) for each segment of the ring that a chain can start at."""
    exact = -(-segments // max_distance) - 1  # segments with a budget below one bit
    bounds = _bounds(segments)
    keys = []
    for start in range(segments):
        first = bounds[start]
        end = start + exact
        width = bounds[end % segments] + BITS * (end // segments) - first
        turned = F.shiftrightunsigned(print_, first)
        if first:
            turned = turned.bitwiseOR(F.shiftleft(print_, BITS - first))
        keys.append(F.struct(F.lit(start).alias("start"), turned.bitwiseAND(F.lit((1 << width) - 1)).alias("key")))
    return F.array(*keys)


def _links(prints: np.ndarray, start: int, segments: int, max_distance: int) -> np.ndarray:
    """For each print of one bucket, the least print that links connect it to."""
    bounds, first = _bounds(segments), _bounds(segments)[start]
    differ = prints[:, None] ^ prints[None, :]
    ring = (differ >> np.uint64(first)) | (differ << np.uint64(BITS - first)) if first else differ
    linked = np.ones(differ.shape, bool)
    for length in range(1, segments + 1):
        end = start + length
        width = bounds[end % segments] + BITS * (end // segments) - first
        mask = np.uint64((1 << width) - 1)
        linked &= np.bitwise_count(ring & mask) <= length * max_distance // segments
    linked &= np.bitwise_count(differ) <= max_distance
    labels = np.arange(len(prints))
    while True:
        least = np.where(linked, labels[None, :], len(prints)).min(axis=1)
        if (least == labels).all():
            return prints[labels]
        labels = least


def _bucket_edges(buckets: DataFrame, segments: int, max_distance: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends: list[np.ndarray] = [np.empty((2, 0), np.int64)]
            for start, members in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                prints = np.sort(members.values.to_numpy().view(np.uint64))
                found = _links(prints, start, segments, max_distance)
                other = found != prints
                if other.any():
                    ends.append(np.stack([prints[other], found[other]]).view(np.int64))
            a, b = np.concatenate(ends, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return buckets.mapInArrow(run, "a long, b long")


def near_links(prints: DataFrame, max_distance: int = 2, segments: int = 5) -> DataFrame:
    """Edges that connect all ``fingerprint`` values within ``max_distance`` bits.

    ``prints`` has each value once. Connected values get a path of edges, not an
    edge for every pair. Keys shared by more than ``BUCKET_SIZE`` values take
    another exact way: two values at most two bits apart have a common
    neighbour within one bit of both, and no 64-bit value has more than 65 such
    neighbours, so grouping by neighbour stays small however many values share
    a key.
    """
    if not 0 < max_distance <= 2 or segments <= max_distance:
        raise ValueError("max_distance must be 1 or 2, and segments larger than that")
    signed = F.col("fingerprint")
    keys = prints.select(signed, F.explode(_index_keys(signed, segments, max_distance)).alias("k")).select(
        "fingerprint", "k.start", "k.key"
    )
    sizes = keys.groupBy("start", "key").agg(F.count(F.lit(1)).alias("n"))
    large = stored(sizes.filter(F.col("n") > BUCKET_SIZE).select("start", "key"), "large-buckets")
    small = (
        keys.join(large, ["start", "key"], "left_anti")
        .groupBy("start", "key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("start", "members")
    )
    crowded = keys.join(large, ["start", "key"], "left_semi").select("fingerprint").distinct()
    flips = F.array(signed, *(signed.bitwiseXOR(F.lit((1 << i) - (1 << BITS) * (i == BITS - 1))) for i in range(BITS)))
    if max_distance == 1:  # a pair one bit apart has both its members as neighbours
        shared = crowded.select(signed, F.explode(flips).alias("near")).join(
            crowded.select(signed.alias("near")), "near", "left_semi"
        )
        return _bucket_edges(small, segments, max_distance).union(shared)
    around = (
        crowded.select(signed, F.explode(flips).alias("near"))
        .groupBy("near")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
        .filter("a > b")
    )
    return _bucket_edges(small, segments, max_distance).union(around)


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 5,
) -> DataFrame:
    """One row per row of ``docs``: its fingerprint and group of near copies.

    Columns: the id, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id that links lead to, its own included.
    NULL and empty texts have fingerprint zero and are linked like others. Rows
    that repeat an id are documents of their own with the same component.
    """
    hashed = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    values = stored(hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(values.select("fingerprint"), max_distance, segments))
    grouped = values.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = stored(grouped.join(firsts, "component").select("fingerprint", "component_id"), "print-components")
    return hashed.join(found, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_near_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The rows of ``docs`` without near copies of a document with a smaller id.

    Rows that repeat an id stay or go together; rows with a NULL id stay.
    """
    gone = near_copies(docs, id_col, text_col, **options).filter(F.col(id_col) != F.col("component_id"))
    return docs.join(stored(gone.select(id_col), "near-copies"), id_col, "left_anti").select(docs.columns)
