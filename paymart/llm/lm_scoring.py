"""Documents scored by the difference of two language models' cross-entropies.

A target model of good documents and a background model of all documents have
the same order, smoothing and vocabulary. What a document costs per token under
the target model less what it costs under the background model tells how much
it resembles the target: the lower, the more.

Both models count all their documents. Most pairs of words occur once or twice
and need no count of their own, so a first pass finds where the hashes of
more frequent ones lie, and only these are counted. What a document costs is then
a sum over its words, contexts and frequent pairs. The most frequent of these
travel to the documents; the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.llm.storage import stored

#: Rarer words count as one unknown word, and rarer pairs as single words: they
#: would tell which documents were counted, not what these are like.
MIN_COUNT = 3
DISCOUNT = 0.5
#: Costs that are sent to every task: the most frequent, 16 bytes each.
SENT_COSTS = 1_000_000
#: Target ids that are broadcast; about 50 MB in memory.
BROADCAST_IDS = 1_000_000
_FLUSH = 300_000
_MIX = np.int64(-7046029254386353131)
#: Undoes a multiplication by ``_MIX``.
_UNMIX = np.uint64(pow(int(_MIX), -1, 1 << 64)).astype(np.int64)
#: Counts in one Arrow batch, so that no side has to hold many at once.
_BATCH_ROWS = 50_000
# Ids that stand in for words: a text's beginning, no context, and any word.
_START, _ALONE, _ANY = 0, 1, 2
#: Bits of the map of frequent hashes, of a fixed size. A full map only lets more pairs be counted.
_MAP_BITS = 27
_KEYS_PER_SLICE = 1 << 20
#: Bits of a key, after those of its slice, that tell whether it may be frequent.
_MARK_BITS = 26
#: Most words of a file are repeated in it, so their ids take less room in a dictionary, if it can hold them.
_DICTIONARY_BYTES = 8 << 20


def tokens(text: str) -> list[bytes]:
    """Words between white space, A-Z lower-cased."""
    return text.encode().lower().split()


class _Ids(dict):
    """Word ids, which are hashes, made once for each different word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _FLUSH:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word) - (1 << 63)
        return found


def _encoded(docs: DataFrame) -> DataFrame:
    """``row``, ``id``, ``words`` (the word ids of the text) and ``n_tokens`` of every row."""
    slim = docs.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    schema = slim.drop("text").schema.add("words", T.ArrayType(T.LongType())).add("n_tokens", T.LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _Ids()
        for batch in batches:
            words = [np.fromiter(map(ids.__getitem__, tokens(t or "")), np.int64) for t in batch.column(2).to_pylist()]
            columns = [pa.array(words, pa.list_(pa.int64())), pa.array(map(len, words), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], schema.names)

    return stored(slim.mapInArrow(run, schema), "word-ids", {"parquet.dictionary.page.size": str(_DICTIONARY_BYTES)})


def _marked_targets(encoded: DataFrame, ids: DataFrame) -> DataFrame:
    """``encoded`` with ``target``: whether ``ids`` has the row's id.

    Up to ``BROADCAST_IDS`` ids are sent to the rows; for more, the rows are shuffled, once."""
    wanted = stored(ids.na.drop().distinct().withColumn("wanted", F.lit(True)), "target-ids")
    few = wanted.count() <= BROADCAST_IDS
    joined = encoded.join(F.broadcast(wanted) if few else wanted, "id", "left")
    marked = joined.select("words", "n_tokens", F.col("wanted").isNotNull().alias("target"))
    return marked if few else stored(marked, "marked-words")


def _parts(batches: Iterator[pa.RecordBatch], lists: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``_FLUSH`` words in column ``lists``, or one row."""
    for batch in batches:
        part = np.cumsum(batch.column(lists).value_lengths().to_numpy(zero_copy_only=False)) // _FLUSH
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(cuts, [*cuts[1:], len(part)], strict=True):
            yield batch.slice(start, end - start)


def _pairs(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's place in ``lists``, the word before it, and itself."""
    words = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    before = np.roll(words, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = _START
    return np.repeat(np.arange(len(sizes)), sizes), before, words


def _keys(lists: pa.ListArray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What the models count of each word: the pair that it ends, itself, and its
    context. For each that may be frequent its place in ``lists``, both its words, and their key."""
    place, before, words = _pairs(lists)
    pair, alone = before * _MIX ^ words, _ALONE * _MIX ^ words
    known = _marked(frequent, alone)
    context = np.roll(known, 1) | (before == _START)  # else it is the word before
    often = [np.flatnonzero(m) for m in (_marked(frequent, pair), known, context)]
    before, words = (
        np.concatenate([before[often[0]], np.full(len(often[1]), _ALONE), before[often[2]]]),
        np.concatenate([words[often[0]], words[often[1]], np.full(len(often[2]), _ANY)]),
    )
    return place[np.concatenate(often)], before, words, before * _MIX ^ words


def _slice_bits(n_tokens: int) -> int:
    """First bits of a key that name its slice; one task at a time takes all keys of a slice."""
    return min(18, max(8, (n_tokens // _KEYS_PER_SLICE).bit_length()))


def _packed(values: np.ndarray) -> bytes:
    """Integers as bytes: the first of each, then the second of each, and so on. Small ones then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _in_slices(columns: dict[str, np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """``columns`` packed, one row for each slice. The first one holds the unsigned keys, in order."""
    key, *others = columns.values()
    part = (key >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    steps = np.diff(key, prepend=np.uint64(0))
    steps[starts] = key[starts]
    ends = np.append(starts[1:], len(key))
    several = max(1, _BATCH_ROWS * len(starts) // max(1, len(key)))
    for at in range(0, len(starts), several):
        some = slice(at, at + several)
        cuts = list(zip(starts[some], ends[some], strict=True))
        packed = [pa.array([_packed(c[i:j]) for i, j in cuts], pa.binary()) for c in (steps, *others)]
        yield pa.RecordBatch.from_arrays([pa.array(part[starts[some]]), *packed], ["slice", *columns])


def _keys_of(steps: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(steps, np.uint64), dtype=np.uint64)


def _frequent_map(encoded: DataFrame, n_tokens: int, min_count: int) -> np.ndarray:
    """For each value of a key's first bits, whether keys seen ``min_count`` times may have it.

    Tasks send the first bits of their keys, each at most ``min_count`` times, as distances to the one before."""
    bits = _slice_bits(n_tokens)
    low = np.uint64(64 - _MARK_BITS - bits)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            keys = np.sort(np.concatenate(held).view(np.uint64) >> low)
            keys = keys[np.concatenate([np.ones(min(min_count, len(keys)), bool), keys[min_count:] != keys[:-min_count]])]
            part = (keys >> np.uint64(_MARK_BITS)).astype(np.int64)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            marks = (keys & np.uint64((1 << _MARK_BITS) - 1)).astype(np.uint32)
            steps = [_packed(np.diff(m, prepend=np.uint32(0))) for m in np.split(marks, starts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(part[starts]), pa.array(steps, pa.binary())], ["slice", "marks"])

        held, size = [], 0
        for batch in _parts(batches, 0):
            _, before, words = _pairs(batch.column(0))
            if len(words):
                held += [before * _MIX ^ words, _ALONE * _MIX ^ words]
                size += 2 * len(words)
            if size >= 20 * _FLUSH:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, marks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault(part, []).append(np.cumsum(_unpacked(marks, np.uint32), dtype=np.uint32))
        for part, marks in held.items():
            found = np.sort(np.concatenate(marks))
            often = found[min_count - 1 :][found[min_count - 1 :] == found[: len(found) - min_count + 1]]
            flags = np.zeros(1 << (_MAP_BITS - bits), bool)
            flags[often >> np.uint32(_MARK_BITS - _MAP_BITS + bits)] = True
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(flags).tobytes()])], ["slice", "marks"])

    schema = "slice long, marks binary"
    found = encoded.select("words").mapInArrow(send, schema).repartition("slice").mapInArrow(find, schema)
    whole = np.zeros(1 << (_MAP_BITS - 3), np.uint8)
    width = len(whole) >> bits
    for row in found.toLocalIterator():
        whole[row["slice"] * width : (row["slice"] + 1) * width] = np.frombuffer(row["marks"], np.uint8)
    return whole


def _marked(frequent: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys.view(np.uint64) >> np.uint64(64 - _MAP_BITS)
    return frequent[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & 128 > 0


def _added(counts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Keys, in order, with their second words and the sums of their counts."""
    key, word, *numbers = (np.concatenate(c) for c in zip(*counts, strict=True))
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[starts], word[order[starts]], *(np.add.reduceat(n[order], starts) for n in numbers)


def _counts(encoded: DataFrame, frequent: Broadcast[np.ndarray], n_tokens: int, min_count: int) -> DataFrame:
    """How often each frequent key occurs in all rows and in those with ``target``.

    Each task adds up its counts before it sends them, slice by slice. Only a key and its
    second word are sent, since the first word follows from both."""
    bits = _slice_bits(n_tokens)
    names = ["key", "word", "n", "target"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, new = [], 0
        for batch in _parts(batches, 0):
            place, _, word, key = _keys(batch.column(0), frequent.value)
            if len(key):
                target = batch.column(1).to_numpy(zero_copy_only=False)[place]
                held.append((key.view(np.uint64), word, np.ones_like(key), target.astype(np.int64)))
                new += len(key)
            if new >= 5 * _FLUSH:
                held, new = [_added(held)], 0
                if len(held[0][0]) >= 10 * _FLUSH:
                    yield from _in_slices(dict(zip(names, held.pop(), strict=True)), bits)
        if held:
            yield from _in_slices(dict(zip(names, _added(held), strict=True)), bits)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[bytes, ...]]] = {}
        for batch in batches:
            for part, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault(part, []).append(packed)
        while held:
            sent = held.popitem()[1]
            key, word, n, target = _added(
                [(_keys_of(steps), *(_unpacked(o, np.int64) for o in others)) for steps, *others in sent]
            )
            often = n >= min_count
            key, word = key[often].view(np.int64), word[often]
            columns = key, (key ^ word) * _UNMIX, word, n[often], target[often]
            for at in range(0, len(key), _BATCH_ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(c[at : at + _BATCH_ROWS]) for c in columns], ["key", "before", *names[1:]])

    sent = encoded.select("words", "target").mapInArrow(send, "slice long, key binary, word binary, n binary, target binary")
    return sent.repartition("slice").mapInArrow(add, "key long, before long, word long, n long, target long")


def key_costs(counted: DataFrame, n_tokens: int, n_target: int) -> tuple[DataFrame, tuple[float, float]]:
    """What each counted key adds to a text's loss, in nats, under both models, and
    the loss of a rare word.

    Absolute discounting of pair counts, interpolated with single words; all rare
    words count as one. A pair's loss is that of its word in that context, which both have
    a cost of their own, and what its count changes in it.
    """
    sides = {"target": n_target, "background": n_tokens}
    count = {"target": F.col("target"), "background": F.col("n")}
    words = counted.filter(F.col("before") == _ALONE)
    *seen, known = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in count.values()), F.count(F.lit(1))).first()
    unknown = {k: -math.log((total - s + 1) / (total + known + 1)) for (k, total), s in zip(sides.items(), seen, strict=True)}
    alone = {k: -F.log((count[k] + 1) / F.lit(total + known + 1.0)) for k, total in sides.items()}
    words = stored(words.select("key", "word", "n", *(alone[k].alias(f"{k}_word") for k in sides)), "word-losses")
    pairs = counted.filter((F.col("before") != _ALONE) & (F.col("word") != _ANY))
    held = {k: F.greatest(count[k] - DISCOUNT, F.lit(0.0)) for k in sides}
    kept = pairs.groupBy("before").agg(*(F.sum(held[k]).alias(f"{k}_held") for k in sides))
    contexts = counted.filter(F.col("word") == _ANY).select(
        "key", "before", "n", *(F.greatest(count[k], F.lit(1)).alias(f"{k}_context") for k in sides)
    )
    rest = {k: 1 - F.coalesce(f"{k}_held", F.lit(0.0)) / F.col(f"{k}_context") for k in sides}
    contexts = stored(
        contexts.join(kept, "before", "left").select("key", "before", "n", *(f"{k}_context" for k in sides), *(rest[k].alias(f"{k}_rest") for k in sides)),
        "context-rests",
    )
    share = [(held[k] / F.col(f"{k}_context") / F.col(f"{k}_rest")).alias(f"{k}_share") for k in sides]
    own = {k: F.col(f"{k}_share") * F.exp(f"{k}_word") for k in sides}
    shares = pairs.join(contexts.drop("key", "n"), "before").select("key", "word", "n", *share)
    joined = shares.join(words.drop("key", "n"), "word")
    parts = [
        joined.select("key", "n", *((-F.log1p(own[k])).alias(k) for k in sides)),
        words.select("key", "n", *((F.col(f"{k}_word") - unknown[k]).alias(k) for k in sides)),
        contexts.select("key", "n", *((-F.log(f"{k}_rest")).alias(k) for k in sides)),
    ]
    return parts[0].union(parts[1]).union(parts[2]), (unknown["target"], unknown["background"])


def _summed(costs: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Keys, in order, with the sums of their costs."""
    key, *losses = (np.concatenate(c) for c in zip(*costs, strict=True))
    key, at = np.unique(key, return_inverse=True)
    return key, *(np.bincount(at, loss, len(key)) for loss in losses)


def _row_costs(
    encoded: DataFrame, costs: DataFrame, sent: Broadcast[tuple], frequent: Broadcast[np.ndarray], n_tokens: int
) -> DataFrame:
    """``row`` with sums of what its keys cost under both models.

    Costs that were sent are added at once. Other keys that may have a cost meet it slice by slice,
    and what they add to each row is then summed, again by slices, of the rows' own hashes."""
    bits = _slice_bits(n_tokens)
    sides = ["target", "background"]

    def ordered(held: list[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
        key, *others = (np.concatenate(c) for c in zip(*held, strict=True))
        key = key.view(np.uint64)
        order = np.argsort(key)
        yield from _in_slices(dict(zip(names, (c[order] for c in (key, *others)), strict=True)), bits)

    def send_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(tuple(c.to_numpy() for c in batch.columns))
            size += len(batch)
            if size >= 5 * _FLUSH:
                yield from ordered(held, ["key", *sides])
                held, size = [], 0
        if held:
            yield from ordered(held, ["key", *sides])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            for batch in ordered(held, ["key", "row"]):
                none = pa.nulls(len(batch), pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, none, none], names)

        names = ["slice", "key", "row", *sides]
        known, *costs = sent.value
        held, size = [], 0
        for batch in _parts(batches, 1):
            rows = batch.column(0).to_numpy()
            place, _, _, key = _keys(batch.column(1), frequent.value)
            at = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
            hit = known[at] == key if len(known) else np.zeros(len(key), bool)
            sums = [np.bincount(place[hit], cost[at[hit]], len(rows)).astype(float) for cost in costs]
            packed = [pa.array([_packed(c)], pa.binary()) for c in (rows, *sums)]
            yield pa.RecordBatch.from_arrays([pa.array([int(rows[0]) % (1 << bits)]), pa.nulls(1, pa.binary()), *packed], names)
            held.append((key[~hit], rows[place[~hit]]))
            size += len(held[-1][0])
            if size >= 5 * _FLUSH:
                yield from flush()
                held, size = [], 0
        if size:
            yield from flush()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            rows, *losses = (np.concatenate(c) for c in zip(*found, strict=True))
            yield from _in_slices(dict(zip(["key", *sides], _summed([((rows * _MIX).view(np.uint64), *losses)]), strict=True)), bits)

        held: dict[int, list[tuple[bytes | None, ...]]] = {}
        for batch in batches:
            for part, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault(part, []).append(packed)
        found, size = [], 0
        while held:
            packed = held.popitem()[1]
            found += [(_unpacked(r, np.int64), _unpacked(t, float), _unpacked(b, float)) for k, r, t, b in packed if k is None]
            costs = [(_keys_of(k), _unpacked(t, float), _unpacked(b, float)) for k, r, t, b in packed if r is None]
            if costs:
                known, *losses = (np.concatenate(c) for c in zip(*costs, strict=True))
                order = np.argsort(known)
                known, losses = known[order], [c[order] for c in losses]
                for steps, rows, target, _ in packed:
                    if steps is not None and target is None:
                        key = _keys_of(steps)
                        at = np.minimum(np.searchsorted(known, key), len(known) - 1)
                        hit = known[at] == key
                        found.append((_unpacked(rows, np.int64)[hit], *(c[at[hit]] for c in losses)))
                        size += len(key)
            if size >= 10 * _FLUSH:
                yield from flush()
                found, size = [], 0
        if found:
            yield from flush()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[bytes, ...]]] = {}
        for batch in batches:
            for part, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault(part, []).append(packed)
        while held:
            key, *losses = _summed([(_keys_of(k), _unpacked(t, float), _unpacked(b, float)) for k, t, b in held.popitem()[1]])
            columns = key.view(np.int64) * _UNMIX, *losses
            for at in range(0, len(key), _BATCH_ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(c[at : at + _BATCH_ROWS]) for c in columns], ["row", *sides])

    schema = "slice long, key binary, row binary, target binary, background binary"
    sums = "slice long, key binary, target binary, background binary"
    keys = encoded.select("row", "words").mapInArrow(look_up, schema)
    packed = costs.select("key", *sides).mapInArrow(send_costs, sums)
    both = keys.unionByName(packed, allowMissingColumns=True)
    found = both.repartition("slice").mapInArrow(meet, sums)
    return found.repartition("slice").mapInArrow(add, "row long, target double, background double")


def score_documents(
    docs: DataFrame,
    targets: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """One row per row of ``docs``: what it costs under both models.

    ``targets`` holds the ids of the documents that the target model counts.
    Columns: the id, ``n_tokens``, ``target_loss`` and ``background_loss``
    (nats per token) and ``difference``, target less background. A text without
    words, or NULL, has 0 tokens and NULL losses. Without targets the target
    model knows no more than the vocabulary.
    """
    encoded = _encoded(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    marked = _marked_targets(encoded, targets.select(F.col(id_col).alias("id")))
    n_target = F.sum(F.when(F.col("target"), F.col("n_tokens")))
    n_tokens, n_target = marked.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(n_target, F.lit(0))).first()
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(_frequent_map(encoded, n_tokens, min_count))
    counted = stored(_counts(marked, frequent, n_tokens, min_count), "key-counts")
    costs, unknown = key_costs(counted, n_tokens, n_target)
    costs = stored(costs, "key-costs")
    most = costs.orderBy(F.desc("n"), "key").limit(SENT_COSTS).select("key", "target", "background").toArrow().sort_by("key")
    sent = context.broadcast(tuple(c.to_numpy() for c in most.columns))
    names = ("target", "background")
    sums = _row_costs(encoded, costs, sent, frequent, n_tokens)
    rows = encoded.select("row", "id", "n_tokens")
    loss = [F.when(F.col("n_tokens") > 0, F.col(c) / F.col("n_tokens") + u).alias(f"{c}_loss") for c, u in zip(names, unknown, strict=True)]
    scored = rows.join(sums, "row", "left").select(F.col("id").alias(id_col), "n_tokens", *loss)
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
