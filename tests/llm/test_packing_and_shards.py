"""Packing and sharding place every token and row exactly once."""

import os
import random
from collections import Counter, defaultdict

import pytest

from paymart.llm import bpe, packing, sharding


@pytest.mark.parametrize("group", [20_000, 40])
def test_packing_places_every_token_once(spark, group):
    rng = random.Random(2)
    sizes = [rng.choice([1, 7, 100, 900, 2048, 2049, 8192, 8193, 30_000]) for _ in range(300)]
    rows = [(i, s, "x") for i, s in enumerate(sizes)] + [(900, None, "x"), (901, 0, "x"), (902, -5, "x"), (None, 10, "x"), (5, 44, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens int, bin_id string")
    placed = packing.pack(docs, group_pieces=group).collect()
    assert sum(r.piece_tokens for r in placed) == sum(s for _, s, _ in rows if s and s > 0)
    bins = defaultdict(list)
    for r in placed:
        bins[r.bin_id, r.bin_length].append((r.bin_offset, r.piece_tokens))
    assert len({b for b, _ in bins}) == len(bins)
    for (_, length), pieces in bins.items():
        end = 0
        for offset, tokens in sorted(pieces):
            assert offset == end
            end += tokens
        assert length == next(x for x in packing.LENGTHS if x >= end)
    used = sum(length for _, length in bins)
    assert used <= 1.05 * sum(r.piece_tokens for r in placed)


def test_best_fit_is_cheaper_than_one_length():
    rng = random.Random(3)
    sizes = sorted((rng.randint(1, 8192) for _ in range(500)), reverse=True)
    cost = packing.sequence_cost
    total = sum(map(cost, packing.best_fit(sizes, (2048, 4096, 8192))[1]))
    assert total <= sum(map(cost, packing.best_fit(sizes, (8192,))[1]))
    assert packing.best_fit([], (4,)) == ([], [])


def test_token_counts(spark):
    import tiktoken

    docs = spark.createDataFrame([(1, "The cat sat."), (2, None), (3, "")], "doc_id long, text string")
    found = dict(packing.token_counts(docs).collect())
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = packing._encoding(file.read())
    assert isinstance(encoding, tiktoken.Encoding)
    assert found == {1: len(encoding.encode_ordinary("The cat sat.")) + 1, 2: 1, 3: 1}


def test_very_long_white_space_is_counted(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    long = " " * 1_000_000
    texts = [long + "word", "a" + long, long + "\n\tb " + "\u00a0\n" * 9000 + " c", "x" + " " * 10_000 + "y z", "w" * 20_000, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(packing.token_counts(docs).collect()) == {i: len(codec.encode(t)) + 1 for i, t in enumerate(texts)}
    assert packing.pack(packing.token_counts(docs.limit(0))).count() == 0


@pytest.mark.parametrize("count", [0, 5, 16, 1000])
def test_shards_have_equal_rows_and_gapless_slots(spark, count):
    rows = [(i, "é" * (i % 7) if i % 5 else None, i) for i in range(count)] + [(3, "again", 0)] * (count // 3)
    docs = spark.createDataFrame(rows, "doc_id long, text string, cell long").repartition(5)
    placed = sharding.shard_rows(docs).collect()
    assert Counter(r.doc_id for r in placed) == Counter(r[0] for r in rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(16)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_room_limits_movement():
    rows = {c: 2 for c in range(0, sharding.CELLS, 3)}

    def owner(shards, balance):
        return {c: parts[0][1] for c, parts in sharding.place_cells(rows, shards, balance).items()}

    before, after = owner(16, 1.25), owner(17, 1.25)
    assert sum(before[c] != after[c] for c in rows) < 0.2 * len(rows)
    assert max(Counter(before.values()).values()) <= 1.26 * len(rows) / 16
