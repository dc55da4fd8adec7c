"""Exact and near copies against brute force and reference SQL."""

import itertools
import random

import pytest
import xxhash
from helpers import assert_matches_sql, duck
from pyspark.sql import functions as F

from paymart.llm import exact_dedup, simhash
from paymart.llm.components import connected_components
from paymart.llm.exact_dedup import exact_copies, keep_one_copy

SCHEMA = "doc_id long, text string, length int, shared string"
# Made-up texts; the extra columns have names that the operators might use themselves.
ROWS = [
    (1, "Same text", 1, "a"),
    (2, "same TEXT", 2, "b"),
    (3, "same texT", 3, None),
    (4, "Écart", 4, "d"),
    (5, "écart", 5, "e"),
    (6, None, 6, "f"),
    (7, "", None, "g"),
    (8, "x" * 200 + "a", 8, "h"),
    (9, "x" * 200 + "b", 9, "i"),
    (10, "same length", 10, "j"),
    (11, "other words", 11, "k"),
    (None, "no id", 12, "l"),
    (12, "twice", 13, "m"),
    (12, "twice", 13, "m"),
]


def test_exact_copies_of_made_up_rows(spark):
    found = exact_copies(spark.createDataFrame(ROWS, SCHEMA)).select("doc_id", "keep_id", "group_size", "kept")
    groups = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()}
    assert found.count() == len(ROWS)
    assert [groups[i] for i in (1, 2, 3)] == [(3, 3, False), (3, 3, False), (3, 3, True)]
    assert groups[4] == (4, 1, True) and groups[5] == (5, 1, True)  # only A-Z are folded
    assert groups[6] == (7, 2, False) and groups[7] == (7, 2, True)
    assert groups[8] == (8, 1, True) and groups[9] == (9, 1, True)
    assert groups[None] == (None, 1, True) and groups[12] == (12, 2, True)


def test_keep_one_copy_returns_whole_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [r for r in ROWS[:-1] if r[0] not in (1, 2, 6)], key=str
    )


def test_exact_copies_match_sql(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    con = duck(odd)
    assert_matches_sql(exact_copies(docs, digest_all=True), con, exact_dedup.EXACT_COPIES_SQL)


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("bucket", [1024, 2])
def test_near_copies_match_brute_force(spark, odd, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", bucket)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    base = [" ".join(rng.choice(words) for _ in range(400)) for _ in range(12)]
    texts = [None, "", " \t", "One", "two WORDS", "\x1c\x85 odd spaces"]
    for text in base:
        for _ in range(8):  # near copies with one or two words changed
            parts = text.split()
            for _ in range(rng.randint(0, 2)):
                parts[rng.randrange(len(parts))] = rng.choice(words)
            texts.append(" ".join(parts))
    rows = [(i * 3 % 1000, t, "x") for i, t in enumerate(texts)]
    found = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert len(links) > 30
    expected = plain_components(links, prints)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints
    }


@pytest.mark.parametrize(("bucket", "distance", "segments"), [(1024, 2, 5), (4, 2, 5), (1024, 2, 3), (4, 1, 4), (1024, 1, 3)])
def test_near_links_lose_no_link(spark, monkeypatch, bucket, distance, segments):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", bucket)
    rng = random.Random(bucket + distance)
    prints = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            prints.add(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
    signed = [(p - (1 << 64) * (p >> 63),) for p in prints]
    edges = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), distance, segments)
    found = {r.node: r.component for r in connected_components(edges).collect()}
    values = [s for (s,) in signed]
    links = [(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    expected = plain_components(links, values)
    assert {v: found.get(v, v) for v in values} == expected


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 300)] + [(1000, 1001), (1002, 1001), (5000, 5000)]
    random.Random(1).shuffle(chain)
    found = connected_components(spark.createDataFrame(chain, "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(1, 301)} | {1001: 1000, 1002: 1000}


def test_keep_one_near_copy(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, 1), (3, text + " ", 2), (9, "another text", 3), (None, text, 4)]
    kept = simhash.keep_one_near_copy(spark.createDataFrame(rows, "doc_id long, text string, component_id int"))
    assert {(r.doc_id, r.component_id) for r in kept.collect()} == {(3, 2), (9, 3), (None, 4)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for result in (exact_copies(none), keep_one_copy(none), simhash.near_copies(none), simhash.keep_one_near_copy(none)):
        assert result.filter(F.lit(True)).count() == 0
