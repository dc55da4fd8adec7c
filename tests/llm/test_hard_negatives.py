"""Hard negatives equal those found by comparing every anchor with every row."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paymart.llm import hard_negatives
from paymart.llm.cover_tree import CoverTree
from paymart.llm.hard_negatives import mine_hard_negatives


def brute_force(rows, positives=5, negatives=3):
    """``rows``: id, label, vector. Anchors are ids divisible by five."""
    usable = []
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((i, label, [math.floor(256 * x) for x in vector]))
    found = []
    for at, (i, label, vector) in enumerate(usable):
        if i % 5:
            continue
        scored = [
            (-sum(a * b for a, b in zip(vector, other, strict=False)), j, theirs)
            for place, (j, theirs, other) in enumerate(usable)
            if place != at
        ]
        scored.sort()
        for score, j, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found += [(i, j, rank + 1, s[1], -score, -s[0]) for rank, s in enumerate(fits[:negatives])]
    return sorted(found)


def mined(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    table = table.withColumn("rank", F.lit("taken")).withColumn("row", F.lit(None).cast("int"))
    return sorted(tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect())


def test_clustered_rows_with_copies_and_faults(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "SLICE_BYTES", 30 * 8 * 8)  # several slices of anchors
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(400):
        centre = rng.choice(centres)
        rows.append((i, rng.randrange(3), [float(np.float32(x + rng.gauss(0, 0.2))) for x in centre]))
    rows += [(1000 + i, i % 2, centres[0]) for i in range(150)]  # copies of one vector
    rows += [(5, 1, centres[1]), (5, 1, centres[1])]  # repeated id and rows
    rows += [(2000, None, centres[0]), (2005, 1, None), (None, 1, centres[0]), (2010, 1, [1.0, None]), (2015, 2, [float("nan")] * 8)]
    rows += [(2020, 2, [float("inf")] * 8), (2025, 2, []), (2030, 1, [0.0] * 8), (2035, 1, [1.0, 2.0]), (2040, 0, [0.5] * 9)]
    rows = [(i, k, v and [None if x is None else float(np.float32(x)) for x in v]) for i, k, v in rows]
    wanted = brute_force(rows)
    assert len(wanted) > 500
    assert mined(spark, rows) == wanted


@pytest.mark.parametrize("rows", [[], [(1, 1, [1.0])], [(5, 1, [1.0])], [(5, 1, [1.0]), (6, 1, [1.0]), (7, 2, [0.7])]])
def test_few_rows(spark, rows):
    assert mined(spark, rows) == brute_force(rows)


def test_tree_skips_distant_points():
    rng = np.random.default_rng(6)
    centres = rng.integers(-200, 200, (40, 16))
    points = (centres[rng.integers(0, 40, 2000)] + rng.integers(-3, 4, (2000, 16))).astype(float)
    tree, seen, best = CoverTree(points), [], np.full(1, -np.inf)

    def take(asking, nodes, scores):
        seen.extend(nodes.tolist())
        best[0] = max(best[0], scores.max())

    query = points[7:8]
    tree.visit(query, lambda asking: (best[asking], np.full(len(asking), np.inf)), take)
    assert best[0] == (points @ query[0]).max()
    assert len(seen) == len(set(seen)) < 600
    assert sorted({0, *np.concatenate(tree.below).astype(int).tolist()}) == list(range(2000))
