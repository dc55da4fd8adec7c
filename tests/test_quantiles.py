"""Exact selection against sorting, and the sketch's rank-error bound."""

import math
import random

import pytest
from helpers import data_dir

from paymart.operators.quantiles import approx_threshold, exact_threshold, kth_smallest, rank_of
from paymart.plans.marts import FinanceMarts


def test_rank_of_is_exact():
    assert rank_of(0.8, 10) == 8
    assert rank_of(0.8, 11) == 9
    assert rank_of(0.8, 5) == 4
    assert rank_of(0.5, 7) == 4
    assert all(rank_of(0.8, n) == math.ceil(4 * n / 5) for n in range(1, 2000))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kth_smallest_with_narrowing_rounds(spark, seed):
    rng = random.Random(seed)
    # heavy ties, a long tail and negatives, so bands and widening both occur
    values = [float(rng.choice([rng.randint(-50, 50), round(rng.expovariate(0.01), 2), 7.0])) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    ordered = sorted(values)
    for k in (1, 17, 2500, 4000, 4999, 5000):
        got = kth_smallest(df, "v", k, len(values), accuracy=200)
        assert got == ordered[k - 1], k


def test_exact_threshold_ignores_partitioning(spark):
    rng = random.Random(9)
    values = [round(rng.uniform(0, 1000), 2) for _ in range(3001)]
    base = spark.createDataFrame([(v,) for v in values], "v double")
    expected = sorted(values)[rank_of(0.8, len(values)) - 1]
    for parts in (1, 3, 16):
        assert exact_threshold(base.repartition(parts), "v", accuracy=100).value == expected


def test_sketch_within_rank_bound(spark):
    m = FinanceMarts.load(spark, data_dir("sf0.1"))
    values = sorted(r[0] for r in m.payments.select("payment_value").collect())
    n = len(values)
    t = approx_threshold(m.payments, "payment_value")
    k = rank_of(0.8, n)
    positions = [i + 1 for i, v in enumerate(values) if v == t.value]
    assert positions, "the sketch returns an input value"
    assert min(abs(p - k) for p in positions) <= n / 10000 + 1e-9 or positions[0] <= k <= positions[-1]
