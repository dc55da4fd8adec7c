"""Hot keys: find them cheaply with a bounded result, and join them apart.

A key is hot when it holds more than about half a partition's share of the
rows, whatever the size of the table. Hot keys are found from a seeded random
sample of about ``SAMPLE_ROWS_PER_PARTITION * partitions`` rows, counted per
key, so finding them costs one column count and a tiny shuffle; fewer than
``2 * partitions`` keys can qualify. The sample only decides which keys are
joined apart: every row of every key is joined, so results never depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS_PER_PARTITION = 200
SAMPLE_SEED = 17


def hot_keys(rows: DataFrame, key: str, partitions: int) -> list[str]:
    """The keys that hold more than about half of one partition's share of
    ``rows``; fewer than 2 * partitions of them, in order."""
    present = rows.select(key).where(F.col(key).isNotNull())
    total = present.count()
    if total == 0 or partitions <= 1:
        return []
    fraction = min(1.0, SAMPLE_ROWS_PER_PARTITION * partitions / total)
    sample = present.sample(fraction=fraction, seed=SAMPLE_SEED)
    counted = (
        sample.groupBy(F.col(key).alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") * F.lit(2 * partitions) > F.lit(total * fraction))
        .select("k")
        .collect()
    )
    return sorted(r["k"] for r in counted)


def join_unique(rows: DataFrame, sides: Sequence[DataFrame], key: str, hot: Sequence[str]) -> DataFrame:
    """Left join of ``rows`` with tables that hold one row per ``key``.

    Rows of the ``hot`` keys stay where they are and meet broadcast copies of
    those keys' rows, at most one per hot key and table; all others are shuffled.
    """

    def joined(part: DataFrame, tables: Sequence[DataFrame]) -> DataFrame:
        return reduce(lambda left, right: left.join(right, key, "left"), tables, part)

    if not hot:
        return joined(rows, sides)
    is_hot = F.col(key).isin(list(hot))
    others = rows.where(~is_hot | F.col(key).isNull())
    return joined(others, sides).unionByName(
        joined(rows.where(is_hot), [F.broadcast(side.where(is_hot)) for side in sides])
    )
