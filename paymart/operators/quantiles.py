"""Quantile thresholds: a one-pass sketch and an exact distributed selection.

Both return the value at rank ``ceil(q * n)`` of the ascending values (the
sketch within a rank error of ``n / accuracy``). Only scalars reach the Spark
driver; the values themselves are never gathered into one task or the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Relative rank error of the sketch is 1 / accuracy. A four-fold margin keeps
# the guaranteed bound of n / 10000 after sketches are merged across tasks.
DEFAULT_ACCURACY = 40_000


@dataclass(frozen=True)
class Threshold:
    """A quantile of a column and the number of rows it was taken over."""

    value: float
    n_rows: int

    def to_frame(self, spark: SparkSession, name: str = "p80") -> DataFrame:
        return spark.createDataFrame([(float(self.value), int(self.n_rows))], f"{name} double, n_rows bigint")


def rank_of(q: float, n: int) -> int:
    """ceil(q * n) computed exactly, with q read as the decimal it is written as."""
    frac = Fraction(str(q))
    return -((-frac.numerator * n) // frac.denominator)


def approx_quantile_frame(df: DataFrame, column: str, q: float = 0.8, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One lazy row (p80, n_rows): the sketch quantile, 0.0 over no rows."""
    return df.agg(
        F.coalesce(F.percentile_approx(F.col(column).cast("double"), q, accuracy), F.lit(0.0)).alias("p80"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_threshold(df: DataFrame, column: str, q: float = 0.8, accuracy: int = DEFAULT_ACCURACY) -> Threshold:
    """Evaluate the sketch quantile once and return it as a scalar."""
    row = approx_quantile_frame(df, column, q, accuracy).first()
    return Threshold(float(row["p80"]), int(row["n_rows"]))


def exact_threshold(df: DataFrame, column: str, q: float = 0.8, *, accuracy: int = DEFAULT_ACCURACY) -> Threshold:
    """The value at rank ceil(q * n), repeats counted; 0.0 over no rows."""
    values = df.select(F.col(column).cast("double").alias("v"))
    n = values.count()
    if n == 0:
        return Threshold(0.0, 0)
    return Threshold(kth_smallest(values, "v", rank_of(q, n), n, accuracy=accuracy), n)


def kth_smallest(values: DataFrame, column: str, k: int, n: int, *, accuracy: int = DEFAULT_ACCURACY) -> float:
    """Exact k-th smallest value (1-based) of a column with n non-NULL rows.

    Distributed selection by narrowing: a sketch proposes three values at and
    around the target rank, and one pass counts the rows below and up to each.
    Either one of them holds the rank, or the search goes on strictly between
    two of them, where about ``4 / accuracy`` of the rows are left.
    """
    if not 1 <= k <= n:
        raise ValueError(f"rank {k} outside 1..{n}")
    v = F.col(column)
    band, low, high = values, None, None
    below, rows = 0, n  # rows up to ``low``, and rows between ``low`` and ``high``
    while True:
        target = (k - below) / rows
        ranks = [max(0.0, target - 2 / accuracy), target, min(1.0, target + 2 / accuracy)]
        tried = sorted(set(band.agg(F.percentile_approx(v, ranks, accuracy)).first()[0]))
        counts = band.agg(*(c for p in tried for c in (F.count_if(v < F.lit(p)), F.count_if(v <= F.lit(p))))).first()
        start, end = below, below + rows
        for at, pivot in enumerate(tried):
            less, up_to = start + counts[2 * at], start + counts[2 * at + 1]
            if k <= less:
                high, end = pivot, less
                break
            if k <= up_to:
                return float(pivot)
            low, below = pivot, up_to
        rows = end - below
        band = values
        if low is not None:
            band = band.where(v > F.lit(low))
        if high is not None:
            band = band.where(v < F.lit(high))
