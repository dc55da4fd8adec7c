"""Sorting and top-k helpers for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_measure(df: DataFrame, measure: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Order rows by a measure, largest first, then by the tie-break columns."""
    return df.orderBy(F.desc(measure), *[F.asc_nulls_first(c) for c in tie_break])


def top_k(df: DataFrame, measure: str, k: int = 10, tie_break: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest measure, largest first.

    Spark runs this as a per-task top-k followed by one merge of k rows per
    task, so the whole input is never sorted.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    return sort_by_measure(df, measure, tie_break).limit(k)
