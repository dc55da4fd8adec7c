"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node it can see."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.union(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that it is connected to.

    ``edges`` has two columns of comparable ids. Nodes without an edge to
    another node, and edges with a NULL end, are left out. Large-star and
    small-star steps alternate until every node points at its component's least
    node, which takes a number of rounds that grows with the logarithm of the
    longest path. The edges of each round are stored.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    now = stored(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct(), "edges"
    )
    state = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
        now = stored(_small_star(_large_star(now).distinct()).distinct(), "edges")
