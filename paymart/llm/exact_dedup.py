"""Exact copies of documents, found by progressive refinement.

Documents are compared by length, then by a hash of their first characters,
and only those that still share both with another document by a hash of their
whole text. Texts are equal when they are identical after lower-casing A-Z.

NULL texts count as empty. Of equal texts the row with the largest id stays; a
NULL id is smaller than any other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.storage import stored, unused

PREFIX_CHARS = 128


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    exact = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(exact)


def _refined(docs: DataFrame, text_col: str, names: dict[str, str]) -> DataFrame:
    """``docs`` with length, prefix hash and whether another row shares both."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    length, prefix, shared = names["length"], names["prefix"], names["shared"]
    keyed = docs.withColumn(length, F.octet_length(text)).withColumn(
        prefix, F.xxhash64(ascii_lower(F.substring(text, 1, PREFIX_CHARS)))
    )
    lengths = keyed.groupBy(length).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(length)
    groups = (
        keyed.select(length, prefix)
        .join(stored(lengths, "shared-lengths"), length, "left_semi")
        .groupBy(length, prefix)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select(length, prefix, F.lit(True).alias(shared))
    )
    return keyed.join(stored(groups, "length-prefix-groups"), [length, prefix], "left")


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_all: bool = False
) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Columns: the id, ``keep_id`` (the id that stays), ``group_size``, ``kept``
    and ``text_sha256``, the digest of the lower-cased text. The digest is NULL
    for documents that length and prefix already show to be unique, unless
    ``digest_all`` asks for every one. Rows that repeat an id with an equal
    text are one document, so they are all marked as kept; ``keep_one_copy``
    returns a single row for them. An empty table gives an empty result.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = _refined(slim, "text", {"length": "length", "prefix": "prefix", "shared": "shared"})
    digest = F.sha2(ascii_lower(F.col("text")), 256)
    if not digest_all:
        digest = F.when(F.col("shared"), digest)
    hashed = stored(rows.select("id", "shared", digest.alias("text_sha256")), "text-digests")
    copies = (
        hashed.filter("shared")
        .groupBy("text_sha256")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
    )
    joined = hashed.join(stored(copies, "copy-groups"), "text_sha256", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one row for each distinct text."""
    names = {k: unused(docs, f"text_{k}") for k in ("length", "prefix", "shared")}
    rows = _refined(docs, text_col, names)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    alone = rows.filter(F.col(names["shared"]).isNull()).select(*columns)
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    best = (
        rows.filter(names["shared"])
        .groupBy(F.sha2(text, 256).alias("digest"))
        .agg(F.max_by(F.struct(*columns), F.struct(F.col(id_col))).alias("row"))
        .select("row.*")
    )
    return alone.unionByName(best)


#: DuckDB statement over ``documents`` that gives the result of ``exact_copies``
#: with every digest.
EXACT_COPIES_SQL = """
WITH d AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
               AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER w AS keep_id,
       count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept,
       text_sha256
FROM d
WINDOW w AS (PARTITION BY text_sha256)
"""
