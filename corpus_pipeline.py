"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept, and returns the
documents it keeps; the last returns where each piece of text is placed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.exact_dedup import keep_one_copy
from paymart.llm.packing import pack, token_counts
from paymart.llm.quality_classifier import keep_good
from paymart.llm.quality_rules import apply_quality_rules
from paymart.llm.simhash import keep_one_near_copy
from paymart.llm.storage import stored
from paymart.sources.raw import read_raw_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove boilerplate lines, and documents that fail the quality rules."""
    return apply_quality_rules(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_bad_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that their text and site show to be bad."""
    return keep_good(docs, read_raw_table(spark, root, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_near_copy(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack(token_counts(docs))


STAGES = [
    ("quality rules", drop_poor_text),
    ("quality classifier", drop_bad_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root``, storing what each returns."""
    docs = read_raw_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
