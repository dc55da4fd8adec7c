"""Corpus jobs: each takes a session and the folder of the corpus tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic) and ``pages`` (page_id, url). Every job reads its tables whole and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import (
    bpe,
    exact_dedup,
    language_id,
    lm_scoring,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_lengths,
    url_filter,
)
from paymart.sources.raw import read_raw_table


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    docs = read_raw_table(spark, root, "documents")
    return packing.pack(packing.token_counts(docs))


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays, with every text's digest."""
    return exact_dedup.exact_copies(read_raw_table(spark, root, "documents"), digest_all=True)


def judge_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and the verdict of the quality rules."""
    return quality_rules.judge_quality(read_raw_table(spark, root, "documents"))


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be good, from its text and its site."""
    docs, labels = (read_raw_table(spark, root, t) for t in ("documents", "labels"))
    return quality_classifier.score_quality(docs, labels)


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    return simhash.near_copies(read_raw_table(spark, root, "documents"))


#: Policy for hosts and paths; everything else is judged by what its URL is made of.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page is allowed, by policy or else by learned rules."""
    pages, labels = (read_raw_table(spark, root, t) for t in ("pages", "labels"))
    return url_filter.judge_urls(pages, labels, URL_RULES)


def round_trip_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every text, encoded and decoded again."""
    return bpe.round_trip(read_raw_table(spark, root, "documents"))


#: Tokens that one training sequence holds.
CONTEXT_TOKENS = 4096


def measure_token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one training sequence."""
    counted = token_lengths.count_tokens(read_raw_table(spark, root, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def score_by_language_models(spark: SparkSession, root: str) -> DataFrame:
    """How much each document resembles those labelled as good."""
    docs, labels = (read_raw_table(spark, root, t) for t in ("documents", "labels"))
    return lm_scoring.score_documents(docs, labels.filter("quality = 1 AND coalesce(toxic, 0) = 0"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document.

    A quarter of the documents, chosen by their ids, is held out from training,
    so that accuracy can be measured on it.
    """
    docs = read_raw_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = language_id.train(docs.filter(~held_out))
    found = language_id.identify(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of 16 shards with equal row counts.

    ``law`` names what is equal over shards. ``grown_shard`` is NULL: where a row
    goes when a shard is added depends on all rows, not on its id alone.
    """
    placed = sharding.shard_rows(read_raw_table(spark, root, "documents"), shards=16)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
