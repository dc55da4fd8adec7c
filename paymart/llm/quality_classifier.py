"""Document quality by hierarchical empirical Bayes.

A logistic regression on a document's style, and on words that go with good or
bad labels, gives the evidence of its own text. Toxic documents are bad ones.
Sites give the prior: labelled outcomes are summed per host and per path of a
host, each path's rate is shrunk towards its host's and each host's towards the
global rate, and how strongly follows from how much the rates really differ.
Documents from a sparse site therefore rest on the global prior and their text.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.llm.storage import stored

#: Labelled documents that the text model is fitted on, chosen by a hash of the id.
SAMPLE_ROWS = 20_000
KEEP_FROM = 0.5
#: Words count as evidence when their share of bad documents is so many standard
#: errors from that of all; the clearest are taken.
MIN_WORD_ERRORS = 5
MAX_WORDS = 5_000
_SLICE = 500

FEATURES = ("upper", "digits", "marks", "stops", "word_length", "distinct_words", "same_as_last", "lines")
_UPPER, _DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
_MARKS, _STOPS = b"!|#*$%&<>{}[]_=~^\\/@", b".,;:?"


def style(text: str) -> tuple[float, ...]:
    """``FEATURES`` of a text with words: shares of its bytes or of its words."""
    data = text.encode()
    words = data.split()
    size, count = len(data), len(words)
    share = lambda chars: (size - len(data.translate(None, chars))) / size
    return (
        share(_UPPER),
        share(_DIGITS),
        share(_MARKS),
        share(_STOPS),
        min(size / count, 50.0) / 10,
        len(set(words)) / count,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / count,
        data.count(b"\n") / count,
    )


def words_of(text: str) -> set[str]:
    """Different words, in lower case and without marks."""
    return set(re.findall(r"\w+", text.lower()))


def _measured(
    docs: DataFrame, columns: dict[str, Column], text_col: str, fields: list[T.StructField], measure: Callable[[str], tuple]
) -> DataFrame:
    """``columns`` of every row with what ``measure`` finds in its text; NULL without words.

    When ``row``, the whole row, is among them, the text is taken from it and so
    sent to the task only once.
    """
    chosen = dict(columns)
    if "row" not in columns:
        chosen["text"] = F.col(text_col)
    slim = docs.select(*(c.alias(name) for name, c in chosen.items()))
    given = len(columns)
    schema = T.StructType([*slim.schema.fields[:given], *fields])
    at = docs.columns.index(text_col)
    last = len(chosen) - 1
    kinds = [{"double": pa.float64()}.get(f.dataType.simpleString(), pa.list_(pa.string())) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = (None,) * len(kinds)
        # Word lists take more memory than their texts, so few are held at a time.
        for batch in (b.slice(i, _SLICE) for b in batches for i in range(0, b.num_rows, _SLICE)):
            texts = batch.column(last).field(at) if last < given else batch.column(last)
            found = [measure(t) if t and t.encode().split() else none for t in (x.as_py() for x in texts)]
            values = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:given], *values], schema.names)

    return slim.mapInArrow(run, schema)


@dataclass(frozen=True)
class TextModel:
    """Logit of a good document: intercept plus weighted features and words."""

    intercept: float
    weights: tuple[float, ...]
    words: dict[str, float]

    def logit(self, text: str) -> float:
        known = sum(self.words[w] for w in sorted(words_of(text) & self.words.keys())) if self.words else 0.0
        return self.intercept + sum(w * x for w, x in zip(self.weights, style(text), strict=True)) + known


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _telling_words(sample: DataFrame) -> list[str]:
    """Words whose documents are good or bad more often than chance explains."""
    rows, good = sample.agg(F.count(F.lit(1)), F.coalesce(F.avg("good"), F.lit(0.0))).first()
    if not rows or not 0 < good < 1:
        return []
    n = F.col("n")
    errors = F.abs(F.col("good") - n * good) / F.sqrt(n * good * (1 - good))
    counted = sample.select("good", F.explode("words").alias("word")).groupBy("word").agg(F.sum("good").alias("good"), F.count("*").alias("n"))
    found = counted.select("word", errors.alias("errors")).filter(F.col("errors") >= MIN_WORD_ERRORS)
    return [r.word for r in found.orderBy(F.desc("errors"), "word").limit(MAX_WORDS).collect()]


def _fit(docs: DataFrame, known: DataFrame, text_col: str, id_col: str, good: float, total: int, sample_rows: int) -> TextModel:
    """Fit on a sample of at most about ``sample_rows`` labelled rows; the base rate
    alone if the labels have a single value."""
    if not 0 < good < total:
        rate = (good + 1) / (total + 2)
        return TextModel(math.log(rate / (1 - rate)), (0.0,) * len(FEATURES), {})
    part = int(min(1.0, sample_rows / total) * 1_000_000)
    chosen = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < part)
    fields = [*(T.StructField(f, T.DoubleType()) for f in FEATURES), T.StructField("words", T.ArrayType(T.StringType()))]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    measure = lambda text: (*style(text), sorted(words_of(text)))
    sample = stored(_measured(texts, {"good": F.col("good")}, "text", fields, measure).na.drop(subset=list(FEATURES)), "labelled-texts")
    words = _telling_words(sample)
    inputs = list(FEATURES)
    if words:
        sample = CountVectorizerModel.from_vocabulary(words, "words", "present").setBinary(True).transform(sample)
        inputs.append("present")
    rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(sample)
    rows = rows.select("features", "good").cache()
    fitted = LogisticRegression(labelCol="good", maxIter=50, regParam=1e-4).fit(rows)
    rows.unpersist()
    weights = fitted.coefficients.toArray().tolist()
    size = len(FEATURES)
    return TextModel(float(fitted.intercept), tuple(weights[:size]), dict(zip(words, weights[size:], strict=True)))


def _strength(groups: DataFrame, parent: Column, rate: float) -> float:
    """Pseudo-count that a group's rate is shrunk with, by the method of moments.

    The spread of the groups' rates around their parents' is compared with what
    chance alone gives; the less is left, the stronger the shrinkage.
    """
    n = F.col("n")
    spread, rows, groups_n, squares = groups.agg(
        F.sum(n * F.pow(F.col("good") / n - parent, 2)), F.sum(n), F.count(F.lit(1)), F.sum(n * n)
    ).first()
    if not rows or groups_n < 2:
        return 1e9
    within = rate * (1 - rate)
    between = (spread - (groups_n - 1) * within) / max(rows - squares / rows, 1)
    return max(within / between - 1, 1.0) if between > within * 1e-9 else 1e9


@dataclass(frozen=True)
class SiteModel:
    """What is learned from labels: the text model, the global rate and both kinds of site."""

    text: TextModel
    rate: float
    hosts: DataFrame
    paths: DataFrame

    def apply(self, docs: DataFrame, columns: dict[str, Column], text_col: str) -> DataFrame:
        """``columns`` of ``docs`` with their scores; a text without words scores 0."""
        text = self.text
        rows = _measured(docs, columns, text_col, [T.StructField("logit", T.DoubleType())], lambda t: (text.logit(t),))
        scored = (
            rows.join(self.hosts, "host", "left")
            .join(self.paths, ["host", "path"], "left")
            .withColumn("host_rate", F.coalesce("host_rate", F.lit(self.rate)))
            .withColumn("path_rate", F.coalesce("path_rate", "host_rate"))
        )
        combined = F.col("logit") + _logit(F.col("path_rate")) - _logit(F.lit(self.rate))
        sigmoid = lambda x: 1 / (1 + F.exp(-x))
        return scored.withColumn("text_score", sigmoid(F.col("logit"))).withColumn(
            "score", F.coalesce(sigmoid(combined), F.lit(0.0))
        )


def _site_columns(id_col: str, host_col: str, path_col: str) -> dict[str, Column]:
    site = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return {"id": F.col(id_col), "host": site(host_col), "path": site(path_col)}


def _learn(
    docs: DataFrame, sites: dict[str, Column], labels: DataFrame, id_col: str, text_col: str, label_col: str, toxic_col: str, sample_rows: int
) -> SiteModel:
    toxic = F.coalesce(F.col(toxic_col).cast("int"), F.lit(0)) if toxic_col in labels.columns else F.lit(0)
    known = (
        labels.select(F.col(id_col).alias("id"), F.when(toxic == 1, 0.0).otherwise(F.col(label_col).cast("double")).alias("good"), toxic.alias("toxic"))
        .na.drop()
        .groupBy("id")
        .agg(F.avg("good").alias("mean"), F.max("toxic").alias("toxic"))
        .select("id", ((F.col("mean") >= 0.5) & (F.col("toxic") != 1)).cast("double").alias("good"))
    )
    labelled = docs.select(*(c.alias(name) for name, c in sites.items())).join(known, "id")
    paths = stored(labelled.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("n")), "paths")
    good, total = paths.agg(F.coalesce(F.sum("good"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    rate = (good + 1) / (total + 2)

    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    pull = _strength(hosts, F.lit(rate), rate)
    hosts = hosts.select("host", ((F.col("good") + pull * rate) / (F.col("n") + pull)).alias("host_rate"))
    sites = paths.join(hosts, "host")
    pull = _strength(sites, F.col("host_rate"), rate)
    path_rate = (F.col("good") + pull * F.col("host_rate")) / (F.col("n") + pull)
    sites = sites.select("host", "path", path_rate.alias("path_rate"))
    text = _fit(docs, known, text_col, id_col, good, total, sample_rows)
    return SiteModel(text, rate, stored(hosts, "host-rates"), stored(sites, "path-rates"))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    host_col: str = "source",
    path_col: str = "lang",
    text_col: str = "text",
    label_col: str = "quality",
    toxic_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    keep_from: float = KEEP_FROM,
) -> DataFrame:
    """One row per row of ``docs``: how likely it is to be good.

    ``labels`` holds ids and ``label_col`` (1 good, 0 bad; NULL is no label). An
    id labelled more than once counts with its mean. Where ``toxic_col`` exists
    and is 1, the document is bad. Columns: the id,
    ``text_score`` (from the text alone), ``host_rate`` and ``path_rate``
    (posterior rates of good documents), ``score`` and ``kept``. A text without
    words has no text score, scores 0 and is not kept. Without labels of both
    values all texts with words score the same. Rows without a host or path
    share one.
    """
    sites = _site_columns(id_col, host_col, path_col)
    scored = _learn(docs, sites, labels, id_col, text_col, label_col, toxic_col, sample_rows).apply(docs, sites, text_col)
    columns = ("text_score", "host_rate", "path_rate", "score")
    return scored.select(F.col("id").alias(id_col), *columns, (F.col("score") >= keep_from).alias("kept"))


def keep_good(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    host_col: str = "source",
    path_col: str = "lang",
    text_col: str = "text",
    label_col: str = "quality",
    toxic_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    keep_from: float = KEEP_FROM,
) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, all columns.

    Each row is judged where its text is read, so texts meet no list of ids.
    """
    sites = _site_columns(id_col, host_col, path_col)
    model = _learn(docs, sites, labels, id_col, text_col, label_col, toxic_col, sample_rows)
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    return model.apply(docs, {**sites, "row": whole}, text_col).filter(F.col("score") >= keep_from).select("row.*")
