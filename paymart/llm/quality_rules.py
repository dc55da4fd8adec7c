"""Quality rules for documents, led by how often their lines occur on a host.

Lines are normalised and hashed, and each line's distinct documents are counted
per host. Lines above the limits are removed as boilerplate, and a document
that loses most of its words with them is rejected. Copies of one document
count once: documents are distinct when their normalised texts differ.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.llm.storage import stored, unused

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 50  # per cent of words
MAX_LINE_DOCUMENTS = 20  # distinct documents of a host
MIN_WORDS_LEFT_SHARE = 0.3

_LINE = T.StructType([T.StructField("line", T.LongType()), T.StructField("words", T.LongType())])
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated
    three-word windows. Words are separated by ASCII white space."""
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, SPACES))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        end = 0  # words before this one are counted
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def _hash(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - (1 << 63)


def line_entries(text: str) -> tuple[int, list[dict[str, int]]]:
    """A hash of all normalised lines, the same for copies, and each distinct line:
    its hash and its words over all occurrences."""
    split = [line.split() for line in text.encode().lower().split(b"\n")]
    lines = [(b" ".join(parts), len(parts)) for parts in split if parts]
    words: Counter[int] = Counter()
    for line, n in lines:
        words[_hash(line)] += n
    return _hash(b"\n".join(line for line, _ in lines)), [{"line": k, "words": n} for k, n in words.items()]


def _profiles(docs: DataFrame, id_col: str, host_col: str, text_col: str) -> DataFrame:
    """Counts and lines of every row, with a hash that tells repeated ids apart."""
    slim = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        F.xxhash64(text_col).alias("text_hash"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    numbers = [T.StructField(c, T.LongType()) for c in (*_COUNTS, "content")]
    schema = T.StructType([*slim.schema.fields[:3], *numbers, T.StructField("lines", T.ArrayType(_LINE))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(f.name, pa.int64()) for f in _LINE]))
        for batch in batches:
            texts = batch.column(3).to_pylist()
            counts = zip(*map(text_counts, texts), strict=True) if texts else [()] * len(_COUNTS)
            columns = [pa.array(c, pa.int64()) for c in counts]
            found = list(map(line_entries, texts))
            content, lines = pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns, content, lines], schema.names)

    return stored(slim.mapInArrow(run, schema), "line-profiles")


def _common_lines(profiles: DataFrame, max_documents: int) -> DataFrame:
    """``host`` and ``line`` of lines in more than ``max_documents`` distinct documents."""
    return (
        profiles.select("host", "content", F.explode("lines").alias("l"))
        .select("host", "l.line", "content")
        .distinct()
        .groupBy("host", "line")
        .count()
        .filter(F.col("count") > max_documents)
        .select("host", "line")
    )


def _removed(profiles: DataFrame, max_documents: int) -> DataFrame:
    """Per id and text that holds common lines: their hashes and words."""
    common = stored(_common_lines(profiles, max_documents), "common-lines")
    lines = profiles.select("id", "text_hash", "host", F.explode("lines").alias("l")).select(
        "id", "text_hash", "host", "l.line", "l.words"
    )
    return (
        lines.join(common, ["host", "line"])
        .dropDuplicates(["id", "text_hash", "line"])
        .groupBy("id", "text_hash")
        .agg(F.collect_list("line").alias("common_lines"), F.sum("words").alias("common_words"))
    )


def _judged(docs: DataFrame, id_col: str, host_col: str, text_col: str, max_documents: int) -> DataFrame:
    profiles = _profiles(docs, id_col, host_col, text_col)
    removed = _removed(profiles, max_documents)
    n_words, left = F.col("n_words"), F.col("n_words") - F.col("common_words")
    failed = (n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * n_words)
    removed = removed.withColumnsRenamed({"id": "r_id", "text_hash": "r_hash"})
    return (
        profiles.drop("lines", "content")
        .join(removed, F.expr("id <=> r_id AND text_hash = r_hash"), "left")
        .drop("r_id", "r_hash")
        .withColumn("common_words", F.coalesce("common_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= MIN_WORDS_LEFT_SHARE * n_words))
    )


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
    max_line_documents: int = MAX_LINE_DOCUMENTS,
) -> DataFrame:
    """One row per row of ``docs``: its counts and whether it is kept.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``common_words`` (words on lines that
    are removed), ``base_failed`` (too short or too repetitive) and ``kept``.
    NULL texts have no words, so they fail. Rows without a host share one.
    """
    judged = _judged(docs, id_col, host_col, text_col, max_line_documents)
    return judged.select(F.col("id").alias(id_col), *_COUNTS, "common_words", "base_failed", "kept")


def apply_quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
    max_line_documents: int = MAX_LINE_DOCUMENTS,
) -> DataFrame:
    """The rows of ``docs`` that are kept, their texts without common lines.

    Other columns are unchanged. Rows that repeat an id and its text stay or go
    together.
    """
    judged = _judged(docs, id_col, host_col, text_col, max_line_documents)
    kept = stored(
        judged.filter("kept").select("id", "text_hash", "common_lines").dropDuplicates(["id", "text_hash"]), "kept-documents"
    )
    key_id, key_hash, lines = (unused(docs, c) for c in ("kept_id", "kept_hash", "common_lines"))
    kept = kept.toDF(key_id, key_hash, lines)
    joined = docs.join(kept, F.col(id_col).eqNullSafe(F.col(key_id)) & (F.xxhash64(docs[text_col]) == F.col(key_hash)))
    return _without_lines(joined, text_col, lines).select(docs.columns)


def _without_lines(docs: DataFrame, text_col: str, lines_col: str) -> DataFrame:
    """``docs`` with the lines whose hashes are in ``lines_col`` cut from the text."""
    schema, text_at, lines_at = docs.schema, docs.columns.index(text_col), docs.columns.index(lines_col)

    def cut(text: str, gone: list[int] | None) -> str:
        if not gone:
            return text
        drop = set(gone)
        key = lambda line: _hash(b" ".join(line.encode().lower().split()))
        return "\n".join(line for line in text.split("\n") if key(line) not in drop)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(text_at).to_pylist(), batch.column(lines_at).to_pylist(), strict=True)
            texts = pa.array([cut(*p) for p in pairs], batch.schema.field(text_at).type)
            yield batch.set_column(text_at, batch.schema.field(text_at), texts)

    return docs.mapInArrow(run, schema)
