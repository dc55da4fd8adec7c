"""How many tokens each text has, without keeping the tokens.

A vocabulary of sentence pieces joins nothing across the start of a word, so a
text has as many tokens as its words have one by one. Words meet their lengths
in two tiers, both inside the task that reads the text: a small table of the
most frequent words, worked out once and broadcast, and a cache for each task
that encodes every other word when it first comes up. No word is shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words in the broadcast table; about two megabytes.
FREQUENT_WORDS = 65_536
#: Texts from which the frequent words are taken. They decide speed alone.
SAMPLE_TEXTS = 2_000
_CACHED_WORDS = 1_000_000
_CACHED_CHARS = 40
_GAP = "▁"  # stands for a space in the vocabulary
_WORDS = re.compile(r" *[^ ]+| +")


def split_words(text: str) -> list[str]:
    """Words with the spaces before them; one space is put before the text."""
    return _WORDS.findall(" " + text.replace(_GAP, " ")) if text else []


class PieceCounter(dict):
    """Token counts by word; words not yet known are encoded and kept."""

    def __init__(self, model: bytes, frequent: dict[str, int] | None = None) -> None:
        import sentencepiece

        super().__init__(frequent or {})
        self.frequent = frequent or {}
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def check(self) -> None:
        """Fail for a vocabulary that joins words or sees spaces otherwise."""
        found = map(self.pieces.id_to_piece, range(self.pieces.vocab_size()))
        joined = any(_GAP in piece.lstrip(_GAP) for piece in found)
        spaced = self.pieces.normalize(" a  b ") == f"{_GAP * 2}a{_GAP * 2}b{_GAP}"
        if joined or not spaced:
            raise ValueError("the tokens of this vocabulary can't be counted word by word")

    def __missing__(self, word: str) -> int:
        # The library itself puts a space before what it encodes; a lone one is a token.
        count = len(self.pieces.encode(word[1:], num_threads=1)) if len(word) > 1 else 1
        if len(word) <= _CACHED_CHARS:
            if len(self) >= _CACHED_WORDS:
                self.clear()
                self.update(self.frequent)
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """The number of tokens of ``text``."""
        return sum(map(self.__getitem__, split_words(text)))


def frequent_words(texts: DataFrame, model: bytes, words: int = FREQUENT_WORDS, sample: int = SAMPLE_TEXTS) -> dict[str, int]:
    """Token counts of the most frequent words in about ``sample`` of the texts.

    One task counts the sample; only the table leaves it.
    """
    total = texts.count()
    chosen = texts.sample(min(1.0, sample / max(total, 1)), seed=7).limit(2 * sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(w for w in split_words(text.as_py() or "") if len(w) <= _CACHED_CHARS)
        top = [word for word, _ in seen.most_common(words)]
        lengths = PieceCounter(model)
        yield pa.RecordBatch.from_arrays([pa.array(top, pa.string()), pa.array([lengths[w] for w in top], pa.int32())], ["word", "n"])

    return {r.word: r.n for r in chosen.coalesce(1).mapInArrow(run, "word string, n int").collect()}


def count_tokens(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_bytes`` (in UTF-8) and ``n_tokens`` of every row.

    ``model`` is a SentencePiece file; by default ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names. Counts are those of the whole text without
    marks for its begin and end, and special tokens' names count as text. NULL
    counts as empty, and an empty text has no tokens. Repeated rows each have a
    row in the result; an empty table gives an empty one.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        data = file.read()
    PieceCounter(data).check()
    slim = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((data, frequent_words(slim.select("text"), data)))
    schema = T.StructType([slim.schema[0], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(*shared.value)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(map(counter.count, texts), pa.int64())], schema.names)

    return slim.mapInArrow(run, schema)
