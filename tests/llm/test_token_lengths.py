"""Token counts agree with the tokenizer library on whole texts."""

import os
import random

import pytest

from paymart.llm import token_lengths


@pytest.fixture(scope="module")
def pieces():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_counts_equal_those_of_whole_texts(spark, pieces):
    parts = [" ", "  ", "▁", "a", "the", "ing", "é", "é", "\n", "\t", ".", "<s>", "</s>", "<unk>", "<0x41>", "中", "😀", "\x00", "7", "　", "﻿", "\r\n"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", " ", "   ", "x" * 100_000, " " * 1_000_000 + "x", "the cat " * 50_000, "the cat"]
    rows = [(i % 3000, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(5)
    found = sorted(tuple(r) for r in token_lengths.count_tokens(docs).na.fill(-1, ["doc_id"]).collect())
    wanted = sorted((-1 if i is None else i, len((t or "").encode()), len(pieces.encode(t or ""))) for i, t, _ in rows)
    assert found == wanted


def test_cache_starts_afresh_with_the_frequent_words(pieces, monkeypatch):
    monkeypatch.setattr(token_lengths, "_CACHED_WORDS", 5)
    counter = token_lengths.PieceCounter(pieces.serialized_model_proto(), {" the": 1})
    text = " ".join(f"word{i} the" for i in range(50))
    assert counter.count(text) == len(pieces.encode(text))
    assert len(counter) <= 6 and counter[" the"] == 1


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_lengths.count_tokens(docs).collect() == []
