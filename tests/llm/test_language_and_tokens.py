"""Tokenizer round trips, language models and language identification."""

import os
import random
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paymart.llm import bpe, language_id, lm_scoring

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec():
    with open(PATH, encoding="utf-8") as file:
        return bpe.Codec(file.read())


LIBRARY = Tokenizer.from_file(PATH)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=20), st.sampled_from(["<|endoftext|>", "'ll", " the", "  \n"]))).map("".join))
def test_encoding_equals_the_library(codec, text):
    ids = codec.encode(text)
    assert ids.tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == text


def test_long_pieces_and_frames(spark, codec):
    long = "ab" * 50_000
    assert codec.encode(long).tolist() == LIBRARY.encode(long, add_special_tokens=False).ids
    docs = spark.createDataFrame([(1, "Hello <|endoftext|> you"), (2, None), (3, ""), (3, "x")], "doc_id long, text string")
    encoded = bpe.encode(docs)
    assert sorted(map(tuple, bpe.decode(encoded).collect())) == [(1, "Hello <|endoftext|> you"), (2, ""), (3, ""), (3, "x")]
    counts = {(r.doc_id, r.n_tokens) for r in bpe.round_trip(docs).collect()}
    assert counts == {(1, len(LIBRARY.encode("Hello <|endoftext|> you").ids)), (2, 0), (3, 0), (3, 1)}


# Made-up syllables: each language has its own.
SYLLABLES = {"aa": "ka lo mi ru te", "bb": "sch ung ein ver ä", "cc": "eau oi que è re"}


def sentence(rng, lang, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(words)) + "."


def test_language_of_unseen_texts(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    schema = "doc_id long, text string, lang string"
    models = language_id.train(spark.createDataFrame(rows[:120] + [(500, None, "aa"), (501, "words", None)], schema))
    extra = [(900, None, None), (901, "12 34!", None), (902, "", "aa"), (903, "Ελλάδα και άλλα πολλά", None)]
    long = [(904, sentence(rng, "bb", 200_000), "bb")]
    found = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(rows[120:] + extra + long, schema), models).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows[120:] + long)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert not found[903].accepted
    assert np.mean([found[i].accepted for i, _, _ in rows[120:]]) > 0.9


def test_character_models_are_distributions():
    codes = language_id.letter_codes()
    chars, owner = language_id.characters(["abba cab", "bad cab a"], codes, 3)
    counts = np.unique(language_id._grams(chars, 3)[owner >= 0], return_counts=True)
    models = language_id.kneser_ney({"x": counts}, 3)
    for before in ("ab", "ba", "zz"):
        total = sum(np.exp(-_last_loss(models, before + c, codes)) for c in "abcd q")  # q stands for any other letter
        assert total == pytest.approx(1, abs=1e-3)


def _last_loss(models, text, codes):
    losses = [models.losses([t], codes)[0][0, 0] * len(t) for t in (text, text[:-1])]
    return losses[0] - losses[1]


def test_no_languages(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "text", None)], none.schema)
    assert language_id.identify(docs, language_id.train(none)).first().lang_pred == "und"
    assert language_id.identify(none, None).count() == 0


def test_target_documents_have_the_lower_difference(spark):
    rng = random.Random(11)
    rows = [(i, sentence(rng, "aa" if i % 4 == 0 else "bb", 60)) for i in range(200)] + [(900, None), (901, " ")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, target int")
    targets = docs.filter("doc_id % 4 = 0 AND doc_id < 100")
    found = {r.doc_id: r for r in lm_scoring.score_documents(docs, targets).collect()}
    assert len(found) == len(rows)
    unseen = range(100, 200)
    assert max(found[i].difference for i in unseen if i % 4 == 0) < min(found[i].difference for i in unseen if i % 4)
    assert found[900].n_tokens == 0 and found[900].difference is None and found[901].target_loss is None
    assert lm_scoring.score_documents(docs.limit(0), targets).count() == 0
    assert lm_scoring.score_documents(docs, targets.limit(0)).count() == len(rows)


def _model_losses(texts, targets, min_count=3, discount=0.5):
    """Loss per token of every text by plain counting, and each model's distribution over words."""
    lists = [t.lower().split() for t in texts]
    pairs = [list(zip([None, *words], words)) for words in lists]
    every = Counter(p for ps in pairs for p in ps)
    words = Counter(w for ws in lists for w in ws)
    known = [w for w, n in words.items() if n >= min_count]
    name = lambda w: w if words[w] >= min_count else "?"
    models = []
    for chosen in (targets, range(len(texts))):
        seen = Counter(p for i in chosen for p in pairs[i])
        single = Counter(name(w) for i in chosen for w in lists[i])
        context = Counter(p[0] for i in chosen for p in pairs[i])
        kept = {p: max(seen[p] - discount, 0) for p, n in every.items() if n >= min_count}
        held = Counter()
        for (before, _), n in kept.items():
            held[before] += n

        def chance(before, word, single=single, context=context, kept=kept, held=held):
            total = max(context[before], 1)
            share = (single[name(word)] + 1) / (sum(single.values()) + len(known) + 1)
            return kept.get((before, word), 0) / total + (1 - held[before] / total) * share

        for before in [None, *known]:
            assert sum(chance(before, w) for w in [*known, "?"]) == pytest.approx(1)
        models.append([sum(-np.log(chance(*p)) for p in ps) / len(ps) if ps else None for ps in pairs])
    return models


@pytest.mark.parametrize("sent", [10**6, 20, 0])
def test_losses_equal_plain_counting(spark, monkeypatch, sent):
    monkeypatch.setattr(lm_scoring, "SENT_COSTS", sent)
    monkeypatch.setattr(lm_scoring, "BROADCAST_IDS", sent)
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 90}" for _ in range(rng.randrange(40))) for _ in range(150)]
    texts += [texts[0]] * 4 + ["long text " * 30_000, "", " \n"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, key long").repartition(5)
    targets = range(0, 150, 3)
    wanted = _model_losses(texts, targets)
    found = {r.doc_id: r for r in lm_scoring.score_documents(docs, docs.filter("doc_id % 3 = 0 AND doc_id < 150")).collect()}
    for side, losses in zip(("target_loss", "background_loss"), wanted, strict=True):
        assert [found[i][side] for i in range(len(texts))] == pytest.approx(losses)


def test_rare_words_of_a_large_corpus_are_known(spark):
    # Made-up words: those of the targets are as rare as those of a few other documents.
    rows = [(i, "rare pair" if i < 4 else "other text") for i in range(8)] + [(10 + i, "plain words " * 2_000) for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.score_documents(docs, docs.filter("doc_id < 3")).collect()}
    assert found[3].difference < found[4].difference - 1


def test_all_target_documents_count(spark):
    rows = [(i, f"w{i // 3} v{i // 3}") for i in range(63_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm_scoring.score_documents(docs, docs)
    assert found.filter("abs(difference) > 1e-9").count() == 0


def test_ids_of_repeated_words_take_little_room(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(1_000 if i % 2 else 200_000)}" for i in range(150_000)) for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    encoded = lm_scoring._encoded(docs)
    size = sum(os.path.getsize(urlparse(f).path) for f in encoded.inputFiles())
    assert size < 4.5 * 1_500_000
