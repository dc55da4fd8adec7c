"""Quality rules and classifier on made-up documents."""

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from paymart.llm import quality_classifier, quality_rules

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def prose(rng, lines=8):
    return [" ".join(rng.choice(WORDS) for _ in range(12)) + "." for _ in range(lines)]


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab#|\n\t é\x0b\x1c\u3000"), max_size=60))
def test_text_counts_match_their_definition(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    assert quality_rules.text_counts(text) == (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def made_up_site(rng):
    """Documents that share a footer, copies of one document, and pages of little but menu lines or fixed lines."""
    footer = ["read our terms and conditions before you use this site or any part", "all rights are reserved by the owner of this site and its partners"]
    rows = [(i, "\n".join(prose(rng) + footer), "site") for i in range(30)]
    copied = prose(rng)
    for i in range(100, 140):
        lines = list(copied)
        if i % 4 == 0:
            lines[i % 8] += " changed"
        rows.append((i, "\n".join(lines), "site"))
    menu = [" ".join(f"entry{k}-{i}" for i in range(12)) for k in range(30)]
    rows += [(200 + i, "\n".join([*rng.sample(menu, 6), " ".join(prose(rng, 1))]), "site") for i in range(200)]
    short = " ".join(WORDS[:9])
    more = [" ".join(f"fixed{k}-{i}" for i in range(12)) for k in range(4)]
    rows += [(500 + i, "\n".join(more + footer + [short + f" {WORDS[-1 - i]}"]), "site") for i in range(30)]
    template = [" ".join(f"part{k}-{i}" for i in range(12)) for k in range(20)]
    rows += [(600 + i, "\n".join([*template, *prose(rng, 1)]), "site") for i in range(30)]
    return rows, footer


def test_common_lines_go_and_depleted_documents_too(spark):
    rows, footer = made_up_site(random.Random(4))
    rows += [(300, None, "site"), (301, "", None), (302, "few words", None), (0, rows[0][1], "site")]
    docs = spark.createDataFrame([(*r, "x", r[0]) for r in rows], "doc_id long, text string, source string, line string, kept_id long")
    judged = quality_rules.judge_quality(docs).collect()
    assert len(judged) == len(rows)
    kept = {r.doc_id for r in judged if r.kept}
    assert kept == {*range(30), *range(100, 140)}
    assert {r.doc_id for r in judged if r.base_failed} == {300, 301, 302}
    left = quality_rules.apply_quality_rules(docs)
    assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts.keys() == kept
    assert all(line not in text for text in texts.values() for line in footer)
    assert texts[100] == dict((r[0], r[1]) for r in rows)[100]


def test_copies_do_not_hide_a_common_line(spark):
    rng = random.Random(5)
    footer = "all rights are reserved by the owner of this site and its partners"
    texts = ["\n".join([*prose(rng), footer]) for _ in range(30)]
    rows = [(i, text, "site") for i, text in enumerate(texts + texts[:1] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = quality_rules.apply_quality_rules(docs).collect()
    assert len(left) == len(rows)
    assert not any(footer in r.text for r in left)


def labelled_corpus(rng, count):
    rows, labels = [], []
    for i in range(count):
        good = rng.random() < 0.7
        text = "\n".join(prose(rng, 5))
        rows.append((i, text if good else text.upper().replace(" ", "!! "), f"host{i % 7}", "en"))
        labels.append((i, int(good)))
    return rows, labels


def test_classifier_on_held_out_documents(spark):
    rows, labels = labelled_corpus(random.Random(6), 400)
    rows += [(900, None, "host1", None), (901, " ", None, "en"), (902, "plain words in a line.", "new host", "en")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, source string, lang string, score double")
    known = spark.createDataFrame(labels[:200] + [(5000, 1), (3, None)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in quality_classifier.score_quality(docs, known).collect()}
    assert len(scored) == len(rows)
    right = sum(scored[i].kept == bool(good) for i, good in labels[200:])
    assert right >= 0.98 * 200
    assert not scored[900].kept and not scored[901].kept and scored[902].kept
    kept = quality_classifier.keep_good(docs, known)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in scored.values())


def test_unlabelled_toxic_documents_go(spark):
    # Made-up stand-ins for insults; toxic documents are otherwise written like good ones.
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        text = "\n".join(prose(rng, 5)) + (f" you {rng.choice(['zonk', 'Quib', 'vrax'])}!" if toxic else " you too!")
        rows.append((i, text, f"host{i % 7}", "en"))
        labels.append((i, 1, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    known = spark.createDataFrame(labels[:400], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_classifier.keep_good(docs, known).collect()}
    unseen = range(400, 600)
    assert not [i for i in unseen if i % 6 == 0 and i in kept]
    assert sum(i in kept for i in unseen if i % 6) >= 0.98 * sum(i % 6 > 0 for i in unseen)


def test_sparse_sites_rest_on_the_global_rate(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):  # same kind of text everywhere: only the site tells
        host = "bad" if i % 3 == 0 else "good"
        rows.append((i, "\n".join(prose(rng, 3)), host, "en"))
        labels.append((i, int(rng.random() < (0.2 if host == "bad" else 0.9))))
    rows.append((1000, rows[0][1], "seen once", "en"))
    labels.append((1000, 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    scored = quality_classifier.score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    rates = {r.source: r.rate for r in scored.join(docs, "doc_id").groupBy("source").agg({"host_rate": "max"}).toDF("source", "rate").collect()}
    assert rates["bad"] < 0.3 and rates["good"] > 0.8 and 0.3 < rates["seen once"] < 0.8


def test_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "some words", "a", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.score_quality(docs, labels).first().kept
    assert quality_classifier.score_quality(docs.limit(0), labels).count() == 0
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0
    assert quality_rules.apply_quality_rules(docs.limit(0)).count() == 0
