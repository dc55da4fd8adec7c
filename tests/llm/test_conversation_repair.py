"""Reports and repairs equal those of trying out all edits.

All conversations here are made up for the test.
"""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from paymart.llm import conversation_repair, repair_grammar

NOTHING = hashlib.sha256(b"").hexdigest()
WELL_FORMED = re.compile("(s?(ua)+)?")


def faults(turns):
    """``turns``: (turn, role, text) in order; the first fault of each."""
    found, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        found.append(fault)
        seen.add((role, text))
    return found


def cheapest(turns):
    """The least (cost, edits), and the repaired turns, by trying all of them."""
    options = []
    for (_, role, text), fault in zip(turns, faults(turns), strict=True):
        more = 5 if fault == "truncated" else 0
        mine = [(2, "D", ())]
        if fault not in ("blank", "duplicate"):
            mine += [(more, "K", ((role, text),)), (1 + more, "R", (("user", text),)), (1 + more, "R", (("assistant", text),))]
        options += [[(0, "", ()), (5, "I", (("user", ""),)), (5, "I", (("assistant", ""),))], mine]
    options.append([(0, "", ()), (5, "I", (("user", ""),)), (5, "I", (("assistant", ""),))])
    best = None
    for edits in product(*options):
        key = sum(e[0] for e in edits), "".join(e[1] for e in edits)
        if best is None or key < best[0]:
            result = [t for e in edits for t in e[2]]
            if WELL_FORMED.fullmatch("".join(role[:1] or " " for role, _ in result)):
                best = key, result
    return best


def shortest(turns):
    """The least (cost, edits) of a conversation of any length, found turn by turn, and its digest."""
    steps = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    best = {0: (0, "", ())}

    def insert(best):
        for _ in range(2):
            for (a, role), b in steps.items():
                if a in best and role != "s":
                    cost, edits, done = best[a]
                    option = cost + 5, edits + "I", (*done, {"u": "user:", "a": "assistant:"}[role])
                    best[b] = min(best.get(b, option), option)

    for (_, role, text), fault in zip(turns, faults(turns), strict=True):
        insert(best)
        after = {p: (cost + 2, edits + "D", done) for p, (cost, edits, done) in best.items()}
        more = 5 if fault == "truncated" else 0
        for (a, step), b in steps.items():
            if a in best and fault not in ("blank", "duplicate"):
                cost, edits, done = best[a]
                options = [(cost + more, edits + "K", (*done, f"{role}:{text}"))] if role[:1] == step else []
                if step != "s":
                    options.append((cost + more + 1, edits + "R", (*done, {"u": "user:", "a": "assistant:"}[step] + text)))
                for option in options:
                    after[b] = min(after.get(b, option), option)
        best = after
    insert(best)
    cost, edits, lines = min(best[p] for p in (0, 3) if p in best)
    return (cost, edits), hashlib.sha256("\n".join(lines).encode()).hexdigest()


def expected(turns):
    found, numbers = faults(turns), {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[:1] or " " for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
    (cost, audit), result = cheapest(turns)
    lines = "\n".join(f"{role}:{text}" for role, text in result)
    counts = [found.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit), hashlib.sha256(lines.encode()).hexdigest()


def digest_order(turn):
    return turn[0] is not None, turn[0] or 0, turn[1], hashlib.sha256(turn[2].encode()).digest()


def repaired(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string").repartition(3)
    report = conversation_repair.repair_report(table)
    digests = conversation_repair.conversation_digests(conversation_repair.repaired_turns(table, report))
    return {r[0]: tuple(r[1:]) for r in report.collect()}, {r.conv_id: r.sha256 for r in digests.collect()}


@pytest.mark.parametrize("span", [10_000, 2])
def test_equals_trying_all_edits(spark, span, monkeypatch):
    monkeypatch.setattr(conversation_repair, "_SPAN_ROWS", span)
    rng = random.Random(8)
    conversations = defaultdict(list)
    for conv in [None, *range(150)]:
        for turn in range(rng.randint(1, 3)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", "User"])
            text = rng.choice(["Hi.", "Yes!", "What", "Is it? \n", " \t", "", "Well, é…"])
            place = rng.choice([turn, turn, turn, 2 * turn, None])
            conversations[conv] += [(place, role, text)] * rng.choice([1, 1, 1, 1, 2])
    for turns in conversations.values():
        del turns[3:]
        turns.sort(key=digest_order)
    rows = [(c, *turn, "x") for c, turns in conversations.items() for turn in turns]
    reports, digests = repaired(spark, rows)
    for conv, turns in conversations.items():
        report, digest = expected(turns)
        assert shortest(turns) == (report[-2:], digest)
        assert reports[conv] == report, turns
        assert digests.get(conv, NOTHING) == digest, turns


def test_nulls_and_no_rows(spark):
    reports, _ = repaired(spark, [(1, None, None, None, None), (1, 4, "user", "So?", None), (1, 6, None, "It is.", None)])
    assert reports == {1: (1, 1, 0, 0, 2, 3, "DKR")}
    assert repaired(spark, []) == ({}, {})


def test_long_conversation_is_parsed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "_SPAN_ROWS", 64)
    rows = [(7, i, ("user", "assistant")[i % 2], f"{i}.", None) for i in range(5000) if i != 2500] + [(8, 0, "user", "x" * 2_000_000 + ".", None)]
    reports, digests = repaired(spark, rows)
    assert reports[7][:6] == (1, 0, 0, 0, 1, 2)
    assert reports[8] == (0, 0, 0, 0, 0, 2, "D")
    assert set(digests) == {7}


def test_cells_do_not_depend_on_where_a_span_is_divided():
    rng = random.Random(9)
    for _ in range(200):
        codes = "".join(rng.choices("suaoSUAOx", k=rng.randint(2, 12)))
        at = rng.randrange(1, len(codes))
        assert repair_grammar.join(repair_grammar.parse(codes[:at]), repair_grammar.parse(codes[at:])) == repair_grammar.parse(codes)
