"""Repair of damaged conversations, with a report for each.

Faulty turns are found without moving texts: turns are told apart by digests.
Their order is a global sort, so a conversation of any length is spread over
many tasks. Each task parses the spans that it holds by the repair grammar, and
the few spans of a conversation are then joined. Texts are read once more, to
apply the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from paymart.llm import repair_grammar as grammar
from paymart.llm.storage import stored

_IN_ORDER = ("turn", "role", "digest")  # ascending, NULL first
_COUNTS = ("blank", "duplicate", "truncated", "illegal")
_LEGAL = {"su", "ua", "au"}
_BATCH_ROWS = 1000
_SPAN_ROWS = 10_000


def _turns(rows: DataFrame) -> DataFrame:
    """``rows`` with NULL roles and texts as empty ones, and the text's digest."""
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    return rows.select("conv_id", F.col("turn").cast("long"), role, text).withColumn("digest", F.unhex(F.sha2("text", 256)))


def _faults(turns: DataFrame) -> DataFrame:
    """One row for equal turns at one place: how many, and what is wrong with the first."""
    ends_well = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    different = stored(
        turns.groupBy("conv_id", "turn", "role", "digest").agg(
            F.count(F.lit(1)).alias("copies"), F.first(blank).alias("blank"), F.first(~ends_well).alias("truncated")
        ),
        "turns",
    )
    text = ("conv_id", "role", "digest")
    again = (
        different.groupBy(*text)
        .agg(F.count(F.lit(1)).alias("places"), F.min("turn").alias("first"), F.max(F.isnull("turn")).alias("unplaced"))
        .filter("places > 1")
        .select(*(F.col(c).alias(f"{c}_") for c in text), "first", "unplaced")
    )
    same: Column = F.lit(True)
    for c in text:
        same &= F.col(c).eqNullSafe(F.col(f"{c}_"))
    seen = F.col("turn").isNotNull() & (F.col("unplaced") | (F.col("turn") > F.col("first")))
    return different.join(again, same, "left").select(
        "conv_id", "turn", "role", "digest", "copies", "blank", "truncated", F.coalesce(seen, F.lit(False)).alias("seen")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, _BATCH_ROWS)):
        columns = [pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], columns: list[tuple[str, pa.DataType]]) -> DataFrame:
    """Pass each partition's rows through ``function``; ``conv_id`` comes first in both."""
    schema = StructType([df.schema["conv_id"], *from_arrow_schema(pa.schema(columns))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            types = pa.schema([first.schema.field(0), *(pa.field(*c) for c in columns)])
            yield from _batches(function(_rows(chain([first], batches))), types)

    return df.mapInArrow(run, schema)


_LONG, _TEXT = pa.int64(), pa.string()
_SPAN = [("turn", _LONG), ("role", _TEXT), ("digest", pa.binary())]
_SPAN += [(c, _LONG) for c in ("first_turn", "last_turn", "turns")]
_SPAN += [("first_initial", _TEXT), ("last_initial", _TEXT), *((c, _LONG) for c in _COUNTS)]
_SPAN += [("costs", pa.list_(_LONG)), ("edits", pa.list_(_TEXT))]


def _parsed(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Spans of at most ``_SPAN_ROWS`` rows, each of one conversation."""
    for conv, places in groupby(rows, itemgetter(0)):
        while some := list(islice(places, _SPAN_ROWS)):
            yield conv, *_span(some)


def _span(rows: list[tuple]) -> tuple:
    initials, codes, (blanks, duplicates, cut) = "", "", (0, 0, 0)
    for _, _, role, _, copies, blank, truncated, seen in rows:
        initial = role[:1] or " "
        initials += initial * copies
        if blank or seen:
            blanks += copies * blank
            duplicates += copies * (not blank)
            codes += grammar.UNUSABLE * copies
        else:
            duplicates += copies - 1
            cut += truncated
            code = initial if initial in "sua" else "o"
            codes += (code.upper() if truncated else code) + grammar.UNUSABLE * (copies - 1)
    illegal = sum(a + b not in _LEGAL for a, b in pairwise(initials))
    turns = [r[1] for r in rows if r[1] is not None] or [None]
    cells = grammar.parse(codes)
    return (
        *rows[0][1:4],
        *(turns[0], turns[-1], len(set(turns) - {None})),
        *(initials[0], initials[-1], blanks, duplicates, cut, illegal),
        *([c and c[i] for c in cells] for i in (0, 1)),
    )


def _reported(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One report for each conversation, from its spans in order."""
    for conv, spans in groupby(rows, itemgetter(0)):
        counts, cells = [0] * len(_COUNTS), []
        first = last = initial = None
        turns = 0
        for _, _, _, _, span_first, span_last, span_turns, first_initial, last_initial, *more, costs, edits in spans:
            counts = [a + b for a, b in zip(counts, more, strict=True)]
            counts[-1] += initial is not None and initial + first_initial not in _LEGAL
            initial = last_initial
            if span_turns:
                turns += span_turns - (span_first == last)
                first, last = span_first if first is None else first, span_last
            cells.append(tuple(c if c is None else (c, e) for c, e in zip(costs, edits, strict=True)))
        gaps = last - first + 1 - turns if turns else 0
        yield conv, gaps, *counts, *grammar.cheapest(grammar.join_all(cells))


def repair_report(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``rows`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``;
    other columns are ignored. Rows are taken by turn, NULL first, those of one
    turn in an order fixed by role and text. NULL roles and texts count as empty.

    ``gaps`` counts turn numbers missing between the least and the greatest.
    Each row counts for its first fault: ``blank`` (no text), ``duplicate`` (role
    and text seen earlier) or ``truncated`` (no ``.``, ``!`` or ``?`` at the
    end). ``illegal`` counts neighbours whose roles don't follow each other.
    ``cost`` and ``audit`` are those of the repair: one letter for each kept,
    rerolled, deleted or inserted turn. The audit is one value, so its letters
    come together in one task; nothing else of a conversation does.
    """
    ordered = _faults(_turns(rows)).repartitionByRange("conv_id", *_IN_ORDER).sortWithinPartitions("conv_id", *_IN_ORDER)
    spans = _map_rows(ordered, _parsed, _SPAN)
    together = spans.repartition("conv_id").sortWithinPartitions("conv_id", *_IN_ORDER)
    return _map_rows(together, _reported, [("gaps", _LONG), *((c, _LONG) for c in _COUNTS), ("cost", _LONG), ("audit", _TEXT)])


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Turns after the edits, which come as the text of each conversation's first row."""
    for conv, parts in groupby(rows, itemgetter(0)):
        edits = next(parts)[-1]
        left = len(edits) - edits.count("D")
        place = 0
        for edit in edits:
            _, role, text = (None, None, "") if edit == "I" else next(parts)
            if edit != "D":
                if edit != "K":
                    role = "user" if (left - place) % 2 == 0 else "assistant"
                yield conv, place, role, text
                place += 1


def repaired_turns(rows: DataFrame, report: DataFrame) -> DataFrame:
    """The turns of ``rows`` after the edits in ``report``.

    Columns: ``conv_id``, ``place`` (0, 1, ... in the conversation), ``role`` and
    ``text``. A conversation's turns stay together and in order. Texts pass
    through a task one after the other, so it holds few of them at a time.
    """
    turns = _turns(rows).select("conv_id", F.lit(1).alias("part"), "turn", "digest", "role", "text")
    edits = report.select("conv_id", F.lit(0), F.lit(None), F.lit(None), F.lit(""), "audit")
    ordered = turns.union(edits).repartition("conv_id").sortWithinPartitions("conv_id", "part", *_IN_ORDER)
    return _map_rows(ordered.select("conv_id", "role", "text"), _edited, [("place", _LONG), ("role", _TEXT), ("text", _TEXT)])


def _hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv, turns in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for _, place, role, text in turns:
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conv, digest.hexdigest()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation of ``repaired_turns``.

    The digest is that of its turns as lines of ``role:text``.
    """
    return _map_rows(turns.select("conv_id", "place", "role", "text"), _hashed, [("sha256", _TEXT)])
