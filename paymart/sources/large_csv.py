"""CSV files of any size on storage, each read by many tasks.

A quoted field may hold line breaks, so a task that begins in the middle of a
file can't tell whether its first line begins a record. A first pass over the
quotes finds how each block of a file ends if it begins outside quotes, and how
if it begins inside. Chained from the file's start, that tells how each block
really begins. The second pass cuts records with this knowledge. Only records
that cross from one block to another are put together by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart.functions import csv_text as C
from paymart.session import stored

BLOCK_BYTES = 128 * 2**20

_SURVEY = """file string, start long, valid boolean, open_from_outside boolean, open_from_inside boolean,
    records_from_outside long, records_from_inside long, header binary"""
_PIECES = "block long, position long, whole boolean, record binary"


def _fixed_blocks(spark: SparkSession, block_bytes: int) -> SparkSession:
    """A session that cuts files into the same blocks in every pass, however many executors there are."""
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            reader.conf.set(key, value)
    reader.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    reader.conf.set("spark.sql.files.openCostInBytes", str(min(block_bytes, 4 * 2**20)))
    reader.conf.set("spark.sql.files.minPartitionNum", "1")
    return reader


def _lines(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Lines of all files in order, and what their quotes do.

    ``opens``: the line ends inside quotes if it begins outside; ``stays``: it
    ends inside if it begins inside.
    """
    source = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    file, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    quoted = F.col("value").contains('"')
    return source.text(root).select(
        file.alias("file"),
        start.alias("start"),
        F.xxhash64(file, start, F.col("_metadata.file_block_length")).alias("block"),
        F.col("value").cast("binary").alias("line"),
        F.is_valid_utf8("value").alias("valid"),
        (quoted & F.col("value").rlike(C.OPEN_PATTERN)).alias("opens"),
        (~quoted | F.concat(F.lit('"'), "value").rlike(C.OPEN_PATTERN)).alias("stays"),
        (~F.col("value").isin("", "\r")).alias("filled"),
    )


def _inside(opens: np.ndarray, stays: np.ndarray, begins: bool) -> np.ndarray:
    """Whether each line, and what follows the last one, begins inside quotes."""
    at = np.arange(len(opens))
    known = np.maximum.accumulate(np.where(opens == stays, at, -1))  # the last line that ends alike from either side
    turns = np.cumsum(opens & ~stays)
    since = turns - np.where(known < 0, 0, turns[known])
    return np.concatenate([[begins], np.where(known < 0, begins, opens[known]) ^ (since % 2 == 1)])


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The parts of a batch that belong to one block each."""
    block = batch.column("block").to_numpy()
    cuts = np.flatnonzero(np.diff(block)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(block)], strict=True):
        if end > start:
            yield int(block[start]), batch.slice(start, end - start)


def _flags(part: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [part.column(n).to_numpy(zero_copy_only=False) for n in names]


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: how it ends and its records, from either beginning."""
    found: dict[int, dict] = {}
    for batch in batches:
        for block, part in _stretches(batch):
            valid, opens, stays, filled = _flags(part, "valid", "opens", "stays", "filled")
            b = found.setdefault(
                block,
                {
                    "block": block,
                    "file": part.column("file")[0].as_py(),
                    "start": part.column("start")[0].as_py(),
                    "valid": True,
                    "open_from_outside": False,
                    "open_from_inside": True,
                    "records_from_outside": 0,
                    "records_from_inside": 0,
                    "header": None,
                },
            )
            b["valid"] &= bool(valid.all())
            for side in ("outside", "inside"):
                inside = _inside(opens, stays, b[f"open_from_{side}"])
                first = side == "outside" and b["start"] == 0 and b["records_from_outside"] == 0
                b[f"records_from_{side}"] += int((filled & ~inside[:-1]).sum())
                if first and b["records_from_outside"]:
                    line = int(np.argmax(filled))
                    end = line + 1 + int(np.argmin(inside[line + 1 :]))
                    if inside[end]:
                        raise ValueError(f"the header of {b['file']} has a quote that isn't closed")
                    b["header"] = b"\n".join(part.column("line").slice(line, end - line).to_pylist())
                b[f"open_from_{side}"] = bool(inside[-1])
    if found:
        yield pa.RecordBatch.from_pylist(list(found.values()))


def _blocks(lines: DataFrame) -> DataFrame:
    """One row per block: whether it begins and ends inside quotes, the records
    before it, and its file's encoding and header."""
    narrow = lines.withColumn("line", F.when(F.col("start") == 0, F.col("line")))
    surveyed = narrow.mapInArrow(_survey, f"block long, {_SURVEY}")
    whole, order = Window.partitionBy("file"), Window.partitionBy("file").orderBy("start")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.sum(F.when(F.col("open_from_outside") & ~F.col("open_from_inside"), 1).otherwise(0)).over(order)
    known = F.when(F.col("open_from_outside") == F.col("open_from_inside"), F.struct("open_from_outside", "turns"))
    last = F.last(known, ignorenulls=True).over(earlier)
    since = F.coalesce(F.lag("turns").over(order), F.lit(0)) - F.coalesce(F.col("last.turns"), F.lit(0))
    chained = surveyed.withColumn("turns", turns).withColumn("last", last)
    begun = chained.withColumn("begins", F.coalesce("last.open_from_outside", F.lit(False)) != (since % 2 == 1))

    def by_side(name: str) -> Column:
        return F.when(F.col("begins"), F.col(f"{name}_from_inside")).otherwise(F.col(f"{name}_from_outside"))

    return begun.select(
        "block",
        "file",
        "begins",
        by_side("open").alias("ends"),
        by_side("records").alias("records"),
        F.coalesce(F.sum(by_side("records")).over(earlier), F.lit(0)).alias("before"),
        F.min("valid").over(whole).alias("valid"),
        F.max("header").over(whole).alias("header"),
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each block, numbered from 0. Lines that go on with an earlier
    block's record get number -1. These and a record still open at the end aren't whole."""
    block, inside, position, held = None, False, -1, []

    def rows(cut: list[tuple]) -> pa.RecordBatch:
        columns = zip(*cut, strict=True)
        types = (pa.int64(), pa.int64(), pa.bool_(), pa.binary())
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, ["block", "position", "whole", "record"])

    for batch in batches:
        cut = []
        for now, part in _stretches(batch):
            if now != block:
                if held:
                    cut.append((block, position, False, b"\n".join(held)))
                block, inside, position, held = now, part.column("begins")[0].as_py(), -1, []
            opens, stays, filled = _flags(part, "opens", "stays", "filled")
            begins = _inside(opens, stays, inside)
            lines = part.column("line").to_pylist()
            inside = bool(begins[-1])
            for line, goes_on, more, full in zip(lines, begins[:-1].tolist(), begins[1:].tolist(), filled.tolist(), strict=True):
                if goes_on:
                    held.append(line)
                elif full:
                    position += 1
                    held = [line]
                else:
                    continue
                if not more:
                    cut.append((block, position, position >= 0, b"\n".join(held)))
                    held = []
        if cut:
            yield rows(cut)
    if held:
        yield rows([(block, position, False, b"\n".join(held))])


def _text(record: str) -> Column:
    """A record's text in its file's encoding, without its line end."""
    text = F.when(F.col("valid"), F.col(record).cast("string")).otherwise(F.decode(F.col(record).cast("binary"), C.LATIN1))
    return F.regexp_replace(text, r"\r\z", "")


class LargeCsv:
    """All CSV files below ``root`` as records.

    Reads every file twice, a third time only where a record crosses blocks.
    Files may be UTF-8 or Latin-1, as a whole. What is broadcast is one row of about 100
    bytes for each ``block_bytes`` of files, so 100 TB need some 80 MB. A header must lie within
    its file's first block. A quote that is never closed counts as text; what
    follows it in its file is then held in one row.
    """

    def __init__(self, spark: SparkSession, root: str, pattern: str = "*.csv", block_bytes: int = BLOCK_BYTES) -> None:
        self._lines = _lines(_fixed_blocks(spark, block_bytes), root, pattern)
        self._blocks = stored(_blocks(self._lines), "csv_blocks")

    @property
    def files(self) -> DataFrame:
        """One row per file with a header: file, header (array of its fields) and valid (as UTF-8)."""
        header = F.regexp_replace(_text("header"), rf"^{C.BYTE_ORDER_MARK}", "")
        firsts = self._blocks.where(F.col("header").isNotNull() & (F.col("before") == 0) & (F.col("records") > 0))
        return firsts.select("file", C.split_fields(header).alias("header"), "valid")

    @property
    def records(self) -> DataFrame:
        """One row per data record: file, row_number (from 1) and fields (array of text)."""
        known = F.broadcast(self._blocks.select("block", "file", "valid", "before"))
        begins = F.broadcast(self._blocks.select("block", "begins"))
        crossing = self._blocks.where(F.col("begins") | F.col("ends"))
        numbered = self._pieces(self._lines.join(begins, "block"), known)
        records = numbered.where("whole").select("file", "number", _text("record").alias("record"))
        if not crossing.isEmpty():
            joined = self._joined(self._pieces(self._lines.join(F.broadcast(crossing.select("block", "begins")), "block"), known))
            records = records.unionByName(joined)
        return records.where("number > 0").select("file", F.col("number").alias("row_number"), C.split_fields(F.col("record")).alias("fields"))

    def _pieces(self, lines: DataFrame, known: DataFrame) -> DataFrame:
        cut = lines.select("block", "line", "opens", "stays", "filled", "begins").mapInArrow(_cut, _PIECES)
        return cut.join(known, "block").withColumn("number", F.col("before") + F.col("position"))

    @staticmethod
    def _joined(pieces: DataFrame) -> DataFrame:
        """Records put together from the blocks that they cross."""
        parts = F.sort_array(F.collect_list(F.struct("before", "position", F.col("record").cast("string").alias("record"))))
        whole = pieces.where("NOT whole").groupBy("file", "number", "valid").agg(F.array_join(parts["record"], "\n").alias("record"))
        # Text after a quote that is never closed holds further records.
        return whole.select("file", "number", F.posexplode(C.split_records(_text("record"))).alias("further", "record")).select(
            "file", (F.col("number") + F.col("further")).alias("number"), "record"
        )
