"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many virtual nodes on a ring. A key belongs to the first node
clockwise from its hash; when that shard is full the key continues clockwise to
the next shard with room. Keys are counted in fine cells of the ring, so the
walk works on a table whose size is fixed however many rows there are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.llm.storage import stored

#: Cells of the ring; each holds a range of hash values.
CELLS = 1 << 16
VIRTUAL_NODES = 128


def ring_order(shards: int, nodes: int = VIRTUAL_NODES) -> tuple[list[int], list[int]]:
    """Cells of all virtual nodes in ring order, and the shard of each."""
    placed = sorted((xxhash.xxh64_intdigest(f"{s}/{v}") % CELLS, s) for s in range(shards) for v in range(nodes))
    return [cell for cell, _ in placed], [shard for _, shard in placed]


def place_cells(rows: dict[int, int], shards: int, balance: float = 1.0) -> dict[int, list[tuple[int, int]]]:
    """For each cell the shards of its rows: (rows up to here, shard), in order.

    Each shard takes at most ``balance`` times an even share. At 1 every shard
    is filled exactly, and shards with an odd row more come first.
    """
    total = sum(rows.values())
    if balance <= 1:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    else:
        room = [-int(-total * balance // shards)] * shards
    cells, owners = ring_order(shards)
    placed: dict[int, list[tuple[int, int]]] = {}
    for cell in sorted(rows):
        at, done, parts = bisect_left(cells, cell), 0, []
        while done < rows[cell]:
            shard = owners[at % len(owners)]
            take = min(room[shard], rows[cell] - done)
            if take:
                room[shard] -= take
                done += take
                parts.append((done, shard))
            at += 1
        placed[cell] = parts
    return placed


def _numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with ``name``: a gapless number from 0 within each value of ``key``.

    Tasks number their own rows; a small table of counts per task and key then
    says where each task begins. No key's rows meet in one task.
    """
    names = rows.columns
    at = names.index(key)
    schema = T.StructType([*rows.schema.fields, T.StructField("task", T.LongType()), T.StructField("place", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            places = []
            for value in batch.column(at).to_pylist():
                places.append(seen.get(value, 0))
                seen[value] = places[-1] + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], [*names, "task", "place"])

    tasks = rows.withColumn("task", F.spark_partition_id().cast("long"))
    placed = stored(tasks.mapInArrow(run, schema), "numbered-rows")
    sizes = placed.groupBy(key, "task").agg(F.count(F.lit(1)).alias("n"))
    before = F.expr(f"sum(n) OVER (PARTITION BY {key} ORDER BY task) - n")
    starts = stored(sizes.select(key, "task", before.alias("start")), "number-starts")
    joined = placed.join(starts, [key, "task"])
    return joined.select(*names, (F.col("start") + F.col("place")).alias(name))


def shard_rows(
    docs: DataFrame, shards: int = 16, balance: float = 1.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its ``shard`` and its ``slot`` in the shard.

    Also returned are ``size`` (UTF-8 bytes of the text, plus one) and
    ``text_crc32``; a NULL text counts as empty. Slots are gapless from 0 in
    every shard. With ``balance`` 1, row counts differ by one at most; a larger
    value leaves room, so that fewer rows move when a shard is added. Rows that
    repeat an id, and NULL ids, have one place on the ring but still overflow.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    cell = F.pmod(F.xxhash64(F.col(id_col)), F.lit(CELLS)).cast("int")
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        cell.alias("cell"),
    )
    counted = {r.cell: r.n for r in docs.select(cell.alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    placed = place_cells(counted, shards, balance)
    spark = docs.sparkSession
    whole = [(c, parts[0][1]) for c, parts in placed.items() if len(parts) == 1]
    split = [(c, [p[0] for p in parts], [p[1] for p in parts]) for c, parts in placed.items() if len(parts) > 1]
    # Both tables have at most one row for each of the ring's cells.
    whole = F.broadcast(spark.createDataFrame(whole, "cell int, shard int"))
    split = F.broadcast(spark.createDataFrame(split, "cell int, ends array<long>, owners array<int>"))
    divided = _numbered(rows.join(split.select("cell"), "cell", "left_semi"), "cell", "rank").join(split, "cell")
    passed = F.size(F.filter("ends", lambda end: end <= F.col("rank")))
    divided = divided.withColumn("shard", F.get("owners", passed))
    columns = ["id", "size", "text_crc32", "shard"]
    owned = rows.join(whole, "cell").select(columns).union(divided.select(columns))
    return _numbered(owned, "shard", "slot").select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
