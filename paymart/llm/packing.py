"""Best-fit packing of token sequences into training sequences of several lengths.

Documents are cut into pieces of at most the largest permitted length. Pieces
are dealt into groups of a bounded number of rows, and each group is packed by
best fit, longest piece first: a piece goes where it leaves the least room, and
if it fits nowhere the bin size with the least cost per token that can still
fill it is opened. The permitted lengths are optimised jointly: a group is
packed with each set of the longest ones open to new bins, every bin is then
cut down to the smallest permitted length that holds its contents, and the
cheapest packing is kept.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.llm.storage import stored

LENGTHS = (2048, 4096, 8192)
#: Pieces that one task packs together; more would hardly fill bins better.
GROUP_PIECES = 20_000
LONG_SPACE = 10_000
_LONG_SPACES = regex.compile(rf"\s{{{LONG_SPACE},}}")
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def sequence_cost(length: int) -> float:
    """Training cost of a sequence: linear in its tokens, plus attention over them."""
    return length * (1 + length / 65_536)


def best_fit(
    sizes: Sequence[int], lengths: Sequence[int], cost: Callable[[int], float] = sequence_cost
) -> tuple[list[int], list[int]]:
    """Pack ``sizes``, given longest first; the bin of each and each bin's length."""
    lengths = sorted(lengths)
    best: tuple[float, list[int], list[int]] | None = None
    for least in range(len(lengths)):
        place, fill = _pack(sizes, lengths[least:], cost)
        final = [next(x for x in lengths if x >= used) for used in fill]
        total = sum(map(cost, final))
        if best is None or total < best[0]:
            best = total, place, final
    return best[1], best[2]


def _pack(sizes: Sequence[int], lengths: Sequence[int], cost: Callable[[int], float]) -> tuple[list[int], list[int]]:
    """Best fit with bins of ``lengths``: the bin of each size, the fill of each bin."""
    place: list[int] = []
    fill: list[int] = []
    room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]  # open bins by free tokens
    free = 0  # bit r is set while a bin has r free tokens
    left = sum(sizes)
    for size in sizes:
        fits = free >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            at = room[space].pop()
            if not room[space]:
                free ^= 1 << space
        else:
            space = min((x for x in lengths if x >= size), key=lambda x: cost(x) / min(x, left))
            at = len(fill)
            fill.append(0)
        fill[at] += size
        place.append(at)
        left -= size
        space -= size
        if space:
            room[space].append(at)
            free |= 1 << space
    return place, fill


def pack(
    docs: DataFrame,
    lengths: Sequence[int] = LENGTHS,
    id_col: str = "doc_id",
    size_col: str = "n_tokens",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Place every token of every row of ``docs`` in a training sequence.

    One row per piece: the id, ``piece`` (0, 1, ... within the row),
    ``piece_start`` and ``piece_tokens`` (the tokens it covers), ``bin_id``,
    ``bin_offset`` (where the piece begins in its bin) and ``bin_length`` (one
    of ``lengths``). Rows whose size is NULL or below one have no tokens and no
    row in the result. Rows that repeat an id are packed one by one.
    """
    longest = max(lengths)
    size = F.col(size_col).cast("long")
    pieces = (
        docs.filter(size > 0)
        .select(F.col(id_col).alias("id"), size.alias("size"))
        .select("id", "size", F.explode(F.sequence(F.lit(0), ((F.col("size") - 1) / longest).cast("int"))).alias("piece"))
        .select(
            "id",
            "piece",
            (F.col("piece") * F.lit(longest).cast("long")).alias("start"),
            F.least(F.lit(longest), F.col("size") - F.col("piece") * F.lit(longest).cast("long")).cast("int").alias("tokens"),
        )
    )
    pieces = stored(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    # Rows are dealt by their place in the stored table, so repeated ids spread out too.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = T.StructType(
        [pieces.schema["id"], *(T.StructField(c, T.LongType()) for c in ("piece", "start", "tokens", "bin", "offset", "length", "group"))]
    )

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["tokens", "id", "piece"], ascending=[False, True, True], kind="stable")
        place, final = best_fit(group["tokens"].tolist(), lengths)
        group["bin"] = place
        group["length"] = [final[b] for b in place]
        group["offset"] = group.groupby("bin")["tokens"].cumsum() - group["tokens"]
        return group[[f.name for f in schema]]

    packed = dealt.groupBy("group").applyInPandas(run, schema)
    return packed.select(
        F.col("id").alias(id_col),
        "piece",
        F.col("start").alias("piece_start"),
        F.col("tokens").alias("piece_tokens"),
        F.concat_ws("-", "group", "bin").alias("bin_id"),
        F.col("offset").alias("bin_offset"),
        F.col("length").alias("bin_length"),
    )


def _encoding(ranks: bytes, pattern: str = SPLIT_PATTERN):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


class _Counter:
    """Counts the tokens of texts.

    The library fails on very long white space before a word. Such a run but for
    its last character is one piece, so it is encoded on its own."""

    def __init__(self, ranks: bytes) -> None:
        self.encode = _encoding(ranks).encode_ordinary
        self.encode_piece = _encoding(ranks, "(?s:.+)").encode_ordinary

    def __call__(self, text: str) -> int:
        total = at = 0
        if len(text) >= LONG_SPACE:
            for run in _LONG_SPACES.finditer(text):
                end = run.end() - (run.end() < len(text))
                total += len(self.encode(text[at : run.start()])) + len(self.encode_piece(text[run.start() : end]))
                at = end
        return total + len(self.encode(text[at:]))


def token_counts(
    docs: DataFrame, rank_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id and ``n_tokens`` of every row: its text's tokens and one end mark.

    ``rank_file`` is a byte-level vocabulary in tiktoken's format; the default
    is ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. It is
    read once and travels with the tasks. NULL texts count as empty.
    """
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    slim = docs.select(F.col(id_col), F.col(text_col).alias("n_tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _Counter(ranks.value)
        for batch in batches:
            counts = [count(text or "") + 1 for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], batch.schema.names)

    return slim.mapInArrow(run, T.StructType([slim.schema[0], T.StructField("n_tokens", T.LongType())]))
