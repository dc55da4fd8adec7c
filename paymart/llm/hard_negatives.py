"""Hard negatives for contrastive training, by exact search of inner products.

For an anchor and each of its positives, the nearest rows of its own label, the
negatives are the best rows of other labels whose score lies in a window below
the positive's: close enough to be hard, not so close as to be mislabelled.

Every task builds cover trees over its own rows and searches them for all
anchors of a bounded slice, which is broadcast; a slice's anchors first find
their positives and then, with windows known, their negatives. Tasks return no
more than the few best rows of each anchor, so neither the label nor the number
of copies of a vector makes any task's work larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.cover_tree import LARGEST, CoverTree
from paymart.llm.storage import stored
from paymart.session import work_dir

#: Bytes of anchors that are searched for at a time.
SLICE_BYTES = 64 << 20
TREE_ROWS = 2048
TASK_ROWS = 65_536
_BLOCK = 1024  # anchors that descend a tree together


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Rows that take part, their components scaled and rounded down.

    Left out are rows without label or vector, those with a NULL or non-finite
    component, and vectors so long that scores wouldn't be exact.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is larger
    kept = rows.filter(F.col("label").isNotNull() & F.col("vector").isNotNull()).filter(finite)
    scaled = kept.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return scaled.filter(squares <= LARGEST).withColumn("vector", F.col("vector").cast("array<int>"))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = column < width
    found = np.zeros((len(sizes), width))
    found[row[inside], column[inside]] = vectors.flatten().to_numpy(zero_copy_only=False)[inside]
    return found


class _Search:
    """The best ``k`` rows of each anchor in each of its score windows.

    ``low`` and ``high`` have one row per anchor and one column per window.
    Higher scores come first, ties by smaller id.
    """

    def __init__(self, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, k: int, same: bool) -> None:
        self.anchors, self.low, self.high, self.k, self.same = anchors, low, high, k, same
        self.score = np.full((low.size, k), -np.inf)
        self.id = np.zeros((low.size, k), np.int64)

    def add(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        """Search these rows for all anchors."""
        tree = CoverTree(points)
        width = self.low.shape[1]
        least = self.score.reshape(*self.low.shape, self.k)[:, :, -1]  # a view: it follows what is kept
        for start in range(0, len(self.anchors["row"]), _BLOCK):
            part = slice(start, start + _BLOCK)
            own_row, own_label = self.anchors["row"][part], self.anchors["label"][part]

            def limits(asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                at = start + asking
                return np.maximum(self.low[at], least[at]).min(axis=1), self.high[at].max(axis=1)

            def take(asking: np.ndarray, nodes: np.ndarray, scores: np.ndarray) -> None:
                low, high = limits(asking)
                fits = (scores >= low[:, None]) & (scores <= high[:, None])
                fits &= (labels[nodes] == own_label[asking][:, None]) == self.same
                fits &= rows[nodes] != own_row[asking][:, None]
                anchor, node = np.nonzero(fits)
                score, found, anchor = scores[anchor, node], ids[nodes[node]], start + asking[anchor]
                for window in range(width):
                    inside = (score >= np.maximum(self.low[anchor, window], least[anchor, window])) & (score <= self.high[anchor, window])
                    self._keep(anchor[inside] * width + window, score[inside], found[inside])

            tree.visit(self.anchors["vector"][part], limits, take)

    def _keep(self, place: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(place)
        place = np.concatenate([np.repeat(touched, self.k), place])
        score = np.concatenate([self.score[touched].ravel(), score])
        ids = np.concatenate([self.id[touched].ravel(), ids])
        order = np.lexsort((ids, -score, place))
        first = np.searchsorted(place[order], touched)
        best = order[first[:, None] + np.arange(self.k)]
        self.score[touched], self.id[touched] = score[best], ids[best]

    def found(self) -> pa.RecordBatch:
        """``place`` (anchor by window), ``id`` and ``score`` of all rows kept."""
        place, rank = np.nonzero(self.score > -np.inf)
        columns = (place, self.id[place, rank], self.score[place, rank].astype(np.int64))
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["place", "id", "score"])


def _best(rows: DataFrame, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, k: int, same: bool) -> DataFrame:
    """``place``, ``rank`` (from 1), ``id`` and ``score`` of the best rows overall."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(*shared.value, k, same)
        for batch in batches:
            for start in range(0, len(batch), TREE_ROWS):
                row, ids, labels, vectors = batch.slice(start, TREE_ROWS).columns
                points = _matrix(vectors, search.anchors["vector"].shape[1])
                search.add(*(c.to_numpy(zero_copy_only=False) for c in (row, ids, labels)), points)
        yield search.found()

    found = rows.select("row", "id", "label", "vector").mapInArrow(run, "place long, id long, score long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """The hardest allowed negatives of the rows for which ``anchor`` is true.

    Scores are inner products of components multiplied by ``scale`` and rounded
    down, so they are whole numbers and ties are real; ties go to smaller ids.
    An anchor's positives are its first ``positives`` other rows of the same
    label. For each, the first ``negatives`` rows of other labels are returned
    that score between the two percentages in ``window`` of the positive.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Ids and labels are whole numbers.
    Rows without id, label or vector, with a NULL or non-finite component, or with
    a scaled length above 2**26 take no part. Vectors of unequal length
    are compared as if the shorter ended in zeros. Rows that repeat an id are
    rows of their own, as anchors too. Without anchors the result is empty.
    """
    spark = rows.sparkSession
    columns = ((id_col, "id"), (label_col, "label"))
    slim = rows.select(
        *(F.col(c).cast("long").alias(name) for c, name in columns), F.col(vector_col).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")
    )
    tasks = max(spark.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))
    ready = whole_vectors(slim.filter("id IS NOT NULL").repartition(tasks), scale)
    ready = stored(ready.withColumn("row", F.monotonically_increasing_id()), "vectors")
    anchors = ready.filter("anchor")
    size, width = anchors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    slices = max(1, -(-size * (width or 0) * 8 // SLICE_BYTES))
    path = work_dir(spark, "llm", "hard-negatives")
    for number in range(slices):
        some = anchors.filter(F.pmod(F.xxhash64("row"), F.lit(slices)) == number)
        found = _slice_negatives(ready, some.select("row", "id", "label", "vector").toArrow(), width or 0, positives, negatives, window)
        found.write.mode("append").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def _slice_negatives(
    rows: DataFrame, anchors: pa.Table, width: int, positives: int, negatives: int, window: tuple[int, int]
) -> DataFrame:
    """Hard negatives of ``anchors``, a bounded number of rows."""
    own = {c: anchors[c].to_numpy() for c in ("row", "id", "label")}
    own["vector"] = _matrix(anchors["vector"].combine_chunks(), width)
    everything = np.full((len(anchors), 1), np.inf)
    near = _best(rows, own, -everything, everything, positives, same=True).toArrow()
    place, rank = near["place"].to_numpy(), near["rank"].to_numpy() - 1
    score = near["score"].to_numpy()
    low, high = np.full((len(anchors), positives), np.inf), np.full((len(anchors), positives), -np.inf)
    low[place, rank] = -(-window[0] * score // 100)
    high[place, rank] = window[1] * score // 100
    found = _best(rows, own, low, high, negatives, same=False)
    pairs = {
        "place": place * positives + rank,
        "anchor_id": own["id"][place],
        "positive_id": near["id"].to_numpy(),
        "positive_score": score,
    }
    known = rows.sparkSession.createDataFrame(pa.table(pairs))
    return found.join(F.broadcast(known), "place").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
