"""Running totals: results kept current from a stream and combined when read.

Each micro-batch is reduced to one row per key and appended. Reading combines
these rows by the same reduction, so neither order of arrival nor batch size
matters and no state is held between batches. From time to time the batches so
far are folded into one table, which bounds how much a reader has to open.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paymart.streaming.epochs import committed_paths, finish, fold_epochs, write_epoch

#: Micro-batches between two folds.
FOLD_EVERY = 20
OUTPUT = "totals"


def run_totals(
    events: DataFrame,
    root: str,
    reduce: Callable[[DataFrame], DataFrame],
    *,
    timeout_seconds: float | None = None,
    fold_every: int = FOLD_EVERY,
) -> None:
    """Take all that the stream ``events`` has now, going on from the checkpoint under ``root``.

    ``reduce`` sums rows up per key. It returns the columns that it takes, so
    that reduced rows can be reduced again.
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id and epoch_id % fold_every == 0:
            so_far = read_totals(batch.sparkSession, root, batch.schema, reduce, before=epoch_id)
            fold_epochs(so_far, root, OUTPUT, epoch_id - 1)
        write_epoch({OUTPUT: reduce(batch)}, root, epoch_id)

    query = (
        events.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_seconds)


def read_totals(
    spark: SparkSession,
    root: str,
    schema: str | StructType,
    reduce: Callable[[DataFrame], DataFrame],
    before: int | None = None,
) -> DataFrame:
    """One row per key as of the committed micro-batches (or those before one)."""
    paths = committed_paths(spark, root, OUTPUT, before)
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return reduce(rows)
