"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

Each micro-batch writes to a new attempt folder and then appends a marker
(epoch id, attempt) to an epoch log. If the job stops between the two, the
attempt is never read; if it stops after the marker but before the stream's
checkpoint records the batch, the replayed batch writes a second, identical
attempt and readers take only one committed attempt per epoch. Either
way each input row is counted once, and nothing is deleted or overwritten.

An output whose batches can be combined may be folded: the combined rows are
written as an epoch of their own, and readers open them instead of the batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

EPOCH_LOG_SCHEMA = "epoch_id bigint, attempt string, output string, path string"


def finish(query: StreamingQuery, timeout_seconds: float | None) -> None:
    """Wait until ``query`` has taken all there is; stop it and fail when that
    takes longer than ``timeout_seconds``, so no partial result passes as whole."""
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"the stream has not caught up after {timeout_seconds} seconds; run it again to go on")


def attempt_path(root: str, output: str, epoch_id: int, attempt: str) -> str:
    return f"{root.rstrip('/')}/{output}/epoch={epoch_id:012d}/attempt={attempt}"


def write_epoch(
    outputs: dict[str, DataFrame],
    root: str,
    epoch_id: int,
    partition_by: dict[str, Sequence[str]] | None = None,
) -> str:
    """Write every output of one micro-batch, then log the epoch as committed."""
    attempt = uuid.uuid4().hex
    spark = None
    paths = []
    for name, df in outputs.items():
        spark = df.sparkSession
        path = attempt_path(root, name, epoch_id, attempt)
        writer = df.write.mode("errorifexists")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(path)
        paths.append((name, path))
    if spark is not None:
        rows = [(int(epoch_id), attempt, name, path) for name, path in paths]
        spark.createDataFrame(rows, EPOCH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{root.rstrip('/')}/_epochs"
        )
    return attempt


def _folded(output: str) -> str:
    return f"folded/{output}"


def fold_epochs(combined: DataFrame, root: str, output: str, last_epoch: int) -> None:
    """Let ``combined`` stand for all of an output's micro-batches up to ``last_epoch``."""
    write_epoch({_folded(output): combined}, root, last_epoch)


def committed_paths(spark: SparkSession, root: str, output: str, before: int | None = None) -> list[str]:
    """Paths to read for an output. Only epochs below ``before`` count when it is given."""
    return list(committed_epochs(spark, root, output, before).values())


def committed_epochs(spark: SparkSession, root: str, output: str, before: int | None = None) -> dict[int, str]:
    """Path by epoch to read for an output: its latest fold, if any, and one committed
    attempt of each epoch after it."""
    try:
        log = spark.read.schema(EPOCH_LOG_SCHEMA).parquet(f"{root.rstrip('/')}/_epochs")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":  # nothing has been committed yet
            raise
        return {}
    if before is not None:
        log = log.where(F.col("epoch_id") < before)
    own, fold = F.col("output") == F.lit(output), F.col("output") == F.lit(_folded(output))
    last = log.where(fold).agg(F.max("epoch_id")).first()[0]
    chosen = own if last is None else (own & (F.col("epoch_id") > last)) | (fold & (F.col("epoch_id") == last))
    attempts = log.where(chosen).groupBy("output", "epoch_id").agg(F.min_by("path", "attempt").alias("path"))
    return {r["epoch_id"]: r["path"] for r in attempts.collect()}


def read_committed(spark: SparkSession, root: str, output: str, schema: str) -> DataFrame:
    """Union of the committed micro-batch outputs; empty with ``schema`` if none."""
    paths = committed_paths(spark, root, output)
    if not paths:
        return spark.createDataFrame([], schema)
    from paymart.sinks.versioned import text_partition_values

    with text_partition_values(spark):
        return spark.read.option("mergeSchema", "true").parquet(*paths)
