"""Ingest landed CSV files as a stream into raw tables, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.sources.landing import file_records, split_files, typed_column
from paymart.streaming.epochs import finish, read_committed, write_epoch
from paymart.streaming.sources import table_stream

MANIFEST_SCHEMA = "file_id bigint, drop string, table_name string, row_count bigint"


def ingest_batch(batch: DataFrame, out_root: str, epoch_id: int) -> None:
    """Parse one micro-batch of files and append their records and a manifest.

    Each table name present in the batch becomes one write, partitioned by
    drop, with the columns of the batch's headers for that table (a small
    metadata pull). Each task takes its files in landed_at order; no shuffle
    is spent on ordering, since appended rows carry no order.
    """
    files = split_files(batch.sortWithinPartitions("landed_at")).persist()
    records = file_records(files)
    names = (
        files.select("table_name", F.posexplode("header").alias("pos", "name"))
        .groupBy("table_name", "name")
        .agg(F.min("pos").alias("pos"))
        .collect()
    )
    columns: dict[str, list[tuple[int, str]]] = {}
    for r in names:
        columns.setdefault(r["table_name"], []).append((r["pos"], r["name"]))
    outputs = {
        "manifest": files.select(
            "file_id", "drop", "table_name", F.size("records").cast("bigint").alias("row_count")
        )
    }
    partitions = {}
    for table, cols in columns.items():
        key = f"tables/{table}"
        ordered = [n for _, n in sorted(cols)]
        outputs[key] = records.where(F.col("table_name") == F.lit(table)).select(
            "drop", "file_id", "row_number", *[typed_column(table, c) for c in ordered]
        )
        partitions[key] = ("drop",)
    write_epoch(outputs, out_root, epoch_id, partitions)
    files.unpersist()


def run_landing_stream(
    spark: SparkSession,
    root: str,
    out_root: str,
    *,
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Take every landed file available now (resuming from the checkpoint under
    ``out_root``) and return the manifest: records appended per file."""
    stream = table_stream(spark, root, "landing_files", max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: ingest_batch(df, out_root, epoch))
        .option("checkpointLocation", f"{out_root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_seconds)
    return manifest(spark, out_root)


def manifest(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per ingested file from the committed micro-batches."""
    return read_committed(spark, out_root, "manifest", MANIFEST_SCHEMA).select(
        "file_id", "drop", "table_name", "row_count"
    )


def landed_table(spark: SparkSession, out_root: str, table: str, schema: str) -> DataFrame:
    """Rows appended to one raw table so far."""
    return read_committed(spark, out_root, f"tables/{table}", schema)
