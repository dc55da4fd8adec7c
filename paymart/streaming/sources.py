"""File stream sources over raw-table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _kind(spark: SparkSession, path: str) -> str | None:
    """'file' or 'folder'; None when there is nothing at ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    return "file" if fs.getFileStatus(jpath).isFile() else "folder"


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw table as its files arrive.

    A table is a folder of Parquet files, ``root/name.parquet`` or ``root/name``
    (new files are new rows), or a single file ``root/name.parquet``. The schema
    is taken from the files present now, since a file stream needs one up front.
    """
    base = root.rstrip("/")
    single = f"{base}/{name}.parquet"
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    kind = _kind(spark, single)
    if kind == "file":
        schema = spark.read.parquet(single).schema
        return reader.schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(base)
    folder = single if kind else f"{base}/{name}"
    schema = spark.read.parquet(folder).schema
    return reader.schema(schema).parquet(folder)
