"""Spark session setup and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every paymart job relies on: UTC wall-clock times, ANSI casts with
# explicit try_* fallbacks, and adaptive execution to coalesce small shuffle
# partitions and split skewed ones at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key's partition on the streamed side of a join even when
    # that costs an extra shuffle afterwards: the fact's joins to orders and
    # customers have a unique dimension side, so all skew is on the fact side.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "paymart",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with paymart's defaults.

    On a cluster, leave ``master`` unset so the launcher decides, and size
    ``shuffle_partitions`` so one partition of the fact mart fits comfortably
    in an executor's memory (roughly 128-256 MB of shuffle data each).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def work_dir(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A fresh folder below the session's checkpoint folder for job output.

    Jobs that must write intermediate tables (to cut lineage, or because the
    operation is a write) put them here. The folder is the session setting
    ``spark.checkpoint.dir`` or, failing that, the SparkContext's checkpoint
    folder; on a cluster either names shared storage. There is deliberately
    no machine-local fallback.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a shared folder, or pass an explicit output path"
        )
    path = "/".join([root.rstrip("/"), "paymart", *parts])
    if unique:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder below the checkpoint folder and read back.

    Several readers then share the work, a lost executor costs none of it, and
    no cached table stays behind in the session.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared(df: DataFrame, name: str) -> DataFrame:
    """``df`` for several readers: stored if the session has a folder for it, else computed by each."""
    return stored(df, name) if checkpoint_root(df.sparkSession) else df
