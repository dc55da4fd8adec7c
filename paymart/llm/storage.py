"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paymart.session import work_dir


def stored(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, with the writer's ``options``, below the shared checkpoint folder and read it back.

    Later steps then survive a lost executor without repeating what came
    before, and a join of stored tables shuffles both sides itself, which lets
    adaptive execution split the partition of a hot key.
    """
    path = work_dir(df.sparkSession, "llm", name)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
