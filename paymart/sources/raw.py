"""Open raw Parquet tables by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paymart.schemas import RAW_TABLES


class MissingTableError(RuntimeError):
    """A raw table the job needs is absent."""


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; fail naming it when it is absent.

    A table is either a single Parquet file ``root/name.parquet`` or a folder
    of Parquet files ``root/name``. Only the schema is resolved here; column
    pruning and filters are pushed into the scan by later operators.
    """
    base = root.rstrip("/")
    errors = []
    for path in (f"{base}/{name}.parquet", f"{base}/{name}"):
        try:
            return spark.read.parquet(path)
        except AnalysisException as exc:  # path absent or not Parquet
            errors.append(str(exc).splitlines()[0])
    raise MissingTableError(f"raw table '{name}' not found under {root}: {'; '.join(errors)}")


@dataclass(frozen=True)
class RawInputs:
    """The four raw tables the finance marts read."""

    customers: DataFrame
    orders: DataFrame
    payments: DataFrame
    items: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str, names: dict[str, str] | None = None) -> "RawInputs":
        """Open all four tables, raising one error that names every absent table."""
        names = {**RAW_TABLES, **(names or {})}
        found, missing = {}, []
        for key, table in names.items():
            try:
                found[key] = read_raw_table(spark, root, table)
            except MissingTableError:
                missing.append(table)
        if missing:
            raise MissingTableError(f"missing raw tables under {root}: {', '.join(missing)}")
        return cls(
            customers=found["customers"],
            orders=found["orders"],
            payments=found["order_payments"],
            items=found["order_items"],
        )


def raw_table_counts(spark: SparkSession, root: str, names: dict[str, str] | None = None) -> DataFrame:
    """One row per raw table: its name and total row count.

    Every table is opened first, so an absent one fails the call before any
    counting starts. Counts include repeats and rows with NULL keys.
    """
    names = {**RAW_TABLES, **(names or {})}
    inputs = RawInputs.load(spark, root, names)
    frames = {
        names["customers"]: inputs.customers,
        names["orders"]: inputs.orders,
        names["order_payments"]: inputs.payments,
        names["order_items"]: inputs.items,
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "row_count")
        for table, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
