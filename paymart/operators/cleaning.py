"""Cleaning operators: typed, de-duplicated versions of the raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.columns import clean_double, clean_int, clean_text, parse_purchase_time, to_cents, cents_to_money


def dedupe_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one whole row per key, repeatably.

    Exact repeats collapse; among rows of a key that differ, the one whose
    remaining columns are smallest (compared left to right) is kept. Unlike
    ``dropDuplicates`` the choice does not depend on row order or
    partitioning, so reruns give identical output. Map-side partial
    aggregation keeps the shuffle to about one row per key and partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row")).select(*keys, "_row.*")


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose column is NULL or ''."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit("")))


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per account id with four text fields, NULL read as ''."""
    cols = ["customer_id", "customer_unique_id", "customer_city", "customer_state"]
    return dedupe_by_key(customers.select(*[clean_text(c).alias(c) for c in cols]), "customer_id")


def clean_orders(orders: DataFrame) -> DataFrame:
    """One row per order id: three text fields and the parsed purchase time.

    The raw purchase text is kept while de-duplicating, so a repeated id keeps
    one whole source row; it is parsed afterwards.
    """
    text = orders.select(
        clean_text("order_id").alias("order_id"),
        clean_text("customer_id").alias("customer_id"),
        clean_text("order_status").alias("order_status"),
        F.col("order_purchase_timestamp").cast("string").alias("_purchase_text"),
    )
    return dedupe_by_key(text, "order_id").select(
        "order_id",
        "customer_id",
        "order_status",
        parse_purchase_time("_purchase_text").alias("order_purchase_timestamp"),
        "_purchase_text",
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Every payment row with text NULLs as '' and numeric NULLs as 0."""
    return payments.select(
        clean_text("order_id").alias("order_id"),
        clean_int("payment_sequential").alias("payment_sequential"),
        clean_text("payment_type").alias("payment_type"),
        clean_int("payment_installments").alias("payment_installments"),
        clean_double("payment_value").alias("payment_value"),
    )


def paid_payments(payments: DataFrame) -> DataFrame:
    """Payments with an order id: the rows the fact mart is made of.

    The filter is written on the raw column so it reaches the Parquet scan.
    """
    raw = payments.where(F.col("order_id").isNotNull() & (F.col("order_id").cast("string") != F.lit("")))
    return clean_payments(raw)


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order id: summed price and freight, NULL counted as 0."""
    return items.groupBy(clean_text("order_id").alias("order_id")).agg(
        cents_to_money(F.coalesce(F.sum(to_cents(F.coalesce(F.col("price").try_cast("double"), F.lit(0.0)))), F.lit(0))).alias(
            "total_item_value"
        ),
        cents_to_money(
            F.coalesce(F.sum(to_cents(F.coalesce(F.col("freight_value").try_cast("double"), F.lit(0.0)))), F.lit(0))
        ).alias("total_freight_value"),
    )
