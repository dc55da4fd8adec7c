"""Payment totals by month, kept current from payment streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.columns import UNKNOWN_MONTH, cents_to_money, clean_double, clean_text, purchase_month, to_cents
from paymart.operators.cleaning import clean_orders, drop_blank, paid_payments
from paymart.sources.raw import read_raw_table
from paymart.streaming.running import read_totals, run_totals
from paymart.streaming.sources import table_stream

ORDER_TOTALS = "order_id string, payment_type string, cents bigint, payments bigint"
CLOSE_TOTALS = (
    "paid_month string, payment_type string, close_cents bigint, late_cents bigint, late_payments bigint, "
    "last_arrived_at timestamp"
)


def order_months(orders: DataFrame) -> DataFrame:
    """order_id -> purchase month ('unknown' without a usable time)."""
    cleaned = clean_orders(orders)
    return cleaned.select("order_id", purchase_month("_purchase_text", "order_purchase_timestamp").alias("_month"))


def _per_order(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id", "payment_type").agg(
        F.sum("cents").alias("cents"), F.sum("payments").alias("payments")
    )


def run_monthly_totals(
    spark: SparkSession,
    root: str,
    out_root: str,
    *,
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Process every payment available now, resuming from ``out_root``'s checkpoint,
    and return the current totals."""
    payments = paid_payments(table_stream(spark, root, "order_payments", max_files_per_trigger)).select(
        "order_id", "payment_type", to_cents("payment_value").alias("cents"), F.lit(1).cast("bigint").alias("payments")
    )
    run_totals(payments, out_root, _per_order, timeout_seconds=timeout_seconds)
    return current_totals(spark, out_root, read_raw_table(spark, root, "shop_orders"))


def current_totals(spark: SparkSession, out_root: str, orders: DataFrame) -> DataFrame:
    """Value and payments per purchase month and payment type.

    Totals are kept per order and meet the months of ``orders`` here, so a
    payment that arrived before its order moves to the right month.
    """
    per_order = read_totals(spark, out_root, ORDER_TOTALS, _per_order)
    month = F.coalesce(F.col("_month"), F.lit(UNKNOWN_MONTH)).alias("order_purchase_month")
    return (
        per_order.join(order_months(orders), "order_id", "left")
        .groupBy(month, "payment_type")
        .agg(cents_to_money(F.sum("cents")).alias("total_payment_value"), F.sum("payments").alias("total_payments"))
    )


def _utc_month(time: str) -> Column:
    """The 'yyyy-MM' month of an instant in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.substring(F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string"), 1, 7)


def _per_close(rows: DataFrame) -> DataFrame:
    return rows.groupBy("paid_month", "payment_type").agg(
        *(F.sum(c).alias(c) for c in ("close_cents", "late_cents", "late_payments")),
        F.max("last_arrived_at").alias("last_arrived_at"),
    )


def run_month_close(
    spark: SparkSession,
    root: str,
    out_root: str,
    *,
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """How far payments reported after the end of their month change its value.

    Takes every report available now, resuming from ``out_root``'s checkpoint.
    A report is late when it arrives in a later month (UTC) than the payment
    was made; without a payment time it belongs to 'unknown' and is never late.
    """
    late = F.coalesce(_utc_month("arrived_at") > _utc_month("paid_at"), F.lit(False))
    cents = to_cents(clean_double("payment_value"))
    reports = drop_blank(table_stream(spark, root, "payment_arrivals", max_files_per_trigger), "order_id").select(
        F.coalesce(_utc_month("paid_at"), F.lit(UNKNOWN_MONTH)).alias("paid_month"),
        clean_text("payment_type").alias("payment_type"),
        F.when(late, 0).otherwise(cents).cast("bigint").alias("close_cents"),
        F.when(late, cents).otherwise(0).cast("bigint").alias("late_cents"),
        late.cast("bigint").alias("late_payments"),
        F.col("arrived_at").alias("last_arrived_at"),
    )
    run_totals(reports, out_root, _per_close, timeout_seconds=timeout_seconds)
    return read_totals(spark, out_root, CLOSE_TOTALS, _per_close).select(
        "paid_month",
        "payment_type",
        cents_to_money("close_cents").alias("value_at_close"),
        cents_to_money("late_cents").alias("late_value"),
        "late_payments",
        "last_arrived_at",
    )


#: DuckDB statement over ``payment_arrivals`` that gives the result of ``run_month_close``.
MONTH_CLOSE_SQL = """
WITH paid AS (
    SELECT coalesce(strftime(paid_at AT TIME ZONE 'UTC', '%Y-%m'), 'unknown') AS paid_month,
           coalesce(payment_type, '') AS payment_type,
           CAST(round(coalesce(payment_value, 0) * 100) AS BIGINT) AS cents,
           coalesce(arrived_at AT TIME ZONE 'UTC' >= date_trunc('month', paid_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH,
                    false) AS late,
           arrived_at
    FROM payment_arrivals WHERE order_id <> ''
)
SELECT paid_month, payment_type,
       CAST(coalesce(sum(cents) FILTER (NOT late), 0) AS DOUBLE) / 100.0::DOUBLE AS value_at_close,
       CAST(coalesce(sum(cents) FILTER (late), 0) AS DOUBLE) / 100.0::DOUBLE AS late_value,
       count(*) FILTER (late) AS late_payments, max(arrived_at) AT TIME ZONE 'UTC' AS last_arrived_at
FROM paid GROUP BY ALL"""
