"""Maintain the payment fact incrementally from payment, order and item streams.

Two streaming queries share one output folder:

* payments: paid payment rows, cleaned, appended as they arrive;
* orders: the order and item streams together, each micro-batch reduced to one
  row per order id -- the chosen order row (the smallest, as the batch cleaning
  picks it) and the item and freight totals in cents.

The fact is assembled when read: payments joined to the combined row of their
order and to the customer snapshot, by the same code that builds the batch
fact, then flagged with a threshold over the current rows. Payments that arrive
before their order, and items that arrive late, are thereby corrected.
Everything runs in built-in operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.columns import cents_to_money, clean_text, parse_purchase_time, to_cents
from paymart.operators.cleaning import clean_customers, paid_payments
from paymart.operators.quantiles import DEFAULT_ACCURACY
from paymart.plans.marts import FinanceMarts
from paymart.sources.raw import read_raw_table
from paymart.streaming.epochs import finish
from paymart.streaming.running import read_totals, run_totals
from paymart.streaming.sources import table_stream

PAYMENT_SCHEMA = (
    "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double"
)
ORDER_SCHEMA = (
    "order_id string, _order struct<customer_id: string, order_status: string, "
    "_purchase_text: string>, _item_cents bigint, _freight_cents bigint"
)


def order_events(orders: DataFrame, items: DataFrame) -> DataFrame:
    """What each order row and each item row adds to its order, in ORDER_SCHEMA's columns."""
    from_orders = orders.select(
        clean_text("order_id").alias("order_id"),
        F.struct(
            clean_text("customer_id").alias("customer_id"),
            clean_text("order_status").alias("order_status"),
            F.col("order_purchase_timestamp").cast("string").alias("_purchase_text"),
        ).alias("_order"),
        F.lit(None).cast("bigint").alias("_item_cents"),
        F.lit(None).cast("bigint").alias("_freight_cents"),
    )
    from_items = items.select(
        clean_text("order_id").alias("order_id"),
        F.lit(None).cast(from_orders.schema["_order"].dataType).alias("_order"),
        F.coalesce(to_cents(F.coalesce(F.col("price").try_cast("double"), F.lit(0.0))), F.lit(0)).alias("_item_cents"),
        F.coalesce(to_cents(F.coalesce(F.col("freight_value").try_cast("double"), F.lit(0.0))), F.lit(0)).alias(
            "_freight_cents"
        ),
    )
    return from_orders.unionByName(from_items)


def combine_orders(events: DataFrame) -> DataFrame:
    """One row per order id: the smallest order row, and summed items."""
    return events.groupBy("order_id").agg(
        F.min("_order").alias("_order"),
        F.sum("_item_cents").alias("_item_cents"),
        F.sum("_freight_cents").alias("_freight_cents"),
    )


def run_fact_stream(
    spark: SparkSession,
    root: str,
    out_root: str,
    *,
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
) -> None:
    """Process every payment, order and item file available now, resuming from
    the checkpoints under ``out_root``."""
    base = out_root.rstrip("/")
    payments = paid_payments(table_stream(spark, root, "order_payments", max_files_per_trigger))
    # Spark's file sink keeps its own log of what is committed, and compacts it.
    pay_query = (
        payments.writeStream.format("parquet")
        .option("path", f"{base}/payments")
        .option("checkpointLocation", f"{base}/_payments_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    finish(pay_query, timeout_seconds)
    events = order_events(
        table_stream(spark, root, "shop_orders", max_files_per_trigger),
        table_stream(spark, root, "order_items", max_files_per_trigger),
    )
    run_totals(events, f"{base}/orders", combine_orders, timeout_seconds=timeout_seconds)


def current_fact(
    spark: SparkSession,
    out_root: str,
    customers: DataFrame,
    *,
    exact: bool = False,
    quantile: float = 0.8,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """The fact as of the committed micro-batches."""
    base = out_root.rstrip("/")
    payments = spark.read.schema(PAYMENT_SCHEMA).parquet(f"{base}/payments")
    orders_now = read_totals(spark, f"{base}/orders", ORDER_SCHEMA, combine_orders)
    orders = orders_now.where(F.col("_order").isNotNull()).select(
        "order_id",
        F.col("_order.customer_id").alias("customer_id"),
        F.col("_order.order_status").alias("order_status"),
        parse_purchase_time(F.col("_order._purchase_text")).alias("order_purchase_timestamp"),
        F.col("_order._purchase_text").alias("_purchase_text"),
    )
    item_totals = orders_now.where(F.col("_item_cents").isNotNull()).select(
        "order_id",
        cents_to_money("_item_cents").alias("total_item_value"),
        cents_to_money("_freight_cents").alias("total_freight_value"),
    )
    builder = FinanceMarts.from_clean(
        payments=payments,
        orders=orders,
        customers=clean_customers(customers),
        item_totals=item_totals,
        exact=exact,
        quantile=quantile,
        accuracy=accuracy,
    )
    return builder.fact


def build_fact_stream(spark: SparkSession, root: str, out_root: str, *, exact: bool = False) -> DataFrame:
    """Run the streams over what is available and return the current fact."""
    run_fact_stream(spark, root, out_root)
    return current_fact(spark, out_root, read_raw_table(spark, root, "customers"), exact=exact)
