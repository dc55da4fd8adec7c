"""Value, customers and high-value threshold of any span of months, from one stored summary a month.

A summary holds exact sums and two sketches: one of the payment values, from which the
threshold is read, and one of the customers, who count once however many months
they buy in. Sketches of several months merge, so no span reads payments again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paymart.functions.columns import UNKNOWN_MONTH, cents_to_money, to_cents
from paymart.plans.marts import non_blank

#: Sizes of the sketches: the threshold's rank is off by about 0.2 % of the rows, customers by about 1 %.
VALUE_SKETCH = 2000
CUSTOMER_SKETCH = 14
SUMMARY_SCHEMA = "month string, payments bigint, cents bigint, payment_values binary, customers binary"


def store_summaries(fact: DataFrame, root: str, months: list[str] | None = None) -> None:
    """Summarise months of the fact and add them below ``root``.

    By default all months that have no summary yet; the others stay as they are."""
    dated = fact.where(F.col("order_purchase_month") != F.lit(UNKNOWN_MONTH))
    if months is None:
        dated = dated.join(
            read_summaries(fact.sparkSession, root).select(F.col("month").alias("order_purchase_month")), "order_purchase_month", "left_anti"
        )
    else:
        dated = dated.where(F.col("order_purchase_month").isin(months))
    person = F.when(non_blank("customer_unique_id"), F.col("customer_unique_id"))
    summaries = dated.groupBy(F.col("order_purchase_month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(to_cents("payment_value")).alias("cents"),
        F.kll_sketch_agg_double("payment_value", VALUE_SKETCH).alias("payment_values"),
        F.hll_sketch_agg(person, CUSTOMER_SKETCH).alias("customers"),
    )
    # Each write's rows replace earlier ones of the same months.
    summaries.withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(root)


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The latest summary of each month."""
    schema = f"{SUMMARY_SCHEMA}, stored_at timestamp"
    try:
        stored = spark.read.schema(schema).parquet(root)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":  # nothing has been summarised yet
            raise
        stored = spark.createDataFrame([], schema)
    latest = F.max_by(F.struct("payments", "cents", "payment_values", "customers"), "stored_at").alias("s")
    return stored.groupBy("month").agg(latest).select("month", "s.*")


def month_spans(summaries: DataFrame) -> DataFrame:
    """Every span of months: payments and value, and its estimated customers and 80th percentile of payment value."""
    months = summaries.agg(F.array_sort(F.collect_list("month")).alias("months"))
    firsts = months.select("months", F.posexplode("months").alias("first", "first_month"))
    lasts = firsts.select(
        "months", "first", "first_month", F.explode(F.sequence("first", F.size("months") - 1)).alias("last")
    )
    covered = lasts.select(
        "first_month",
        F.col("months")[F.col("last")].alias("last_month"),
        F.explode(F.slice("months", F.col("first") + 1, F.col("last") - F.col("first") + 1)).alias("month"),
    )
    return (
        covered.join(summaries, "month")
        .groupBy("first_month", "last_month")
        .agg(
            F.sum("payments").alias("total_payments"),
            cents_to_money(F.sum("cents")).alias("total_payment_value"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
            F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("payment_values"), F.lit(0.8)).alias("approx_p80"),
        )
    )
