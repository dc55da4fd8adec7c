"""Spend per person and payment type, and each person's preferred type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.columns import money_sum


def spend_by_customer_type(fact: DataFrame) -> DataFrame:
    """Summed payment value per (customer_unique_id, payment_type).

    NULL and '' persons are groups of their own. Partial aggregation runs
    before the shuffle, so a person with a large share of payments costs one
    row per task, not one per payment.
    """
    return fact.groupBy("customer_unique_id", "payment_type").agg(money_sum("payment_value").alias("payment_type_value"))


def preferred_payment_type(spend: DataFrame) -> DataFrame:
    """Per non-blank person, the payment type with the largest spend.

    Money decides, not the number of payments. Ties go to the smallest type
    text so reruns agree. The window holds one row per type a person used,
    and Spark runs it as a per-group top-1 limit.
    """
    person = F.col("customer_unique_id")
    ranked = Window.partitionBy("customer_unique_id").orderBy(F.desc("payment_type_value"), F.asc("payment_type"))
    return (
        spend.where(person.isNotNull() & (person != F.lit("")))
        .withColumn("_rank", F.row_number().over(ranked))
        .where(F.col("_rank") == 1)
        .select("customer_unique_id", F.col("payment_type").alias("preferred_payment_type"))
    )
