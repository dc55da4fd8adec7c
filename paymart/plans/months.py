"""Reports that follow payments and persons from month to month.

Both read rows of the payment fact. Months are counted from year 0, so that
they can be added and compared as whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.columns import UNKNOWN_MONTH, cents_to_money, safe_ratio, to_cents
from paymart.plans.marts import non_blank
from paymart.plans.marts_sql import FACT_EXACT_CTES


def month_number(month: str) -> Column:
    """The number of a 'yyyy-MM' month."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def month_text(number: str) -> Column:
    """The 'yyyy-MM' month of a number."""
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12), F.pmod(number, F.lit(12)) + 1)


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_purchase_month") != F.lit(UNKNOWN_MONTH)).withColumn(
        "bought", month_number("order_purchase_month")
    )


def installment_cash_schedule(fact: DataFrame) -> DataFrame:
    """Value due per month and payment type, and what is still outstanding after it.

    A payment in n instalments falls due in n monthly parts of whole cents, the
    first in the month of purchase and with the cents left over. Payments are
    summed per month, type and n before they are spread over months. What is
    outstanding is all that was bought so far less all that fell due so far.
    """
    parts, cents = F.greatest("payment_installments", F.lit(1)), to_cents("payment_value")
    bought = (
        _dated(fact)
        .select("bought", "payment_type", parts.alias("parts"), cents.alias("cents"))
        .withColumn("part", ((F.col("cents") - F.pmod("cents", "parts")) / F.col("parts")).cast("bigint"))
        .groupBy("bought", "payment_type", "parts")
        .agg(F.sum("cents").alias("cents"), F.sum("part").alias("part"), F.count(F.lit(1)).alias("n"))
    )
    is_first = F.col("i") == 0
    due = (
        bought.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("payment_type", (F.col("bought") + F.col("i")).alias("due"))
        .agg(
            F.sum(F.when(is_first, F.col("cents") - F.col("part") * (F.col("parts") - 1)).otherwise(F.col("part"))).alias("due_cents"),
            F.sum(F.when(is_first, F.col("cents")).otherwise(F.lit(0))).alias("bought_cents"),
            F.sum("n").alias("parts_due"),
        )
    )
    so_far = Window.partitionBy("payment_type").orderBy("due")
    return due.select(
        month_text("due").alias("due_month"),
        "payment_type",
        cents_to_money("due_cents").alias("due_value"),
        "parts_due",
        cents_to_money(F.sum(F.col("bought_cents") - F.col("due_cents")).over(so_far)).alias("outstanding_value"),
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: persons who pay again, and what.

    Rows are reduced to one per person and month first. An order has one person
    and one month, so distinct orders add up.
    """
    monthly = (
        _dated(fact.where(non_blank("customer_unique_id")))
        .groupBy("customer_unique_id", "bought")
        .agg(F.count_distinct("order_id").alias("orders"), F.sum(to_cents("payment_value")).alias("cents"))
        .withColumn("cohort", F.min("bought").over(Window.partitionBy("customer_unique_id")))
    )
    by_gap = monthly.groupBy("cohort", (F.col("bought") - F.col("cohort")).alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("orders").alias("total_orders"),
        F.sum("cents").alias("cents"),
    )
    # Everyone is active in the first month, and no later month has more persons.
    persons = F.max("active_customers").over(Window.partitionBy("cohort"))
    return by_gap.withColumn("cohort_customers", persons).select(
        month_text("cohort").alias("cohort_month"),
        "months_since_first",
        "cohort_customers",
        "active_customers",
        "total_orders",
        cents_to_money("cents").alias("total_payment_value"),
        safe_ratio("active_customers", "cohort_customers").alias("retention"),
    )


#: DuckDB statement for ``installment_cash_schedule``: every part of every payment
#: as a row of its own.
INSTALLMENT_CASH_SCHEDULE_SQL = FACT_EXACT_CTES + """,
paid AS (
    SELECT payment_type, greatest(payment_installments, 1) AS n, CAST(round(payment_value * 100) AS BIGINT) AS cents,
           CAST(substr(order_purchase_month, 1, 4) AS INTEGER) * 12 + CAST(substr(order_purchase_month, 6, 2) AS INTEGER) - 1
               AS bought
    FROM fact WHERE order_purchase_month <> 'unknown'
),
spread AS (SELECT *, unnest(range(n)) AS i FROM paid),
parts AS (
    SELECT payment_type, bought, bought + i AS due,
           CASE WHEN i = 0 THEN cents - (cents // n) * (n - 1) ELSE cents // n END AS part
    FROM spread
),
months AS (SELECT payment_type, due, sum(part) AS cents, count(*) AS parts_due FROM parts GROUP BY 1, 2)
SELECT printf('%04d-%02d', m.due // 12, m.due % 12 + 1) AS due_month, m.payment_type,
       CAST(m.cents AS DOUBLE) / 100.0::DOUBLE AS due_value, m.parts_due,
       CAST(coalesce((SELECT sum(p.part) FROM parts p
                      WHERE p.payment_type = m.payment_type AND p.bought <= m.due AND p.due > m.due), 0) AS DOUBLE)
           / 100.0::DOUBLE AS outstanding_value
FROM months m"""

#: DuckDB statement for ``customer_retention``.
CUSTOMER_RETENTION_SQL = FACT_EXACT_CTES + """,
known AS (
    SELECT customer_unique_id AS person, order_id, CAST(round(payment_value * 100) AS BIGINT) AS cents,
           CAST(substr(order_purchase_month, 1, 4) AS INTEGER) * 12 + CAST(substr(order_purchase_month, 6, 2) AS INTEGER) - 1
               AS bought
    FROM fact WHERE order_purchase_month <> 'unknown' AND customer_unique_id <> ''
),
firsts AS (SELECT person, min(bought) AS cohort FROM known GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS persons FROM firsts GROUP BY 1)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month, bought - cohort AS months_since_first,
       any_value(persons) AS cohort_customers, count(DISTINCT person) AS active_customers,
       count(DISTINCT order_id) AS total_orders, CAST(sum(cents) AS DOUBLE) / 100.0::DOUBLE AS total_payment_value,
       CAST(count(DISTINCT person) AS DOUBLE) / CAST(any_value(persons) AS DOUBLE) AS retention
FROM known JOIN firsts USING (person) JOIN sizes USING (cohort)
GROUP BY cohort, bought"""
