"""What each month's payment value was known to be, month by month.

Payments are reported late and orders change later, so the value of a purchase
month depends on when one asks. Every payment counts under the version of its order
that was known at that time: it enters a group when it arrives or the version
does, and leaves it when the next version comes. Running totals of these moves
give each month's state without counting the payments again for every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.columns import cents_to_money, clean_text, parse_purchase_time, purchase_month, to_cents
from paymart.operators.cleaning import clean_orders, drop_blank

GROUP = ("order_purchase_month", "order_status")

MONTH_VALUE_HISTORY_SQL = r"""
WITH months AS (
    SELECT DISTINCT strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m') AS known_month FROM payment_arrivals
    UNION SELECT DISTINCT strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m') FROM order_updates
),
exported AS (
    SELECT order_id, order_status, order_purchase_timestamp FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY coalesce(customer_id, ''), coalesce(order_status, ''), order_purchase_timestamp NULLS FIRST) AS n
        FROM shop_orders) WHERE n = 1
),
versions AS (
    SELECT order_id, order_status, order_purchase_timestamp, '' AS month, NULL AS updated_at, -1 AS update_id FROM exported
    UNION ALL
    SELECT order_id, order_status, order_purchase_timestamp, strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m'), updated_at, update_id
    FROM order_updates
),
known AS (
    SELECT known_month, order_id, order_status, order_purchase_timestamp FROM (
        SELECT m.known_month, v.*,
               row_number() OVER (PARTITION BY m.known_month, order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) AS n
        FROM months m JOIN versions v ON v.month <= m.known_month) WHERE n = 1
),
arrived AS (
    SELECT m.known_month, p.order_id, p.payment_value
    FROM months m JOIN payment_arrivals p ON strftime(p.arrived_at AT TIME ZONE 'UTC', '%Y-%m') <= m.known_month
    WHERE p.order_id <> ''
)
SELECT a.known_month,
       CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN substr(order_purchase_timestamp, 1, 7) ELSE 'unknown' END AS order_purchase_month,
       coalesce(k.order_status, '') AS order_status,
       count(*) AS total_payments,
       CAST(sum(CAST(round(coalesce(payment_value, 0) * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_payment_value
FROM arrived a LEFT JOIN known k ON a.known_month = k.known_month AND a.order_id = k.order_id
GROUP BY 1, 2, 3
"""


def _month(moment: str) -> F.Column:
    return F.date_format(moment, "yyyy-MM")


def order_versions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Per order the group its payments belong to ``since`` a month and ``until``
    another (NULL: still). '' stands for the start, when the export was known."""
    text = ["order_id", "order_status", "_purchase_text"]
    exported = clean_orders(orders).select(*text, F.lit("").alias("since"), F.lit(None).cast("timestamp").alias("at"), F.lit(-1).alias("no"))
    changed = updates.select(
        "order_id",
        clean_text("order_status").alias("order_status"),
        F.col("order_purchase_timestamp").alias("_purchase_text"),
        _month("updated_at").alias("since"),
        F.col("updated_at").alias("at"),
        F.col("update_id").alias("no"),
    )
    # Orders that the export lacks are unknown until their first version.
    unknown = updates.select("order_id", F.lit("").alias("order_status"), F.lit("").alias("since"), F.lit(-2).alias("no")).distinct()
    every = exported.unionByName(changed).unionByName(unknown, allowMissingColumns=True)
    last = F.max_by(F.struct("order_status", "_purchase_text"), F.struct("at", "no"))
    monthly = every.groupBy("order_id", "since").agg(last.alias("_order")).select("order_id", "since", "_order.*")
    return monthly.select(
        "order_id",
        "since",
        F.lead("since").over(Window.partitionBy("order_id").orderBy("since")).alias("until"),
        purchase_month("_purchase_text", parse_purchase_time("_purchase_text")).alias("order_purchase_month"),
        "order_status",
    )


def month_value_history(arrivals: DataFrame, orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Payments and value per purchase month and status, as known at each month's end."""
    months = arrivals.select(_month("arrived_at").alias("m")).union(updates.select(_month("updated_at"))).distinct()
    known_months = F.array(*(F.lit(r["m"]) for r in months.orderBy("m").collect())).cast("array<string>")
    paid = drop_blank(arrivals, "order_id").groupBy("order_id", _month("arrived_at").alias("arrived"))
    sums = paid.agg(F.count(F.lit(1)).alias("rows"), F.sum(to_cents(F.coalesce("payment_value", F.lit(0.0)))).alias("cents"))
    placed = sums.join(order_versions(orders, updates), "order_id", "left").where("until IS NULL OR arrived < until")
    group = [F.coalesce(c, F.lit(v)).alias(c) for c, v in zip(GROUP, ("unknown", ""), strict=True)]
    enters = placed.select(F.greatest("arrived", "since").alias("month"), *group, "rows", "cents")
    leaves = placed.where("until IS NOT NULL").select(F.col("until").alias("month"), *group, -F.col("rows"), -F.col("cents"))
    moves = enters.union(leaves).groupBy("month", *GROUP).agg(F.sum("rows").alias("rows"), F.sum("cents").alias("cents"))
    order = Window.partitionBy(*GROUP).orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = moves.select(
        *GROUP, "month", F.lead("month").over(order).alias("next"), F.sum("rows").over(so_far).alias("rows"), F.sum("cents").over(so_far).alias("cents")
    ).where("rows > 0")
    held = F.filter(known_months, lambda m: (m >= F.col("month")) & (F.col("next").isNull() | (m < F.col("next"))))
    return totals.select(
        F.explode(held).alias("known_month"),
        *GROUP,
        F.col("rows").alias("total_payments"),
        cents_to_money("cents").alias("total_payment_value"),
    )
