"""What customers have in common: products bought together, and months they buy in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.cleaning import clean_customers, clean_orders, drop_blank
from paymart.plans.marts import non_blank
from paymart.plans.marts_sql import FACT_EXACT_CTES
from paymart.session import shared

RECOMMENDED = 10
#: Persons with more products than this meet all companions of each.
SMALL_BASKET = 10

PRODUCT_RECOMMENDATIONS_SQL = """
WITH ord AS (
    SELECT order_id, customer_id FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY coalesce(customer_id, ''), coalesce(order_status, ''), order_purchase_timestamp NULLS FIRST) AS n FROM shop_orders) WHERE n = 1
),
cust AS (
    SELECT customer_id, customer_unique_id FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
            ORDER BY coalesce(customer_unique_id, ''), coalesce(customer_city, ''), coalesce(customer_state, '')) AS n FROM customers) WHERE n = 1
),
held AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id <> '' AND product_id <> ''),
together AS (
    SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
bought AS (
    SELECT DISTINCT customer_unique_id, product_id FROM held JOIN ord USING (order_id) JOIN cust USING (customer_id)
    WHERE customer_unique_id <> ''
),
scored AS (
    SELECT customer_unique_id, b AS product_id, CAST(sum(n) AS BIGINT) AS score
    FROM bought JOIN together ON a = product_id GROUP BY 1, 2
),
ranked AS (
    SELECT customer_unique_id, CAST(row_number() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, product_id) AS INT) AS rank,
           product_id, score
    FROM scored ANTI JOIN bought USING (customer_unique_id, product_id)
)
SELECT * FROM ranked WHERE rank <= 10
"""

SHARED_CUSTOMERS_SQL = (
    FACT_EXACT_CTES
    + """,
active AS (
    SELECT DISTINCT customer_state, order_purchase_month AS m, customer_unique_id AS person FROM fact
    WHERE customer_state <> '' AND customer_unique_id <> '' AND order_purchase_month <> 'unknown'
),
per_month AS (SELECT customer_state, m, count(*) AS n FROM active GROUP BY 1, 2)
SELECT customer_state, month_a, month_b, customers_a, customers_b, CAST(coalesce(shared, 0) AS BIGINT) AS shared_customers
FROM (
    SELECT a.customer_state, a.m AS month_a, b.m AS month_b, a.n AS customers_a, b.n AS customers_b
    FROM per_month a JOIN per_month b ON a.customer_state = b.customer_state AND a.m < b.m
) LEFT JOIN (
    SELECT a.customer_state, a.m AS month_a, b.m AS month_b, count(*) AS shared
    FROM active a JOIN active b ON a.customer_state = b.customer_state AND a.person = b.person AND a.m < b.m GROUP BY 1, 2, 3
) USING (customer_state, month_a, month_b)
"""
)


def products_together(items: DataFrame) -> DataFrame:
    """In how many orders two different products were bought together, both ways round.

    Pairs exist only within an order, so they stay few."""
    held = drop_blank(drop_blank(items.select("order_id", "product_id"), "order_id"), "product_id").distinct()
    other = held.withColumnRenamed("product_id", "other_id")
    pairs = held.join(other, "order_id").where("product_id != other_id")
    return pairs.groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("orders"))


def product_recommendations(items: DataFrame, orders: DataFrame, customers: DataFrame, top: int = RECOMMENDED) -> DataFrame:
    """Per person the products most often bought together with what they have bought.

    Popular products have many buyers and many companions, so not every buyer can
    meet every companion. Of a person's products, one has the most companions. Those
    that none of the others has can only be recommended if they are among its first.
    """
    people = drop_blank(clean_customers(customers).select("customer_id", "customer_unique_id"), "customer_unique_id")
    buyers = clean_orders(orders).select("order_id", "customer_id").join(people, "customer_id")
    lines = drop_blank(drop_blank(items.select("order_id", "product_id"), "order_id"), "product_id")
    bought = lines.join(buyers, "order_id").select("customer_unique_id", "product_id").distinct()
    together = shared(products_together(items), "products-together")
    best = Window.partitionBy("product_id").orderBy(F.desc("orders"), "other_id")
    firsts = together.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top + SMALL_BASKET)

    person = Window.partitionBy("customer_unique_id")
    companions = together.groupBy("product_id").agg(F.count(F.lit(1)).alias("companions"))
    known = shared(
        bought.join(companions, "product_id").select(
            "customer_unique_id",
            "product_id",
            F.max(F.struct("companions", "product_id")).over(person)["product_id"].alias("widest"),
            F.count(F.lit(1)).over(person).alias("products"),
        ),
        "bought-products",
    )
    one = known.where("products = 1").join(firsts.where(F.col("place") <= top), "product_id")
    several = known.where("products > 1").withColumn("widest", F.when(F.col("products") <= SMALL_BASKET, F.col("widest")))
    widest = F.col("product_id").eqNullSafe(F.col("widest"))
    of_others = (
        several.where(~widest)
        .join(together, "product_id")
        .groupBy("customer_unique_id", "widest", "other_id")
        .agg(F.sum("orders").alias("score"))
        .join(together.withColumnRenamed("product_id", "widest"), ["widest", "other_id"], "left")
        .select("customer_unique_id", "other_id", (F.col("score") + F.coalesce("orders", F.lit(0))).alias("score"))
    )
    of_widest = several.where(widest).join(firsts, "product_id").select("customer_unique_id", "other_id", F.col("orders").alias("score"))
    scored = (
        of_others.union(of_widest)
        .groupBy("customer_unique_id", F.col("other_id").alias("product_id"))
        .agg(F.max("score").alias("score"))  # the whole score, where a product comes from both
        .join(known, ["customer_unique_id", "product_id"], "left_anti")
    )
    ranked = scored.withColumn("rank", F.row_number().over(person.orderBy(F.desc("score"), "product_id"))).where(F.col("rank") <= top)
    return one.select("customer_unique_id", F.col("place").alias("rank"), F.col("other_id").alias("product_id"), F.col("orders").alias("score")).union(
        ranked.select("customer_unique_id", "rank", "product_id", "score")
    )


def shared_customers(fact: DataFrame) -> DataFrame:
    """Per state and two months: the persons who paid in each, and in both.

    A person's months are few, so their pairs are made from one row per person and state."""
    month = F.col("order_purchase_month")
    known = fact.where(non_blank("customer_unique_id") & non_blank("customer_state") & (month != "unknown"))
    months = F.array_sort(F.collect_set(month))
    persons = known.groupBy("customer_state", "customer_unique_id").agg(months.alias("months"))
    active = persons.select("customer_state", F.explode("months").alias("month")).groupBy("customer_state", "month").agg(F.count(F.lit(1)).alias("n"))
    both = _month_pairs(persons.select("customer_state", "months")).groupBy("customer_state", "month_a", "month_b").agg(F.count(F.lit(1)).alias("shared"))
    every = _month_pairs(active.groupBy("customer_state").agg(F.array_sort(F.collect_list("month")).alias("months")))
    return (
        every.join(active.toDF("customer_state", "month_a", "customers_a"), ["customer_state", "month_a"])
        .join(active.toDF("customer_state", "month_b", "customers_b"), ["customer_state", "month_b"])
        .join(both, ["customer_state", "month_a", "month_b"], "left")
        .select(
            "customer_state", "month_a", "month_b", "customers_a", "customers_b", F.coalesce("shared", F.lit(0)).alias("shared_customers")
        )
    )


def _month_pairs(states: DataFrame) -> DataFrame:
    """Each two of ``months``, the earlier first."""
    firsts = states.select("customer_state", "months", F.posexplode("months").alias("at", "month_a"))
    later = F.slice("months", F.col("at") + 2, F.size("months"))
    return firsts.select("customer_state", "month_a", F.explode(later).alias("month_b"))
