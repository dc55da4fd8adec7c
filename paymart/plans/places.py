"""Payment value by place, whatever the spelling of cities and states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.columns import cents_to_money, clean_text, to_cents
from paymart.plans.marts_sql import CLEAN_TABLES_CTES


def payment_map(payments: DataFrame, orders: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: coordinates, customers, orders and payment value.

    ``payments`` and ``orders`` are cleaned. Payments are summed per order and
    orders per account before each join, so no join meets a repeated key. An
    account listed with several prefixes takes the smallest row. A prefix's
    coordinates are the means over its distinct points; NULL without any.
    """
    per_order = payments.groupBy("order_id").agg(F.sum(to_cents("payment_value")).alias("cents"))
    per_account = (
        per_order.join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("orders"))
    )
    home = F.min(F.struct(F.col("customer_zip_code_prefix").alias("zip"), clean_text("customer_unique_id").alias("person")))
    accounts = customers.groupBy(clean_text("customer_id").alias("customer_id")).agg(home.alias("home"))
    by_zip = (
        per_account.join(accounts, "customer_id")
        .groupBy(F.col("home.zip").alias("zip"))
        .agg(
            F.count_distinct(F.when(F.col("home.person") != "", F.col("home.person"))).alias("total_customers"),
            F.sum("orders").alias("total_orders"),
            F.sum("cents").alias("cents"),
        )
    )
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip"), "geolocation_lat", "geolocation_lng"
    ).distinct()
    centres = points.groupBy("zip").agg(
        F.avg("geolocation_lat").alias("latitude"), F.avg("geolocation_lng").alias("longitude")
    )
    return by_zip.join(centres, "zip", "left").select(
        F.col("zip").cast("bigint").alias("zip_code_prefix"),
        "latitude",
        "longitude",
        "total_customers",
        "total_orders",
        cents_to_money("cents").alias("total_payment_value"),
    )


#: DuckDB statement for ``payment_map`` over the raw tables.
PAYMENT_MAP_SQL = CLEAN_TABLES_CTES + """,
home AS (
    SELECT customer_id, customer_zip_code_prefix AS zip, coalesce(customer_unique_id, '') AS person
    FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY customer_zip_code_prefix, coalesce(customer_unique_id, '')) = 1
),
centre AS (
    SELECT zip, avg(lat) AS latitude, avg(lng) AS longitude
    FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation)
    GROUP BY 1
)
SELECT home.zip AS zip_code_prefix, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
       count(DISTINCT nullif(person, '')) AS total_customers, count(DISTINCT order_id) AS total_orders,
       CAST(sum(CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_payment_value
FROM pay JOIN ord USING (order_id) JOIN home USING (customer_id) LEFT JOIN centre USING (zip)
GROUP BY 1"""
