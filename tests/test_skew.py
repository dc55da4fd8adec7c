"""Marts stay exact when one key holds a large share of the rows.

The tables are made up for the test: one person owns a third of all orders
through three accounts in three cities, one order has many voucher payments,
and a block of payments names orders that do not exist (NULL customer keys).
"""

import duckdb
import pytest
from helpers import rows_match
from pyspark.sql import functions as F

from paymart.operators.skew import hot_keys
from paymart.plans import marts_sql
from paymart.plans.marts import FinanceMarts
from paymart.sources.raw import RawInputs


def _tables(n_orders=3000):
    customers, orders, payments, items = [], [], [], []
    for a in range(600):
        customers.append((f"c{a}", f"u{a}", f"city{a % 7}", f"S{a % 5}"))
    for a in range(3):
        customers.append((f"hot{a}", "hot-person", f"hot-city-{a}", "HS"))
    for o in range(n_orders):
        account = f"hot{(o // 3) % 3}" if o % 3 == 0 else f"c{o % 600}"
        orders.append((f"o{o}", account, "delivered", f"2020-{1 + o % 12:02d}-{1 + o % 28:02d} 10:00:00"))
        payments.append((f"o{o}", 1, "credit_card" if o % 4 else "bank_slip", o % 11, float(10 + o % 500)))
        items.append((f"o{o}", float(5 + o % 300), float(o % 17)))
    for s in range(2, 200):
        payments.append(("o1", s, "voucher", 1, 1.25))
    for m in range(300):
        payments.append((f"missing{m}", 1, "credit_card", 2, 99.0))
    return customers, orders, payments, items


@pytest.fixture(scope="module")
def skewed(spark):
    customers, orders, payments, items = _tables()
    inputs = RawInputs(
        customers=spark.createDataFrame(
            customers, "customer_id string, customer_unique_id string, customer_city string, customer_state string"
        ),
        orders=spark.createDataFrame(
            orders, "order_id string, customer_id string, order_status string, order_purchase_timestamp string"
        ).repartition(6),
        payments=spark.createDataFrame(
            payments,
            "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, "
            "payment_value double",
        ).repartition(6),
        items=spark.createDataFrame(items, "order_id string, price double, freight_value double"),
    )
    con = duckdb.connect()
    for name, df in (
        ("customers", inputs.customers),
        ("shop_orders", inputs.orders),
        ("order_payments", inputs.payments),
        ("order_items", inputs.items),
    ):
        con.register(f"{name}_df", df.toPandas())
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_df")
    # measured against 64 partitions, where each hot account holds a ninth of all orders
    return FinanceMarts(inputs, exact=True, skew_partitions=64), con


@pytest.mark.parametrize(
    "mart, sql",
    [
        ("fact", marts_sql.MART_ORDER_PAYMENTS_EXACT),
        ("customer", marts_sql.MART_CUSTOMER_VALUE_EXACT),
        ("method", marts_sql.FACT_EXACT_CTES + "\nSELECT * FROM method_mart"),
        ("geo", marts_sql.FACT_EXACT_CTES + "\nSELECT * FROM geo_mart"),
        ("geo_per_person", marts_sql.FACT_EXACT_CTES + "\nSELECT * FROM geo_per_person_mart"),
    ],
)
def test_skewed_marts_match_sql(skewed, mart, sql):
    marts, con = skewed
    df = {
        "fact": marts.fact,
        "customer": marts.customer,
        "method": marts.method,
        "geo": marts.geo(fan_out=True),
        "geo_per_person": marts.geo(fan_out=False),
    }[mart]
    ok, msg = rows_match([tuple(r) for r in df.collect()], con.sql(sql).fetchall())
    assert ok, msg


def test_hot_person_fans_out_once_per_location(skewed):
    marts, _ = skewed
    hot = marts.geo().where("customer_state = 'HS'").collect()
    assert len(hot) == 3
    assert all(r.total_customers == 1 for r in hot)
    per_person = {r.customer_city: r.total_payment_value for r in marts.geo(fan_out=False).where("customer_state = 'HS'").collect()}
    for r in hot:
        assert r.total_payment_value == pytest.approx(3 * per_person[r.customer_city])


def test_mart_plans_gather_only_partial_aggregates(skewed):
    """A single-partition exchange may only collect one partial global count per task."""
    marts, _ = skewed
    for df in (marts.fact, marts.customer, marts.method, marts.geo()):
        lines = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if line.strip()]
        for i, line in enumerate(lines):
            if "SinglePartition" in line:
                assert "HashAggregate(keys=[]" in lines[i + 1], lines[i + 1]


def test_hot_accounts_and_orders_are_found(skewed):
    marts, _ = skewed
    assert hot_keys(marts.orders, "customer_id", 64) == ["hot0", "hot1", "hot2"]
    assert hot_keys(marts.payments, "order_id", 64) == ["o1"]


@pytest.mark.parametrize("n", [500, 200_000])
def test_hot_keys_are_bounded_and_found_at_every_size(spark, n):
    # made-up keys: one holds 40% of the rows, the rest are spread thinly
    keys = spark.range(n).selectExpr("CASE WHEN id % 5 < 2 THEN 'hot' ELSE concat('k', CAST(id AS STRING)) END AS k")
    for partitions in (4, 16, 64):
        hot = hot_keys(keys, "k", partitions)
        assert "hot" in hot and len(hot) < 2 * partitions


def test_payments_of_a_hot_order_do_not_meet_in_one_task(spark):
    """Half of the payments are of one order, and half of the orders of one account (made up)."""
    n = 20_000
    payments = spark.range(n, numPartitions=8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'o0' ELSE concat('o', id) END AS order_id", "id AS payment_sequential",
        "'voucher' AS payment_type", "1 AS payment_installments", "1.0D AS payment_value",
    )
    orders = spark.range(n, numPartitions=8).selectExpr(
        "concat('o', id) AS order_id", "CASE WHEN id % 2 = 0 THEN 'c0' ELSE concat('c', id) END AS customer_id",
        "'delivered' AS order_status", "'2020-01-01 00:00:00' AS order_purchase_timestamp",
    )
    customers = spark.range(n).selectExpr(
        "concat('c', id) AS customer_id", "concat('u', id) AS customer_unique_id", "'x' AS customer_city", "'S' AS customer_state"
    )
    items = spark.range(n).selectExpr("concat('o', id) AS order_id", "2.0D AS price", "1.0D AS freight_value")
    inputs = RawInputs(customers=customers, orders=orders, payments=payments, items=items)
    fact = FinanceMarts(inputs, skew_partitions=16).fact_base
    per_task = fact.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert per_task[1] == n
    assert per_task[0] <= 2 * n / 8
    assert fact.where("customer_unique_id IS NULL OR total_order_value <> 3").count() == 0
