"""Outputs built on the sketch threshold or sketch counts stay within their bounds."""

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from paymart import jobs
from paymart.operators.quantiles import rank_of
from paymart.plans.marts import FinanceMarts


def _rank_ok(values, t, n):
    k = rank_of(0.8, n)
    positions = [i + 1 for i, v in enumerate(values) if v == t]
    return bool(positions) and (positions[0] - n / 10000 <= k <= positions[-1] + n / 10000)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_sketch_marts_agree_with_exact_apart_from_flag_and_segment(spark, scale):
    root = data_dir(scale)
    approx, exact = FinanceMarts.load(spark, root), FinanceMarts.load(spark, root, exact=True)
    fact_cols = [c for c in exact.fact.columns if c != "high_value_order_flag"]
    assert approx.fact.select(*fact_cols).exceptAll(exact.fact.select(*fact_cols)).count() == 0
    values = sorted(r[0] for r in approx.payments.select("payment_value").collect())
    t = approx.payment_threshold.value
    assert _rank_ok(values, t, len(values))
    assert approx.fact.where((F.col("payment_value") >= t) != (F.col("high_value_order_flag") == 1)).count() == 0

    cust_cols = [c for c in exact.customer.columns if c != "customer_value_segment"]
    assert approx.customer.select(*cust_cols).exceptAll(exact.customer.select(*cust_cols)).count() == 0
    totals = sorted(r[0] for r in approx.customer_totals.select("total_payment_value").collect())
    assert _rank_ok(totals, approx.customer_threshold.value, len(totals))


def test_geo_distinct_approx_within_bound(spark):
    root = data_dir("sf0.1")
    joined = jobs.geo_distinct_approx(spark, root).join(
        jobs.mart_geo_payments(spark, root), ["customer_state", "customer_city"], "full"
    )
    assert joined.where(F.col("approx_orders").isNull() | F.col("total_orders").isNull()).count() == 0
    off = joined.where(
        (F.abs(F.col("approx_customers") - F.col("total_customers")) > 0.06 * F.col("total_customers") + 2)
        | (F.abs(F.col("approx_orders") - F.col("total_orders")) > 0.06 * F.col("total_orders") + 2)
    )
    assert off.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciliation_and_ranges(spark, scale):
    root = data_dir(scale)
    assert all(r.ok for r in jobs.mart_reconciliation(spark, root).collect())
    violations = jobs.contract_violations(spark, root)
    assert violations.where("rule <> 'not_null' AND violations > 0").count() == 0
    names = {r.table_name for r in violations.collect()}
    assert len(names) == 4 and violations.count() == 51
    assert all(r.ok for r in jobs.marts_non_empty(spark, root).collect())


def test_exact_marts_ignore_row_order_and_partitioning(spark):
    from paymart.sources.raw import RawInputs

    root = data_dir("odd")
    base = FinanceMarts.load(spark, root, exact=True)
    raw = base.inputs
    shuffled = RawInputs(
        customers=raw.customers.orderBy(F.rand(7)).repartition(5),
        orders=raw.orders.orderBy(F.rand(8)).repartition(3),
        payments=raw.payments.orderBy(F.rand(9)).repartition(11),
        items=raw.items.orderBy(F.rand(10)).repartition(2),
    )
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = FinanceMarts(shuffled, exact=True)
        for name, df in base.marts().items():
            got = other.marts()[name]
            assert df.exceptAll(got).count() == 0 and got.exceptAll(df).count() == 0, name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
