"""Physical plans: built-in operators only, no all-pairs joins, pushed-down scans."""

import pytest
from helpers import data_dir

from paymart import jobs
from paymart.plans.marts import FinanceMarts

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")

PLANNED = [
    "mart_geo_payments_per_person",
    "geo_distinct_approx",
    "revenue_by_payment_type",
    "executive_kpis",
    "monthly_trend",
    "card_installment_impact",
    "segment_payment_mix",
    "segment_contribution_weighted",
    "payment_preference_by_state",
    "orders_without_items",
    "order_payment_reconciliation",
    "top_customers",
    "csv_scan",
    "contract_violations",
    "mart_reconciliation",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_all_pairs_operators(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("mart", ["fact", "customer", "method", "geo"])
def test_mart_builder_plans(spark, mart):
    m = FinanceMarts.load(spark, data_dir("sf0.01"))
    df = m.geo() if mart == "geo" else getattr(m, mart)
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{mart} plans {op}"


def test_fact_scans_are_pruned_and_filtered(spark):
    plan = _plan(FinanceMarts.load(spark, data_dir("sf0.01")).fact)
    payments_scan = [line for line in plan.splitlines() if "order_payments" in line and "FileScan" in line]
    assert payments_scan and "IsNotNull(order_id)" in payments_scan[0]
    items_scan = [line for line in plan.splitlines() if "order_items" in line and "FileScan" in line]
    assert items_scan and "product_id" not in items_scan[0] and "seller_id" not in items_scan[0]


def test_top_customers_avoids_a_full_sort(spark):
    plan = _plan(jobs.top_customers(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name", ["mart_payment_method_exact", "revenue_by_payment_type", "avg_by_payment_type", "card_installment_impact"]
)
def test_payment_reports_plan_no_join(spark, name):
    assert "Join" not in _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))


@pytest.mark.parametrize("name", ["top_customers", "top_states"])
def test_customer_and_regional_reports_do_not_read_items(spark, name):
    assert "order_items" not in _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))


def test_approximate_regional_counts_plan_no_exact_distinct_orders(spark):
    plan = _plan(jobs.geo_distinct_approx(spark, data_dir("sf0.01")))
    assert "count(distinct order_id" not in plan
