"""Month histories, shared customers, recommendations and month spans."""

import bisect
import math

import pytest
from helpers import data_dir, duck, rows_match

from paymart import jobs
from paymart.plans import customers_together, history, month_spans
from paymart.plans.marts import FinanceMarts

STATED = {
    "month_value_history": history.MONTH_VALUE_HISTORY_SQL,
    "product_recommendations": customers_together.PRODUCT_RECOMMENDATIONS_SQL,
    "shared_customers": customers_together.SHARED_CUSTOMERS_SQL,
}


@pytest.mark.parametrize("name", STATED)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_reference_sql(spark, name, tables):
    root = data_dir(tables)
    found = getattr(jobs, name)(spark, root)
    wanted = duck(root).sql(STATED[name])
    assert found.columns == wanted.columns
    same, why = rows_match(found.collect(), wanted.fetchall())
    assert same, why


def test_spans_of_months_from_stored_summaries(spark, tmp_path):
    fact = FinanceMarts.load(spark, data_dir("sf0.01")).fact_base.select("order_purchase_month", "customer_unique_id", "payment_value").cache()
    rows = [r for r in fact.collect() if r.order_purchase_month != "unknown"]
    months = sorted({r.order_purchase_month for r in rows})
    root = str(tmp_path / "summaries")
    month_spans.store_summaries(fact, root, months[:5])
    first = {r.month: bytes(r.customers) for r in month_spans.read_summaries(spark, root).collect()}
    month_spans.store_summaries(fact, root)
    kept = {r.month: bytes(r.customers) for r in month_spans.read_summaries(spark, root).collect()}
    assert set(first) == set(months[:5]) and set(kept) == set(months) and all(kept[m] == first[m] for m in first)
    spans = month_spans.month_spans(month_spans.read_summaries(spark, root)).collect()
    assert len(spans) == len(months) * (len(months) + 1) // 2
    for span in spans[::7]:
        inside = [r for r in rows if span.first_month <= r.order_purchase_month <= span.last_month]
        values, n = sorted(r.payment_value for r in inside), len(inside)
        assert span.total_payments == n and span.total_payment_value == pytest.approx(sum(values))
        persons = len({r.customer_unique_id for r in inside if r.customer_unique_id})
        assert abs(span.approx_customers - persons) <= 0.06 * persons + 2
        lowest, highest = bisect.bisect_left(values, span.approx_p80) + 1, bisect.bisect_right(values, span.approx_p80)
        wanted = math.ceil(0.8 * n)
        assert lowest <= highest and lowest - n / 100 - 1 <= wanted <= highest + n / 100 + 1
    fact.unpersist()


def _most_rows(node) -> int:
    """The most rows that any step of an executed plan gave."""
    kind = node.getClass().getSimpleName()
    inner = [node.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [node.plan()] if kind.endswith("QueryStageExec") else []
    children = inner + [node.children().apply(i) for i in range(node.children().size())]
    own = node.metrics().apply("numOutputRows").value() if node.metrics().contains("numOutputRows") else 0
    return max([own, *map(_most_rows, children)])


def test_buyers_of_a_popular_product_do_not_meet_all_its_companions(spark):
    n = 200  # as many buy the popular product alone as buy it with a product that nobody else buys
    items = [(f"o{i:03}", "popular") for i in range(2 * n)] + [(f"o{i:03}", f"c{i:03}") for i in range(n)]
    found = customers_together.product_recommendations(
        spark.createDataFrame(items, "order_id string, product_id string"),
        spark.createDataFrame(
            [(f"o{i:03}", f"a{i:03}", "shipped", None) for i in range(2 * n)],
            "order_id string, customer_id string, order_status string, order_purchase_timestamp string",
        ),
        spark.createDataFrame(
            [(f"a{i:03}", f"p{i:03}", "lima", "LI") for i in range(2 * n)],
            "customer_id string, customer_unique_id string, customer_city string, customer_state string",
        ),
    )
    rows = sorted(map(tuple, found.collect()))
    firsts = {i: [k for k in range(11) if k != i][:10] for i in range(2 * n)}
    assert rows == [(f"p{i:03}", rank, f"c{k:03}", 1) for i in range(2 * n) for rank, k in enumerate(firsts[i], 1)]
    assert _most_rows(found._jdf.queryExecution().executedPlan()) < n * n / 2
