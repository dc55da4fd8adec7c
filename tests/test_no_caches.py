"""Reports and checks leave no cached table in the session, and plan the fact's joins once."""

import pytest
from helpers import data_dir

from paymart import jobs

READING_SEVERAL_TIMES = [
    "customer_p80_exact",
    "executive_kpis",
    "marts_non_empty",
    "contract_violations",
    "mart_reconciliation",
    "segment_payment_mix",
    "underoptimized_regions",
]


@pytest.mark.parametrize("name", READING_SEVERAL_TIMES)
def test_no_cached_table_stays(spark, name):
    spark.catalog.clearCache()
    result = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert result.count()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    if name in ("contract_violations", "mart_reconciliation"):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert "shop_orders" not in plan and "order_purchase_timestamp" not in plan
