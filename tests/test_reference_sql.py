"""Each job with reference SQL returns what the SQL states, on clean and odd data.

The odd tables hold NULLs, blanks, repeated rows and repeated keys.
"""

import pytest
from helpers import assert_matches_sql, duck

from paymart import jobs
from paymart.plans import marts_sql, months, places, reports_sql
from paymart.streaming import payments

CASES = {
    "clean_customers": marts_sql.CLEAN_CUSTOMERS,
    "clean_orders": marts_sql.CLEAN_ORDERS,
    "clean_payments": marts_sql.CLEAN_PAYMENTS,
    "order_item_totals": marts_sql.ORDER_ITEM_TOTALS,
    "payment_p80_exact": marts_sql.PAYMENT_P80_EXACT,
    "customer_p80_exact": marts_sql.CUSTOMER_P80_EXACT,
    "customer_totals": marts_sql.CUSTOMER_TOTALS,
    "spend_by_customer_type": marts_sql.SPEND_BY_CUSTOMER_TYPE,
    "preferred_payment_type": marts_sql.PREFERRED_PAYMENT_TYPE,
    "mart_order_payments_exact": marts_sql.MART_ORDER_PAYMENTS_EXACT,
    "mart_customer_value_exact": marts_sql.MART_CUSTOMER_VALUE_EXACT,
    "mart_payment_method_exact": marts_sql.MART_PAYMENT_METHOD_EXACT,
    "mart_geo_payments_exact": marts_sql.MART_GEO_PAYMENTS_EXACT,
    "raw_tables_scan": marts_sql.RAW_TABLE_COUNTS,
    "revenue_by_payment_type": reports_sql.REVENUE_BY_PAYMENT_TYPE,
    "avg_by_installment_group": reports_sql.AVG_BY_INSTALLMENT_GROUP,
    "avg_by_installment_group_weighted": reports_sql.AVG_BY_INSTALLMENT_GROUP_WEIGHTED,
    "avg_by_payment_type": reports_sql.AVG_BY_PAYMENT_TYPE,
    "monthly_trend": reports_sql.MONTHLY_TREND,
    "card_installment_impact": reports_sql.CARD_INSTALLMENT_IMPACT,
    "state_payment_profile": reports_sql.STATE_PAYMENT_PROFILE,
    "monthly_payment_type_mix": reports_sql.MONTHLY_PAYMENT_TYPE_MIX,
    "payment_preference_by_state": reports_sql.PAYMENT_PREFERENCE_BY_STATE,
    "orders_without_items": reports_sql.ORDERS_WITHOUT_ITEMS,
    "order_payment_reconciliation": reports_sql.ORDER_PAYMENT_RECONCILIATION,
    "persons_multi_location": reports_sql.PERSONS_MULTI_LOCATION,
    "top_states": reports_sql.TOP_STATES,
    "top_cities_by_value": reports_sql.TOP_CITIES_BY_VALUE,
    "regional_opportunity": reports_sql.REGIONAL_OPPORTUNITY,
    "underoptimized_regions": reports_sql.UNDEROPTIMIZED_REGIONS,
    "split_payment_orders": reports_sql.SPLIT_PAYMENT_ORDERS,
    "installment_interest": reports_sql.INSTALLMENT_INTEREST,
    "installment_cash_schedule": months.INSTALLMENT_CASH_SCHEDULE_SQL,
    "customer_retention": months.CUSTOMER_RETENTION_SQL,
    "payment_map": places.PAYMENT_MAP_SQL,
    "month_close_restatement": payments.MONTH_CLOSE_SQL,
    "city_spelling_variants": reports_sql.CITY_SPELLING_VARIANTS,
}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, dataset, name):
    root = request.getfixturevalue(dataset)
    df = getattr(jobs, name)(spark, root)
    assert_matches_sql(df, duck(root), CASES[name])
