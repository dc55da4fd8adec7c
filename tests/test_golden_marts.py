"""Marts over a small hand-made dirty data set with hand-computed results.

Every input value arrives as text, as from a CSV export. The rows are made
up for the test: duplicate keys, a blank person, a blank state, a junk
purchase time, an unknown order and customer, a payment without an order id,
a tied preferred type and a person in two locations.
"""

import pytest

from paymart.plans import reports
from paymart.plans.marts import FinanceMarts
from paymart.sources.raw import RawInputs

CUSTOMERS = [
    ("c1", "u1", "alpha", "AA"),
    ("c2", "u1", "beta", "BB"),
    ("c3", "u2", "alpha", "AA"),
    ("c3", "u2", "alpha", "AA"),
    ("c4", "u3", "beta", "BB"),
    ("c5", None, "alpha", "AA"),
    ("c6", "u4", "gamma", None),
]
ORDERS = [
    ("o1", "c1", "delivered", "2018-01-05 10:00:00"),
    ("o2", "c2", "delivered", "2018-01-31 23:59:59"),
    ("o3", "c3", "delivered", "2018-02-01 00:00:00"),
    ("o3", "c3", "delivered", "2018-02-01 00:00:00"),
    ("o4", "c4", "canceled", "junk"),
    ("o5", "c5", "delivered", "2018-02-10 08:00:00"),
    ("o6", "c6", None, "2018-03-01 12:00:00"),
    ("o7", "c9", "delivered", "2018-03-02 12:00:00"),
    ("o9", "c1", "delivered", "2018-03-03 12:00:00"),
]
PAYMENTS = [
    ("o1", "1", "credit_card", "7", "300"),
    ("o1", "2", "voucher", "1", "100"),
    ("o2", "1", "bank_slip", "1", "50"),
    ("o3", "1", "credit_card", "2", "60"),
    ("o3", "2", "voucher", None, "60"),
    ("o4", "1", "credit_card", "6", "500"),
    ("o5", "1", "credit_card", "3.7", "40"),
    ("o6", "1", "debit_card", "x", None),
    ("o7", "1", "credit_card", "4", "300"),
    ("o8", "1", None, "1", "20"),
    (None, "1", "voucher", "1", "999"),
]
ITEMS = [("o1", "200", "20"), ("o1", "170", "10"), ("o2", "45", "5"), ("o3", None, "8"), ("o9", "99", "1")]


@pytest.fixture(scope="module")
def marts(spark):
    inputs = RawInputs(
        customers=spark.createDataFrame(
            CUSTOMERS, "customer_id string, customer_unique_id string, customer_city string, customer_state string"
        ),
        orders=spark.createDataFrame(
            ORDERS, "order_id string, customer_id string, order_status string, order_purchase_timestamp string"
        ),
        payments=spark.createDataFrame(
            PAYMENTS,
            "order_id string, payment_sequential string, payment_type string, "
            "payment_installments string, payment_value string",
        ),
        items=spark.createDataFrame(ITEMS, "order_id string, price string, freight_value string"),
    )
    return FinanceMarts(inputs, exact=True)


def test_thresholds(marts):
    assert marts.payment_threshold.value == 300.0
    assert marts.payment_threshold.n_rows == 10
    assert marts.customer_threshold.value == 400.0


def test_fact(marts):
    cols = [
        "order_id",
        "payment_sequential",
        "customer_unique_id",
        "order_purchase_date",
        "order_purchase_month",
        "installment_group",
        "payment_value",
        "total_order_value",
        "high_value_order_flag",
    ]
    got = sorted(
        (r[0], r[1], r[2], str(r[3]), r[4], r[5], r[6], r[7], r[8]) for r in marts.fact.select(*cols).collect()
    )
    assert got == [
        ("o1", 1, "u1", "2018-01-05", "2018-01", "7+ installments", 300.0, 400.0, 1),
        ("o1", 2, "u1", "2018-01-05", "2018-01", "No installment", 100.0, 400.0, 0),
        ("o2", 1, "u1", "2018-01-31", "2018-01", "No installment", 50.0, 50.0, 0),
        ("o3", 1, "u2", "2018-02-01", "2018-02", "2-3 installments", 60.0, 8.0, 0),
        ("o3", 2, "u2", "2018-02-01", "2018-02", "No installment", 60.0, 8.0, 0),
        ("o4", 1, "u3", "1970-01-01", "unknown", "4-6 installments", 500.0, 0.0, 1),
        ("o5", 1, "", "2018-02-10", "2018-02", "2-3 installments", 40.0, 0.0, 0),
        ("o6", 1, "u4", "2018-03-01", "2018-03", "No installment", 0.0, 0.0, 0),
        ("o7", 1, None, "2018-03-02", "2018-03", "4-6 installments", 300.0, 0.0, 1),
        ("o8", 1, None, "1970-01-01", "unknown", "No installment", 20.0, 0.0, 0),
    ]


def test_customer(marts):
    got = sorted(tuple(r) for r in marts.customer.collect())
    assert got == [
        ("u1", "alpha", "AA", 400.0, 1, 200.0, "credit_card", 7, "High Value"),
        ("u1", "beta", "BB", 50.0, 1, 50.0, "credit_card", 1, "Regular"),
        ("u2", "alpha", "AA", 120.0, 1, 60.0, "credit_card", 2, "Regular"),
        ("u3", "beta", "BB", 500.0, 1, 500.0, "credit_card", 6, "High Value"),
        ("u4", "gamma", "", 0.0, 1, 0.0, "debit_card", 0, "Regular"),
    ]


def test_method(marts):
    got = sorted(tuple(r) for r in marts.method.collect())
    assert got == [
        ("", "No installment", 1, 20.0, 20.0, 0),
        ("bank_slip", "No installment", 1, 50.0, 50.0, 0),
        ("credit_card", "2-3 installments", 2, 100.0, 50.0, 0),
        ("credit_card", "4-6 installments", 2, 800.0, 400.0, 2),
        ("credit_card", "7+ installments", 1, 300.0, 300.0, 1),
        ("debit_card", "No installment", 1, 0.0, 0.0, 0),
        ("voucher", "No installment", 2, 160.0, 80.0, 0),
    ]


@pytest.mark.parametrize(
    "fan_out, expected",
    [
        (True, [("AA", "alpha", 3, 3, 960.0, 960.0 / 7, 1), ("BB", "beta", 2, 2, 600.0, 200.0, 2)]),
        (False, [("AA", "alpha", 3, 3, 560.0, 112.0, 1), ("BB", "beta", 2, 2, 550.0, 275.0, 2)]),
    ],
)
def test_geo(marts, fan_out, expected):
    got = sorted(tuple(r) for r in marts.geo(fan_out=fan_out).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:5] == e[:5] and g[6] == e[6]
        assert g[5] == pytest.approx(e[5])


def test_executive_kpis(marts):
    row = reports.executive_kpis(marts.fact, marts.customer).first()
    assert row["total_payment_value"] == 1430.0
    assert row["avg_payment_value"] == 143.0
    assert row["high_value_customers"] == 2
    assert row["credit_card_share_pct"] == pytest.approx(100 * 1200 / 1430)


def test_mean_of_means_against_weighted(marts):
    plain = {r[0]: r[1] for r in reports.avg_by_installment_group(marts.method).collect()}
    weighted = {r[0]: r[1] for r in reports.avg_by_installment_group_weighted(marts.fact).collect()}
    assert plain["No installment"] == pytest.approx(37.5)
    assert weighted["No installment"] == pytest.approx(46.0)


def test_card_installment_ratio(marts):
    rows = {r["installment_group"]: r for r in reports.card_installment_impact(marts.fact).collect()}
    # no card payment is in 'No installment' here, so there is no baseline
    assert all(r["ratio_to_no_installment"] is None for r in rows.values())
    assert rows["4-6 installments"]["total_orders"] == 2


def test_empty_input_gives_zero_thresholds_and_empty_marts(spark, marts):
    empty = RawInputs(
        customers=marts.inputs.customers.limit(0),
        orders=marts.inputs.orders.limit(0),
        payments=marts.inputs.payments.limit(0),
        items=marts.inputs.items.limit(0),
    )
    for exact in (True, False):
        m = FinanceMarts(empty, exact=exact)
        assert m.payment_threshold.value == 0.0 and m.payment_threshold.n_rows == 0
        assert m.customer_threshold.value == 0.0
        assert m.fact.count() == 0 and m.customer.count() == 0 and m.method.count() == 0 and m.geo().count() == 0


def test_segment_and_customer_reports(marts):
    high, regular = "High Value", "Regular"  # u1 in alpha and u3, against u1 in beta, u2 and u4
    rows = lambda df: [tuple(pytest.approx(v) if isinstance(v, float) else v for v in r) for r in df.collect()]
    paid, customer = marts.person_payments, marts.customer

    assert rows(reports.segment_contribution(customer)) == [(high, 2, 900.0, 350.0), (regular, 3, 170.0, 110 / 3)]
    assert rows(reports.segment_contribution_weighted(paid, customer)) == [(high, 2, 900.0, 300.0), (regular, 3, 170.0, 42.5)]
    mix = reports.segment_payment_mix(paid, customer).orderBy("customer_value_segment", "payment_type")
    assert rows(mix) == [
        (high, "credit_card", 2, 800.0, 400.0, 8 / 9),
        (high, "voucher", 1, 100.0, 100.0, 1 / 9),
        (regular, "bank_slip", 1, 50.0, 50.0, 5 / 17),
        (regular, "credit_card", 1, 60.0, 60.0, 6 / 17),
        (regular, "debit_card", 1, 0.0, 0.0, 0.0),
        (regular, "voucher", 1, 60.0, 60.0, 6 / 17),
    ]
    assert rows(reports.high_value_preferred_type(customer)) == [("credit_card", 2)]
    by_segment = reports.preferred_type_by_segment(customer).orderBy("customer_value_segment", "preferred_payment_type")
    assert rows(by_segment) == [(high, "credit_card", 2, 1.0), (regular, "credit_card", 2, 2 / 3), (regular, "debit_card", 1, 1 / 3)]
    by_state = reports.high_value_customers_by_state(customer).orderBy("customer_state")
    assert rows(by_state) == [("AA", 2, 1, 400.0), ("BB", 2, 1, 500.0)]
    assert [r[0] for r in reports.top_customers(customer, 2).collect()] == ["u3", "u1"]
    assert rows(reports.top_cities_by_high_value(marts.geo(), 1)) == [("BB", "beta", 2, 600.0)]


def test_high_value_flag_by_month(marts):
    got = [tuple(r) for r in reports.high_value_flag_by_month(marts.fact).collect()]
    assert got == [
        ("2018-01", 3, 1, pytest.approx(1 / 3)),
        ("2018-02", 3, 0, 0.0),
        ("2018-03", 2, 1, 0.5),
        ("unknown", 2, 1, 0.5),
    ]
