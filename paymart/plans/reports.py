"""Dashboard reports over the finance marts.

Each report is a function of mart DataFrames. Reports that need payment
detail read the fact mart; they pre-aggregate it to the grain of the join
before joining, so a person or state with a large share of payments never
sends more than a handful of rows through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.columns import (
    HIGH_VALUE,
    UNKNOWN_MONTH,
    cents_to_money,
    installment_group,
    money_mean,
    money_sum,
    safe_ratio,
    to_cents,
)
from paymart.operators.quantiles import kth_smallest, rank_of
from paymart.operators.topk import sort_by_measure, top_k
from paymart.plans.marts import PERSON_KEY, non_blank
from paymart.session import shared

CARD_TYPE = "credit_card"
NO_INSTALLMENT = "No installment"


def _cents_sum(column: str) -> F.Column:
    return F.coalesce(F.sum(to_cents(column)), F.lit(0))


# -- reports over the payment method mart -------------------------------------


def revenue_by_payment_type(method: DataFrame) -> DataFrame:
    """Total payment value per payment type, largest first."""
    out = method.groupBy("payment_type").agg(money_sum("total_payment_value").alias("total_payment_value"))
    return sort_by_measure(out, "total_payment_value", ["payment_type"])


def avg_by_installment_group(method: DataFrame) -> DataFrame:
    """Plain mean of the stored per-type means for each instalment group."""
    out = method.groupBy("installment_group").agg(F.avg("avg_payment_value").alias("avg_payment_value"))
    return sort_by_measure(out, "avg_payment_value", ["installment_group"])


# -- reports over the fact mart ------------------------------------------------


def avg_by_installment_group_weighted(fact: DataFrame) -> DataFrame:
    """Mean payment per instalment group over payment rows."""
    out = fact.groupBy("installment_group").agg(
        money_mean("payment_value").alias("avg_payment_value"),
        F.count(F.lit(1)).alias("total_payments"),
    )
    return sort_by_measure(out, "avg_payment_value", ["installment_group"])


def avg_by_payment_type(fact: DataFrame) -> DataFrame:
    """Mean payment per payment type over payment rows, largest first."""
    out = fact.groupBy("payment_type").agg(
        money_mean("payment_value").alias("avg_payment_value"),
        F.count(F.lit(1)).alias("total_payments"),
    )
    return sort_by_measure(out, "avg_payment_value", ["payment_type"])


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Value, distinct orders and value per order per purchase month; 'unknown' last."""
    out = fact.groupBy("order_purchase_month").agg(
        money_sum("payment_value").alias("total_payment_value"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    out = out.withColumn("value_per_order", safe_ratio("total_payment_value", "total_orders"))
    return out.orderBy((F.col("order_purchase_month") == F.lit(UNKNOWN_MONTH)).asc(), "order_purchase_month")


def high_value_flag_by_month(fact: DataFrame) -> DataFrame:
    """Payments, high-value payments and their share per purchase month."""
    out = fact.groupBy("order_purchase_month").agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.sum("high_value_order_flag").cast("bigint").alias("high_value_payments"),
    )
    out = out.withColumn("high_value_share", safe_ratio("high_value_payments", "total_payments"))
    return out.orderBy((F.col("order_purchase_month") == F.lit(UNKNOWN_MONTH)).asc(), "order_purchase_month")


def card_installment_impact(fact: DataFrame, card_type: str = CARD_TYPE) -> DataFrame:
    """Card payments per instalment group, with the mean relative to paying at once.

    The baseline is a scalar subquery over the grouped result itself, so the
    fact is aggregated once and the subquery reuses that exchange.
    """
    card = fact.where(F.col("payment_type") == F.lit(card_type))
    out = card.groupBy("installment_group").agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum("payment_value").alias("total_payment_value"),
        money_mean("payment_value").alias("avg_payment_value"),
    )
    baseline = out.where(F.col("installment_group") == F.lit(NO_INSTALLMENT)).select("avg_payment_value")
    out = out.withColumn("ratio_to_no_installment", safe_ratio("avg_payment_value", baseline.scalar()))
    return out.orderBy("installment_group")


def executive_kpis(fact: DataFrame, customer: DataFrame, card_type: str = CARD_TYPE) -> DataFrame:
    """Total paid, mean payment, high-value customer rows and card share of revenue."""
    high_value = customer.where(F.col("customer_value_segment") == F.lit(HIGH_VALUE)).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = fact.agg(
        _cents_sum("payment_value").alias("_cents"),
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("payment_type") == F.lit(card_type), to_cents("payment_value"))), F.lit(0)).alias(
            "_card"
        ),
    )
    return totals.select(
        cents_to_money("_cents").alias("total_payment_value"),
        safe_ratio(cents_to_money("_cents"), "_rows").alias("avg_payment_value"),
        high_value.scalar().alias("high_value_customers"),
        safe_ratio(F.col("_card") * F.lit(100), "_cents").alias("credit_card_share_pct"),
    )


def state_payment_profile(fact: DataFrame, card_type: str = CARD_TYPE) -> DataFrame:
    """Per state: value, mean payment, card share and instalment share of card value."""
    is_card = F.col("payment_type") == F.lit(card_type)
    out = (
        fact.where(non_blank("customer_state"))
        .groupBy("customer_state")
        .agg(
            _cents_sum("payment_value").alias("_cents"),
            F.count(F.lit(1)).alias("_rows"),
            F.coalesce(F.sum(F.when(is_card, to_cents("payment_value"))), F.lit(0)).alias("_card"),
            F.coalesce(
                F.sum(F.when(is_card & (F.col("payment_installments") >= 2), to_cents("payment_value"))), F.lit(0)
            ).alias("_card_inst"),
        )
    )
    return out.select(
        "customer_state",
        cents_to_money("_cents").alias("total_payment_value"),
        safe_ratio(cents_to_money("_cents"), "_rows").alias("avg_payment_value"),
        safe_ratio(F.col("_card") * F.lit(100), "_cents").alias("credit_card_share_pct"),
        safe_ratio(F.col("_card_inst") * F.lit(100), "_card").alias("card_installment_share_pct"),
    )


def monthly_payment_type_mix(fact: DataFrame) -> DataFrame:
    """Per month and payment type: value, payments and share of the month's value."""
    out = fact.groupBy("order_purchase_month", "payment_type").agg(
        _cents_sum("payment_value").alias("_cents"),
        F.count(F.lit(1)).alias("total_payments"),
    )
    month = Window.partitionBy("order_purchase_month")
    return out.select(
        "order_purchase_month",
        "payment_type",
        cents_to_money("_cents").alias("total_payment_value"),
        "total_payments",
        safe_ratio("_cents", F.sum("_cents").over(month)).alias("share_of_month"),
    )


def payment_preference_by_state(fact: DataFrame) -> DataFrame:
    """Per state and payment type: value, share of the state and rank in the state."""
    out = (
        fact.where(non_blank("customer_state"))
        .groupBy("customer_state", "payment_type")
        .agg(_cents_sum("payment_value").alias("_cents"))
    )
    state = Window.partitionBy("customer_state")
    ranked = state.orderBy(F.desc("_cents"), F.asc("payment_type"))
    return out.select(
        "customer_state",
        "payment_type",
        cents_to_money("_cents").alias("total_payment_value"),
        safe_ratio("_cents", F.sum("_cents").over(state)).alias("share_of_state"),
        F.row_number().over(ranked).alias("rank_in_state"),
    )


def orders_without_items(fact: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Paid orders with no item rows: month, payments and value per order.

    The fact is reduced to one row per order before the anti-join, and both
    sides are then partitioned by order id, so the join adds no shuffle.
    """
    per_order = fact.groupBy("order_id").agg(
        F.min("order_purchase_month").alias("order_purchase_month"),
        F.count(F.lit(1)).alias("total_payments"),
        money_sum("payment_value").alias("total_payment_value"),
    )
    return per_order.join(item_totals.select("order_id"), "order_id", "left_anti")


def order_payment_reconciliation(fact: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Per paid order: amount paid, item plus freight value, difference, has items."""
    per_order = fact.groupBy("order_id").agg(
        _cents_sum("payment_value").alias("_paid"),
        F.max(to_cents("total_order_value")).alias("_order"),
    )
    has_items = item_totals.select("order_id", F.lit(True).alias("_has"))
    return per_order.join(has_items, "order_id", "left").select(
        "order_id",
        cents_to_money("_paid").alias("total_paid"),
        cents_to_money("_order").alias("total_order_value"),
        cents_to_money(F.col("_paid") - F.col("_order")).alias("difference"),
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_items"),
    )


# -- reports over the customer value mart --------------------------------------


def segment_contribution(customer: DataFrame) -> DataFrame:
    """Per segment: customer rows, total value and plain mean of the row means."""
    out = customer.groupBy("customer_value_segment").agg(
        F.count(F.lit(1)).alias("total_customers"),
        money_sum("total_payment_value").alias("total_payment_value"),
        F.avg("avg_payment_value").alias("avg_payment_value"),
    )
    return sort_by_measure(out, "total_payment_value", ["customer_value_segment"])


def _fact_by_person(fact: DataFrame, *extra: str) -> DataFrame:
    """Fact rows with a non-blank person reduced to (person, city, state, *extra)."""
    return (
        fact.where(non_blank("customer_unique_id"))
        .groupBy(*PERSON_KEY, *extra)
        .agg(_cents_sum("payment_value").alias("_cents"), F.count(F.lit(1)).alias("_rows"))
    )


def segment_contribution_weighted(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Per segment: customer rows, total and mean recomputed over payment rows."""
    joined = _fact_by_person(fact).join(customer.select(*PERSON_KEY, "customer_value_segment"), list(PERSON_KEY))
    out = joined.groupBy("customer_value_segment").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("_cents").alias("_cents"),
        F.sum("_rows").alias("_rows"),
    )
    out = out.select(
        "customer_value_segment",
        "total_customers",
        cents_to_money("_cents").alias("total_payment_value"),
        safe_ratio(cents_to_money("_cents"), "_rows").alias("avg_payment_value"),
    )
    return sort_by_measure(out, "total_payment_value", ["customer_value_segment"])


def segment_payment_mix(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Per segment and payment type: payments, value, mean and share of the segment."""
    joined = _fact_by_person(fact, "payment_type").join(
        customer.select(*PERSON_KEY, "customer_value_segment"), list(PERSON_KEY)
    )
    out = joined.groupBy("customer_value_segment", "payment_type").agg(
        F.sum("_rows").alias("total_payments"),
        F.sum("_cents").alias("_cents"),
    )
    segment = Window.partitionBy("customer_value_segment")
    return out.select(
        "customer_value_segment",
        "payment_type",
        "total_payments",
        cents_to_money("_cents").alias("total_payment_value"),
        safe_ratio(cents_to_money("_cents"), "total_payments").alias("avg_payment_value"),
        safe_ratio("_cents", F.sum("_cents").over(segment)).alias("share_of_segment"),
    )


def high_value_preferred_type(customer: DataFrame) -> DataFrame:
    """High-value customer rows per preferred payment type, largest first."""
    out = (
        customer.where(F.col("customer_value_segment") == F.lit(HIGH_VALUE))
        .groupBy("preferred_payment_type")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return sort_by_measure(out, "customers", ["preferred_payment_type"])


def preferred_type_by_segment(customer: DataFrame) -> DataFrame:
    """Customer rows per segment and preferred type, with the share of the segment."""
    out = customer.groupBy("customer_value_segment", "preferred_payment_type").agg(
        F.count(F.lit(1)).alias("customers")
    )
    segment = Window.partitionBy("customer_value_segment")
    return out.withColumn("share_of_segment", safe_ratio("customers", F.sum("customers").over(segment)))


def top_customers(customer: DataFrame, k: int = 10) -> DataFrame:
    """The k customer rows with the largest total payment value."""
    return top_k(customer, "total_payment_value", k, list(PERSON_KEY))


def persons_multi_location(customer: DataFrame) -> DataFrame:
    """Persons with two or more customer rows: locations, states and total."""
    out = customer.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.count_distinct("customer_state").alias("n_states"),
        money_sum("total_payment_value").alias("total_payment_value"),
    )
    return out.where(F.col("n_locations") >= 2)


def high_value_customers_by_state(customer: DataFrame) -> DataFrame:
    """Per state: distinct persons, distinct high-value persons and their value.

    Customer rows are first reduced to one row per (state, person), so both
    distinct counts become plain counts and no row expansion is needed.
    """
    hv = F.col("customer_value_segment") == F.lit(HIGH_VALUE)
    per_person = (
        customer.where(F.col("customer_state") != F.lit(""))
        .groupBy("customer_state", "customer_unique_id")
        .agg(
            F.max(hv).alias("_hv"),
            F.coalesce(F.sum(F.when(hv, to_cents("total_payment_value"))), F.lit(0)).alias("_hv_cents"),
        )
    )
    return per_person.groupBy("customer_state").agg(
        F.count("customer_unique_id").alias("customers"),
        F.count(F.when(F.col("_hv"), F.col("customer_unique_id"))).alias("high_value_customers"),
        cents_to_money(F.sum("_hv_cents")).alias("high_value_payment_value"),
    )


# -- reports over the regional mart --------------------------------------------


def top_states(geo: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the largest total payment value."""
    out = geo.groupBy("customer_state").agg(money_sum("total_payment_value").alias("total_payment_value"))
    return top_k(out, "total_payment_value", k, ["customer_state"])


def top_cities_by_high_value(geo: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the most high-value customers, with their totals."""
    out = geo.select("customer_state", "customer_city", "high_value_customer_count", "total_payment_value")
    return top_k(out, "high_value_customer_count", k, ["customer_state", "customer_city"])


def top_cities_by_value(geo: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the largest total payment value."""
    out = geo.select("customer_state", "customer_city", "total_payment_value")
    return top_k(out, "total_payment_value", k, ["customer_state", "customer_city"])


def regional_opportunity(geo: DataFrame) -> DataFrame:
    """Regional mart columns plus revenue per customer."""
    return geo.select(
        "customer_state",
        "customer_city",
        "total_customers",
        "total_orders",
        "total_payment_value",
        "avg_payment_value",
        safe_ratio("total_payment_value", "total_customers").alias("revenue_per_customer"),
    )


def underoptimized_regions(
    geo: DataFrame,
    min_customers: float | None = None,
    max_avg_payment: float | None = None,
    quantile: float = 0.5,
) -> DataFrame:
    """Cities with at least ``min_customers`` customers and a mean payment below
    ``max_avg_payment``. By default both cut-offs are the regional medians: the
    values at rank ceil(0.5 g) of the g mart rows, found by exact selection.
    """
    if min_customers is None or max_avg_payment is None:
        geo = shared(geo, "regional_mart")
        g = geo.count()
        if g == 0:
            return geo.select(
                "customer_state", "customer_city", "total_customers", "avg_payment_value", "total_payment_value"
            )
        rank = rank_of(quantile, g)
        if min_customers is None:
            min_customers = kth_smallest(geo.select(F.col("total_customers").cast("double").alias("v")), "v", rank, g)
        if max_avg_payment is None:
            max_avg_payment = kth_smallest(geo.select(F.col("avg_payment_value").alias("v")), "v", rank, g)
    return geo.where(
        (F.col("total_customers") >= F.lit(min_customers)) & (F.col("avg_payment_value") < F.lit(max_avg_payment))
    ).select("customer_state", "customer_city", "total_customers", "avg_payment_value", "total_payment_value")


# -- further payment and data-quality reports -----------------------------------

VOUCHER_TYPE = "voucher"
# Accented Latin letters and their plain forms, folded when comparing city names.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñýÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuucnyAAAAAAEEEEIIIIOOOOOUUUUCNY"


def split_payment_orders(fact: DataFrame, voucher_type: str = VOUCHER_TYPE) -> DataFrame:
    """Orders by number of payment rows and voucher use: orders, value, voucher share.

    Shows how card or slip payments combine with vouchers in split orders.
    The fact is first reduced to one row per order.
    """
    is_voucher = F.col("payment_type") == F.lit(voucher_type)
    per_order = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments_per_order"),
        _cents_sum("payment_value").alias("_cents"),
        F.coalesce(F.sum(F.when(is_voucher, to_cents("payment_value"))), F.lit(0)).alias("_voucher"),
        F.max(is_voucher).alias("uses_voucher"),
    )
    out = per_order.groupBy("payments_per_order", "uses_voucher").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_cents").alias("_cents"),
        F.sum("_voucher").alias("_voucher"),
    )
    return out.select(
        "payments_per_order",
        "uses_voucher",
        "orders",
        cents_to_money("_cents").alias("total_payment_value"),
        cents_to_money("_voucher").alias("voucher_value"),
        safe_ratio("_voucher", "_cents").alias("voucher_share"),
    ).orderBy("payments_per_order", "uses_voucher")


def installment_interest(fact: DataFrame, card_type: str = CARD_TYPE) -> DataFrame:
    """Excess paid over item plus freight value, per instalment group of card-only orders.

    Card payments in instalments may carry interest, so an order paid only by
    card can exceed its item total. Orders without items are left out (their
    order value is unknown). The group is that of the order's largest
    instalment count.
    """
    per_order = fact.groupBy("order_id").agg(
        F.min(F.col("payment_type") == F.lit(card_type)).alias("_card_only"),
        F.max("payment_installments").alias("_installments"),
        _cents_sum("payment_value").alias("_paid"),
        F.max(to_cents("total_order_value")).alias("_order"),
    )
    card_orders = per_order.where(F.col("_card_only") & (F.col("_order") > 0))
    out = card_orders.groupBy(installment_group("_installments").alias("installment_group")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_paid") > F.col("_order")).alias("overpaid_orders"),
        F.sum(F.col("_paid") - F.col("_order")).alias("_excess"),
        F.sum("_order").alias("_order_cents"),
    )
    return out.select(
        "installment_group",
        "orders",
        "overpaid_orders",
        safe_ratio(cents_to_money("_excess"), "orders").alias("avg_excess_per_order"),
        safe_ratio(F.col("_excess") * F.lit(100), "_order_cents").alias("excess_pct_of_order_value"),
    ).orderBy("installment_group")


def folded_city(city: str = "customer_city") -> F.Column:
    """City text folded for comparison: accents and combining marks removed,
    lower case, surrounding and repeated spaces dropped."""
    c = F.translate(F.col(city), ACCENTED, UNACCENTED)
    c = F.regexp_replace(c, r"\p{M}", "")
    c = F.regexp_replace(F.lower(c), r"\s+", " ")
    return F.trim(c)


def city_spelling_variants(customers: DataFrame) -> DataFrame:
    """Cities typed several ways: per state and folded name, the spellings and accounts.

    Customer and regional marts compare city text exactly, so each spelling
    is its own group; this lists the folded names with two or more spellings.
    Reads the cleaned customers (one row per account).
    """
    named = customers.where(F.col("customer_city") != F.lit("")).select(
        "customer_state", folded_city().alias("city"), "customer_city"
    )
    per_spelling = named.groupBy("customer_state", "city", "customer_city").agg(F.count(F.lit(1)).alias("_n"))
    out = per_spelling.groupBy("customer_state", "city").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_n").alias("accounts"),
        F.max_by("customer_city", F.struct(F.col("_n"), F.col("customer_city"))).alias("most_common_spelling"),
    )
    return out.where(F.col("spellings") >= 2)
