"""The four finance marts.

``FinanceMarts`` wires the cleaning operators, joins and aggregates into the
payment fact, customer value, payment method and regional marts. Each mart is
a lazy DataFrame; the two thresholds are evaluated once per builder (one
small job each) and then inlined as literals, so every mart built from one
builder shares them.

Join plan of the fact: customers are joined to orders, one row per order. The
payments, the largest table, then meet orders and item totals, all keyed by
``order_id``, after a single shuffle. Accounts and orders that hold a large
share of the rows are joined apart (see ``paymart.operators.skew``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.columns import (
    HIGH_VALUE,
    at_or_above_flag,
    cents_to_money,
    clean_text,
    installment_group,
    money_mean,
    money_sum,
    purchase_date,
    purchase_month,
    safe_ratio,
    to_cents,
    value_segment,
)
from paymart.operators.cleaning import clean_customers, clean_orders, order_item_totals, paid_payments
from paymart.operators.preference import preferred_payment_type, spend_by_customer_type
from paymart.operators.quantiles import DEFAULT_ACCURACY, Threshold, approx_threshold, exact_threshold
from paymart.operators.skew import hot_keys, join_unique
from paymart.schemas import (
    CUSTOMER_MART,
    CUSTOMER_SCHEMA,
    FACT_MART,
    FACT_SCHEMA,
    GEO_MART,
    GEO_SCHEMA,
    METHOD_MART,
    METHOD_SCHEMA,
)
from paymart.session import shared
from paymart.sources.raw import RawInputs

PERSON_KEY = ("customer_unique_id", "customer_city", "customer_state")
# What the customer and regional marts read of the fact.
PERSON_PAYMENT_COLUMNS = (*PERSON_KEY, "order_id", "payment_type", "payment_installments", "payment_value")


def conform(df: DataFrame, schema) -> DataFrame:
    """Select a contract's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def non_blank(column: str):
    c = F.col(column)
    return c.isNotNull() & (c != F.lit(""))


class FinanceMarts:
    """Builder for the finance marts over one snapshot of the raw tables.

    What several marts read is written to the session's checkpoint folder once;
    with ``share=False``, or without such a folder, each reader computes it.
    ``exact=True`` uses exact 80th-percentile thresholds (distributed
    selection) instead of the one-pass sketch, making every column a function
    of the input alone. Thresholds may also be passed in, for example to
    rebuild marts with the thresholds of an earlier run.
    """

    def __init__(
        self,
        inputs: RawInputs | None,
        *,
        exact: bool = False,
        quantile: float = 0.8,
        accuracy: int = DEFAULT_ACCURACY,
        payment_threshold: Threshold | None = None,
        customer_threshold: Threshold | None = None,
        fact: DataFrame | None = None,
        customer: DataFrame | None = None,
        skew_partitions: int | None = None,
        share: bool = True,
    ):
        self.inputs = inputs
        self.exact = exact
        self.quantile = quantile
        self.accuracy = accuracy
        self._skew_partitions = skew_partitions
        self._share = share
        if payment_threshold is not None:
            self.__dict__["payment_threshold"] = payment_threshold
        if customer_threshold is not None:
            self.__dict__["customer_threshold"] = customer_threshold
        self._fact_given = fact is not None
        self._customer_given = customer is not None
        if customer is not None:
            self.__dict__["customer"] = customer
        if fact is not None:
            self.__dict__["fact"] = fact

    @classmethod
    def load(cls, spark: SparkSession, root: str, **kwargs) -> "FinanceMarts":
        return cls(RawInputs.load(spark, root), **kwargs)

    @classmethod
    def from_clean(
        cls,
        *,
        payments: DataFrame,
        orders: DataFrame,
        customers: DataFrame,
        item_totals: DataFrame,
        **kwargs,
    ) -> "FinanceMarts":
        """A builder over already cleaned inputs (for example ones kept current by
        streams): paid payments, one row per order id with its purchase text,
        one row per customer id, and item totals per order id."""
        builder = cls(None, **kwargs)
        builder.__dict__.update(payments=payments, orders=orders, customers=customers, item_totals=item_totals)
        return builder

    # -- thresholds ---------------------------------------------------------

    def _threshold(self, df: DataFrame, column: str) -> Threshold:
        if self.exact:
            return exact_threshold(df, column, self.quantile, accuracy=self.accuracy)
        return approx_threshold(df, column, self.quantile, self.accuracy)

    @cached_property
    def payment_threshold(self) -> Threshold:
        """80th percentile of payment value over the fact rows.

        Fact rows are exactly the payments with an order id (every join is a
        many-to-one left join), so this scans two payment columns only.
        """
        return self._threshold(self.payments, "payment_value")

    @cached_property
    def customer_threshold(self) -> Threshold:
        """80th percentile of the customer rows' total payment value."""
        return self._threshold(self.customer_totals, "total_payment_value")

    @property
    def skew_partitions(self) -> int:
        """Partitions a hot key is measured against (default: the session's
        shuffle partitions)."""
        if self._skew_partitions:
            return self._skew_partitions
        return int(self.orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # -- cleaned inputs -----------------------------------------------------

    @cached_property
    def payments(self) -> DataFrame:
        return paid_payments(self.inputs.payments)

    @cached_property
    def orders(self) -> DataFrame:
        return clean_orders(self.inputs.orders)

    @cached_property
    def customers(self) -> DataFrame:
        return clean_customers(self.inputs.customers)

    @cached_property
    def item_totals(self) -> DataFrame:
        return order_item_totals(self.inputs.items)

    # -- fact ---------------------------------------------------------------

    @cached_property
    def placed_orders(self) -> DataFrame:
        """One row per order with the customer row of its account."""
        # Hot accounts are looked for in the raw orders when there are any, so as not to
        # wait for their de-duplication; repeated rows barely move the shares.
        found_in = self.inputs.orders if self.inputs is not None else self.orders
        accounts = found_in.select(clean_text("customer_id").alias("customer_id"))
        return join_unique(
            self.orders, [self.customers], "customer_id", hot_keys(accounts, "customer_id", self.skew_partitions)
        )

    @cached_property
    def grouped_payments(self) -> DataFrame:
        """The fact's rows with the columns that payments alone give, so without a join."""
        return self.payments.withColumn("installment_group", installment_group("payment_installments"))

    @cached_property
    def fact_base(self) -> DataFrame:
        """Payments joined to order, customer and item totals; no flag yet."""
        hot = hot_keys(self.payments, "order_id", self.skew_partitions)
        joined = join_unique(self.payments, [self.placed_orders, self.item_totals], "order_id", hot)
        item_value = F.coalesce(F.col("total_item_value"), F.lit(0.0))
        freight_value = F.coalesce(F.col("total_freight_value"), F.lit(0.0))
        return joined.select(
            "order_id",
            "customer_id",
            "customer_unique_id",
            "customer_city",
            "customer_state",
            "order_status",
            purchase_date("_purchase_text", "order_purchase_timestamp").alias("order_purchase_date"),
            purchase_month("_purchase_text", "order_purchase_timestamp").alias("order_purchase_month"),
            "payment_sequential",
            "payment_type",
            "payment_installments",
            installment_group("payment_installments").alias("installment_group"),
            "payment_value",
            item_value.alias("price"),
            freight_value.alias("freight_value"),
            item_value.alias("total_item_value"),
            freight_value.alias("total_freight_value"),
            cents_to_money(to_cents(item_value) + to_cents(freight_value)).alias("total_order_value"),
        )

    @cached_property
    def fact(self) -> DataFrame:
        """finance_order_payments_mart: one row per payment with an order id."""
        return conform(self._flagged(self.fact_base), FACT_SCHEMA)

    def _flagged(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("high_value_order_flag", at_or_above_flag("payment_value", self.payment_threshold.value))

    @cached_property
    def person_payments(self) -> DataFrame:
        """What the customer and regional marts read of the fact's rows.

        A fact given to the builder (for example one already written) is used
        as is. Otherwise these columns are written to the session's checkpoint
        folder, because customer totals, preferred types and the regional grain
        each read them and would otherwise repeat the joins.
        """
        if self._fact_given:
            return self.fact
        return self._shared(self.fact_base.select(*PERSON_PAYMENT_COLUMNS), "person_payments")

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        return shared(df, name) if self._share else df

    # -- customer value -----------------------------------------------------

    @cached_property
    def spend_by_type(self) -> DataFrame:
        return spend_by_customer_type(self.person_payments)

    @cached_property
    def preferred(self) -> DataFrame:
        return preferred_payment_type(self.spend_by_type)

    @cached_property
    def customer_totals(self) -> DataFrame:
        """Per non-blank person and location: total, orders, mean, most instalments.

        Stored: the threshold and the mart both read it, and it is the
        output of the largest aggregation after the fact itself.
        """
        totals = (
            self.person_payments.where(non_blank("customer_unique_id"))
            .groupBy(*PERSON_KEY)
            .agg(
                F.sum(to_cents("payment_value")).alias("_cents"),
                F.count(F.lit(1)).alias("_rows"),
                F.count_distinct("order_id").alias("total_orders"),
                F.max("payment_installments").alias("max_installments"),
            )
            .select(
                *PERSON_KEY,
                cents_to_money("_cents").alias("total_payment_value"),
                "total_orders",
                safe_ratio(cents_to_money("_cents"), "_rows").alias("avg_payment_value"),
                F.col("max_installments").cast("int").alias("max_installments"),
            )
        )
        return self._shared(totals, "customer_totals")

    @cached_property
    def customer(self) -> DataFrame:
        """finance_customer_value_mart: one row per person and location."""
        marked = self.customer_totals.join(self.preferred, "customer_unique_id", "left").select(
            *PERSON_KEY,
            "total_payment_value",
            "total_orders",
            "avg_payment_value",
            F.coalesce(F.col("preferred_payment_type"), F.lit("unknown")).alias("preferred_payment_type"),
            "max_installments",
            value_segment("total_payment_value", self.customer_threshold.value).alias("customer_value_segment"),
        )
        return conform(marked, CUSTOMER_SCHEMA)

    # -- payment method -----------------------------------------------------

    @cached_property
    def method(self) -> DataFrame:
        """finance_payment_method_summary: per payment type and instalment group."""
        source = self.fact if self._fact_given else self._flagged(self.grouped_payments)
        agg = source.groupBy("payment_type", "installment_group").agg(
            F.count_distinct("order_id").alias("total_orders"),
            money_sum("payment_value").alias("total_payment_value"),
            money_mean("payment_value").alias("avg_payment_value"),
            F.sum("high_value_order_flag").cast("bigint").alias("high_value_order_count"),
        )
        return conform(agg, METHOD_SCHEMA)

    # -- regional -----------------------------------------------------------

    def person_weights(self, high_value: bool = True) -> DataFrame:
        """Per person: number of customer rows and whether any is High Value.

        Taken from the customer rows' totals and the segment threshold, which
        is all the segment depends on, so the preferred-type branch of the
        customer mart is not computed for the regional mart. Without
        ``high_value`` only the locations are counted.
        """
        if self._customer_given:
            source = self.customer
            is_high = F.col("customer_value_segment") == F.lit(HIGH_VALUE)
        elif high_value:
            source = self.customer_totals
            is_high = F.col("total_payment_value") >= F.lit(float(self.customer_threshold.value))
        else:
            source = self.person_payments.where(non_blank("customer_unique_id")).select(*PERSON_KEY).distinct()
            is_high = F.lit(False)
        return source.groupBy("customer_unique_id").agg(
            F.count(F.lit(1)).alias("_locations"),
            F.max(is_high).alias("_high_value"),
        )

    def geo_grain(self, *measures: Column) -> DataFrame:
        """Fact rows with a non-blank state, reduced to (state, city, person).

        At this grain a person has one row per location, which keeps the person
        join free of skew. ``measures`` are aggregated beside value and rows.
        """
        return (
            self.person_payments.where(non_blank("customer_state"))
            .groupBy("customer_state", "customer_city", "customer_unique_id")
            .agg(F.sum(to_cents("payment_value")).alias("_cents"), F.count(F.lit(1)).alias("_rows"), *measures)
        )

    def geo(self, fan_out: bool = True, high_value: bool = True) -> DataFrame:
        """finance_geo_payment_summary: per state and city.

        With ``fan_out`` (the default) each payment counts once per customer
        row of its person, as a many-to-many join on the person would count
        it; the weight is applied arithmetically rather than by producing the
        pairs. Without it, each payment counts once. Either way a person is
        high-value when any of their customer rows is.
        """
        # Every order belongs to one person and location, so distinct orders add up across persons.
        grain = self.geo_grain(F.count_distinct("order_id").alias("_orders"))
        weighted = self._geo_weighted(grain, fan_out, high_value)
        agg = weighted.groupBy("customer_state", "customer_city").agg(
            F.count("customer_unique_id").alias("total_customers"),
            F.sum("_orders").cast("bigint").alias("total_orders"),
            F.sum("_wcents").alias("_cents"),
            F.sum("_wrows").alias("_rows"),
            F.count(F.when(F.col("_high_value"), F.col("customer_unique_id"))).alias("high_value_customer_count"),
        )
        if not high_value:
            agg = agg.withColumn("high_value_customer_count", F.lit(None).cast("bigint"))
        out = agg.select(
            "customer_state",
            "customer_city",
            "total_customers",
            "total_orders",
            cents_to_money("_cents").alias("total_payment_value"),
            safe_ratio(cents_to_money("_cents"), "_rows").alias("avg_payment_value"),
            "high_value_customer_count",
        )
        return conform(out, GEO_SCHEMA)

    def _geo_weighted(self, grain: DataFrame, fan_out: bool, high_value: bool = True) -> DataFrame:
        weights = self.person_weights(high_value)
        joined = grain.join(weights, "customer_unique_id", "left")
        k = F.coalesce(F.col("_locations"), F.lit(1)) if fan_out else F.lit(1)
        return joined.select(
            "*",
            (F.col("_cents") * k).alias("_wcents"),
            (F.col("_rows") * k).alias("_wrows"),
        ).withColumn("_high_value", F.coalesce(F.col("_high_value"), F.lit(False)))

    def geo_approx(self) -> DataFrame:
        """Regional mart with approximate distinct orders.

        One sketch per city counts the orders, so order ids are not shuffled.
        Customers are exact for free at the (state, city, person) grain. Money
        columns keep the fan-out and are exact.
        """
        city = ["customer_state", "customer_city"]
        orders = (
            self.person_payments.where(non_blank("customer_state"))
            .groupBy(*city)
            .agg(F.approx_count_distinct("order_id", 0.01).alias("approx_orders"))
        )
        weighted = self._geo_weighted(self.geo_grain(), fan_out=True, high_value=False)
        agg = weighted.groupBy(*city).agg(
            F.count("customer_unique_id").alias("approx_customers"),
            F.sum("_wcents").alias("_cents"),
            F.sum("_wrows").alias("_rows"),
        )
        return agg.join(orders, city).select(
            *city,
            F.col("approx_customers").cast("bigint"),
            F.col("approx_orders").cast("bigint"),
            cents_to_money("_cents").alias("total_payment_value"),
            safe_ratio(cents_to_money("_cents"), "_rows").alias("avg_payment_value"),
        )

    def on_stored_fact(self) -> "FinanceMarts":
        """A builder whose marts all read this one's fact, built and stored once."""
        if self._fact_given:
            return self
        return FinanceMarts(
            self.inputs,
            exact=self.exact,
            quantile=self.quantile,
            accuracy=self.accuracy,
            payment_threshold=self.payment_threshold,
            fact=self._shared(self.fact, "fact"),
        )

    def marts(self) -> dict[str, DataFrame]:
        """All four marts, built from one stored fact."""
        m = self.on_stored_fact()
        return {FACT_MART: m.fact, CUSTOMER_MART: m.customer, METHOD_MART: m.method, GEO_MART: m.geo()}
