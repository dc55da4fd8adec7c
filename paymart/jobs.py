"""Runnable jobs: each takes a session and a raw-table folder, returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each opens the raw
tables under ``root`` (failing on an absent one), builds what it needs with
``FinanceMarts`` and returns a lazy result; only thresholds are evaluated
while building.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymart.operators import cleaning
from paymart.operators.preference import preferred_payment_type as _preferred
from paymart.operators.preference import spend_by_customer_type as _spend
from paymart.operators.quantiles import approx_quantile_frame
from paymart.plans import months, reports
from paymart.plans.marts import FinanceMarts
from paymart.sources.raw import RawInputs, raw_table_counts


def _marts(spark: SparkSession, root: str, exact: bool = False, share: bool = True) -> FinanceMarts:
    return FinanceMarts.load(spark, root, exact=exact, share=share)


# -- cleaning and building blocks -------------------------------------------------


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_customers(RawInputs.load(spark, root).customers)


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_orders(RawInputs.load(spark, root).orders).drop("_purchase_text")


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_payments(RawInputs.load(spark, root).payments)


def order_item_totals(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.order_item_totals(RawInputs.load(spark, root).items)


def payment_p80(spark: SparkSession, root: str) -> DataFrame:
    m = _marts(spark, root)
    return approx_quantile_frame(m.payments, "payment_value", m.quantile, m.accuracy)


def payment_p80_exact(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root, exact=True).payment_threshold.to_frame(spark)


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root, share=False).customer_totals


def customer_p80(spark: SparkSession, root: str) -> DataFrame:
    m = _marts(spark, root, share=False)
    return approx_quantile_frame(m.customer_totals, "total_payment_value", m.quantile, m.accuracy)


def customer_p80_exact(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root, exact=True).customer_threshold.to_frame(spark)


def spend_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    return _spend(_marts(spark, root).fact_base)


def preferred_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return _preferred(_spend(_marts(spark, root).fact_base))


def raw_tables_scan(spark: SparkSession, root: str) -> DataFrame:
    return raw_table_counts(spark, root)


# -- marts ---------------------------------------------------------------------------


def _written(spark: SparkSession, df: DataFrame, name: str, out_root: str | None) -> DataFrame:
    """Write one mart, clustered by its sort key, as a new committed version
    (replacing the previous one for readers) and return it read back."""
    from paymart.schemas import SORT_KEYS
    from paymart.session import work_dir
    from paymart.sinks import versioned
    from paymart.sinks.clustered import cluster_by

    out_root = out_root or work_dir(spark, "marts")
    run_id = versioned.new_run_id()
    path = versioned.write_version(cluster_by(df, SORT_KEYS[name]), out_root, name, run_id)
    written = spark.read.parquet(path)
    versioned.commit(spark, out_root, run_id, {name: written.count()})
    return written


def mart_order_payments(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Build the payment fact, write it as Parquet and return the written mart."""
    from paymart.schemas import FACT_MART

    return _written(spark, _marts(spark, root).fact, FACT_MART, out_root)


def mart_order_payments_exact(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root, exact=True).fact


def mart_customer_value(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Build the customer value mart, write it as Parquet and return the written mart."""
    from paymart.schemas import CUSTOMER_MART

    m = _marts(spark, root)
    written = _written(spark, m.customer, CUSTOMER_MART, out_root)
    return written


def mart_customer_value_exact(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root, exact=True).customer


def mart_payment_method(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Build the payment method mart, write it as Parquet and return the written mart."""
    from paymart.schemas import METHOD_MART

    return _written(spark, _marts(spark, root).method, METHOD_MART, out_root)


def mart_payment_method_exact(spark: SparkSession, root: str) -> DataFrame:
    """The payment method mart with the exact payment threshold."""
    return _marts(spark, root, exact=True).method


def mart_geo_payments_exact(spark: SparkSession, root: str) -> DataFrame:
    """The regional mart (fan-out kept) with the exact segment threshold."""
    return _marts(spark, root, exact=True).geo(fan_out=True)


def mart_geo_payments(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Build the regional mart (fan-out kept), write it as Parquet and return the written mart."""
    from paymart.schemas import GEO_MART

    m = _marts(spark, root)
    written = _written(spark, m.geo(fan_out=True), GEO_MART, out_root)
    return written


def mart_geo_payments_per_person(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).geo(fan_out=False)


def geo_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).geo_approx()


# -- reports -------------------------------------------------------------------------


def revenue_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_payment_type(_marts(spark, root).method)


def avg_by_installment_group(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_by_installment_group(_marts(spark, root).method)


def avg_by_installment_group_weighted(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_by_installment_group_weighted(_marts(spark, root).grouped_payments)


def avg_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_by_payment_type(_marts(spark, root).grouped_payments)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trend(_marts(spark, root).fact_base)


def high_value_flag_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.high_value_flag_by_month(_marts(spark, root).fact)


def card_installment_impact(spark: SparkSession, root: str) -> DataFrame:
    return reports.card_installment_impact(_marts(spark, root).grouped_payments)


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    m = _marts(spark, root)
    return reports.executive_kpis(m.person_payments, m.customer)


def state_payment_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_payment_profile(_marts(spark, root).fact_base)


def monthly_payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_payment_type_mix(_marts(spark, root).fact_base)


def payment_preference_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_preference_by_state(_marts(spark, root).fact_base)


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    m = _marts(spark, root)
    return reports.orders_without_items(m.fact_base, m.item_totals)


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    m = _marts(spark, root)
    return reports.order_payment_reconciliation(m.fact_base, m.item_totals)


def segment_contribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_contribution(_marts(spark, root).customer)


def segment_contribution_weighted(spark: SparkSession, root: str) -> DataFrame:
    m = _marts(spark, root)
    return reports.segment_contribution_weighted(m.person_payments, m.customer)


def segment_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    m = _marts(spark, root)
    return reports.segment_payment_mix(m.person_payments, m.customer)


def high_value_preferred_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.high_value_preferred_type(_marts(spark, root).customer)


def preferred_type_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return reports.preferred_type_by_segment(_marts(spark, root).customer)


def top_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_customers(_marts(spark, root).customer, k)


def persons_multi_location(spark: SparkSession, root: str) -> DataFrame:
    return reports.persons_multi_location(_marts(spark, root).customer)


def high_value_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.high_value_customers_by_state(_marts(spark, root).customer)


def top_states(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_states(_marts(spark, root).geo(high_value=False), k)


def top_cities_by_high_value(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_cities_by_high_value(_marts(spark, root).geo(), k)


def top_cities_by_value(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_cities_by_value(_marts(spark, root).geo(high_value=False), k)


def regional_opportunity(spark: SparkSession, root: str) -> DataFrame:
    return reports.regional_opportunity(_marts(spark, root).geo(high_value=False))


def underoptimized_regions(spark: SparkSession, root: str) -> DataFrame:
    return reports.underoptimized_regions(_marts(spark, root).geo(high_value=False))


# -- landed CSV files ----------------------------------------------------------------


def _landing(spark: SparkSession, root: str) -> DataFrame:
    from paymart.sources.raw import read_raw_table

    return read_raw_table(spark, root, "landing_files")


def csv_encoding_fallback(spark: SparkSession, root: str) -> DataFrame:
    from paymart.sources.landing import file_encodings

    return file_encodings(_landing(spark, root))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    from paymart.sources.landing import header_names

    return header_names(_landing(spark, root))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    from paymart.sources.landing import payment_rows

    return payment_rows(_landing(spark, root))


def landing_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Land complete drops under ``out_root`` (default: a new folder below the
    session's checkpoint folder) and return the per-drop report."""
    from paymart.session import work_dir
    from paymart.sources.landing import ingest_landing

    return ingest_landing(spark, _landing(spark, root), out_root or work_dir(spark, "landing"))


# -- refresh, checks and sinks -------------------------------------------------------


def _refreshed(spark: SparkSession, root: str, out_root: str | None = None, warehouse_url: str | None = None):
    from paymart.plans.refresh import build_and_publish
    from paymart.session import work_dir

    return build_and_publish(spark, root, out_root or work_dir(spark, "marts"), warehouse_url=warehouse_url)


def _local_warehouse_url() -> str:
    """A Derby database held in memory by this application's JVM; no server,
    visible only to this application."""
    import uuid

    return f"jdbc:derby:memory:paymart_{uuid.uuid4().hex[:12]};create=true"


def finance_refresh(
    spark: SparkSession, root: str, out_root: str | None = None, warehouse_url: str | None = None
) -> DataFrame:
    """Build, check, write and commit the four marts, reload the warehouse
    (by default a local in-memory one) and report rows per mart."""
    return _refreshed(spark, root, out_root, warehouse_url or _local_warehouse_url()).counts_frame(spark)


def landing_to_marts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Take the delivered CSV drops to the four committed marts; rows and value per mart."""
    from paymart.plans.refresh import refresh_from_landing
    from paymart.session import work_dir

    base = (out_root or work_dir(spark, "landing_to_marts")).rstrip("/")
    return refresh_from_landing(spark, _landing(spark, root), f"{base}/landed", f"{base}/marts")


def order_update_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Update the four marts with the order versions delivered after the export; returns the fact."""
    from paymart.plans.order_updates import UpdatedMarts
    from paymart.schemas import FACT_MART
    from paymart.session import work_dir
    from paymart.sources.raw import read_raw_table

    kept = UpdatedMarts(spark, RawInputs.load(spark, root), out_root or work_dir(spark, "updated_marts"))
    kept.update(read_raw_table(spark, root, "order_updates"))
    return kept.marts()[FACT_MART]


def mart_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per built mart, without judging them."""
    from paymart.plans import checks

    return checks.mart_row_counts(_marts(spark, root).marts())


def marts_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Rows per built mart and ok flags; raises naming any empty mart."""
    from paymart.plans import checks

    counts = checks.marts_non_empty(_marts(spark, root).marts())
    checks.assert_non_empty(counts)
    return counts


def contract_violations(spark: SparkSession, root: str) -> DataFrame:
    from paymart.plans import checks

    return checks.contract_violations(_marts(spark, root).marts())


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    from paymart.plans import checks

    m = _marts(spark, root).on_stored_fact()
    return checks.mart_reconciliation(m.inputs.payments, m.fact, m.method, m.customer, m.geo(fan_out=False))


def clustered_write(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the marts ordered by their sort keys; return the fact read back."""
    from paymart.schemas import FACT_MART

    result = _refreshed(spark, root, out_root)
    return result.read(spark, FACT_MART)


def publish_marts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Refresh the marts and register them as tables by name."""
    from paymart.sinks.catalog import publish

    result = _refreshed(spark, root, out_root)
    return publish(spark, result.out_root)


def warehouse_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Refresh the marts, publish them as lasting tables and describe every column."""
    from paymart.sinks.catalog import describe_tables, publish

    result = _refreshed(spark, root, out_root)
    publish(spark, result.out_root)
    return describe_tables(spark)


def warehouse_refresh(
    spark: SparkSession,
    root: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Reload one warehouse table per mart and count the rows read back.

    Without a URL this uses a Derby database held in memory by the Spark
    driver's JVM (visible only to this application), which suits local runs.
    """
    from paymart.plans.refresh import checked_reload

    return checked_reload(spark, _marts(spark, root).marts(), url or _local_warehouse_url(), properties)


# -- streaming -----------------------------------------------------------------------


def payment_stream_monthly_totals(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream payments into monthly totals per type; resumes from ``out_root``."""
    from paymart.session import work_dir
    from paymart.streaming.payments import run_monthly_totals

    return run_monthly_totals(spark, root, out_root or work_dir(spark, "payment_stream"))


def month_close_restatement(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream payment reports into value at month close and value that came later."""
    from paymart.session import work_dir
    from paymart.streaming.payments import run_month_close

    return run_month_close(spark, root, out_root or work_dir(spark, "month_close"))


def landing_stream_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream landed files into raw tables; resumes from ``out_root``."""
    from paymart.session import work_dir
    from paymart.streaming.landing import run_landing_stream

    return run_landing_stream(spark, root, out_root or work_dir(spark, "landing_stream"))


def fact_stream_build(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Maintain the fact from payment, order and item streams; return it as of now."""
    from paymart.session import work_dir
    from paymart.streaming.fact import build_fact_stream

    return build_fact_stream(spark, root, out_root or work_dir(spark, "fact_stream"))


# -- further reports -----------------------------------------------------------------


def installment_cash_schedule(spark: SparkSession, root: str) -> DataFrame:
    return months.installment_cash_schedule(_marts(spark, root).fact_base)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return months.customer_retention(_marts(spark, root).fact_base)


def payment_map(spark: SparkSession, root: str) -> DataFrame:
    """Payment value per zip prefix, with its coordinates."""
    from paymart.plans.places import payment_map as build
    from paymart.sources.raw import read_raw_table

    m = _marts(spark, root)
    return build(m.payments, m.orders, m.inputs.customers, read_raw_table(spark, root, "geolocation"))


def split_payment_orders(spark: SparkSession, root: str) -> DataFrame:
    return reports.split_payment_orders(_marts(spark, root).fact_base)


def installment_interest(spark: SparkSession, root: str) -> DataFrame:
    return reports.installment_interest(_marts(spark, root).fact_base)


def city_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_spelling_variants(_marts(spark, root).customers)


def month_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase month's value as it was known at every month's end."""
    from paymart.plans.history import month_value_history as build
    from paymart.sources.raw import read_raw_table

    return build(*(read_raw_table(spark, root, t) for t in ("payment_arrivals", "shop_orders", "order_updates")))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Products that each customer is likely to buy next."""
    from paymart.plans.customers_together import product_recommendations as build

    raw = RawInputs.load(spark, root)
    return build(raw.items, raw.orders, raw.customers)


def shared_customers(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of one month also buy in another, per state."""
    from paymart.plans.customers_together import shared_customers as build

    return build(_marts(spark, root).fact_base)


def month_span_summary(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Value, customers and high-value threshold of every span of months, from stored monthly summaries."""
    from paymart.plans.month_spans import month_spans, read_summaries, store_summaries
    from paymart.session import work_dir

    out_root = out_root or work_dir(spark, "month_summaries")
    store_summaries(_marts(spark, root).fact_base, out_root)
    return month_spans(read_summaries(spark, out_root))
