"""Table contracts: the raw inputs the marts read and the marts they write.

Names, column order and types here are what downstream users and the
warehouse see; every mart builder selects exactly these columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Logical input name -> table name in a raw-table folder.
RAW_TABLES = {
    "customers": "customers",
    "orders": "shop_orders",
    "order_payments": "order_payments",
    "order_items": "order_items",
}

FACT_MART = "finance_order_payments_mart"
CUSTOMER_MART = "finance_customer_value_mart"
METHOD_MART = "finance_payment_method_summary"
GEO_MART = "finance_geo_payment_summary"
MART_NAMES = (FACT_MART, CUSTOMER_MART, METHOD_MART, GEO_MART)

S, I, L, D, DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FACT_SCHEMA = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_city", S),
    ("customer_state", S),
    ("order_status", S),
    ("order_purchase_date", DT),
    ("order_purchase_month", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("installment_group", S),
    ("payment_value", D),
    ("price", D),
    ("freight_value", D),
    ("total_item_value", D),
    ("total_freight_value", D),
    ("total_order_value", D),
    ("high_value_order_flag", I),
)

CUSTOMER_SCHEMA = _schema(
    ("customer_unique_id", S),
    ("customer_city", S),
    ("customer_state", S),
    ("total_payment_value", D),
    ("total_orders", L),
    ("avg_payment_value", D),
    ("preferred_payment_type", S),
    ("max_installments", I),
    ("customer_value_segment", S),
)

METHOD_SCHEMA = _schema(
    ("payment_type", S),
    ("installment_group", S),
    ("total_orders", L),
    ("total_payment_value", D),
    ("avg_payment_value", D),
    ("high_value_order_count", L),
)

GEO_SCHEMA = _schema(
    ("customer_state", S),
    ("customer_city", S),
    ("total_customers", L),
    ("total_orders", L),
    ("total_payment_value", D),
    ("avg_payment_value", D),
    ("high_value_customer_count", L),
)

MART_SCHEMAS = {
    FACT_MART: FACT_SCHEMA,
    CUSTOMER_MART: CUSTOMER_SCHEMA,
    METHOD_MART: METHOD_SCHEMA,
    GEO_MART: GEO_SCHEMA,
}

# Warehouse sort keys; marts are stored ordered by them.
SORT_KEYS = {
    FACT_MART: ("order_purchase_date", "customer_state", "payment_type", "order_id"),
    CUSTOMER_MART: ("customer_value_segment", "customer_state", "total_payment_value"),
    METHOD_MART: ("payment_type", "installment_group"),
    GEO_MART: ("customer_state", "customer_city"),
}

# Warehouse integer widths: columns stored as unsigned 32-bit and 8-bit.
UNSIGNED_32_COLUMNS = (
    "payment_sequential",
    "payment_installments",
    "total_orders",
    "max_installments",
    "total_customers",
    "high_value_order_count",
    "high_value_customer_count",
)
UNSIGNED_8_COLUMNS = ("high_value_order_flag",)
UNSIGNED_RANGES = {"unsigned_32": 4294967295, "unsigned_8": 255}


def warehouse_type(field: T.StructField) -> str:
    """The warehouse's type for a mart column."""
    if field.name in UNSIGNED_8_COLUMNS:
        return "UInt8"
    if field.dataType in (I, L):
        return "UInt32"
    return {S: "String", D: "Float64", DT: "Date"}[field.dataType]
