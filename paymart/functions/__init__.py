"""Column expressions shared by the marts, reports and ingest jobs."""

from paymart.functions.columns import (
    clean_text,
    clean_int,
    clean_double,
    parse_purchase_time,
    purchase_date,
    purchase_month,
    installment_group,
    at_or_above_flag,
    value_segment,
    to_cents,
    cents_to_money,
    money_sum,
    money_mean,
    safe_ratio,
)

__all__ = [
    "clean_text",
    "clean_int",
    "clean_double",
    "parse_purchase_time",
    "purchase_date",
    "purchase_month",
    "installment_group",
    "at_or_above_flag",
    "value_segment",
    "to_cents",
    "cents_to_money",
    "money_sum",
    "money_mean",
    "safe_ratio",
]
