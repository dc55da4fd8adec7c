"""Scalar column expressions: lenient casts, calendar fields, buckets and money.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Purchase times arrive as UTC wall-clock text in exactly this layout.
PURCHASE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Fallbacks for orders without a usable purchase time.
UNKNOWN_DATE = "1970-01-01"
UNKNOWN_MONTH = "unknown"

# Instalment buckets: (largest count in the bucket, label); larger counts get
# the final label. Zero, negative and missing counts fall in the first bucket.
INSTALLMENT_BUCKETS: tuple[tuple[int, str], ...] = (
    (1, "No installment"),
    (3, "2-3 installments"),
    (6, "4-6 installments"),
)
INSTALLMENT_TOP_LABEL = "7+ installments"

HIGH_VALUE = "High Value"
REGULAR = "Regular"

# Money is summed as whole units of 10**-MONEY_SCALE (cents), which is exact
# and independent of row order and partitioning, then reported as doubles.
MONEY_SCALE = 2
_MONEY_FACTOR = 10.0**MONEY_SCALE


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Any value as text; NULL becomes ''. No trimming or case change."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def clean_int(c: ColumnOrName) -> Column:
    """An integer; NULL, unparsable text, NaN and overflow become 0.

    Text such as '3.7' goes through a double and truncates toward zero.
    """
    return F.coalesce(_col(c).try_cast("double").try_cast("int"), F.lit(0))


def clean_double(c: ColumnOrName) -> Column:
    """A double; NULL, unparsable text and NaN become 0.0."""
    return F.coalesce(F.nanvl(_col(c).try_cast("double"), F.lit(None).cast("double")), F.lit(0.0))


def parse_purchase_time(c: ColumnOrName) -> Column:
    """Text 'YYYY-MM-DD HH:MM:SS' naming a real UTC time, else NULL.

    The text is read with an explicit zero offset, so the instant does not
    depend on the session time zone. Other layouts, words, impossible dates or
    hours and year zero give NULL, never an error.
    """
    text = _col(c).cast("string")
    well_formed = text.rlike(PURCHASE_TIME_PATTERN) & (F.substring(text, 1, 4) != F.lit("0000"))
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(well_formed, parsed)


def purchase_date(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Calendar date of a valid purchase time, else 1970-01-01."""
    return F.coalesce(
        F.when(_col(parsed).isNotNull(), F.to_date(F.substring(_col(text), 1, 10))),
        F.lit(UNKNOWN_DATE).cast("date"),
    )


def purchase_month(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """'yyyy-MM' of a valid purchase time, else 'unknown'."""
    return F.coalesce(
        F.when(_col(parsed).isNotNull(), F.substring(_col(text), 1, 7)),
        F.lit(UNKNOWN_MONTH),
    )


def installment_group(
    c: ColumnOrName,
    buckets: Sequence[tuple[int, str]] = INSTALLMENT_BUCKETS,
    top_label: str = INSTALLMENT_TOP_LABEL,
) -> Column:
    """Bucket an instalment count by ascending upper bounds."""
    n = _col(c)
    expr = None
    for bound, label in buckets:
        cond = n.isNull() | (n <= bound) if expr is None else (n <= bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top_label)) if expr is not None else F.lit(top_label)


def at_or_above_flag(c: ColumnOrName, threshold: Column | float) -> Column:
    """1 when the value is at or above the threshold, else 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(_col(c) >= t, F.lit(1)).otherwise(F.lit(0))


def value_segment(c: ColumnOrName, threshold: Column | float) -> Column:
    """'High Value' at or above the threshold, else 'Regular'."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(_col(c) >= t, F.lit(HIGH_VALUE)).otherwise(F.lit(REGULAR))


def to_cents(c: ColumnOrName) -> Column:
    """A money amount as a whole number of cents (bigint); NULL stays NULL."""
    return F.round(_col(c) * F.lit(_MONEY_FACTOR)).try_cast("bigint")


def cents_to_money(c: ColumnOrName) -> Column:
    """Whole cents back to a double amount."""
    return _col(c) / F.lit(_MONEY_FACTOR)


def money_sum(c: ColumnOrName) -> Column:
    """Exact sum of a money column, as a double; 0 for no rows."""
    return cents_to_money(F.coalesce(F.sum(to_cents(c)), F.lit(0)))


def money_mean(c: ColumnOrName) -> Column:
    """Mean of a money column: exact sum divided by the row count."""
    return safe_ratio(money_sum(c), F.count(F.lit(1)))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
