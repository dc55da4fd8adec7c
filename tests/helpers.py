"""Shared test helpers: DuckDB views over the test tables and frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("customers", "shop_orders", "order_payments", "order_items", "geolocation", "landing_files", "payment_arrivals", "order_updates", "documents")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in map(_norm, row))


def _close(a, b, rel_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_match(actual, expected, rel_tol: float = 1e-9) -> tuple[bool, str]:
    """Compare two row lists as multisets, floats within a relative tolerance."""
    if len(actual) != len(expected):
        return False, f"row count {len(actual)} != {len(expected)}"
    a_sorted = sorted((tuple(r) for r in actual), key=_sort_key)
    e_sorted = sorted((tuple(r) for r in expected), key=_sort_key)
    for i, (a, e) in enumerate(zip(a_sorted, e_sorted)):
        if len(a) != len(e) or not all(_close(x, y, rel_tol) for x, y in zip(a, e)):
            return False, f"row {i}: {a} != {e}"
    return True, ""


def assert_matches_sql(df, con, sql: str, rel_tol: float = 1e-9) -> None:
    """Assert a Spark DataFrame equals a DuckDB statement: columns and rows."""
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), f"columns {df.columns} != {rel.columns}"
    ok, msg = rows_match([tuple(r) for r in df.collect()], rel.fetchall(), rel_tol)
    assert ok, msg
