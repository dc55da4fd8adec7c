"""Streams resume after a stop without losing or repeating rows."""

import datetime as dt
import os

from helpers import data_dir
from pyspark.sql import functions as F

from paymart import jobs
from paymart.plans import reports
from paymart.plans.marts import FinanceMarts
from paymart.streaming.epochs import committed_paths
from paymart.streaming.landing import run_landing_stream
from paymart.streaming.payments import run_monthly_totals
from paymart.streaming.running import read_totals, run_totals
from paymart.streaming.sources import table_stream


def _split_copy(spark, src_root, dst_root, table, parts):
    """Copy a table into a folder of ``parts`` files, returning the file paths."""
    df = spark.read.parquet(os.path.join(src_root, f"{table}.parquet"))
    stage = os.path.join(dst_root, "_stage", table)
    df.repartition(parts).write.parquet(stage)
    return sorted(os.path.join(stage, f) for f in os.listdir(stage) if f.endswith(".parquet"))


def _arrive(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def test_monthly_totals_resume(spark, tmp_path):
    src = data_dir("odd")
    root = str(tmp_path / "raw")
    parts = _split_copy(spark, src, root, "order_payments", 4)
    os.symlink(os.path.join(src, "shop_orders.parquet"), os.path.join(root, "shop_orders.parquet"))
    out = str(tmp_path / "totals")
    folder = os.path.join(root, "order_payments")

    _arrive(parts[:2], folder)
    first = run_monthly_totals(spark, root, out, max_files_per_trigger=1)
    _arrive(parts[2:], folder)
    second = run_monthly_totals(spark, root, out, max_files_per_trigger=1)
    again = run_monthly_totals(spark, root, out)

    batch = reports.monthly_payment_type_mix(FinanceMarts.load(spark, src).fact).drop("share_of_month")
    assert first.count() > 0
    assert second.exceptAll(batch).count() == 0 and batch.exceptAll(second).count() == 0
    assert again.exceptAll(second).count() == 0 and second.exceptAll(again).count() == 0


def test_landing_stream_takes_each_file_once(spark, tmp_path):
    src = data_dir("sf0.1")
    root = str(tmp_path / "raw")
    parts = _split_copy(spark, src, root, "landing_files", 3)
    out = str(tmp_path / "landed")
    folder = os.path.join(root, "landing_files")
    _arrive(parts[:1], folder)
    run_landing_stream(spark, root, out)
    _arrive(parts[1:], folder)
    run_landing_stream(spark, root, out)
    manifest = run_landing_stream(spark, root, out)

    files = spark.read.parquet(os.path.join(src, "landing_files.parquet"))
    assert manifest.count() == files.count()
    assert manifest.select("file_id").distinct().count() == files.count()
    total = manifest.agg({"row_count": "sum"}).first()[0]
    from paymart.sources.landing import split_files

    expected = split_files(files).selectExpr("sum(size(records))").first()[0]
    assert total == expected


def test_fact_stream_corrects_late_orders_and_items(spark, tmp_path):
    from paymart.streaming.fact import current_fact, run_fact_stream

    src = data_dir("odd")
    root = str(tmp_path / "raw")
    pay = _split_copy(spark, src, root, "order_payments", 2)
    orders = _split_copy(spark, src, root, "shop_orders", 2)
    items = _split_copy(spark, src, root, "order_items", 2)
    os.symlink(os.path.join(src, "customers.parquet"), os.path.join(root, "customers.parquet"))
    out = str(tmp_path / "fact")
    # payments arrive before any order or item, then the rest in two steps
    _arrive(pay, os.path.join(root, "order_payments"))
    _arrive(orders[:1], os.path.join(root, "shop_orders"))
    _arrive(items[:1], os.path.join(root, "order_items"))
    run_fact_stream(spark, root, out)
    _arrive(orders[1:], os.path.join(root, "shop_orders"))
    _arrive(items[1:], os.path.join(root, "order_items"))
    run_fact_stream(spark, root, out)
    customers = spark.read.parquet(os.path.join(src, "customers.parquet"))
    streamed = current_fact(spark, out, customers, exact=True)
    batch = FinanceMarts.load(spark, src, exact=True).fact
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_payment_before_its_order_moves_to_the_right_month(spark, tmp_path):
    src = data_dir("odd")
    root = str(tmp_path / "raw")
    payments = _split_copy(spark, src, root, "order_payments", 5)
    orders = _split_copy(spark, src, root, "shop_orders", 2)
    out = str(tmp_path / "totals")
    _arrive(payments, os.path.join(root, "order_payments"))
    _arrive(orders[:1], os.path.join(root, "shop_orders"))
    early = run_monthly_totals(spark, root, out, max_files_per_trigger=1).collect()
    _arrive(orders[1:], os.path.join(root, "shop_orders"))
    late = run_monthly_totals(spark, root, out)
    batch = reports.monthly_payment_type_mix(FinanceMarts.load(spark, src).fact).drop("share_of_month")
    unknown = lambda rows: sum(r["total_payments"] for r in rows if r["order_purchase_month"] == "unknown")
    assert unknown(early) > unknown(late.collect())
    assert late.exceptAll(batch).count() == 0 and batch.exceptAll(late).count() == 0


def test_readers_open_few_tables_however_many_batches_there_were(spark, tmp_path):
    root, out = str(tmp_path / "raw"), str(tmp_path / "totals")
    folder = os.path.join(root, "rows")
    for i in range(8):  # made-up rows, one file each
        spark.createDataFrame([("a", 1), (f"b{i}", i)], "k string, n bigint").coalesce(1).write.mode("append").parquet(folder)
    reduce = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    run_totals(table_stream(spark, root, "rows", 1), out, reduce, fold_every=3)
    paths = committed_paths(spark, out, "totals")
    got = {r["k"]: r["n"] for r in read_totals(spark, out, "k string, n bigint", reduce).collect()}
    assert got == {"a": 8} | {f"b{i}": i for i in range(8)}
    assert len(paths) <= 4


#: Small made-up tables.
TABLES = {
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double",
        [("o1", 1, "card", 2, 10.0), ("o1", 2, "slip", 1, 2.5), ("o2", 1, "card", 1, 4.0)],
    ),
    "shop_orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string",
        [("o1", "c1", "shipped", "2018-01-05 10:00:00"), ("o2", "c2", "shipped", "2018-02-05 10:00:00")],
    ),
    "order_items": ("order_id string, price double, freight_value double", [("o1", 9.0, 1.0), ("o1", 2.0, 0.5), ("o2", 4.0, 0.0)]),
    "customers": (
        "customer_id string, customer_unique_id string, customer_city string, customer_state string",
        [("c1", "p1", "lima", "LI"), ("c2", "p2", "cusco", "CU")],
    ),
    "landing_files": (
        "file_id bigint, path string, content binary, landed_at timestamp",
        [(i, f"drop-{i}/orders.csv", bytearray(b"order_id\n" + b"o1\n" * i), dt.datetime(2018, 1, i)) for i in (1, 2)],
    ),
    "payment_arrivals": (
        "arrival_id bigint, order_id string, payment_type string, payment_value double, paid_at timestamp, arrived_at timestamp",
        [(i, "o1", "card", 3.0, dt.datetime(2018, 1, 5), dt.datetime(2018, i, 9)) for i in (1, 2)],
    ),
}


def _folders(spark, root, *names):
    """Each table as a folder of two files, named like a single file."""
    for name in names:
        schema, rows = TABLES[name]
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(os.path.join(root, f"{name}.parquet"))
    return str(root)


def test_fact_stream_reads_folders_named_like_files(spark, tmp_path):
    root = _folders(spark, tmp_path, "order_payments", "shop_orders", "order_items", "customers")
    fact = jobs.fact_stream_build(spark, root).select("order_id", "payment_value", "customer_city", "total_item_value")
    assert sorted(map(tuple, fact.collect())) == [("o1", 2.5, "lima", 11.0), ("o1", 10.0, "lima", 11.0), ("o2", 4.0, "cusco", 4.0)]


def test_landing_stream_reads_a_folder_named_like_a_file(spark, tmp_path):
    found = jobs.landing_stream_ingest(spark, _folders(spark, tmp_path, "landing_files"))
    assert sorted(map(tuple, found.collect())) == [(1, "drop-1", "orders", 1), (2, "drop-2", "orders", 2)]


def test_month_close_reads_a_folder_named_like_a_file(spark, tmp_path):
    found = jobs.month_close_restatement(spark, _folders(spark, tmp_path, "payment_arrivals"))
    assert [tuple(r)[:5] for r in found.collect()] == [("2018-01", "card", 3.0, 3.0, 1)]


def test_monthly_totals_read_folders_named_like_files(spark, tmp_path):
    found = jobs.payment_stream_monthly_totals(spark, _folders(spark, tmp_path, "order_payments", "shop_orders"))
    assert sorted(map(tuple, found.collect())) == [("2018-01", "card", 10.0, 1), ("2018-01", "slip", 2.5, 1), ("2018-02", "card", 4.0, 1)]
