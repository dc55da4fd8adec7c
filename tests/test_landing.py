"""Landed CSV files: encoding, headers, record parsing and drop ingest.

The real landing tables are checked against Python's csv module as a
brute-force reader; small made-up files cover the edge cases.
"""

import csv
import datetime as dt
import io
import os

import pytest
from helpers import data_dir, duck
from paymart.sources import landing

TOKENS = set(landing.C.MISSING_VALUE_TOKENS)


def _decode(b: bytes):
    try:
        return b.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        return b.decode("latin-1"), "ISO-8859-1"


def _as_int(v):
    return int(v) if v is not None and v.lstrip("+-").isdigit() else None


def _as_float(v):
    return float(v) if v is not None else None


def _landing_df(spark, root):
    return spark.read.parquet(os.path.join(root, "landing_files.parquet"))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_against_python_csv(spark, scale):
    root = data_dir(scale)
    files = duck(root).sql("SELECT file_id, path, content FROM landing_files").fetchall()
    df = _landing_df(spark, root)
    enc = {r.file_id: (r.encoding, r.n_chars) for r in landing.file_encodings(df).collect()}
    headers = {}
    for r in landing.header_names(df).collect():
        headers.setdefault(r.file_id, []).append((r.position, r.raw_header, r.column_name))
    payments = sorted(tuple(r) for r in landing.payment_rows(df).collect())
    expected = []
    for fid, path, content in files:
        text, encoding = _decode(bytes(content))
        assert enc[fid] == (encoding, len(text))
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        names = [h.strip().lower().replace(" ", "_").replace("-", "_") for h in records[0]]
        assert sorted(headers[fid]) == [(i + 1, h, n) for i, (h, n) in enumerate(zip(records[0], names))]
        if path.endswith("/order_payments.csv"):
            for i, rec in enumerate(records[1:], 1):
                d = {n: (None if v in TOKENS else v) for n, v in zip(names, rec)}
                as_int = _as_int
                as_float = _as_float
                expected.append(
                    (
                        fid,
                        i,
                        d.get("order_id"),
                        as_int(d.get("payment_sequential")),
                        d.get("payment_type"),
                        as_int(d.get("payment_installments")),
                        as_float(d.get("payment_value")),
                    )
                )
    assert payments == sorted(expected)


def _made_up_landing(spark, files):
    now = dt.datetime(2022, 1, 1)
    rows = [(i, path, content, now + dt.timedelta(minutes=i)) for i, (path, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id bigint, path string, content binary, landed_at timestamp")


# Made-up drops: d1 is complete, d2 lacks two required files.
PAYMENTS_CSV = (
    b'" Order ID ","PAYMENT-SEQUENTIAL",payment_type,payment_installments,payment_value\r\n'
    b'a1,1,credit_card,3,10.50\r\n'
    b'a2,NA,voucher,,n/a\r\n'
    b'"a,3",2,"bank ""slip""\r\nx",1,7\r\n'
    b"\r\n"
)
LATIN1_CSV = b"customer_id,customer_city\nc1,S\xe3o Paulo\nc2,NULL\n"
SIMPLE = b"h1,h2\n1,2\n"


def _drops(spark):
    return _made_up_landing(
        spark,
        [
            ("d1/customers.csv", LATIN1_CSV),
            ("d1/orders.csv", SIMPLE),
            ("d1/order_payments.csv", PAYMENTS_CSV),
            ("d1/order_items.csv", SIMPLE),
            ("d1/geolocation.csv", SIMPLE),
            ("d1/sellers.csv", SIMPLE),
            ("d2/customers.csv", SIMPLE),
            ("d2/orders.csv", SIMPLE),
            ("d2/order_payments.csv", SIMPLE),
        ],
    )


def test_edge_cases_of_parsing(spark):
    df = _drops(spark)
    rows = sorted(tuple(r) for r in landing.payment_rows(df.where("path LIKE 'd1/%'")).collect())
    assert rows == [
        (2, 1, "a1", 1, "credit_card", 3, 10.5),
        (2, 2, "a2", None, "voucher", None, None),
        (2, 3, "a,3", 2, 'bank "slip"\r\nx', 1, 7.0),
    ]
    enc = {r.path: r.encoding for r in landing.file_encodings(df).collect()}
    assert enc["d1/customers.csv"] == "ISO-8859-1" and enc["d1/orders.csv"] == "UTF-8"
    names = [r.column_name for r in landing.header_names(df).where("file_id = 2").orderBy("position").collect()]
    assert names == ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]


def test_header_normalization_laws(spark):
    df = _made_up_landing(spark, [("d/x.csv", b'" Zip Code-X ",a - b,"\tTab Name\t",ALREADY_done\n1,2,3,4\n')])
    got = [r.column_name for r in landing.header_names(df).orderBy("position").collect()]
    assert got == ["zip_code_x", "a___b", "tab_name", "already_done"]
    for name in got:
        assert name == name.strip().lower().replace(" ", "_").replace("-", "_")


def test_ingest_report_and_written_tables(spark, tmp_path):
    df = _drops(spark)
    report = {(r.drop, r.table_name): (r.status, r.row_count) for r in landing.ingest_report(df).collect()}
    assert len(report) == 2 * len(landing.KNOWN_FILES)
    assert report[("d1", "order_payments")] == ("written", 3)
    assert report[("d1", "sellers")] == ("written", 1)
    assert report[("d1", "products")] == ("skipped", None)
    assert report[("d2", "customers")] == ("failed", None)
    assert report[("d2", "order_items")] == ("missing", None)
    assert report[("d2", "geolocation")] == ("missing", None)

    out = str(tmp_path / "raw")
    landing.ingest_landing(spark, df, out)
    customers = landing.read_landed(spark, out, "customers")
    cities = sorted((r.drop, r.customer_city or "") for r in customers.collect())
    assert cities == [("d1", ""), ("d1", "São Paulo")]
    assert customers.where("customer_city IS NULL").count() == 1
    payments = landing.read_landed(spark, out, "order_payments")
    assert payments.count() == 3 and set(r.drop for r in payments.collect()) == {"d1"}


def test_later_runs_replace_only_their_drops(spark, tmp_path):
    out = str(tmp_path / "raw")
    first = [(f"d1/{n}.csv", SIMPLE) for n in landing.REQUIRED_FILES]
    second = [(f"d3/{n}.csv", SIMPLE) for n in landing.REQUIRED_FILES]
    landing.ingest_landing(spark, _made_up_landing(spark, first), out)
    landing.ingest_landing(spark, _made_up_landing(spark, second), out)
    # d1 delivered again with two rows instead of one
    again = [(f"d1/{n}.csv", SIMPLE + b"3,4\n") for n in landing.REQUIRED_FILES]
    landing.ingest_landing(spark, _made_up_landing(spark, again), out)
    rows = landing.read_landed(spark, out, "orders")
    assert sorted((r.drop, r.h1) for r in rows.collect()) == [("d1", "1"), ("d1", "3"), ("d3", "1")]


def test_numeric_drop_names_stay_text(spark, tmp_path):
    out = str(tmp_path / "raw")
    files = [(f"0001/{n}.csv", SIMPLE) for n in landing.REQUIRED_FILES]
    landing.ingest_landing(spark, _made_up_landing(spark, files), out)
    rows = landing.read_landed(spark, out, "orders").collect()
    assert [r.drop for r in rows] == ["0001"]


def test_missing_required_files_fail_before_any_write(spark, tmp_path):
    out = str(tmp_path / "raw")
    with pytest.raises(landing.MissingRequiredFilesError) as err:
        landing.ingest_landing(spark, _drops(spark), out, fail_on_missing=True)
    assert "d2/order_items.csv" in str(err.value) and "d2/geolocation.csv" in str(err.value)
    assert not os.path.exists(out)


def test_ingest_from_a_directory_of_csv_files(spark, tmp_path):
    drops = tmp_path / "incoming"
    for drop, names in (("d1", landing.REQUIRED_FILES), ("d2", ("customers", "orders"))):
        (drops / drop).mkdir(parents=True)
        for name in names:
            (drops / drop / f"{name}.csv").write_bytes(PAYMENTS_CSV if name == "order_payments" else LATIN1_CSV)
    out = str(tmp_path / "raw")
    landed = {(r["drop"], r["table_name"]): r["row_count"] for r in landing.ingest_directory(spark, str(drops), out, block_bytes=40).collect()}
    assert landed["d1", "order_payments"] == 3 and landed["d1", "customers"] == 2 and landed["d2", "customers"] is None
    assert sorted(r.customer_city or "" for r in landing.read_landed(spark, out, "customers").collect()) == ["", "São Paulo"]
    got = landing.read_landed(spark, out, "order_payments").select("order_id", "payment_type", "payment_value").collect()
    assert sorted(map(tuple, got))[0] == ("a,3", 'bank "slip"\r\nx', 7.0)
    files = landing.landing_from_directory(spark, str(drops))
    assert sorted(r.path for r in files.collect())[0] == "d1/customers.csv"
    report = {(r.drop, r.table_name): (r.status, r.row_count) for r in landing.ingest_report(files).collect()}
    assert report[("d1", "order_payments")] == ("written", 3)
    assert report[("d1", "customers")] == ("written", 2)
    assert report[("d2", "customers")] == ("failed", None)
    assert report[("d2", "order_items")] == ("missing", None)
    rows = landing.payment_rows(files).collect()
    assert sorted(r.order_id for r in rows) == ["a,3", "a1", "a2"]


def test_files_without_records_replace_earlier_rows(spark, tmp_path):
    out, names = str(tmp_path / "raw"), landing.REQUIRED_FILES
    drop = lambda d, first: [(f"{d}/{n}.csv", first if n == "orders" else SIMPLE) for n in names]
    landing.ingest_landing(spark, _made_up_landing(spark, [*drop("d1", SIMPLE), *drop("d2", SIMPLE)]), out)
    assert {r["drop"] for r in landing.read_landed(spark, out, "orders").collect()} == {"d1", "d2"}
    for nothing in (b"", SIMPLE.split(b"\n")[0] + b"\n"):  # an empty file, and a header alone
        report = landing.ingest_landing(spark, _made_up_landing(spark, drop("d1", nothing)), out)
        orders = report.where("table_name = 'orders'").first()
        assert (orders["status"], orders["row_count"]) == ("written", 0)
        assert {r["drop"] for r in landing.read_landed(spark, out, "orders").collect()} == {"d2"}
    assert {r["drop"] for r in landing.read_landed(spark, out, "customers").collect()} == {"d1", "d2"}


def test_header_names_that_are_taken_keep_their_fields(spark, tmp_path):
    """Headers that name a column of every landed table, or one made for a blank header (made up)."""
    out = str(tmp_path / "raw")
    content = b"drop,file_id,column_4,,b,b,,row_number\n1,2,3,4,5,6,7,8\n"
    landing.ingest_landing(spark, _made_up_landing(spark, [(f"d/{n}.csv", content) for n in landing.REQUIRED_FILES]), out)
    row = landing.read_landed(spark, out, "orders").first().asDict()
    assert row.pop("drop") == "d" and row.pop("row_number") == 1 and row.pop("file_id") == 1
    assert row == {
        "drop_column_1": "1",
        "file_id_column_2": "2",
        "column_4": "3",
        "column_4_": "4",
        "b": "5",
        "b_column_6": "6",
        "column_7": "7",
        "row_number_column_8": "8",
    }


def test_files_outside_any_folder_are_a_drop(spark, tmp_path):
    out = str(tmp_path / "raw")
    files = _made_up_landing(spark, [(f"{n}.csv", SIMPLE) for n in landing.REQUIRED_FILES])
    assert landing.ingest_landing(spark, files, out).where("status = 'written'").count() == 5
    assert [(r["drop"], r["h1"]) for r in landing.read_landed(spark, out, "orders").collect()] == [("", "1")]


def test_headers_alone_give_an_empty_table(spark, tmp_path):
    out = str(tmp_path / "raw")
    header = b"order_id,price,freight_value\n"
    files = [(f"d/{n}.csv", header if n == "order_items" else SIMPLE) for n in landing.REQUIRED_FILES]
    landing.ingest_landing(spark, _made_up_landing(spark, files), out)
    items = landing.read_landed(spark, out, "order_items")
    assert items.count() == 0 and dict(items.dtypes)["price"] == "double" and "order_id" in items.columns


def test_only_line_feeds_end_records(spark):
    content = "\ufeffa,b\r\nx\ry,1\r\n\r\n\"p\rq\",2\r\n".encode()
    files = _made_up_landing(spark, [("d/x.csv", content)])
    assert [r.fields for r in landing.file_records(landing.split_files(files)).collect()] == [["x\ry", "1"], ["p\rq", "2"]]
    assert landing.file_encodings(files).first()["n_chars"] == len(content.decode())
    assert [r.raw_header for r in landing.header_names(files).collect()] == ["a", "b"]


def test_the_last_delivery_counts_once(spark):
    files = _made_up_landing(spark, [("d/a.csv", b"1"), ("d/b.csv", b"2"), ("d/a.csv", b"3"), ("c.csv", b"4")])
    repeated = files.unionByName(files.where("file_id = 2")).unionByName(files.where("file_id = 0"))
    assert sorted((r.path, bytes(r.content)) for r in landing.latest_deliveries(repeated).collect()) == [
        ("c.csv", b"4"),
        ("d/a.csv", b"3"),
        ("d/b.csv", b"2"),
    ]
