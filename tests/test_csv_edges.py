"""CSV text that spreadsheets and hand edits produce, and streams that fail."""

import csv
import io

import pytest

from paymart.functions.csv_text import decode_content, split_fields, split_records
from paymart.sources.landing import header_names, ingest_landing, payment_rows, read_landed
from paymart.streaming.epochs import finish, read_committed

# Made-up records; each has something that a plain split gets wrong.
TEXTS = [
    ",1,voucher,2,9.5\n,,\n",
    'a,1,5" x,2,9.5\nb,"q",3\n',
    '"a ""b"" c","line\nbreak",\r\n"",x\r\n',
    'x,"a"b,c\n\n\n,"",\n',
]


def test_fields_equal_the_csv_module(spark):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, text string")
    rows = frame.select("i", split_records(frame.text).alias("r")).selectExpr("i", "posexplode(r) AS (at, r)")
    found = {(r.i, r["at"]): r.f for r in rows.select("i", "at", split_fields(rows.r).alias("f")).collect()}
    expected = {
        (i, at): fields
        for i, text in enumerate(TEXTS)
        for at, fields in enumerate(x for x in csv.reader(io.StringIO(text, newline="")) if x)
    }
    # The csv module drops a closing quote that text follows; here such a field stays as written.
    expected[3, 0] = ["x", '"a"b', "c"]
    assert found == expected


def landing(spark, files):
    rows = [(i, f"d1/{name}.csv", text.encode()) for i, (name, text) in enumerate(files.items())]
    return spark.createDataFrame(rows, "file_id long, path string, content binary").selectExpr("*", "now() AS landed_at")


def test_byte_order_mark_and_leading_empty_fields(spark):
    text = "﻿order_id,payment_sequential,payment_type,payment_value\nab,1,voucher,2.5\n,2,voucher,3\n"
    files = landing(spark, {"order_payments": text})
    rows = sorted((r.row_number, r.order_id, r.payment_sequential, r.payment_value) for r in payment_rows(files).collect())
    assert rows == [(1, "ab", 1, 2.5), (2, None, 2, 3.0)]
    assert files.select(split_records(decode_content(files.content)).alias("t")).first().t[0][0] == "o"
    names = header_names(landing(spark, {"sellers": ",b,c\n"})).collect()
    assert sorted((r.position, r.column_name) for r in names) == [(1, ""), (2, "b"), (3, "c")]


def test_repeated_and_blank_headers_keep_their_columns(spark, tmp_path):
    required = ("customers", "orders", "order_payments", "order_items", "geolocation")
    files = landing(spark, {name: "x,x,,y\n1,2,3,4\n" for name in required})
    ingest_landing(spark, files, str(tmp_path))
    row = read_landed(spark, str(tmp_path), "orders").first()
    assert [row[c] for c in ("x", "x_column_2", "column_3", "y")] == ["1", "2", "3", "4"]


def test_only_a_missing_log_is_an_empty_result(spark, tmp_path):
    assert read_committed(spark, str(tmp_path), "out", "a int").count() == 0
    (tmp_path / "_epochs").mkdir()
    (tmp_path / "_epochs" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="parquet"):
        read_committed(spark, str(tmp_path), "out", "a int").count()


def test_a_stream_that_runs_out_of_time_fails():
    class Slow:
        stopped = False

        def awaitTermination(self, timeout=None):
            return False

        def stop(self):
            self.stopped = True

    query = Slow()
    with pytest.raises(TimeoutError):
        finish(query, 0.1)
    assert query.stopped
