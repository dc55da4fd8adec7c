"""CSV files cut into many blocks give the same records as Python's csv module."""

import csv
import io
import random
from urllib.parse import unquote

import pytest

from paymart.sources.large_csv import LargeCsv


def _expected(content: bytes):
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def _name(file: str) -> str:
    return "/".join(unquote(file).split("/")[-2:])


def _made_up_file(seed: int, encoding: str, end: str) -> bytes:
    """Rows with quotes, commas and line breaks in quoted fields (made up for the test)."""
    rng = random.Random(seed)
    parts = ["a", "é", ",", '"', "\n", "\r\n", " long text", "x" * 40, '5" wide']
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(["id", "Some Text", "n"])
    for i in range(rng.randrange(5, 60)):
        writer.writerow([i, "".join(rng.choices(parts, k=rng.randrange(6))), rng.random()])
        if rng.random() < 0.1:
            out.write(end)
    return out.getvalue().encode(encoding)


@pytest.mark.parametrize("block_bytes", [97, 1000, 10**6])
def test_blocks_of_any_size_give_the_same_records(spark, tmp_path, block_bytes):
    files = {}
    for seed in range(6):
        encoding, end = ("utf-8", "latin-1", "utf-8-sig")[seed % 3], ("\n", "\r\n")[seed % 2]
        files[f"drop {seed}/a+b%.csv"] = _made_up_file(seed, encoding, end)
    files["drop 1/plain.csv"] = b"a,b\n" + b"1,2\n" * 200
    files["drop 1/stray.csv"] = b'a,b\n5" pipe,"x"y\nz,"one\ntwo"\n' * 9
    files["drop 1/header only.csv"] = b"a,b\r\n"
    files["drop 1/empty.csv"] = b""
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    large = LargeCsv(spark, str(tmp_path), block_bytes=block_bytes)
    got = {}
    for r in large.records.collect():
        got.setdefault(_name(r["file"]), {})[r["row_number"]] = r["fields"]
    headers = {_name(r["file"]): r["header"] for r in large.files.collect()}
    assert len(headers) == len(files) - 1  # the empty file has none
    for name, content in files.items():
        header, *rows = _expected(content) or [None]
        if name.endswith("stray.csv"):  # quoted text with more behind it stays as it is
            rows = [[a, '"x"y' if b == "xy" else b] for a, b in rows]
        if header:
            assert headers[name] == header
        assert [got.get(name, {}).get(i + 1) for i in range(len(rows))] == rows
        assert len(got.get(name, {})) == len(rows)
    if block_bytes == 97:
        assert large.records.rdd.getNumPartitions() > 50
