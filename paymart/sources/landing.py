"""Landed CSV files: encoding, headers, records and the ingest into raw tables.

``landing_files`` holds one row per delivered file: an id, a path
``DROP/NAME.csv`` (a drop is one delivery folder), the bytes and the arrival
time. Files are decoded and split into records on the executors. Files in a
folder can be landed from there, which lets many tasks read a large one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart.functions import csv_text as C
from paymart.session import stored, work_dir
from paymart.sinks import versioned
from paymart.sources.large_csv import BLOCK_BYTES, LargeCsv

REQUIRED_FILES = ("customers", "orders", "order_payments", "order_items", "geolocation")
OPTIONAL_FILES = ("category_translation", "closed_deals", "mql", "order_reviews", "products", "sellers")
KNOWN_FILES = REQUIRED_FILES + OPTIONAL_FILES

# Typed columns of the landed tables; every other column stays text, so ids
# and zip prefixes keep their leading zeros.
COLUMN_TYPES = {
    "order_payments": {"payment_sequential": "int", "payment_installments": "int", "payment_value": "double"},
    "order_items": {"order_item_id": "int", "price": "double", "freight_value": "double"},
    "geolocation": {"geolocation_lat": "double", "geolocation_lng": "double"},
    "order_reviews": {"review_score": "int"},
    "products": {
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
}

# Columns that every landed table has beside those of its files.
ORIGIN_COLUMNS = ("drop", "file_id", "row_number")

PAYMENT_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


class MissingRequiredFilesError(RuntimeError):
    """A drop lacks required files; the message names every one of them."""


def landing_from_directory(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Delivered CSV files on storage as a landing table.

    Reads ``root/DROP/NAME.csv`` with Spark's binaryFile source, one row per
    file, and shapes it like ``landing_files``: a stable id hashed from the
    path, the path relative to ``root`` (``DROP/NAME.csv``), the bytes and the
    file's modification time as its arrival time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    relative = F.regexp_extract(F.col("path"), r"([^/]+/[^/]+)$", 1)
    return files.select(
        F.xxhash64(relative).alias("file_id"),
        relative.alias("path"),
        F.col("content"),
        F.col("modificationTime").alias("landed_at"),
    )


def _named(files: DataFrame, *columns: str | F.Column) -> DataFrame:
    """File id, drop (the directory part of the path), table name and ``columns``."""
    path = F.col("path")
    return files.select(
        "file_id",
        F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("drop"),
        F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.csv$", "").alias("table_name"),
        *columns,
    )


def decoded_files(landing: DataFrame) -> DataFrame:
    """One row per file: ids, drop, table name, chosen encoding and decoded text."""
    content = F.col("content")
    return _named(landing, "path", C.chosen_encoding(content).alias("encoding"), C.decode_content(content).alias("text"))


def file_encodings(landing: DataFrame) -> DataFrame:
    """Per file: the encoding it is read with and its length in characters."""
    return decoded_files(landing).select(
        "file_id", "path", "encoding", F.char_length("text").cast("bigint").alias("n_chars")
    )


def _column_names(header: str) -> F.Column:
    """The column of each header field; names of the origin columns are taken."""
    return C.unique_names(F.transform(header, C.normalize_header), ORIGIN_COLUMNS)


def split_files(landing: DataFrame) -> DataFrame:
    """Per file: drop, table name, normalized header and the array of data records."""
    files = decoded_files(landing).select(
        "file_id", "drop", "table_name", C.split_records(F.col("text")).alias("_records")
    )
    header = C.split_fields(F.try_element_at("_records", F.lit(1)))
    return files.select(
        "file_id",
        "drop",
        "table_name",
        F.coalesce(header, F.array().cast("array<string>")).alias("raw_header"),
        F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))).alias("records"),
    ).withColumn("header", _column_names("raw_header"))


def header_names(landing: DataFrame) -> DataFrame:
    """One row per header field of each file: position, raw text and column name."""
    files = split_files(landing)
    return files.select("file_id", F.posexplode("raw_header").alias("_pos", "raw_header")).select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_header",
        C.normalize_header(F.col("raw_header")).alias("column_name"),
    )


def file_records(files: DataFrame) -> DataFrame:
    """Explode split files into one row per data record with its parsed fields."""
    return _exploded(files, F.posexplode)


def _exploded(files: DataFrame, explode) -> DataFrame:
    return files.select("file_id", "drop", "table_name", "header", explode("records").alias("_pos", "_record")).select(
        "file_id",
        "drop",
        "table_name",
        "header",
        (F.col("_pos") + 1).cast("bigint").alias("row_number"),
        C.split_fields(F.col("_record")).alias("fields"),
    )


def typed_column(table: str, column: str) -> F.Column:
    """A named field of a record, typed by COLUMN_TYPES, missing tokens as NULL."""
    text = C.field_by_name(F.col("fields"), F.col("header"), column)
    kind = COLUMN_TYPES.get(table, {}).get(column)
    if kind == "int":
        return C.parse_int(text).alias(column)
    if kind == "double":
        return C.parse_decimal(text).alias(column)
    return text.alias(column)


def payment_rows(landing: DataFrame) -> DataFrame:
    """Typed payment rows from every landed order_payments file."""
    files = split_files(landing.where(F.col("path").endswith("/order_payments.csv")))
    return file_records(files).select(
        "file_id", "row_number", *[typed_column("order_payments", c) for c in PAYMENT_COLUMNS]
    )


def ingest_report(landing: DataFrame) -> DataFrame:
    """Per drop and known table: written, failed, missing or skipped, and rows."""
    return _report(split_files(landing).select("drop", "table_name", F.size("records").cast("bigint").alias("n")))


def _report(files: DataFrame) -> DataFrame:
    """The report on files of which drop, table name and number of records (``n``) are known.

    One aggregation per drop carries a presence flag and a record count per
    known table name, so its size does not depend on how many files a drop
    holds; the grid of drops and names is then unpivoted.
    """
    per_drop = files.groupBy("drop").agg(
        *[F.max(F.col("table_name") == F.lit(n)).alias(f"_has_{i}") for i, n in enumerate(KNOWN_FILES)],
        *[F.sum(F.when(F.col("table_name") == F.lit(n), F.col("n"))).alias(f"_rows_{i}") for i, n in enumerate(KNOWN_FILES)],
    )
    complete = F.lit(True)
    for i, n in enumerate(KNOWN_FILES):
        if n in REQUIRED_FILES:
            complete = complete & F.col(f"_has_{i}")
    grid = per_drop.select(
        "drop",
        complete.alias("_complete"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("table_name"),
                        F.col(f"_has_{i}").alias("_present"),
                        F.col(f"_rows_{i}").alias("_rows"),
                    )
                    for i, n in enumerate(KNOWN_FILES)
                ]
            )
        ),
    )
    required = F.col("table_name").isin(*REQUIRED_FILES)
    status = (
        F.when(F.col("_present") & F.col("_complete"), F.lit("written"))
        .when(F.col("_present"), F.lit("failed"))
        .when(required, F.lit("missing"))
        .otherwise(F.lit("skipped"))
    )
    return grid.select(
        "drop",
        "table_name",
        status.alias("status"),
        F.when(status == F.lit("written"), F.col("_rows")).cast("bigint").alias("row_count"),
    )


def latest_deliveries(landing: DataFrame) -> DataFrame:
    """Each path once, as it was delivered last (ties: the greatest file id).

    Contents are shuffled only where the last delivery of a path is repeated."""
    delivered = landing.groupBy("path", "landed_at", "file_id").agg(F.count(F.lit(1)).alias("_rows"))
    last = delivered.groupBy(F.col("path").alias("_path")).agg(F.max(F.struct("landed_at", "file_id", "_rows")).alias("_last"))
    same = (
        F.col("path").eqNullSafe(F.col("_path"))
        & F.col("landed_at").eqNullSafe(F.col("_last.landed_at"))
        & F.col("file_id").eqNullSafe(F.col("_last.file_id"))
    )
    once = landing.join(last.where("_last._rows = 1"), same, "left_semi")
    repeated = landing.join(last.where("_last._rows > 1"), same, "left_semi").dropDuplicates(["path"])
    return once.unionByName(repeated)


def ingest_landing(
    spark: SparkSession,
    landing: DataFrame,
    out_root: str,
    *,
    fail_on_missing: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Land every complete drop of a landing table as raw Parquet tables (see ``_ingest``)."""
    records = _exploded(split_files(landing), F.posexplode_outer)
    return _ingest(spark, _named(landing), records, out_root, fail_on_missing, run_id)


def ingest_directory(
    spark: SparkSession,
    root: str,
    out_root: str,
    *,
    pattern: str = "*.csv",
    block_bytes: int = BLOCK_BYTES,
    fail_on_missing: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Land every complete drop of the CSV files ``root/DROP/NAME.csv`` (see ``_ingest``).

    Files may have any size: many tasks read a large one."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(root)
    files = _named(listed.select(*_file_name(F.col("path"))))
    return _ingest(spark, files, directory_records(spark, root, pattern, block_bytes), out_root, fail_on_missing, run_id)


def directory_records(spark: SparkSession, root: str, pattern: str = "*.csv", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Data records of the CSV files ``root/DROP/NAME.csv``, shaped like ``file_records``.

    A file with nothing but a header has one row without ``row_number`` and ``fields``."""
    large = LargeCsv(spark, root, pattern, block_bytes)
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    headers = _named(large.files.select("file", "header", *_file_name(path)), "file", _column_names("header").alias("header"))
    return headers.join(large.records, "file", "left").select(*headers.drop("file").columns, "row_number", "fields")


def _file_name(path: F.Column) -> tuple[F.Column, F.Column]:
    """File id and path below the landing folder of a file on storage."""
    relative = F.regexp_extract(path, r"([^/]+/[^/]+)$", 1)
    return F.xxhash64(relative).alias("file_id"), relative.alias("path")


def _ingest(
    spark: SparkSession, files: DataFrame, records: DataFrame, out_root: str, fail_on_missing: bool, run_id: str | None
) -> DataFrame:
    """Write complete drops as raw tables and report per drop and table.

    Required files are checked for every drop, by name, before any is parsed.
    With ``fail_on_missing`` one error names every missing required file and
    nothing is written; otherwise incomplete drops are reported as failed and
    only complete drops are written. Records are parsed once, into the session's
    shared folder. Each table is then one write partitioned by drop into a new run
    folder; once all are written, one append to the landing manifest records
    (run, table, drop, rows, columns) for every written drop. A drop's table is
    replaced by the latest run that landed that drop (see ``read_landed``); other
    drops keep their earlier runs.
    """
    known = files.where(F.col("table_name").isin(*KNOWN_FILES)).select("drop", "table_name")
    named = _report(files.select("drop", "table_name", F.lit(0).alias("n")))
    if fail_on_missing:
        missing = named.where("status = 'missing'").select(F.concat_ws("/", F.nullif("drop", F.lit("")), F.concat("table_name", F.lit(".csv"))).alias("f"))
        names = [r["f"] for r in missing.orderBy("f").collect()]
        if names:
            raise MissingRequiredFilesError(f"{len(names)} missing required files: " + ", ".join(names))
    good = named.where("status = 'written'").select("drop").distinct()
    staged = work_dir(spark, "landed_records")
    held = records.where(F.col("table_name").isin(*KNOWN_FILES)).join(good, "drop", "left_semi")
    held.write.partitionBy("table_name").parquet(staged)
    parsed = spark.read.schema(held.schema).parquet(staged)
    columns = _columns_by_table(parsed)
    run_id = run_id or versioned.new_run_id()
    for table, names in columns.items():
        rows = parsed.where((F.col("table_name") == F.lit(table)) & F.col("row_number").isNotNull())
        landed = rows.select(*ORIGIN_COLUMNS, *[typed_column(table, c) for c in names])
        versioned.write_version(landed, out_root, table, run_id, partition_by=("drop",))
    counts = parsed.groupBy("drop", "table_name").agg(F.count("row_number").alias("n"))
    report = stored(_report(known.distinct().join(counts, ["drop", "table_name"], "left").na.fill(0, ["n"])), "ingest_report")
    # A file without records has no rows to write, but replaces the drop's earlier ones.
    listed = spark.createDataFrame(list(columns.items()), "table_name string, columns array<string>")
    manifest = report.where("status = 'written'").join(F.broadcast(listed), "table_name", "left").select(
        F.lit(run_id).alias("run_id"),
        "table_name",
        "drop",
        F.concat(F.lit(out_root.rstrip("/") + "/"), "table_name", F.lit(f"/run={run_id}")).alias("run_path"),
        "row_count",
        "columns",
    )
    manifest.coalesce(1).write.mode("append").parquet(f"{out_root.rstrip('/')}/_landed")
    return report


LANDED_SCHEMA = "run_id string, table_name string, drop string, run_path string, row_count bigint, columns array<string>"


def landed_drops(spark: SparkSession, out_root: str) -> DataFrame:
    """Current (latest landed) run of every table and drop under ``out_root``."""
    manifest = spark.read.schema(LANDED_SCHEMA).parquet(f"{out_root.rstrip('/')}/_landed")
    latest = Window.partitionBy("table_name", "drop").orderBy(F.desc("run_id"))
    return manifest.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).drop("_n")


def read_landed(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """A landed table: for each drop, the rows of the latest run that landed it.

    Empty, with the columns of its files' headers, when no drop has rows. Files
    that lay in no folder belong to the drop ``''``.
    """
    current = landed_drops(spark, out_root).where(F.col("table_name") == F.lit(table))
    runs = current.groupBy("run_path").agg(F.sum("row_count").alias("rows"), F.first("columns", ignorenulls=True).alias("columns"))
    found = sorted(runs.collect(), key=lambda r: r["run_path"])
    if not found:
        raise FileNotFoundError(f"'{table}' was never landed under {out_root}")
    names = dict.fromkeys(c for r in found for c in r["columns"] or ())
    kinds = {"file_id": "bigint", "row_number": "bigint", **COLUMN_TYPES.get(table, {})}
    schema = ", ".join(f"`{n.replace('`', '``')}` {kinds.get(n, 'string')}" for n in (*ORIGIN_COLUMNS, *names))
    with versioned.text_partition_values(spark):
        frames = [
            spark.read.option("mergeSchema", "true")
            .parquet(r["run_path"])
            .withColumn("drop", F.coalesce("drop", F.lit("")))
            .join(current.where(F.col("run_path") == F.lit(r["run_path"])).select("drop"), "drop", "left_semi")
            for r in found
            if r["rows"]
        ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames, spark.createDataFrame([], schema))


def _columns_by_table(records: DataFrame) -> dict[str, list[str]]:
    """Column names per table in first-seen header order (a small metadata pull)."""
    names = (
        records.select("table_name", "header")
        .distinct()
        .select("table_name", F.posexplode("header").alias("pos", "name"))
        .groupBy("table_name", "name")
        .agg(F.min("pos").alias("pos"))
        .collect()
    )
    out: dict[str, list[tuple[int, str]]] = {}
    for r in names:
        out.setdefault(r["table_name"], []).append((r["pos"], r["name"]))
    return {t: [n for _, n in sorted(v)] for t, v in out.items()}
