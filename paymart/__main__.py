"""Command line: run paymart jobs with spark-submit or python -m paymart.

    python -m paymart refresh --raw RAW --out OUT [--exact] [--warehouse-url URL]
    python -m paymart ingest (--landing RAW | --csv-dir DIR) --out OUT [--fail-on-missing]
    python -m paymart report NAME --raw RAW [--out PATH] [--show N]
    python -m paymart stream {totals,landing,fact} --raw RAW --out OUT
    python -m paymart list

The session's master, memory and checkpoint folder come from spark-submit or
spark-defaults; nothing here assumes a local machine.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from paymart import jobs

# Jobs that write and therefore take an output folder, rather than returning a report.
WRITING_JOBS = {
    "finance_refresh",
    "clustered_write",
    "publish_marts",
    "landing_ingest",
    "warehouse_refresh",
    "payment_stream_monthly_totals",
    "landing_stream_ingest",
    "fact_stream_build",
}


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITING_JOBS
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paymart", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("refresh", help="build, check, write and commit the four marts")
    p.add_argument("--raw", required=True, help="folder of raw tables")
    p.add_argument("--out", required=True, help="folder for versioned marts")
    p.add_argument("--exact", action="store_true", help="exact percentile thresholds")
    p.add_argument("--warehouse-url", help="JDBC URL of the warehouse to reload")

    p = sub.add_parser("ingest", help="land delivered CSV drops as raw tables")
    p.add_argument("--landing", help="folder holding the landing_files table")
    p.add_argument("--csv-dir", help="folder of delivered CSV files, DROP/NAME.csv")
    p.add_argument("--out", required=True, help="folder for landed raw tables")
    p.add_argument("--fail-on-missing", action="store_true")

    p = sub.add_parser("report", help="compute one report")
    p.add_argument("name", choices=report_names())
    p.add_argument("--raw", required=True)
    p.add_argument("--out", help="write the result as Parquet to this new folder")
    p.add_argument("--show", type=int, default=20, help="rows to print when not writing")

    p = sub.add_parser("stream", help="run a stream over the files available now")
    p.add_argument("which", choices=["totals", "landing", "fact"])
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True, help="output and checkpoint folder; reuse it to resume")

    sub.add_parser("list", help="list report names")

    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(report_names()))
        return 0

    from pyspark.sql import SparkSession

    from paymart.session import build_session

    existing = SparkSession.getActiveSession()
    spark = build_session()
    if args.command == "refresh":
        from paymart.plans.refresh import build_and_publish

        result = build_and_publish(spark, args.raw, args.out, exact=args.exact, warehouse_url=args.warehouse_url)
        print(f"committed run {result.run_id}")
        result.counts_frame(spark).show(truncate=False)
    elif args.command == "ingest":
        from paymart.sources.landing import ingest_directory, ingest_landing
        from paymart.sources.raw import read_raw_table

        if args.csv_dir:
            report = ingest_directory(spark, args.csv_dir, args.out, fail_on_missing=args.fail_on_missing)
        elif args.landing:
            landing = read_raw_table(spark, args.landing, "landing_files")
            report = ingest_landing(spark, landing, args.out, fail_on_missing=args.fail_on_missing)
        else:
            parser.error("ingest needs --landing or --csv-dir")
        report.show(1000, truncate=False)
    elif args.command == "report":
        df = getattr(jobs, args.name)(spark, args.raw)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "stream":
        runner = {
            "totals": jobs.payment_stream_monthly_totals,
            "landing": jobs.landing_stream_ingest,
            "fact": jobs.fact_stream_build,
        }[args.which]
        runner(spark, args.raw, args.out).show(20, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
