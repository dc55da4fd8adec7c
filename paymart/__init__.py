"""paymart: finance marts and reports for marketplace payment data, built on Spark.

The package turns raw marketplace exports (customers, orders, payments and
order items) into four finance marts -- payment detail, customer value,
payment-method performance and regional performance -- and answers dashboard
questions from them. Every step is a DataFrame function, so Catalyst plans it
and the executors do the work; only small summaries (thresholds, row counts)
ever reach the Spark driver.

Layout:

* ``functions``  -- column expressions: lenient casts, calendar fields,
  instalment buckets, money arithmetic, CSV text helpers.
* ``sources``    -- raw Parquet tables and landed CSV files.
* ``operators``  -- reusable table operators: cleaning, de-duplication,
  quantiles, preferred payment type, top-k.
* ``plans``      -- the marts, reports, data checks and the refresh pipeline.
* ``sinks``      -- versioned Parquet output, clustered writes, catalog
  publishing and JDBC warehouse reloads.
* ``streaming``  -- Structured Streaming versions of ingest and aggregation.
"""

from paymart.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
