"""storelens: Spark DataFrame analytics for a cookware web shop, a cafe loyalty
programme and a home-furnishing shop.

Subpackages:

* ``sources``   -- declared table schemas, typed loaders for parquet and CSV.
* ``functions`` -- reusable Column expressions (rates, bands, payload parsing,
  address text) and plan helpers (checked broadcast joins, distributed
  running totals).
* ``operators`` -- one function per analysis; each takes DataFrames and returns a
  lazy DataFrame, so Catalyst plans the whole query.
* ``plans``     -- jobs that read a folder of tables, run operators and, where a
  job owns an output table, write it.
* ``streaming`` -- Structured Streaming versions of the ingest and rollup jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
