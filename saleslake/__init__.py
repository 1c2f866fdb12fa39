"""saleslake: a PySpark batch engine for sales-table snapshots and sales analytics.

The package copies source tables into dated CSV and Parquet snapshots, audits
them against their declared types and keys, loads text, JSON and insert feeds
into typed sales rows, and turns sales rows into revenue marts, rankings,
trends and a run report.  Every transform is a DataFrame-to-DataFrame function
that Catalyst plans, so the same code runs on one machine or a cluster.

Layout:

* ``sources``   -- readers and writers: tables, CSV, JSON Lines, the lake listing,
  the source-database catalog and file-system helpers.
* ``functions`` -- column expressions: revenue, text parsing, canonical text, dates
  and money formatting.
* ``operators`` -- DataFrame transforms: marts, top-k, ordered scans, audits,
  snapshot comparisons, sketches and models.
* ``plans``     -- jobs over a folder of tables, one per published query.
* ``streaming`` -- Structured Streaming jobs over landing folders.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
