"""hydrodam: Spark jobs that turn raw dam, river and basin layers into clean,
joinable tables and answer questions about them at scale.

Layout:

* ``functions``  column-level helpers (name rules, missing-value markers,
  WKB to WKT, text normalisation, capacity parsing);
* ``operators``  DataFrame-in, DataFrame-out building blocks (cleaning,
  joins, top-k, profiling, network walks, sketches, statistics);
* ``sources``    readers and writers (exported layers, workbooks, CSV,
  Parquet, persistent tables);
* ``plans``      end-to-end jobs over a folder of raw tables;
* ``streaming``  Structured Streaming versions of the ingest and reports.
"""

__version__ = "0.1.0"
