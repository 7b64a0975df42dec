"""End-to-end jobs over a folder of raw tables.

Every job here takes ``(spark, root)`` where ``root`` is the folder holding
the raw datasets (``<root>/<table>.parquet``), reads the whole tables and
returns a DataFrame.  Where a job's result can be stated in SQL, the module
carries that SQL as a constant (DuckDB dialect, over the raw tables
registered as views under their own names) so tests can check the Spark
job against an independent engine.
"""
