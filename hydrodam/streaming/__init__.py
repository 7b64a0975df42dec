"""Structured Streaming versions of the register ingest and the dam reports.

Each job reads a folder of arriving Parquet files, keeps its progress (and,
for aggregations, its state) in a checkpoint folder, and can be stopped and
restarted any number of times without losing or repeating rows.
"""
