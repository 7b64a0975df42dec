"""Readers and writers: exported layers, workbooks, CSV, Parquet and
persistent tables."""
