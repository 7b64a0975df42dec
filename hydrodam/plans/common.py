"""Loading raw and cleaned datasets for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrodam.datasets import read_raw
from hydrodam.operators.cleaning import clean_dataset


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_raw(spark, root, name)


def cleaned(spark: SparkSession, root: str, name: str) -> DataFrame:
    return clean_dataset(name, read_raw(spark, root, name))
