"""Wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hydrodam.functions.names import col


def to_long(df: DataFrame, ids: Sequence[str], attributes: Sequence[str],
            name: str = "attribute", value: str = "value", value_type: str = "double") -> DataFrame:
    """One row per id and attribute; NULL values keep their row."""
    typed = df.select(*[col(i) for i in ids],
                      *[col(a).cast(value_type).alias(a) for a in attributes])
    return typed.unpivot(list(ids), list(attributes), name, value)
