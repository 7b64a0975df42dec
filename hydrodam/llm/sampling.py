"""Bounded samples that don't depend on how many partitions the rows have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 40


def in_share(key: Column, share: Column) -> Column:
    """Whether a row is in this share (0 to 1) of all rows, told from a hash of its key alone."""
    return F.pmod(F.xxhash64(F.lit(3), key), F.lit(STEPS)) < share * STEPS


def sample(rows: DataFrame, size: int, count: int, key: str = "key") -> DataFrame:
    """At most ``size`` of ``count`` rows, always the same ones.  A tenth more is
    picked by the hash of the key first, so that few rows are ever ordered or sent on."""
    share = min(1.0, (1.1 * size + 50) / max(count, 1))
    return rows.where(in_share(F.col(key), F.lit(share))).orderBy(F.xxhash64(key), key).limit(size)
