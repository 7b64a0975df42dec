"""Correlation and least-squares trend, as one-pass aggregates.

The moments (count, means, co-moments) are aggregated and the ratios are
taken afterwards under explicit guards, so a zero variance gives NULL rather
than a division error under ANSI mode.  Results are rounded to 9 decimals:
the last bits of a floating-point sum depend on how rows were split across
tasks, and should not make two runs (or two engines) disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = 9


def _varies(column: str) -> Column:
    """Whether values differ.  The variance of equal values can miss 0 by a
    rounding error when tasks' sums are merged; their extremes are equal."""
    return F.min(column) < F.max(column)


def pearson_by_group(df: DataFrame, group: str, x: str, y: str, min_rows: int = 3) -> DataFrame:
    """Per group: joined_rows and the Pearson correlation of x and y, NULL
    when fewer than ``min_rows`` rows or either variance is zero."""
    m = (df.groupBy(group)
         .agg(F.count(F.lit(1)).alias("joined_rows"),
              F.covar_pop(x, y).alias("_cxy"),
              F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
              _varies(x).alias("_x"), _varies(y).alias("_y")))
    ok = (F.col("joined_rows") >= min_rows) & F.col("_x") & F.col("_y")
    return m.select(group, F.col("joined_rows").cast("bigint"),
                    F.round(F.when(ok, F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))),
                            DIGITS).alias("pearson_r"))


def least_squares(df: DataFrame, x: Column, y: Column) -> DataFrame:
    """n, slope and intercept of y = intercept + slope * x, NULL when n < 2
    or all x are equal."""
    m = (df.select(x.alias("x"), y.alias("y"))
         .agg(F.count(F.lit(1)).alias("n"),
              F.covar_pop("x", "y").alias("_cxy"), F.var_pop("x").alias("_vx"),
              F.avg("x").alias("_mx"), F.avg("y").alias("_my"), _varies("x").alias("_x")))
    ok = (F.col("n") >= 2) & F.col("_x")
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    return m.select(F.col("n").cast("bigint"), F.round(slope, DIGITS).alias("slope"),
                    F.round(F.when(ok, F.col("_my") - slope * F.col("_mx")), DIGITS)
                    .alias("intercept"))
