"""Bounded-error estimates built on mergeable sketches.

Every estimate is a sketch aggregation merged in two levels.  Map tasks
build one small sketch per group from their rows; the first level merges
the partial sketches of one group coming from a 1/``FAN_IN`` share of the
map tasks (tasks are spread by partition id), and the second level merges
those ``FAN_IN`` results per group.  So the sketches of a group (a country)
that holds a large share of all rows are merged by ``FAN_IN`` tasks, each with
a ``FAN_IN``-th of them.

* Distinct counts use theta sketches: exact until a sketch holds
  ``2**lg_nom_entries`` distinct values, relative standard error about
  ``1 / sqrt(2**lg_nom_entries)`` beyond (0.8 % at 14).
* Overlaps sketch the values that a semi-join finds in both columns.
* Quantiles use KLL sketches: exact while a group has at most ``k`` values,
  normalised rank error well under 1 % beyond at ``k = 2000``; the value
  returned is always one of the inputs, the smallest whose inclusive rank
  reaches the requested fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrodam.functions.names import col

FAN_IN = 256


def _spread() -> Column:
    """First-level merge key: rows of one map task share their partition id,
    so each first-level merge gets the partial sketches of 1/FAN_IN of the tasks."""
    return F.pmod(F.spark_partition_id(), F.lit(FAN_IN)).alias("_spread")


def approx_distinct_by_group(df: DataFrame, group: str, value: str, name: str,
                             lg_nom_entries: int = 14) -> DataFrame:
    kept = df.where(col(group).isNotNull() & col(value).isNotNull())
    level1 = (kept.groupBy(col(group).alias(group), _spread())
              .agg(F.theta_sketch_agg(col(value), lg_nom_entries).alias("_s")))
    level2 = level1.groupBy(group).agg(F.theta_union_agg("_s", lg_nom_entries).alias("_s"))
    return level2.select(group, F.theta_sketch_estimate("_s").cast("double").alias(name))


def _column_sketch(df: DataFrame, column: str, lg_nom_entries: int) -> DataFrame:
    level1 = (df.select(col(column).cast("bigint").alias("_v"))
              .groupBy(_spread()).agg(F.theta_sketch_agg("_v", lg_nom_entries).alias("_s")))
    return level1.agg(F.theta_union_agg("_s", lg_nom_entries).alias("_s"))


def approx_overlap(a: DataFrame, a_col: str, b: DataFrame, b_col: str, name: str,
                   lg_nom_entries: int = 16) -> DataFrame:
    """Estimated number of distinct values present in both columns.

    The shared values are sketched, not both columns: the error of an
    intersection of sketches grows without bound as the shared part shrinks."""
    values = b.select(col(b_col).cast("bigint").alias("_v")).distinct()
    shared = a.select(col(a_col).cast("bigint").alias("_v")).distinct().join(values, "_v", "left_semi")
    return _column_sketch(shared, "_v", lg_nom_entries).select(
        F.coalesce(F.theta_sketch_estimate("_s"), F.lit(0)).cast("double").alias(name))


def approx_quantiles_by_group(df: DataFrame, group: str, value: str,
                              quantiles: dict[str, float], k: int = 2000) -> DataFrame:
    """Per group: n (non-null values) and one column per named quantile."""
    kept = df.where(col(group).isNotNull() & col(value).isNotNull())
    level1 = (kept.groupBy(col(group).alias(group), _spread())
              .agg(F.kll_sketch_agg_double(col(value).cast("double"), k).alias("_s")))
    level2 = level1.groupBy(group).agg(F.kll_merge_agg_double("_s", k).alias("_s"))
    return level2.select(
        group, F.kll_sketch_get_n_double("_s").cast("bigint").alias("n"),
        *[F.kll_sketch_get_quantile_double("_s", F.lit(q)).cast("double").alias(name)
          for name, q in quantiles.items()])
