"""Gap-free 0-based row numbers in the order of a key, without a
single-task sort.

1. Range-partition the rows on the key and sort within partitions, then
   checkpoint, so every later pass sees the same partitions in the same order.
2. ``monotonically_increasing_id`` then encodes (partition, position) for each
   row: the upper bits are the partition id, the lower 33 bits the position.
3. Per-partition row counts (one row per partition) give each partition's
   offset through a running sum over that small table.
4. row index = offset of its partition + its position.

Rows with equal keys land in the same partition, so identical repeated rows
get consecutive indexes.  Only the per-partition counts, one row per
partition, are ever combined in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrodam.functions.names import col
from hydrodam.workspace import checkpoint_root

_POSITION_BITS = 33


def add_row_index(df: DataFrame, order_by: str | Column | Sequence[str | Column],
                  name: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Prepend ``name``: 0..n-1 in the order of ``order_by`` (column names or
    sort expressions such as ``F.col("x").desc()``)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    keys = [col(k) if isinstance(k, str) else k for k in keys]
    # As many ranges as the input has partitions (file splits for a scan),
    # so each range stays about one split in size at any scale.
    n = partitions or max(1, df.rdd.getNumPartitions())
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .checkpoint(eager=True))
    mid = F.monotonically_increasing_id()
    located = ranged.select("*", F.shiftright(mid, _POSITION_BITS).alias("_part"),
                            (mid - F.shiftleft(F.shiftright(mid, _POSITION_BITS), _POSITION_BITS))
                            .alias("_pos"))
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: a bounded table, safe to broadcast.
    indexed = located.join(F.broadcast(offsets), "_part")
    return indexed.select((F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).alias(name),
                          *[col(c) for c in df.columns])
