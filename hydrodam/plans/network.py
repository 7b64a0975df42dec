"""River-network reports: where each reach drains, how many dams stand above
and below, and whether the basin layer's stored sinks agree with its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrodam import datasets as ds
from hydrodam.operators.network import accumulate_upstream, follow_downstream, resolve_links
from hydrodam.plans.common import cleaned, raw
from hydrodam.plans.sql import CLEAN_BARRIERS_CTE


def _reach_links(spark: SparkSession, root: str) -> DataFrame:
    return resolve_links(raw(spark, root, ds.RIVER_REACHES), "HYRIV_ID", "NEXT_DOWN")


def _dams_per_reach(spark: SparkSession, root: str) -> DataFrame:
    """Dam rows per reach key (partial aggregation absorbs popular reaches)."""
    return (cleaned(spark, root, ds.BARRIERS).where(F.col("hyriv_id").isNotNull())
            .groupBy(F.col("hyriv_id").alias("id")).agg(F.count(F.lit(1)).alias("w")))


def reach_outlet(spark: SparkSession, root: str) -> DataFrame:
    walked = follow_downstream(_reach_links(spark, root))
    return walked.select(F.col("id").alias("hyriv_id"), F.col("outlet").alias("outlet_id"), "hops")


def dams_per_river_system(spark: SparkSession, root: str) -> DataFrame:
    outlets = follow_downstream(_reach_links(spark, root)).where(F.col("outlet").isNotNull())
    on_reaches = _dams_per_reach(spark, root).join(outlets.select("id", "outlet"), "id")
    return (on_reaches.groupBy(F.col("outlet").alias("outlet_id"))
            .agg(F.sum("w").cast("bigint").alias("dams"),
                 F.count(F.lit(1)).cast("bigint").alias("dammed_reaches")))


def upstream_dam_count(spark: SparkSession, root: str) -> DataFrame:
    links = _reach_links(spark, root)
    acc = accumulate_upstream(links, _dams_per_reach(spark, root))
    return acc.select(F.col("id").alias("hyriv_id"),
                      F.col("upstream_weight").cast("bigint").alias("dams_upstream"))


def downstream_dam_cascade(spark: SparkSession, root: str) -> DataFrame:
    links = _reach_links(spark, root)
    walked = follow_downstream(links, _dams_per_reach(spark, root))
    dams = (cleaned(spark, root, ds.BARRIERS).where(F.col("hyriv_id").isNotNull())
            .select("barrier_id", "hyriv_id").distinct())
    return dams.join(walked.select(F.col("id").alias("hyriv_id"),
                                   F.col("downstream_weight").alias("dams_downstream")),
                     "hyriv_id").select("barrier_id", "hyriv_id",
                                        F.col("dams_downstream").cast("bigint"))


def basin_sink_consistency(spark: SparkSession, root: str) -> DataFrame:
    basins = raw(spark, root, ds.BASIN_UNITS)
    walked = follow_downstream(resolve_links(basins, "HYBAS_ID", "NEXT_DOWN"))
    stored = basins.select(F.col("HYBAS_ID").alias("id"), F.col("NEXT_SINK").alias("next_sink"))
    return (walked.join(stored, "id")
            .select(F.col("id").alias("hybas_id"), F.col("outlet").alias("computed_sink"),
                    "next_sink",
                    F.coalesce(F.col("outlet") == F.col("next_sink"), F.lit(False))
                    .alias("consistent")))


# Reference SQL: a recursive walk one link at a time (fine for checking,
# where the Spark jobs above double their pointers instead).
_REACH_WALK_CTE = """
links AS (
  SELECT r.HYRIV_ID AS id, CASE WHEN n.HYRIV_ID IS NOT NULL THEN r.NEXT_DOWN END AS nxt
  FROM river_reaches r LEFT JOIN river_reaches n ON r.NEXT_DOWN = n.HYRIV_ID AND r.NEXT_DOWN <> 0
),
walk AS (
  SELECT id AS start, id AS node, nxt, 0 AS hops FROM links
  UNION ALL
  SELECT w.start, l.id, l.nxt, w.hops + 1 FROM walk w JOIN links l ON l.id = w.nxt
  WHERE w.hops < (SELECT COUNT(*) FROM links)
),
ends AS (SELECT start, node AS outlet, hops FROM walk WHERE nxt IS NULL)
"""

REACH_OUTLET_SQL = f"""
WITH RECURSIVE {_REACH_WALK_CTE}
SELECT l.id AS hyriv_id, e.outlet AS outlet_id, CAST(e.hops AS INTEGER) AS hops
FROM links l LEFT JOIN ends e ON e.start = l.id
"""

_DAM_COUNTS_CTE = f"""{CLEAN_BARRIERS_CTE},
dam_counts AS (
  SELECT hyriv_id AS id, COUNT(*) AS n FROM clean_barriers WHERE hyriv_id IS NOT NULL GROUP BY hyriv_id
)"""

DAMS_PER_RIVER_SYSTEM_SQL = f"""
WITH RECURSIVE {_REACH_WALK_CTE}, {_DAM_COUNTS_CTE}
SELECT e.outlet AS outlet_id, CAST(SUM(d.n) AS BIGINT) AS dams, COUNT(*) AS dammed_reaches
FROM dam_counts d JOIN ends e ON e.start = d.id
GROUP BY e.outlet
"""

UPSTREAM_DAM_COUNT_SQL = f"""
WITH RECURSIVE {_REACH_WALK_CTE}, {_DAM_COUNTS_CTE},
upstream AS (
  SELECT w.node, SUM(d.n) AS n FROM walk w JOIN dam_counts d ON d.id = w.start GROUP BY w.node
)
SELECT l.id AS hyriv_id,
       CAST(CASE WHEN e.start IS NOT NULL THEN coalesce(u.n, 0) END AS BIGINT) AS dams_upstream
FROM links l LEFT JOIN ends e ON e.start = l.id LEFT JOIN upstream u ON u.node = l.id
"""

DOWNSTREAM_DAM_CASCADE_SQL = f"""
WITH RECURSIVE {_REACH_WALK_CTE}, {_DAM_COUNTS_CTE},
below AS (
  SELECT w.start, coalesce(SUM(d.n), 0) AS n
  FROM walk w LEFT JOIN dam_counts d ON d.id = w.node AND w.hops > 0
  GROUP BY w.start
),
dams AS (
  SELECT DISTINCT barrier_id, hyriv_id FROM clean_barriers
  WHERE hyriv_id IN (SELECT id FROM links)
)
SELECT d.barrier_id, d.hyriv_id,
       CAST(CASE WHEN e.start IS NOT NULL THEN b.n END AS BIGINT) AS dams_downstream
FROM dams d LEFT JOIN ends e ON e.start = d.hyriv_id LEFT JOIN below b ON b.start = d.hyriv_id
"""

BASIN_SINK_CONSISTENCY_SQL = """
WITH RECURSIVE links AS (
  SELECT b.HYBAS_ID AS id, CASE WHEN n.HYBAS_ID IS NOT NULL THEN b.NEXT_DOWN END AS nxt,
         b.NEXT_SINK AS next_sink
  FROM basin_units b LEFT JOIN basin_units n ON b.NEXT_DOWN = n.HYBAS_ID AND b.NEXT_DOWN <> 0
),
walk AS (
  SELECT id AS start, id AS node, nxt, 0 AS hops FROM links
  UNION ALL
  SELECT w.start, l.id, l.nxt, w.hops + 1 FROM walk w JOIN links l ON l.id = w.nxt
  WHERE w.hops < (SELECT COUNT(*) FROM links)
),
ends AS (SELECT start, node AS sink FROM walk WHERE nxt IS NULL)
SELECT l.id AS hybas_id, e.sink AS computed_sink, l.next_sink,
       coalesce(e.sink = l.next_sink, false) AS consistent
FROM links l LEFT JOIN ends e ON e.start = l.id
"""
