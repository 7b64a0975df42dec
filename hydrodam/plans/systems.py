"""Dam pressure by basin, by river system and along rivers.

Reports that relate the dam layer to the basin, network and connectivity
layers: how densely dammed each level-12 basin unit and each terminal basin
is; per river system of the connectivity layer, how much still flows freely
next to how many dams stand on it; per dam, the free-flowing stretch down to
the next dam; and whether dams in cascades sit on better connected reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrodam import datasets as ds
from hydrodam.operators.network import accumulate_upstream, follow_downstream, resolve_links
from hydrodam.plans.common import cleaned
from hydrodam.plans.sql import CLEAN_BARRIERS_CTE


def dams_per_basin_unit(spark: SparkSession, root: str) -> DataFrame:
    """Per basin unit: sub_area, dams (dam rows whose hybas_l12 is the unit)
    and dams per 1,000 km2 (NULL without a positive area).  Dams are counted
    per unit before the join, so the join is one-to-one."""
    per_unit = (cleaned(spark, root, ds.BARRIERS).where(F.col("hybas_l12").isNotNull())
                .groupBy(F.col("hybas_l12").alias("hybas_id")).agg(F.count(F.lit(1)).alias("n")))
    basins = cleaned(spark, root, ds.BASIN_UNITS).select("hybas_id", "sub_area")
    joined = basins.join(per_unit, "hybas_id", "left")
    dams = F.coalesce("n", F.lit(0)).cast("bigint")
    return joined.select("hybas_id", "sub_area", dams.alias("dams"),
                         F.when(F.col("sub_area") > 0, dams * 1000.0 / F.col("sub_area"))
                         .alias("dams_per_1000_km2"))


def river_system_connectivity(spark: SparkSession, root: str) -> DataFrame:
    """Per river system (bas_id of the connectivity layer): distinct reaches,
    free-flowing reaches (csi_ff = 1), their share, mean csi over reaches,
    and dam rows on its reaches.  Copied reach rows count once."""
    reaches = (cleaned(spark, root, ds.REACH_CONNECTIVITY)
               .select("bas_id", "hyriv_id", "csi", "csi_ff").distinct())
    dams = (cleaned(spark, root, ds.BARRIERS).where(F.col("hyriv_id").isNotNull())
            .groupBy("hyriv_id").agg(F.count(F.lit(1)).alias("d")))
    per_reach = reaches.join(dams, "hyriv_id", "left")
    return (per_reach.groupBy("bas_id")
            .agg(F.count(F.lit(1)).alias("reaches"),
                 F.count_if(F.col("csi_ff") == 1).alias("free_flowing"),
                 F.round(F.avg("csi"), 6).alias("mean_csi"),
                 F.coalesce(F.sum("d"), F.lit(0)).alias("dams"))
            .select("bas_id", F.col("reaches").cast("bigint"), F.col("free_flowing").cast("bigint"),
                    F.round(F.col("free_flowing") / F.col("reaches"), 6).alias("free_flowing_share"),
                    "mean_csi", F.col("dams").cast("bigint")))


DAMS_PER_BASIN_UNIT_SQL = f"""
WITH {CLEAN_BARRIERS_CTE},
per_unit AS (SELECT hybas_l12, COUNT(*) AS n FROM clean_barriers WHERE hybas_l12 IS NOT NULL GROUP BY hybas_l12)
SELECT b.HYBAS_ID AS hybas_id, b.SUB_AREA AS sub_area, CAST(coalesce(p.n, 0) AS BIGINT) AS dams,
       CASE WHEN b.SUB_AREA > 0 THEN coalesce(p.n, 0) * 1000.0 / b.SUB_AREA END AS dams_per_1000_km2
FROM basin_units b LEFT JOIN per_unit p ON p.hybas_l12 = b.HYBAS_ID
"""

RIVER_SYSTEM_CONNECTIVITY_SQL = f"""
WITH {CLEAN_BARRIERS_CTE},
reaches AS (SELECT DISTINCT BAS_ID AS bas_id, REACH_ID AS hyriv_id, CSI AS csi, CSI_FF AS csi_ff
            FROM reach_connectivity),
dams AS (SELECT hyriv_id, COUNT(*) AS d FROM clean_barriers WHERE hyriv_id IS NOT NULL GROUP BY hyriv_id)
SELECT bas_id, COUNT(*) AS reaches, COUNT(*) FILTER (WHERE csi_ff = 1) AS free_flowing,
       ROUND(COUNT(*) FILTER (WHERE csi_ff = 1) / COUNT(*), 6) AS free_flowing_share,
       ROUND(AVG(csi), 6) AS mean_csi, CAST(coalesce(SUM(d), 0) AS BIGINT) AS dams
FROM reaches r LEFT JOIN dams USING (hyriv_id)
GROUP BY bas_id
"""


def dam_free_flowing_stretch(spark: SparkSession, root: str) -> DataFrame:
    """Per dam on a known reach: the next dammed reach downstream
    (``next_dam_reach``, NULL if none before the outlet), how many reaches lie
    between (``reaches_between``) and their total length (``free_km``): the
    free-flowing stretch a dam cascade leaves between consecutive dams.  When
    no dam follows, the stretch runs to the outlet, outlet included.  NULL for
    dams whose chain enters a loop before reaching another dam.

    The walk treats dammed reaches as ends, so one pointer-doubling walk
    gives every reach its first dammed reach at or below it and the length
    in between; each dam then reads the answer of the reach below its own.
    """
    reaches = cleaned(spark, root, ds.RIVER_REACHES)
    links = resolve_links(reaches, "hyriv_id", "next_down")
    dams = (cleaned(spark, root, ds.BARRIERS).where(F.col("hyriv_id").isNotNull())
            .select("barrier_id", "hyriv_id").distinct())
    dammed = dams.select(F.col("hyriv_id").alias("id")).distinct().withColumn("_dammed", F.lit(True))
    cut = (links.join(dammed, "id", "left")
           .select("id", F.when(F.col("_dammed").isNull(), F.col("next")).alias("next")))
    # Lengths in whole metres so the sums are exact; an unknown length adds
    # nothing, as SUM ignores NULL.
    lengths = reaches.select(F.col("hyriv_id").alias("id"),
                             F.coalesce(F.round(F.nanvl("length_km", F.lit(None).cast("double")) * 1000)
                                        .cast("bigint"), F.lit(0))
                             .alias("w"))
    walked = follow_downstream(cut, lengths)
    below = (links.select(F.col("id").alias("hyriv_id"), F.col("next").alias("n"))
             .join(walked.select(F.col("id").alias("n"), F.col("outlet").alias("y"),
                                 F.col("hops").alias("h"), F.col("downstream_weight").alias("dw")),
                   "n", "left")
             .join(lengths.select(F.col("id").alias("n"), F.col("w").alias("wn")), "n", "left")
             .join(lengths.select(F.col("id").alias("y"), F.col("w").alias("wy")), "y", "left")
             .join(dammed.select(F.col("id").alias("y"), "_dammed"), "y", "left"))
    y_dammed = F.coalesce("_dammed", F.lit(False))
    open_chain = F.col("n").isNotNull() & F.col("y").isNull()
    metres = F.when(F.col("n").isNull(), F.lit(0)).otherwise(
        F.col("wn") + F.col("dw") - F.when(y_dammed, F.col("wy")).otherwise(0))
    result = below.select(
        "hyriv_id",
        F.when(y_dammed, F.col("y")).alias("next_dam_reach"),
        F.when(open_chain, None).when(F.col("n").isNull(), 0)
        .otherwise(F.col("h") + F.when(y_dammed, 0).otherwise(1)).cast("bigint")
        .alias("reaches_between"),
        F.when(open_chain, None).otherwise(metres / 1000.0).alias("free_km"))
    return dams.join(result, "hyriv_id").select("barrier_id", "hyriv_id", "next_dam_reach",
                                                "reaches_between", "free_km")


def dams_per_terminal_basin(spark: SparkSession, root: str) -> DataFrame:
    """Per terminal basin (the sink reached by following basin links, as in
    the sink check): basin units draining to it, their total area, and the
    dam rows located in those units (by the dam layer's hybas_l12).  Units
    whose links run into a loop have no sink and are left out."""
    basins = cleaned(spark, root, ds.BASIN_UNITS)
    sinks = (follow_downstream(resolve_links(basins, "hybas_id", "next_down"))
             .where(F.col("outlet").isNotNull())
             .select(F.col("id").alias("hybas_id"), F.col("outlet").alias("sink_id")))
    per_unit = (cleaned(spark, root, ds.BARRIERS).where(F.col("hybas_l12").isNotNull())
                .groupBy(F.col("hybas_l12").alias("hybas_id")).agg(F.count(F.lit(1)).alias("n")))
    units = (basins.select("hybas_id", "sub_area").join(sinks, "hybas_id")
             .join(per_unit, "hybas_id", "left"))
    return (units.groupBy("sink_id")
            .agg(F.count(F.lit(1)).alias("basin_units"),
                 F.round(F.sum("sub_area"), 6).alias("area_km2"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("dams"))
            .select("sink_id", F.col("basin_units").cast("bigint"), "area_km2",
                    F.col("dams").cast("bigint")))


LARGE_DAM_M = 15  # height from which a dam counts as large


def cascade_dam_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean connectivity and discharge of dams, by whether they stand in a cascade
    (another dam on their reach, above or below it) and by size.

    Dams on no known reach, and those whose water enters a loop, are left out.
    Repeated dam or reach rows count once."""
    dams = (cleaned(spark, root, ds.BARRIERS).where(F.col("hyriv_id").isNotNull())
            .select("barrier_id", "hyriv_id", "dam_hgt_m", "dis_avg_ls").distinct())
    per_reach = dams.groupBy(F.col("hyriv_id").alias("id")).agg(F.count_distinct("barrier_id").alias("w"))
    links = resolve_links(cleaned(spark, root, ds.RIVER_REACHES), "hyriv_id", "next_down")
    csi = (cleaned(spark, root, ds.REACH_CONNECTIVITY).groupBy(F.col("hyriv_id").alias("id"))
           .agg(F.max(F.nanvl("csi", F.lit(None))).alias("csi")))
    related = F.col("downstream_weight") + F.col("upstream_weight")  # the latter with the dams on the reach itself
    reaches = (per_reach.join(follow_downstream(links, per_reach).where(F.col("outlet").isNotNull()), "id")
               .join(accumulate_upstream(links, per_reach), "id").join(csi, "id", "left")
               .select(F.col("id").alias("hyriv_id"), (related > 1).alias("in_cascade"), "csi"))
    height = F.col("dam_hgt_m")
    size = F.when(height >= LARGE_DAM_M, "large").when(height < LARGE_DAM_M, "small").otherwise("unknown")
    return (dams.join(reaches, "hyriv_id").groupBy("in_cascade", size.alias("size"))
            .agg(F.count("*").alias("dams"), F.avg("csi").alias("mean_csi"), F.avg("dis_avg_ls").alias("mean_discharge_ls")))


CASCADE_DAM_IMPACT_SQL = f"""
WITH RECURSIVE links AS (
  SELECT r.HYRIV_ID AS id, n.HYRIV_ID AS nxt
  FROM river_reaches r LEFT JOIN river_reaches n ON r.NEXT_DOWN = n.HYRIV_ID AND r.NEXT_DOWN <> 0
),
walk AS (
  SELECT id AS start, id AS node, nxt, 0 AS hops FROM links
  UNION ALL
  SELECT w.start, l.id, l.nxt, w.hops + 1 FROM walk w JOIN links l ON l.id = w.nxt
  WHERE w.hops < (SELECT COUNT(*) FROM links)
),
{CLEAN_BARRIERS_CTE},
dams AS (
  SELECT DISTINCT barrier_id, hyriv_id, dam_hgt_m, dis_avg_ls FROM clean_barriers
  WHERE hyriv_id IN (SELECT start FROM walk WHERE nxt IS NULL)
),
on_reach AS (SELECT hyriv_id, COUNT(*) AS n FROM dams GROUP BY hyriv_id),
linked AS (
  SELECT w.start AS a, w.node AS b FROM walk w
  WHERE w.hops > 0 AND w.start IN (SELECT hyriv_id FROM on_reach) AND w.node IN (SELECT hyriv_id FROM on_reach)
),
cascades AS (SELECT a AS id FROM linked UNION SELECT b FROM linked UNION SELECT hyriv_id FROM on_reach WHERE n > 1),
csi AS (SELECT REACH_ID AS id, MAX(CSI) AS csi FROM reach_connectivity GROUP BY REACH_ID)
SELECT d.hyriv_id IN (SELECT id FROM cascades) AS in_cascade,
       CASE WHEN dam_hgt_m >= 15 THEN 'large' WHEN dam_hgt_m < 15 THEN 'small' ELSE 'unknown' END AS size,
       COUNT(*) AS dams, AVG(csi) AS mean_csi, AVG(dis_avg_ls) AS mean_discharge_ls
FROM dams d LEFT JOIN csi ON csi.id = d.hyriv_id
GROUP BY ALL
"""


DAMS_PER_TERMINAL_BASIN_SQL = f"""
WITH RECURSIVE links AS (
  SELECT b.HYBAS_ID AS id, CASE WHEN n.HYBAS_ID IS NOT NULL THEN b.NEXT_DOWN END AS nxt,
         b.SUB_AREA AS sub_area
  FROM basin_units b LEFT JOIN basin_units n ON b.NEXT_DOWN = n.HYBAS_ID AND b.NEXT_DOWN <> 0
),
walk AS (
  SELECT id AS start, id AS node, nxt, 0 AS hops FROM links
  UNION ALL
  SELECT w.start, l.id, l.nxt, w.hops + 1 FROM walk w JOIN links l ON l.id = w.nxt
  WHERE w.hops < (SELECT COUNT(*) FROM links)
),
sinks AS (SELECT start AS hybas_id, node AS sink_id FROM walk WHERE nxt IS NULL),
{CLEAN_BARRIERS_CTE},
per_unit AS (SELECT hybas_l12, COUNT(*) AS n FROM clean_barriers WHERE hybas_l12 IS NOT NULL
             GROUP BY hybas_l12)
SELECT s.sink_id, COUNT(*) AS basin_units, ROUND(SUM(l.sub_area), 6) AS area_km2,
       CAST(coalesce(SUM(p.n), 0) AS BIGINT) AS dams
FROM sinks s JOIN links l ON l.id = s.hybas_id LEFT JOIN per_unit p ON p.hybas_l12 = s.hybas_id
GROUP BY s.sink_id
"""
