"""Dam-to-reach joins and the per-group discharge / connectivity summaries.

The dam layer is joined to the connectivity layer on ``hyriv_id``.  Both
sides may repeat keys (copied rows), and an inner join multiplies them: a
dam row meets every reach row with its key.  To keep that exact while
shuffling as little as possible, the reach side is first reduced to one row
per key holding its row count and the sum and count of its non-null ``csi``;
the per-group measures are then rebuilt from those partial sums:

    joined_rows = sum(reach_rows)
    avg(csi)    = sum(csi_sum) / sum(csi_count)

The reduced reach side is unique per key, so the join never fans out, and
adaptive execution broadcasts it when its measured size is small enough and
falls back to a sort-merge join (with skew splitting) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "hyriv_id"


def join_dams_to_reaches(dams: DataFrame, reaches: DataFrame) -> DataFrame:
    """Every (dam row, reach row) pair with the same non-null key."""
    d = dams.select("barrier_id", "dam_name", "country", "dis_avg_ls", KEY)
    r = reaches.select(KEY, "river_name", "bas_id", "csi")
    return d.join(r, KEY, "inner").select(
        "barrier_id", "dam_name", "country", "dis_avg_ls", KEY, "river_name", "bas_id", "csi")


def reach_csi_by_key(reaches: DataFrame) -> DataFrame:
    """One row per reach key: reach_rows, csi_sum, csi_count."""
    return (reaches.where(F.col(KEY).isNotNull())
            .groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("reach_rows"),
                 F.sum("csi").alias("csi_sum"),
                 F.count("csi").alias("csi_count")))


def dam_group_summary(dams: DataFrame, reaches: DataFrame) -> DataFrame:
    """Per (dam_name, country) over the dam-reach join: joined_rows,
    max_discharge_ls and avg_connectivity_index (rounded to 6 places).
    NULL names form one group per country.

    Both sides are reduced before the join: reaches to one row per key, dams
    to one row per (key, name, country) with its row count and largest
    discharge.  A reach holding many dams therefore reaches the join as a
    handful of rows, and the measures are rebuilt exactly from the partial
    sums (each of n dam rows meets every reach row of its key).
    """
    per_key = reach_csi_by_key(reaches)
    d = (dams.where(F.col(KEY).isNotNull())
         .groupBy(KEY, "dam_name", "country")
         .agg(F.count(F.lit(1)).alias("_n"), F.max("dis_avg_ls").alias("_max")))
    joined = d.join(per_key, KEY, "inner")
    return (joined.groupBy("dam_name", "country")
            .agg(F.sum(F.col("_n") * F.col("reach_rows")).alias("joined_rows"),
                 F.max("_max").alias("max_discharge_ls"),
                 F.sum(F.col("_n") * F.col("csi_sum")).alias("_csi_sum"),
                 F.sum(F.col("_n") * F.col("csi_count")).alias("_csi_count"))
            .select("dam_name", "country", F.col("joined_rows").cast("bigint"), "max_discharge_ls",
                    F.round(F.when(F.col("_csi_count") > 0,
                                   F.col("_csi_sum") / F.col("_csi_count")), 6)
                    .alias("avg_connectivity_index")))


def _rank_order():
    return [F.col("max_discharge_ls").desc_nulls_last(), F.col("dam_name").asc_nulls_last()]


def top_dams_connectivity(dams: DataFrame, reaches: DataFrame, country: str, k: int = 5) -> DataFrame:
    """The k (dam_name, country) groups of one country with the highest
    discharge, with the mean connectivity index of the reaches they sit on.
    Ties go to the smaller name; NULL discharge and NULL names sort last."""
    kept = dams.where(F.col("country") == F.lit(country))
    # Only reaches under the kept dams matter: a semi-join on their keys
    # (broadcast by adaptive execution when the key set is small) drops the
    # rest of the connectivity layer before it is aggregated and shuffled.
    keys = kept.select(KEY).where(F.col(KEY).isNotNull())
    summary = dam_group_summary(kept, reaches.join(keys, KEY, "left_semi"))
    return (summary.orderBy(*_rank_order()).limit(k)
            .select("dam_name", "country", "max_discharge_ls", "avg_connectivity_index"))


def top_dams_connectivity_all_countries(dams: DataFrame, reaches: DataFrame, k: int = 5) -> DataFrame:
    """The flagship for every non-null country: ranks 1..k per country.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so at most k rows per country and map task cross the network
    even for a country that holds a large share of all dams.
    """
    summary = dam_group_summary(dams.where(F.col("country").isNotNull()), reaches)
    w = Window.partitionBy("country").orderBy(*_rank_order())
    return (summary.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("country", F.col("rank").cast("int").alias("rank"), "dam_name",
                    "max_discharge_ls", "avg_connectivity_index"))


def reach_keys(reaches: DataFrame) -> DataFrame:
    """The distinct non-null reach keys of the connectivity layer."""
    return reaches.select(KEY).where(F.col(KEY).isNotNull()).distinct()


def key_match_rate(dams: DataFrame, reaches: DataFrame) -> DataFrame:
    """Counts of dam rows with a NULL key, a key found in the connectivity
    layer, and a key not found; plus matched / (matched + unmatched).

    Dams are first counted per key (map-side partial aggregation absorbs hot
    keys), so the join sees one row per distinct key on each side.
    """
    per_key = dams.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    known = reach_keys(reaches).withColumn("_known", F.lit(True))
    flagged = per_key.join(known, KEY, "left")
    totals = flagged.agg(
        F.sum("n").alias("dams"),
        F.sum(F.when(F.col(KEY).isNull(), F.col("n")).otherwise(0)).alias("null_key"),
        F.sum(F.when(F.col("_known"), F.col("n")).otherwise(0)).alias("matched"),
        F.sum(F.when(F.col(KEY).isNotNull() & F.col("_known").isNull(), F.col("n"))
              .otherwise(0)).alias("unmatched"))
    return totals.select(
        F.coalesce("dams", F.lit(0)).cast("bigint").alias("dams"),
        F.coalesce("null_key", F.lit(0)).cast("bigint").alias("null_key"),
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce("unmatched", F.lit(0)).cast("bigint").alias("unmatched"),
        F.when(F.col("matched") + F.col("unmatched") > 0,
               F.col("matched") / (F.col("matched") + F.col("unmatched"))).alias("match_rate"))


def orphan_dams(dams: DataFrame, reaches: DataFrame) -> DataFrame:
    """Dam rows whose non-null key names no reach of the connectivity layer."""
    d = dams.select("barrier_id", KEY).where(F.col(KEY).isNotNull())
    return d.join(reach_keys(reaches), KEY, "left_anti").select("barrier_id", KEY)
