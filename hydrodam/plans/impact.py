"""Which planned dams would cost the most river connectivity?

A linear model learns how a dam's size and its position in the river network
predict the connectivity lost on its reach (100 - CSI), from the dams
already built.  Planned dams (the dam layer's records dated in the future,
and planned or under-construction register entries placed on the network
through their name-and-country link to the dam layer) are then ranked by
predicted loss.

Features, per dam on a known reach:

* ``log_discharge``  ln(1 + average discharge at the dam, l/s): size;
* ``river_order``    order of the reach (1 largest .. 10);
* ``log_upland``     ln(1 + upstream area of the reach, km2);
* ``hops_to_outlet`` links from the reach to its river's outlet;
* ``dams_above``     dams on or upstream of the reach (cascade position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrodam import datasets as ds
from hydrodam.functions.text import stage_code
from hydrodam.operators.matching import match_by_name
from hydrodam.operators.model import fit_least_squares, predict
from hydrodam.operators.row_index import add_row_index
from hydrodam.operators.network import accumulate_upstream, follow_downstream, resolve_links
from hydrodam.plans.common import cleaned

FEATURES = ("log_discharge", "river_order", "log_upland", "hops_to_outlet", "dams_above")
TARGET = "csi_loss"


def register_dam_name_match(spark: SparkSession, root: str) -> DataFrame:
    return match_by_name(cleaned(spark, root, ds.FUTURE_DAMS), cleaned(spark, root, ds.BARRIERS))


def dam_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per dam row on a known reach: barrier_id, hyriv_id, features, csi_loss."""
    dams = cleaned(spark, root, ds.BARRIERS).where(F.col("hyriv_id").isNotNull())
    reaches = (cleaned(spark, root, ds.REACH_CONNECTIVITY)
               .groupBy("hyriv_id")
               .agg(F.avg("csi").alias("csi"), F.max("riv_ord").alias("river_order"),
                    F.max("upland_skm").alias("upland_skm")))
    links = resolve_links(cleaned(spark, root, ds.RIVER_REACHES), "hyriv_id", "next_down")
    per_reach = dams.groupBy(F.col("hyriv_id").alias("id")).agg(F.count(F.lit(1)).alias("w"))
    walked = follow_downstream(links).select(F.col("id").alias("hyriv_id"),
                                             F.col("hops").alias("hops_to_outlet"))
    above = accumulate_upstream(links, per_reach).select(
        F.col("id").alias("hyriv_id"), F.col("upstream_weight").alias("dams_above"))
    return (dams.select("barrier_id", "hyriv_id", "dis_avg_ls")
            .join(reaches, "hyriv_id").join(walked, "hyriv_id").join(above, "hyriv_id")
            .select("barrier_id", "hyriv_id",
                    F.log1p(F.greatest(F.col("dis_avg_ls"), F.lit(0.0))).alias("log_discharge"),
                    F.col("river_order").cast("double").alias("river_order"),
                    F.log1p(F.greatest(F.col("upland_skm"), F.lit(0.0))).alias("log_upland"),
                    F.col("hops_to_outlet").cast("double").alias("hops_to_outlet"),
                    F.col("dams_above").cast("double").alias("dams_above"),
                    (F.lit(100.0) - F.col("csi")).alias(TARGET)))


def dam_impact_model(spark: SparkSession, root: str, planned_after: int = 2021) -> DataFrame:
    """Planned dams ranked by predicted connectivity loss.

    The model is fitted on built dams (year unknown or up to
    ``planned_after``).  Planned dams are the dam layer's records dated after
    that year, plus planned or under-construction register entries placed at
    the reaches of their name-and-country matches in the dam layer (the mean
    prediction over those reaches).  Planned dams that can't be placed on a
    reach come last, with no candidate reaches and no prediction.
    """
    features = dam_features(spark, root).checkpoint(eager=True)
    years = cleaned(spark, root, ds.BARRIERS).select("barrier_id", "dam_name", "country",
                                                     "year_dam").distinct()
    built = features.join(years.where(F.col("year_dam").isNull()
                                      | (F.col("year_dam") <= planned_after))
                          .select("barrier_id"), "barrier_id", "left_semi")
    coefficients = fit_least_squares(built.where(F.col(TARGET).isNotNull()), FEATURES, TARGET)
    scored = features.select("barrier_id", "hyriv_id", predict(coefficients).alias("predicted"))

    layer_planned = (years.where(F.col("year_dam") > planned_after).join(scored, "barrier_id", "left")
                     .groupBy("barrier_id", "dam_name", "country")
                     .agg(F.count_distinct("hyriv_id").alias("candidate_reaches"),
                          F.avg("predicted").alias("predicted_csi_loss"))
                     .select(F.lit(ds.BARRIERS).alias("source"),
                             F.col("barrier_id").alias("planned_id"), "dam_name", "country",
                             "candidate_reaches", "predicted_csi_loss"))

    register = cleaned(spark, root, ds.FUTURE_DAMS)
    reg_planned = (register.where(stage_code(F.col("stage")).isin("P", "U"))
                   .groupBy("dam_id").agg(F.min("dam_name").alias("dam_name"),
                                          F.min("country").alias("country")))
    links = match_by_name(register, cleaned(spark, root, ds.BARRIERS))
    reg_scored = (reg_planned.join(links.join(scored, "barrier_id"), "dam_id", "left")
                  .groupBy("dam_id", "dam_name", "country")
                  .agg(F.count_distinct("hyriv_id").alias("candidate_reaches"),
                       F.avg("predicted").alias("predicted_csi_loss"))
                  .select(F.lit(ds.FUTURE_DAMS).alias("source"),
                          F.col("dam_id").alias("planned_id"), "dam_name", "country",
                          "candidate_reaches", "predicted_csi_loss"))

    planned = layer_planned.unionByName(reg_scored)
    ranked = add_row_index(planned, [F.col("predicted_csi_loss").desc_nulls_last(),
                                     F.col("source").asc(), F.col("planned_id").asc()],
                           name="_rank")
    return ranked.select("source", "planned_id", "dam_name", "country", "candidate_reaches",
                         F.round("predicted_csi_loss", 6).alias("predicted_csi_loss"),
                         (F.col("_rank") + 1).alias("impact_rank"))
