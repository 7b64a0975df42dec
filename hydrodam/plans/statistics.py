"""Statistics over the dam-reach join: does more discharge go with less
connectivity?  Plus bounded-error estimates for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrodam import datasets as ds
from hydrodam.operators import approx
from hydrodam.operators.dams import join_dams_to_reaches
from hydrodam.operators.stats import least_squares, pearson_by_group
from hydrodam.plans.common import cleaned
from hydrodam.plans.sql import CLEAN_BARRIERS_CTE, CLEAN_CONNECTIVITY_CTE


def _joined(spark: SparkSession, root: str) -> DataFrame:
    return join_dams_to_reaches(cleaned(spark, root, ds.BARRIERS),
                                cleaned(spark, root, ds.REACH_CONNECTIVITY))


def discharge_connectivity_correlation(spark: SparkSession, root: str) -> DataFrame:
    kept = _joined(spark, root).where(F.col("country").isNotNull()
                                      & F.col("dis_avg_ls").isNotNull() & F.col("csi").isNotNull())
    return pearson_by_group(kept, "country", "dis_avg_ls", "csi")


def csi_discharge_trend(spark: SparkSession, root: str) -> DataFrame:
    kept = _joined(spark, root).where(F.col("csi").isNotNull() & (F.col("dis_avg_ls") > 0))
    return least_squares(kept, F.ln("dis_avg_ls"), F.col("csi"))


def approx_distinct_reaches_per_country(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_by_group(cleaned(spark, root, ds.BARRIERS), "country",
                                           "hyriv_id", "reaches_approx")


def approx_discharge_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_quantiles_by_group(cleaned(spark, root, ds.BARRIERS), "country",
                                            "dis_avg_ls", {"p50": 0.5, "p90": 0.9})


def approx_basin_overlap(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_overlap(cleaned(spark, root, ds.REACH_CONNECTIVITY), "bas_id",
                                 cleaned(spark, root, ds.BASIN_UNITS), "hybas_id",
                                 "shared_ids_approx")


_JOINED_CTE = f"""{CLEAN_BARRIERS_CTE}, {CLEAN_CONNECTIVITY_CTE},
joined AS (
  SELECT d.country, d.dis_avg_ls, r.csi
  FROM clean_barriers d JOIN clean_connectivity r ON d.hyriv_id = r.hyriv_id
)"""

DISCHARGE_CONNECTIVITY_CORRELATION_SQL = f"""
WITH {_JOINED_CTE}
SELECT country, COUNT(*) AS joined_rows,
       ROUND(CASE WHEN COUNT(*) >= 3 AND var_pop(dis_avg_ls) > 0 AND var_pop(csi) > 0
                  THEN corr(dis_avg_ls, csi) END, 9) AS pearson_r
FROM joined
WHERE country IS NOT NULL AND dis_avg_ls IS NOT NULL AND csi IS NOT NULL
GROUP BY country
"""

CSI_DISCHARGE_TREND_SQL = f"""
WITH {_JOINED_CTE},
kept AS (SELECT ln(dis_avg_ls) AS x, csi AS y FROM joined WHERE csi IS NOT NULL AND dis_avg_ls > 0)
SELECT COUNT(*) AS n,
       ROUND(CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END, 9) AS slope,
       ROUND(CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END, 9) AS intercept
FROM kept
"""

APPROX_DISTINCT_REACHES_PER_COUNTRY_SQL = f"""
WITH {CLEAN_BARRIERS_CTE}
SELECT country, CAST(COUNT(DISTINCT hyriv_id) AS DOUBLE) AS reaches_approx
FROM clean_barriers WHERE country IS NOT NULL AND hyriv_id IS NOT NULL GROUP BY country
"""

APPROX_DISCHARGE_QUANTILES_SQL = f"""
WITH {CLEAN_BARRIERS_CTE},
ranked AS (
  SELECT country, dis_avg_ls,
         row_number() OVER (PARTITION BY country ORDER BY dis_avg_ls) AS r,
         COUNT(*) OVER (PARTITION BY country) AS n
  FROM clean_barriers WHERE country IS NOT NULL AND dis_avg_ls IS NOT NULL
)
SELECT country, n,
       MAX(dis_avg_ls) FILTER (WHERE r = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       MAX(dis_avg_ls) FILTER (WHERE r = CAST(ceil(0.9 * n) AS BIGINT)) AS p90
FROM ranked GROUP BY country, n
"""

APPROX_BASIN_OVERLAP_SQL = """
SELECT CAST(COUNT(*) AS DOUBLE) AS shared_ids_approx FROM (
  SELECT CAST(BAS_ID AS BIGINT) FROM reach_connectivity
  INTERSECT SELECT CAST(HYBAS_ID AS BIGINT) FROM basin_units
) t
"""
