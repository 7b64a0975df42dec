"""The flagship question and its relatives.

"For one country, which dam-name groups have the highest average discharge,
and how connected are the rivers they sit on?"  Dams sharing a name merge,
all unnamed dams of a country form one group, and a dam whose reach key is
missing or unknown drops out before ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrodam import datasets as ds
from hydrodam.operators import dams as ops
from hydrodam.functions.names import col
from hydrodam.functions.sentinels import TEXT_SENTINEL
from hydrodam.operators.cleaning import clean_barriers
from hydrodam.plans.common import cleaned, raw
from hydrodam.plans.sql import CLEAN_BARRIERS_CTE, CLEAN_CONNECTIVITY_CTE, DAM_GROUPS_CTE

FLAGSHIP_COUNTRY = "Turkey"
FLAGSHIP_K = 5


def top_dams_connectivity(spark: SparkSession, root: str,
                          country: str = FLAGSHIP_COUNTRY, k: int = FLAGSHIP_K) -> DataFrame:
    dams = raw(spark, root, ds.BARRIERS)
    if country != TEXT_SENTINEL:
        # Cleaning only nulls the '-99' marker, so filtering the raw column is
        # equivalent and lets the country filter reach the Parquet scan.
        dams = dams.where(col("COUNTRY") == country)
    return ops.top_dams_connectivity(clean_barriers(dams),
                                     cleaned(spark, root, ds.REACH_CONNECTIVITY), country, k)


def top_dams_connectivity_all_countries(spark: SparkSession, root: str,
                                        k: int = FLAGSHIP_K) -> DataFrame:
    return ops.top_dams_connectivity_all_countries(
        cleaned(spark, root, ds.BARRIERS), cleaned(spark, root, ds.REACH_CONNECTIVITY), k)


def dam_name_country_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.dam_group_summary(cleaned(spark, root, ds.BARRIERS),
                                 cleaned(spark, root, ds.REACH_CONNECTIVITY))


def join_dams_to_reaches(spark: SparkSession, root: str) -> DataFrame:
    return ops.join_dams_to_reaches(cleaned(spark, root, ds.BARRIERS),
                                    cleaned(spark, root, ds.REACH_CONNECTIVITY))


def join_key_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Any n joined rows, to eyeball that the keys match."""
    return (join_dams_to_reaches(spark, root)
            .select("dam_name", "hyriv_id", "river_name").limit(n))


def dam_key_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return ops.key_match_rate(cleaned(spark, root, ds.BARRIERS),
                              cleaned(spark, root, ds.REACH_CONNECTIVITY))


def orphan_dams(spark: SparkSession, root: str) -> DataFrame:
    return ops.orphan_dams(cleaned(spark, root, ds.BARRIERS),
                           cleaned(spark, root, ds.REACH_CONNECTIVITY))


TOP_DAMS_CONNECTIVITY_SQL = f"""
WITH {CLEAN_BARRIERS_CTE}, {CLEAN_CONNECTIVITY_CTE}, {DAM_GROUPS_CTE}
SELECT dam_name, country, max_discharge_ls, avg_connectivity_index
FROM dam_groups WHERE country = 'Turkey'
ORDER BY max_discharge_ls DESC NULLS LAST, dam_name ASC NULLS LAST
LIMIT 5
"""

TOP_DAMS_CONNECTIVITY_ALL_COUNTRIES_SQL = f"""
WITH {CLEAN_BARRIERS_CTE}, {CLEAN_CONNECTIVITY_CTE}, {DAM_GROUPS_CTE},
ranked AS (
  SELECT country, CAST(row_number() OVER (PARTITION BY country
           ORDER BY max_discharge_ls DESC NULLS LAST, dam_name ASC NULLS LAST) AS INTEGER) AS rank,
         dam_name, max_discharge_ls, avg_connectivity_index
  FROM dam_groups WHERE country IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5
"""

DAM_NAME_COUNTRY_SUMMARY_SQL = f"""
WITH {CLEAN_BARRIERS_CTE}, {CLEAN_CONNECTIVITY_CTE}, {DAM_GROUPS_CTE}
SELECT dam_name, country, joined_rows, max_discharge_ls, avg_connectivity_index FROM dam_groups
"""

JOIN_DAMS_TO_REACHES_SQL = f"""
WITH {CLEAN_BARRIERS_CTE}, {CLEAN_CONNECTIVITY_CTE}
SELECT d.barrier_id, d.dam_name, d.country, d.dis_avg_ls, d.hyriv_id, r.river_name, r.bas_id, r.csi
FROM clean_barriers d JOIN clean_connectivity r ON d.hyriv_id = r.hyriv_id
"""

DAM_KEY_MATCH_RATE_SQL = f"""
WITH {CLEAN_BARRIERS_CTE}, {CLEAN_CONNECTIVITY_CTE},
keys AS (SELECT DISTINCT hyriv_id FROM clean_connectivity),
flagged AS (
  SELECT d.hyriv_id IS NULL AS is_null, k.hyriv_id IS NOT NULL AS is_known
  FROM clean_barriers d LEFT JOIN keys k ON d.hyriv_id = k.hyriv_id
),
totals AS (
  SELECT COUNT(*) AS dams,
         COUNT(*) FILTER (WHERE is_null) AS null_key,
         COUNT(*) FILTER (WHERE is_known) AS matched,
         COUNT(*) FILTER (WHERE NOT is_null AND NOT is_known) AS unmatched
  FROM flagged
)
SELECT dams, null_key, matched, unmatched,
       CASE WHEN matched + unmatched > 0 THEN matched / (matched + unmatched) END AS match_rate
FROM totals
"""

ORPHAN_DAMS_SQL = f"""
WITH {CLEAN_BARRIERS_CTE}, {CLEAN_CONNECTIVITY_CTE}
SELECT barrier_id, hyriv_id FROM clean_barriers d
WHERE hyriv_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_connectivity r WHERE r.hyriv_id = d.hyriv_id)
"""
