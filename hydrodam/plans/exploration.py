"""Exploration and load-check reports over the cleaned tables.

These are the checks a data team runs after a load: do numbers sort as
numbers, how many dams are planned, when were dams built, which sources do
records come from, are two basin identifiers the same thing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrodam import datasets as ds
from hydrodam.functions.names import clean_names
from hydrodam.functions.sentinels import null_sentinels
from hydrodam.functions.text import parse_capacity as parse_capacity_text
from hydrodam.functions.text import normalise_text, stage_code
from hydrodam.operators import profiling as prof
from hydrodam.operators.cleaning import clean_dataset
from hydrodam.operators.cleaning import clean_future_dams as clean_register
from hydrodam.plans.common import cleaned, raw
from hydrodam.plans.sql import CLEAN_BARRIERS_CTE, CLEAN_FUTURE_DAMS_CTE


def clean_barriers(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, ds.BARRIERS)


def clean_reach_connectivity(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, ds.REACH_CONNECTIVITY)


def clean_basin_units(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, ds.BASIN_UNITS)


def clean_river_reaches(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, ds.RIVER_REACHES)


def clean_future_dams(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, ds.FUTURE_DAMS)


def null_sentinels_except(spark: SparkSession, root: str,
                          exclude: tuple[str, ...] = ("shape", "orig_src")) -> DataFrame:
    """Markers to NULL in the dam layer, except in the excluded columns."""
    return null_sentinels(clean_names(raw(spark, root, ds.BARRIERS)), exclude=exclude)


def null_sentinels_future_dams(spark: SparkSession, root: str) -> DataFrame:
    """The marker rule applied to the register as well."""
    return null_sentinels(cleaned(spark, root, ds.FUTURE_DAMS))


def cast_dam_name_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Register names as text the way older exports wrote them: NULL as 'nan'."""
    return (clean_register(raw(spark, root, ds.FUTURE_DAMS), null_as="nan")
            .select("dam_id", "dam_name"))


def _dams_where(spark: SparkSession, root: str, keep: Column) -> DataFrame:
    """Cleaned dams, filtered on a raw column first so that the filter reaches the scan."""
    return clean_dataset(ds.BARRIERS, raw(spark, root, ds.BARRIERS).where(keep))


def largest_dams_by_capacity(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    dams = _dams_where(spark, root, F.col("CAP_MCM").isNotNull() & (F.col("CAP_MCM") != -99))
    known = dams.where(F.col("cap_mcm").isNotNull())  # NaN in the raw column is null only now
    return prof.top_k(known.select("barrier_id", "dam_name", "country", "cap_mcm"), k,
                      [F.col("cap_mcm").desc(), F.col("barrier_id").asc()])


def dams_after_2021(spark: SparkSession, root: str) -> DataFrame:
    later = _dams_where(spark, root, F.col("YEAR_DAM") > 2021)
    return prof.count_where(later, F.col("year_dam") > 2021, "dams")


def dams_by_year(spark: SparkSession, root: str, since: int = 1900) -> DataFrame:
    dams = _dams_where(spark, root, F.col("YEAR_DAM") >= since)
    return prof.count_by_year(dams, "year_dam", since, "dams")


def register_by_year(spark: SparkSession, root: str, since: int = 1900) -> DataFrame:
    return prof.count_by_year(cleaned(spark, root, ds.FUTURE_DAMS), "year", since, "entries",
                              missing=-99)


def dam_sources(spark: SparkSession, root: str) -> DataFrame:
    return prof.distinct_values(cleaned(spark, root, ds.BARRIERS), "orig_src")


def basin_id_overlap(spark: SparkSession, root: str) -> DataFrame:
    return prof.key_overlap(cleaned(spark, root, ds.REACH_CONNECTIVITY), "bas_id",
                            cleaned(spark, root, ds.BASIN_UNITS), "hybas_id")


def sample_basin_ids(spark: SparkSession, root: str, n: int = 5, seed: int = 42) -> DataFrame:
    """n seeded picks from each basin-id column, side by side."""
    reach = prof.sample_n(raw(spark, root, ds.REACH_CONNECTIVITY).select("REACH_ID", "BAS_ID"),
                          n, seed, "REACH_ID")
    basin = prof.sample_n(raw(spark, root, ds.BASIN_UNITS).select("HYBAS_ID"), n, seed, "HYBAS_ID")
    return (reach.select(F.lit(ds.REACH_CONNECTIVITY).alias("source"), "rank",
                         F.col("BAS_ID").alias("basin_id"))
            .unionByName(basin.select(F.lit(ds.BASIN_UNITS).alias("source"), "rank",
                                      F.col("HYBAS_ID").alias("basin_id"))))


def register_under_construction(spark: SparkSession, root: str) -> DataFrame:
    """Distinct register ids with at least one row at stage 'U'."""
    reg = raw(spark, root, ds.FUTURE_DAMS)
    return (reg.where(stage_code(F.col("STAGE")) == "U")
            .agg(F.count_distinct("DAM_ID").alias("under_construction")))


def parse_capacity(spark: SparkSession, root: str) -> DataFrame:
    reg = raw(spark, root, ds.FUTURE_DAMS)
    return reg.select(F.col("DAM_ID").alias("dam_id"), F.col("CAPACITY_MW").alias("capacity_raw"),
                      parse_capacity_text(F.col("CAPACITY_MW")).alias("capacity_mw"))


CLEAN_BARRIERS_SQL = f"WITH {CLEAN_BARRIERS_CTE} SELECT * FROM clean_barriers"

CLEAN_FUTURE_DAMS_SQL = f"WITH {CLEAN_FUTURE_DAMS_CTE} SELECT * FROM clean_future_dams"

LARGEST_DAMS_BY_CAPACITY_SQL = f"""
WITH {CLEAN_BARRIERS_CTE}
SELECT barrier_id, dam_name, country, cap_mcm FROM clean_barriers
WHERE cap_mcm IS NOT NULL ORDER BY cap_mcm DESC, barrier_id ASC LIMIT 10
"""

DAMS_AFTER_2021_SQL = f"""
WITH {CLEAN_BARRIERS_CTE}
SELECT COUNT(*) AS dams FROM clean_barriers WHERE year_dam > 2021
"""

DAMS_BY_YEAR_SQL = f"""
WITH {CLEAN_BARRIERS_CTE}
SELECT year_dam, COUNT(*) AS dams FROM clean_barriers WHERE year_dam >= 1900 GROUP BY year_dam
"""

REGISTER_BY_YEAR_SQL = f"""
WITH {CLEAN_FUTURE_DAMS_CTE}
SELECT year, COUNT(*) AS entries FROM clean_future_dams
WHERE year IS NOT NULL AND year <> -99 AND year >= 1900 GROUP BY year
"""

DAM_SOURCES_SQL = f"""
WITH {CLEAN_BARRIERS_CTE}
SELECT DISTINCT orig_src FROM clean_barriers
"""

BASIN_ID_OVERLAP_SQL = """
SELECT COUNT(*) AS shared_ids FROM (
  SELECT CAST(BAS_ID AS BIGINT) FROM reach_connectivity
  INTERSECT SELECT CAST(HYBAS_ID AS BIGINT) FROM basin_units
) t
"""

SAMPLE_BASIN_IDS_SQL = """
SELECT * FROM (
  SELECT 'reach_connectivity' AS source,
         CAST(row_number() OVER (ORDER BY md5('42:' || CAST(REACH_ID AS VARCHAR)), REACH_ID) AS INTEGER) AS rank,
         BAS_ID AS basin_id
  FROM reach_connectivity
  QUALIFY rank <= 5
  UNION ALL
  SELECT 'basin_units' AS source,
         CAST(row_number() OVER (ORDER BY md5('42:' || CAST(HYBAS_ID AS VARCHAR)), HYBAS_ID) AS INTEGER) AS rank,
         HYBAS_ID AS basin_id
  FROM basin_units
  QUALIFY rank <= 5
)
"""

REGISTER_UNDER_CONSTRUCTION_SQL = """
SELECT COUNT(DISTINCT DAM_ID) AS under_construction FROM future_dams
WHERE upper(regexp_replace(STAGE, '^\\s+|\\s+$', '', 'g')) = 'U'
"""

PARSE_CAPACITY_SQL = """
WITH t AS (
  SELECT DAM_ID, CAPACITY_MW,
         regexp_replace(
           regexp_replace(regexp_replace(CAPACITY_MW, '^\\s+|\\s+$', '', 'g'), '\\s*[Mm][Ww]$', ''),
           '([0-9]),([0-9])', '\\1\\2', 'g') AS s
  FROM future_dams
)
SELECT DAM_ID AS dam_id, CAPACITY_MW AS capacity_raw,
       CASE WHEN regexp_full_match(s, '-?[0-9]+(\\.[0-9]+)?') AND CAST(s AS DOUBLE) <> -99
            THEN CAST(s AS DOUBLE) END AS capacity_mw
FROM t
"""

CAST_DAM_NAME_LEGACY_SQL = """
SELECT DAM_ID AS dam_id, coalesce(CAST(DAM_NAME AS VARCHAR), 'nan') AS dam_name FROM future_dams
"""

NULL_SENTINELS_EXCEPT_SQL = CLEAN_BARRIERS_SQL.replace(
    "nullif(ORIG_SRC, '-99') AS orig_src", "ORIG_SRC AS orig_src")

NULL_SENTINELS_FUTURE_DAMS_SQL = """
SELECT nullif(DAM_ID, -99) AS dam_id, nullif(CAST(DAM_NAME AS VARCHAR), '-99') AS dam_name,
       nullif(CAPACITY_MW, '-99') AS capacity_mw,
       CASE WHEN CAST(LAT_CEN AS VARCHAR) IN ('nan', '-nan') OR LAT_CEN = -99 THEN NULL ELSE LAT_CEN END AS lat_cen,
       CASE WHEN CAST(LON_CEN AS VARCHAR) IN ('nan', '-nan') OR LON_CEN = -99 THEN NULL ELSE LON_CEN END AS lon_cen,
       nullif(CONTINENT, '-99') AS continent, nullif(COUNTRY, '-99') AS country,
       nullif(MAIN_RIVER, '-99') AS main_river, nullif(MAJOR_BASIN, '-99') AS major_basin,
       nullif(STAGE, '-99') AS stage, nullif(YEAR, -99) AS year
FROM future_dams
"""

CLEAN_REACH_CONNECTIVITY_SQL = """
SELECT REACH_ID AS hyriv_id, BAS_ID AS bas_id, RIVER_NAME AS river_name, RIV_ORD AS riv_ord,
       LENGTH_KM AS length_km, VOLUME_TCM AS volume_tcm, UPLAND_SKM AS upland_skm,
       DIS_AV_CMS AS dis_av_cms, DOF AS dof, DOR AS dor, SED AS sed, "USE" AS use, RDD AS rdd,
       URB AS urb, CSI AS csi, CSI_D AS csi_d, CSI_FF AS csi_ff, Shape AS shape
FROM reach_connectivity
"""

CLEAN_BASIN_UNITS_SQL = """
SELECT HYBAS_ID AS hybas_id, NEXT_DOWN AS next_down, NEXT_SINK AS next_sink, MAIN_BAS AS main_bas,
       DIST_SINK AS dist_sink, DIST_MAIN AS dist_main, SUB_AREA AS sub_area, UP_AREA AS up_area,
       PFAF_ID AS pfaf_id, ENDO AS endo, COAST AS coast, ORDER_ AS order_, SORT AS sort,
       ele_mt_avg, pre_mm_yr, for_pc_avg, pop_ct_sum, Shape AS shape
FROM basin_units
"""

CLEAN_RIVER_REACHES_SQL = """
SELECT HYRIV_ID AS hyriv_id, NEXT_DOWN AS next_down, MAIN_RIV AS main_riv, LENGTH_KM AS length_km,
       DIST_DN_KM AS dist_dn_km, DIST_UP_KM AS dist_up_km, CATCH_SKM AS catch_skm,
       UPLAND_SKM AS upland_skm, ENDORHEIC AS endorheic, DIS_AV_CMS AS dis_av_cms,
       ORD_STRA AS ord_stra, ORD_CLAS AS ord_clas, ORD_FLOW AS ord_flow, HYBAS_L12 AS hybas_l12,
       ele_mt_avg, tmp_dc_avg, pre_mm_yr, for_pc_avg, pop_ct_sum, Shape AS shape
FROM river_reaches
"""


def country_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Countries written more than one way in the dam layer: per normalised
    name (NFC, trimmed, inner spaces collapsed, case folded) with two or more
    written forms, each form and its dam count.  The flagship matches country
    text exactly, so these are the dams a country filter would miss.

    Rows are first counted per written form (map-side partial counts), so
    the Python normalisation runs once per distinct form, not per dam."""
    forms = (cleaned(spark, root, ds.BARRIERS).where(F.col("country").isNotNull())
             .groupBy("country").agg(F.count(F.lit(1)).alias("dams")))
    named = forms.select(normalise_text(F.col("country")).alias("normalised_country"),
                         F.col("country").alias("variant"), F.col("dams").cast("bigint"))
    multi = (named.groupBy("normalised_country").agg(F.count(F.lit(1)).alias("_forms"))
             .where(F.col("_forms") > 1).select("normalised_country"))
    return named.join(multi, "normalised_country").select("normalised_country", "variant", "dams")
