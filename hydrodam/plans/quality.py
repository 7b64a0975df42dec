"""Data-quality reports: column profiles, missing-value markers, repeated
keys, naming, long-form attributes and gap-free row numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrodam import datasets as ds
from hydrodam.functions.names import snake_names
from hydrodam.operators import profiling as prof
from hydrodam.operators.reshape import to_long
from hydrodam.operators.row_index import add_row_index as add_index
from hydrodam.plans.common import cleaned, raw
from hydrodam.plans.sql import CLEAN_BARRIERS_CTE, RAW_COLUMNS

REACH_ATTRIBUTES = ("length_km", "dist_dn_km", "dist_up_km", "catch_skm", "upland_skm",
                    "endorheic", "dis_av_cms", "ord_stra", "ord_clas", "ord_flow",
                    "ele_mt_avg", "tmp_dc_avg", "pre_mm_yr", "for_pc_avg", "pop_ct_sum")


def describe_table(spark: SparkSession, root: str) -> DataFrame:
    return prof.describe(cleaned(spark, root, ds.BARRIERS))


def sentinel_profile(spark: SparkSession, root: str) -> DataFrame:
    parts = [prof.sentinel_profile(raw(spark, root, name), name) for name in ds.DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_keys(spark: SparkSession, root: str) -> DataFrame:
    parts = [prof.repeated_keys(raw(spark, root, name), name) for name in ds.DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tidy_column_report(spark: SparkSession, root: str) -> DataFrame:
    """Text columns that hold numbers, units or missing-value markers, and how many."""
    return reduce(DataFrame.unionByName, [prof.text_kinds(raw(spark, root, name), name) for name in ds.DATASETS])


def register_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How the register changed its mind about dams: their stages, years and changed columns."""
    return prof.revisions(raw(spark, root, ds.FUTURE_DAMS), "DAM_ID", "STAGE", "YEAR")


def clean_names_snake(spark: SparkSession, root: str) -> DataFrame:
    """The snake_case name each raw column of the five tables gets.

    Column names are table metadata read from the Parquet footers, so this
    report is built from the schemas without scanning any rows."""
    rows = []
    for name in ds.DATASETS:
        cols = raw(spark, root, name).columns
        for i, (rawname, clean) in enumerate(zip(cols, snake_names(cols))):
            rows.append((name, i + 1, rawname, clean))
    return spark.createDataFrame(
        rows, "table_name string, position int, raw_name string, clean_name string")


def reach_attributes_long(spark: SparkSession, root: str) -> DataFrame:
    reaches = cleaned(spark, root, ds.RIVER_REACHES)
    return to_long(reaches, ["hyriv_id"], REACH_ATTRIBUTES)


def add_row_index(spark: SparkSession, root: str) -> DataFrame:
    dams = cleaned(spark, root, ds.BARRIERS)
    return add_index(dams.select("barrier_id"), "barrier_id").select(
        F.col("row_index").cast("bigint"), "barrier_id")


REACH_ATTRIBUTES_LONG_SQL = """
WITH r AS (SELECT HYRIV_ID AS hyriv_id,
                CAST(LENGTH_KM AS DOUBLE) AS length_km, CAST(DIST_DN_KM AS DOUBLE) AS dist_dn_km,
                CAST(DIST_UP_KM AS DOUBLE) AS dist_up_km, CAST(CATCH_SKM AS DOUBLE) AS catch_skm,
                CAST(UPLAND_SKM AS DOUBLE) AS upland_skm, CAST(ENDORHEIC AS DOUBLE) AS endorheic,
                CAST(DIS_AV_CMS AS DOUBLE) AS dis_av_cms, CAST(ORD_STRA AS DOUBLE) AS ord_stra,
                CAST(ORD_CLAS AS DOUBLE) AS ord_clas, CAST(ORD_FLOW AS DOUBLE) AS ord_flow,
                CAST(ele_mt_avg AS DOUBLE) AS ele_mt_avg, CAST(tmp_dc_avg AS DOUBLE) AS tmp_dc_avg,
                CAST(pre_mm_yr AS DOUBLE) AS pre_mm_yr, CAST(for_pc_avg AS DOUBLE) AS for_pc_avg,
                CAST(pop_ct_sum AS DOUBLE) AS pop_ct_sum
         FROM river_reaches)
SELECT * FROM r UNPIVOT INCLUDE NULLS (value FOR attribute IN (
  length_km, dist_dn_km, dist_up_km, catch_skm, upland_skm, endorheic, dis_av_cms, ord_stra,
  ord_clas, ord_flow, ele_mt_avg, tmp_dc_avg, pre_mm_yr, for_pc_avg, pop_ct_sum))
"""

ADD_ROW_INDEX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY BARRIER_ID) - 1 AS BIGINT) AS row_index,
       BARRIER_ID AS barrier_id
FROM barriers
"""

REPEATED_KEYS_SQL = """
WITH keyed AS (
  SELECT 'barriers' AS table_name, BARRIER_ID AS key_value, md5(CAST(b AS VARCHAR)) AS fp FROM barriers b
  UNION ALL SELECT 'basin_units', HYBAS_ID, md5(CAST(b AS VARCHAR)) FROM basin_units b
  UNION ALL SELECT 'river_reaches', HYRIV_ID, md5(CAST(b AS VARCHAR)) FROM river_reaches b
  UNION ALL SELECT 'reach_connectivity', REACH_ID, md5(CAST(b AS VARCHAR)) FROM reach_connectivity b
  UNION ALL SELECT 'future_dams', DAM_ID, md5(CAST(b AS VARCHAR)) FROM future_dams b
)
SELECT table_name, key_value, COUNT(*) AS copies, COUNT(DISTINCT fp) = 1 AS identical
FROM keyed GROUP BY table_name, key_value HAVING COUNT(*) > 1
"""


def _profile_row(table: str, column: str, kind: str) -> str:
    c = f'"{column}"'
    nans = (f"COUNT(*) FILTER (WHERE CAST({c} AS VARCHAR) IN ('nan', '-nan'))"
            if kind == "double" else "0")
    marks = {"bigint": f"COUNT(*) FILTER (WHERE {c} = -99)",
             "double": f"COUNT(*) FILTER (WHERE {c} = -99)",
             "string": f"COUNT(*) FILTER (WHERE {c} = '-99')"}.get(kind, "0")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, CAST({nans} AS BIGINT) AS nans, "
            f"CAST({marks} AS BIGINT) AS sentinels FROM {table}")


SENTINEL_PROFILE_SQL = "\nUNION ALL ".join(
    _profile_row(table, column, kind) for table, cols in RAW_COLUMNS.items() for column, kind in cols)

DESCRIBE_TABLE_SQL = "WITH " + CLEAN_BARRIERS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS ordinal, '{column.lower()}' AS column_name, "
    f"'{kind}' AS data_type, true AS nullable, "
    f"COUNT(*) FILTER (WHERE {column.lower()} IS NULL) AS null_count FROM clean_barriers"
    for i, (column, kind) in enumerate(RAW_COLUMNS["barriers"]))


COMPLETENESS_COLUMNS = ("year_dam", "dam_hgt_m", "cap_mcm", "dis_avg_ls", "hyriv_id")


def dam_attribute_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per country (NULL country as its own row): dam rows and, for the
    attributes the analyses lean on (year, height, capacity, discharge, reach
    key), the share of rows where the cleaned value is known, rounded to 6
    places.  One aggregation pass."""
    dams = cleaned(spark, root, ds.BARRIERS)
    shares = [F.round(F.count(c) / F.count(F.lit(1)), 6).alias(f"known_{c}")
              for c in COMPLETENESS_COLUMNS]
    return dams.groupBy("country").agg(F.count(F.lit(1)).alias("dams"), *shares)


DAM_ATTRIBUTE_COMPLETENESS_SQL = (
    "WITH " + CLEAN_BARRIERS_CTE + "\nSELECT country, COUNT(*) AS dams, "
    + ", ".join(f"ROUND(COUNT({c}) / COUNT(*), 6) AS known_{c}" for c in COMPLETENESS_COLUMNS)
    + "\nFROM clean_barriers GROUP BY country")
