"""SQL building blocks shared by the jobs' reference queries.

These are DuckDB-dialect common table expressions over the raw tables; each
job's reference query prefixes the ones it needs.
"""

# The dam layer after cleaning: lower-case names, -99 / '-99' / NaN as NULL.
# NaN is recognised by its text form, which also catches NaN values that
# DuckDB's isnan() misses when read from Parquet.
CLEAN_BARRIERS_CTE = """clean_barriers AS (
  SELECT nullif(BARRIER_ID, -99) AS barrier_id, nullif(DAM_NAME, '-99') AS dam_name,
         nullif(ALT_NAME, '-99') AS alt_name, nullif(RES_NAME, '-99') AS res_name,
         nullif(RIVER, '-99') AS river, nullif(COUNTRY, '-99') AS country,
         nullif(ADMIN_UNIT, '-99') AS admin_unit, nullif(NEAR_CITY, '-99') AS near_city,
         nullif(YEAR_DAM, -99) AS year_dam, nullif(ALT_YEAR, -99) AS alt_year,
         nullif(DAM_TYPE, '-99') AS dam_type, nullif(MAIN_USE, '-99') AS main_use,
         CASE WHEN CAST(DAM_HGT_M AS VARCHAR) IN ('nan', '-nan') OR DAM_HGT_M = -99 THEN NULL ELSE DAM_HGT_M END AS dam_hgt_m,
         CASE WHEN CAST(DAM_LEN_M AS VARCHAR) IN ('nan', '-nan') OR DAM_LEN_M = -99 THEN NULL ELSE DAM_LEN_M END AS dam_len_m,
         CASE WHEN CAST(AREA_SKM AS VARCHAR) IN ('nan', '-nan') OR AREA_SKM = -99 THEN NULL ELSE AREA_SKM END AS area_skm,
         CASE WHEN CAST(CAP_MCM AS VARCHAR) IN ('nan', '-nan') OR CAP_MCM = -99 THEN NULL ELSE CAP_MCM END AS cap_mcm,
         CASE WHEN CAST(DEPTH_M AS VARCHAR) IN ('nan', '-nan') OR DEPTH_M = -99 THEN NULL ELSE DEPTH_M END AS depth_m,
         CASE WHEN CAST(DIS_AVG_LS AS VARCHAR) IN ('nan', '-nan') OR DIS_AVG_LS = -99 THEN NULL ELSE DIS_AVG_LS END AS dis_avg_ls,
         nullif(HYRIV_ID, -99) AS hyriv_id, nullif(HYBAS_L12, -99) AS hybas_l12,
         CASE WHEN CAST(LONG_DD AS VARCHAR) IN ('nan', '-nan') OR LONG_DD = -99 THEN NULL ELSE LONG_DD END AS long_dd,
         CASE WHEN CAST(LAT_DD AS VARCHAR) IN ('nan', '-nan') OR LAT_DD = -99 THEN NULL ELSE LAT_DD END AS lat_dd,
         nullif(QUALITY, '-99') AS quality, nullif(ORIG_SRC, '-99') AS orig_src,
         nullif(COMMENTS, '-99') AS comments, Shape AS shape
  FROM barriers
)"""

# The connectivity layer after cleaning (only the columns the reports use).
CLEAN_CONNECTIVITY_CTE = """clean_connectivity AS (
  SELECT REACH_ID AS hyriv_id, BAS_ID AS bas_id, RIVER_NAME AS river_name, CSI AS csi
  FROM reach_connectivity
)"""

# The register after cleaning: lower-case names, dam_name as text.
CLEAN_FUTURE_DAMS_CTE = """clean_future_dams AS (
  SELECT DAM_ID AS dam_id, CAST(DAM_NAME AS VARCHAR) AS dam_name, CAPACITY_MW AS capacity_mw,
         LAT_CEN AS lat_cen, LON_CEN AS lon_cen, CONTINENT AS continent, COUNTRY AS country,
         MAIN_RIVER AS main_river, MAJOR_BASIN AS major_basin, STAGE AS stage, YEAR AS year
  FROM future_dams
)"""

# Per (dam_name, country) over the dam-reach join.
DAM_GROUPS_CTE = """dam_groups AS (
  SELECT d.dam_name, d.country, COUNT(*) AS joined_rows,
         MAX(d.dis_avg_ls) AS max_discharge_ls,
         ROUND(AVG(r.csi), 6) AS avg_connectivity_index
  FROM clean_barriers d JOIN clean_connectivity r ON d.hyriv_id = r.hyriv_id
  GROUP BY d.dam_name, d.country
)"""

# Raw column names and kinds of the five tables, for reference SQL that
# lists every column.
RAW_COLUMNS = {
    "barriers": [
        ("BARRIER_ID", "bigint"), ("DAM_NAME", "string"), ("ALT_NAME", "string"),
        ("RES_NAME", "string"), ("RIVER", "string"), ("COUNTRY", "string"),
        ("ADMIN_UNIT", "string"), ("NEAR_CITY", "string"), ("YEAR_DAM", "bigint"),
        ("ALT_YEAR", "bigint"), ("DAM_TYPE", "string"), ("MAIN_USE", "string"),
        ("DAM_HGT_M", "double"), ("DAM_LEN_M", "double"), ("AREA_SKM", "double"),
        ("CAP_MCM", "double"), ("DEPTH_M", "double"), ("DIS_AVG_LS", "double"),
        ("HYRIV_ID", "bigint"), ("HYBAS_L12", "bigint"), ("LONG_DD", "double"),
        ("LAT_DD", "double"), ("QUALITY", "string"), ("ORIG_SRC", "string"),
        ("COMMENTS", "string"), ("Shape", "binary")],
    "basin_units": [
        ("HYBAS_ID", "bigint"), ("NEXT_DOWN", "bigint"), ("NEXT_SINK", "bigint"),
        ("MAIN_BAS", "bigint"), ("DIST_SINK", "double"), ("DIST_MAIN", "double"),
        ("SUB_AREA", "double"), ("UP_AREA", "double"), ("PFAF_ID", "bigint"), ("ENDO", "bigint"),
        ("COAST", "bigint"), ("ORDER_", "bigint"), ("SORT", "bigint"), ("ele_mt_avg", "bigint"),
        ("pre_mm_yr", "bigint"), ("for_pc_avg", "bigint"), ("pop_ct_sum", "double"),
        ("Shape", "binary")],
    "river_reaches": [
        ("HYRIV_ID", "bigint"), ("NEXT_DOWN", "bigint"), ("MAIN_RIV", "bigint"),
        ("LENGTH_KM", "double"), ("DIST_DN_KM", "double"), ("DIST_UP_KM", "double"),
        ("CATCH_SKM", "double"), ("UPLAND_SKM", "double"), ("ENDORHEIC", "bigint"),
        ("DIS_AV_CMS", "double"), ("ORD_STRA", "bigint"), ("ORD_CLAS", "bigint"),
        ("ORD_FLOW", "bigint"), ("HYBAS_L12", "bigint"), ("ele_mt_avg", "bigint"),
        ("tmp_dc_avg", "bigint"), ("pre_mm_yr", "bigint"), ("for_pc_avg", "bigint"),
        ("pop_ct_sum", "double"), ("Shape", "binary")],
    "reach_connectivity": [
        ("REACH_ID", "bigint"), ("BAS_ID", "bigint"), ("RIVER_NAME", "string"),
        ("RIV_ORD", "bigint"), ("LENGTH_KM", "double"), ("VOLUME_TCM", "double"),
        ("UPLAND_SKM", "double"), ("DIS_AV_CMS", "double"), ("DOF", "double"), ("DOR", "double"),
        ("SED", "double"), ("USE", "double"), ("RDD", "double"), ("URB", "double"),
        ("CSI", "double"), ("CSI_D", "string"), ("CSI_FF", "bigint"), ("Shape", "binary")],
    "future_dams": [
        ("DAM_ID", "bigint"), ("DAM_NAME", "string"), ("CAPACITY_MW", "string"),
        ("LAT_CEN", "double"), ("LON_CEN", "double"), ("CONTINENT", "string"),
        ("COUNTRY", "string"), ("MAIN_RIVER", "string"), ("MAJOR_BASIN", "string"),
        ("STAGE", "string"), ("YEAR", "bigint")],
}
