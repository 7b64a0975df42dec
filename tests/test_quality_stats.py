import math

import pytest

from hydrodam.plans import quality, statistics
from tests.conftest import check_against_sql, run_sql


@pytest.mark.parametrize("fn", ["reach_attributes_long", "add_row_index", "repeated_keys"])
def test_quality_reports_match_sql(spark, odd, fn):
    check_against_sql(getattr(quality, fn)(spark, odd), getattr(quality, fn.upper() + "_SQL"), odd)


@pytest.mark.parametrize("fn", ["discharge_connectivity_correlation", "csi_discharge_trend",
                                "approx_distinct_reaches_per_country", "approx_basin_overlap"])
def test_statistics_match_sql(spark, odd, fn):
    check_against_sql(getattr(statistics, fn)(spark, odd), getattr(statistics, fn.upper() + "_SQL"), odd)


def test_quantiles_within_rank_bound(spark, odd):
    got = {r["country"]: r for r in statistics.approx_discharge_quantiles(spark, odd).collect()}
    _, rows = run_sql("""
        WITH c AS (SELECT COUNTRY AS country,
                          CASE WHEN CAST(DIS_AVG_LS AS VARCHAR) IN ('nan', '-nan') OR DIS_AVG_LS = -99 THEN NULL ELSE DIS_AVG_LS END AS v
                   FROM barriers)
        SELECT country, list(v ORDER BY v) FROM c
        WHERE country IS NOT NULL AND country <> '-99' AND v IS NOT NULL GROUP BY country""", odd)
    assert len(got) == len(rows)
    for country, values in rows:
        n = len(values)
        r = got[country]
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_describe_counts_nulls(spark, odd):
    rows = {r["column_name"]: r for r in quality.describe_table(spark, odd).collect()}
    _, [(names, caps)] = run_sql("""
        SELECT COUNT(*) FILTER (WHERE DAM_NAME IS NULL OR DAM_NAME = '-99'),
               COUNT(*) FILTER (WHERE CAP_MCM IS NULL OR CAST(CAP_MCM AS VARCHAR) IN ('nan', '-nan') OR CAP_MCM = -99)
        FROM barriers""", odd)
    assert rows["dam_name"]["null_count"] == names
    assert rows["cap_mcm"]["null_count"] == caps
    assert rows["barrier_id"]["ordinal"] == 1 and rows["shape"]["data_type"] == "binary"
    assert [r["ordinal"] for r in sorted(rows.values(), key=lambda r: r["ordinal"])] == list(range(1, 27))


def test_sentinel_profile_counts(spark, odd):
    rows = {(r["table_name"], r["column_name"]): r for r in quality.sentinel_profile(spark, odd).collect()}
    _, [(n, x, s)] = run_sql("""
        SELECT COUNT(*) FILTER (WHERE CAP_MCM IS NULL), COUNT(*) FILTER (WHERE CAST(CAP_MCM AS VARCHAR) IN ('nan', '-nan')),
               COUNT(*) FILTER (WHERE CAP_MCM = -99) FROM barriers""", odd)
    r = rows[("barriers", "CAP_MCM")]
    assert (r["nulls"], r["nans"], r["sentinels"]) == (n, x, s)
    _, [(s2,)] = run_sql("SELECT COUNT(*) FILTER (WHERE ORIG_SRC = '-99') FROM barriers", odd)
    assert rows[("barriers", "ORIG_SRC")]["sentinels"] == s2
    assert ("barriers", "Shape") in rows and len({k[0] for k in rows}) == 5


def test_snake_names():
    from hydrodam.functions.names import snake_names, cleaned_names
    assert snake_names(["DAM_NAME", "Dam Type", "Cap  (MW)", "A.B", "ORDER_", "HYBAS_L12", "Shape",
                        "CAPACITY_MW", "damName", "2nd"]) == [
        "dam_name", "dam_type", "cap_mw", "a_b", "order", "hybas_l12", "shape", "capacity_mw",
        "dam_name_2", "x2nd"]
    assert cleaned_names(["DAM_NAME", "Dam Type", "Cap  (MW)", "A.B"]) == [
        "dam_name", "dam_type", "cap__(mw)", "a.b"]
    with pytest.raises(ValueError):
        cleaned_names(["Dam Name", "dam_name"])


def test_row_index_ignores_partitioning(spark):
    from hydrodam.operators.row_index import add_row_index
    df = spark.range(1000).selectExpr("(id * 7919) % 1000 AS k").repartition(7)
    out = add_row_index(df, "k", partitions=5).orderBy("row_index").collect()
    assert [r["row_index"] for r in out] == list(range(1000))
    assert [r["k"] for r in out] == sorted(r["k"] for r in out)


@pytest.mark.parametrize("fn", ["describe_table", "sentinel_profile"])
def test_profiles_match_sql(spark, odd, fn):
    check_against_sql(getattr(quality, fn)(spark, odd), getattr(quality, fn.upper() + "_SQL"), odd)


def test_sketches_hold_their_bounds_beyond_exact_size(spark):
    """One group far larger than the sketches' exact range, spread over many tasks."""
    from pyspark.sql import functions as F
    from hydrodam.operators.approx import (approx_distinct_by_group, approx_overlap,
                                           approx_quantiles_by_group)
    n = 300_000
    df = (spark.range(n, numPartitions=24)
          .select(F.lit("big").alias("g"), (F.col("id") * 7919 % n).cast("double").alias("v"),
                  (F.col("id") % 100_000).alias("k")))
    q = approx_quantiles_by_group(df, "g", "v", {"p50": 0.5, "p90": 0.9}).first()
    assert q["n"] == n
    # v takes every value 0..n-1 once, so a value's rank is value + 1.
    for frac, name in ((0.5, "p50"), (0.9, "p90")):
        assert abs((q[name] + 1) - frac * n) <= 0.01 * n + 1
    est = approx_distinct_by_group(df, "g", "k", "d").first()["d"]
    assert abs(est - 100_000) <= 0.05 * 100_000
    other = spark.range(50_000, 150_000, numPartitions=7).withColumnRenamed("id", "k")
    shared = approx_overlap(df, "k", other, "k", "s").first()["s"]
    assert abs(shared - 50_000) <= 0.05 * 50_000


def test_completeness_matches_sql(spark, odd):
    check_against_sql(quality.dam_attribute_completeness(spark, odd),
                      quality.DAM_ATTRIBUTE_COMPLETENESS_SQL, odd)
