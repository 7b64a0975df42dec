import pytest

from hydrodam.plans import exploration as ex
from tests.conftest import check_against_sql

CASES = [
    ("clean_barriers", "CLEAN_BARRIERS_SQL", False),
    ("largest_dams_by_capacity", "LARGEST_DAMS_BY_CAPACITY_SQL", True),
    ("dams_after_2021", "DAMS_AFTER_2021_SQL", False),
    ("dams_by_year", "DAMS_BY_YEAR_SQL", False),
    ("register_by_year", "REGISTER_BY_YEAR_SQL", False),
    ("dam_sources", "DAM_SOURCES_SQL", False),
    ("basin_id_overlap", "BASIN_ID_OVERLAP_SQL", False),
    ("sample_basin_ids", "SAMPLE_BASIN_IDS_SQL", False),
    ("register_under_construction", "REGISTER_UNDER_CONSTRUCTION_SQL", False),
    ("parse_capacity", "PARSE_CAPACITY_SQL", False),
    ("cast_dam_name_legacy", "CAST_DAM_NAME_LEGACY_SQL", False),
    ("null_sentinels_except", "NULL_SENTINELS_EXCEPT_SQL", False),
    ("null_sentinels_future_dams", "NULL_SENTINELS_FUTURE_DAMS_SQL", False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES)
def test_report_matches_sql(spark, odd, fn, sql, ordered):
    check_against_sql(getattr(ex, fn)(spark, odd), getattr(ex, sql), odd, ordered=ordered)


def test_parse_capacity_examples(spark):
    from pyspark.sql import functions as F
    from hydrodam.functions.text import parse_capacity
    # Capacity texts as a person might type them (made up for the test).
    texts = ["450", "1,200.5", "85.5 MW", "approx. 300", "20-30", "", "-99", None, " 12 mw ",
             "1,000,000", "-5", "7.", ".5", "3.25MW"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_capacity(F.col("t"))).collect()]
    assert got == [450.0, 1200.5, 85.5, None, None, None, None, None, 12.0,
                   1000000.0, -5.0, None, None, 3.25]


def test_cleaning_is_idempotent_and_keeps_rows(spark, odd):
    from hydrodam.operators.cleaning import clean_barriers
    once = ex.clean_barriers(spark, odd)
    twice = clean_barriers(once)
    assert once.schema == twice.schema
    assert once.count() == twice.count() == spark.read.parquet(f"{odd}/barriers.parquet").count()
    assert once.exceptAll(twice).count() == 0


def test_country_variants_match_brute_force(spark, sf01):
    import unicodedata
    from collections import Counter, defaultdict
    rows = spark.read.parquet(f"{sf01}/barriers.parquet").select("COUNTRY").collect()
    counts = Counter(r[0] for r in rows if r[0] is not None and r[0] != "-99")
    groups = defaultdict(dict)
    for text, n in counts.items():
        groups[" ".join(unicodedata.normalize("NFC", text).split()).casefold()][text] = n
    expect = {(k, v, n) for k, forms in groups.items() if len(forms) > 1 for v, n in forms.items()}
    got = {tuple(r) for r in ex.country_name_variants(spark, sf01).collect()}
    assert got == expect and got


def test_unknown_capacities_are_left_out(spark, tmp_path):
    # Made-up dams, fewer with a known capacity than asked for.
    rows = [(1, 5.0), (2, float("nan")), (3, -99.0), (4, None), (5, 7.0)]
    (spark.createDataFrame(rows, "BARRIER_ID long, CAP_MCM double").selectExpr("*", "'x' AS DAM_NAME", "'y' AS COUNTRY")
     .write.parquet(f"{tmp_path}/barriers.parquet"))
    assert [r.barrier_id for r in ex.largest_dams_by_capacity(spark, str(tmp_path)).collect()] == [5, 1]
