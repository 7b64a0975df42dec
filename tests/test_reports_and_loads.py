"""Tidy-data and revision reports, outside CSV files, and loads that keep old tables."""

import math

from hydrodam.operators.approx import approx_overlap
from hydrodam.operators.profiling import revisions, text_kinds
from hydrodam.operators.stats import pearson_by_group
from hydrodam.plans import ingest, streams
from hydrodam.plans.exploration import dams_by_year
from hydrodam.sources.files import read_outside_csv
from hydrodam.sources.workbooks import distinct_names
from tests.conftest import rows_of


def test_text_kinds(spark):
    cells = ["-99", " ", "Na", "1,200.5", "-99.0", "+7", "12,34", "85.5 MW", "3m", "20-30", "approx. 300", None, "1: Verified"]
    got = text_kinds(spark.createDataFrame([(c, None, 1) for c in cells], "a string, b string, c int"), "t").collect()
    assert [tuple(r) for r in got] == [("t", "a", 12, 3 / 12, 3 / 12, 2 / 12), ("t", "b", 0, None, None, None)]


def test_revisions(spark):
    rows = [(1, "P", 2030, math.nan), (1, " u", -99, math.nan), (1, "P", 2030, math.nan), (2, "P", 2020, 1.0), (2, "P", 2020, 1.0),
            (3, None, None, 1.0), (3, None, None, None)]
    got = revisions(spark.createDataFrame(rows, "ID long, STAGE string, YEAR long, X double"), "ID", "STAGE", "YEAR")
    assert sorted(map(tuple, got.collect())) == [(1, 2, ["P", "U"], [2030], ["stage", "year"]), (3, 2, [], [], ["x"])]


def test_outside_csv(spark, tmp_path):
    (tmp_path / "x.csv").write_text('id,size,name,none\n1,2.5,"a, ""b""\nc",NA\nNA,nan,5,\n3,7, NA,null\n')
    got = read_outside_csv(spark, str(tmp_path / "x.csv"), text=["name"])
    assert [t for _, t in got.dtypes] == ["bigint", "double", "string", "string"]
    assert [tuple(r) for r in got.collect()] == [(1, 2.5, 'a, "b"\nc', None), (None, None, "5", None), (3, 7.0, " NA", None)]


def test_repeated_headers_stay():
    assert distinct_names(["NAME", "NAME", "x", "NAME"]) == ["NAME", "NAME.1", "x", "NAME.2"]


def test_constant_values_have_no_correlation(spark):
    rows = spark.range(23, numPartitions=7).selectExpr("'a' AS g", "97.3D AS x", "CAST(id AS double) AS y")
    assert pearson_by_group(rows, "g", "x", "y").first()["pearson_r"] is None


def test_small_overlap(spark):
    left, right = spark.range(0, 1_000_000), spark.range(990_000, 1_990_000)
    assert abs(approx_overlap(left, "id", right, "id", "n").first()["n"] - 10_000) <= 500


def test_a_failed_dataset_keeps_its_table_in_a_new_application(spark, sf001, tmp_path):
    target = {"database": "kept_tables", "location": str(tmp_path / "db")}
    before = rows_of(ingest.overnight_ingest(spark, sf001, **target))
    spark.sql("DROP DATABASE kept_tables CASCADE")  # as in a new application; the files stay
    root = tmp_path / "raw"
    root.mkdir()
    (root / "barriers.parquet").symlink_to(f"{sf001}/barriers.parquet")
    ingest.overnight_ingest(spark, str(root), **target)
    assert sorted(rows_of(ingest.table_counts(spark, "kept_tables"))) == sorted(before)


def test_stream_of_a_table_in_part_files(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/barriers.parquet").repartition(4).write.parquet(f"{tmp_path}/barriers.parquet")
    assert sorted(rows_of(streams.stream_dams_by_year(spark, str(tmp_path)))) == sorted(rows_of(dams_by_year(spark, sf001)))
