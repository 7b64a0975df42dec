"""Changes between releases, and outputs and tables that later runs replace.
All rows are made up here."""

import math
import os
import subprocess

import pytest

from hydrodam.operators.releases import changes
from hydrodam.plans import ingest
from hydrodam.sources import files, tables

KINDS = "id long, name string, x double, shape binary"
OLD = [(1, "a", 1.0, b"s"), (2, "b", None, b"s"), (3, "c", math.nan, None), (4, "d", 4.0, b"s"), (4, "d", 4.0, b"s"),
       (5, None, 5.0, b"s"), (6, "f", 6.0, b"s"), (7, "g", 0.0, b"s"), (None, "h", 1.0, None)]
NEW = [(1, "a", 1.0, b"s"), (2, None, 2.0, b"s"), (3, "c", math.nan, None), (4, "d ", 4.0, b"t"), (6, "f", 6.0, b"s"),
       (6, "f", 6.5, b"s"), (7, "g", -0.0, b"s"), (8, "i", None, None), (None, "k", 1.0, None)]
CHANGES = {(2, "changed", ("name", "x")), (4, "changed", ("name", "shape")), (5, "withdrawn", None), (6, "changed", ("x",)), (8, "added", None)}


def plain(df):
    return {(r.id, r.change, r.changed_columns and tuple(r.changed_columns)) for r in df.collect()}


def test_changes_by_key(spark):
    old, new = (spark.createDataFrame(rows, KINDS) for rows in (OLD, NEW))
    assert plain(changes(old, new, "id")) == CHANGES
    assert plain(changes(new, new.repartition(3), "id")) == set()
    assert {r.change for r in changes(old.limit(0), new, "id").collect()} == {"added"}
    assert plain(changes(old.select("id", "name"), old.select("id", "name", "x").where("id = 1"), "id")) >= {(1, "changed", ("x",))}


def test_taking_over_a_release_twice_changes_nothing_more(spark, tmp_path):
    old, new = (spark.createDataFrame(rows, KINDS) for rows in (OLD, NEW))
    db, location = "releases_db", str(tmp_path / "db")
    tables.create_database(spark, db, location)
    assert {r.change for r in tables.take_over(old, db, "t", location, "id").collect()} == {"added"}
    assert plain(tables.take_over(new, db, "t", location, "id")) == CHANGES
    version = tables.current_version(spark, location, "t")
    assert plain(tables.take_over(new, db, "t", location, "id")) == set()
    assert tables.current_version(spark, location, "t") == version
    assert tables.read_table(spark, db, "t").count() == len(NEW)


def test_a_table_is_there_while_its_columns_change(spark, tmp_path):
    db, location = "columns_db", str(tmp_path / "db")
    tables.create_database(spark, db, location)
    tables.save_table(spark.range(3), db, "t", location)
    before = tables.read_table(spark, db, "t")
    tables.save_table(spark.range(4).selectExpr("id", "id * 2 AS twice"), db, "t", location)
    assert before.count() == 3
    assert tables.read_table(spark, db, "t").columns == ["id", "twice"] and tables.read_table(spark, db, "t").count() == 4


def test_a_later_run_replaces_outputs(spark, odd, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    for _ in range(2):
        counts = {r.dataset: r.row_count for r in ingest.wrangle_to_parquet(spark, odd, out).collect()}
        monkeypatch.setattr(files, "_OWN_OUTPUTS", set())  # as in a new process
    assert {name: spark.read.parquet(f"{out}/{name}").count() for name in counts} == counts
    status = ingest.ingest_manifest(spark, ingest.raw_manifest(odd)[:1], out).collect()
    assert status[0].status == "ok" and spark.read.parquet(f"{out}/barriers").count() == counts["barriers"]
    os.makedirs(f"{out}/other")
    with pytest.raises(FileExistsError):
        files.write_parquet(spark.range(2), f"{out}/other")


def test_csv_parts_joined_are_one_file(spark, tmp_path):
    rows = spark.range(50, numPartitions=4).selectExpr("id", "concat('a,', id) AS `name, in full`")
    path = str(tmp_path / "csv")
    files.write_csv(rows, path, index_by="id")
    joined = subprocess.run(f"cat {path}/*.csv", shell=True, capture_output=True, text=True).stdout.splitlines()
    assert joined == [',id,"name, in full"', *(f'{i},{i},"a,{i}"' for i in range(50))]
    assert len([n for n in os.listdir(path) if n.startswith("part-")]) > 1
    assert files.read_csv(spark, path).columns[1:] == ["id", "name, in full"]
    assert files.read_csv(spark, path, schema="i long, id long, name string").where("i = id").count() == 50


def test_manifest_csv_with_missing_values(spark, tmp_path):
    (tmp_path / "gauges.csv").write_text("Gauge ID,Level\n1,2.5\n2,NA\n3,\n")
    entry = ingest.Dataset("gauges", str(tmp_path / "gauges.csv"), "csv")
    _, written = ingest.ingest(spark, [entry], str(tmp_path / "out"))
    got = spark.read.parquet(written["gauges"])
    assert got.dtypes == [("gauge_id", "bigint"), ("level", "double")]
    assert sorted(got.collect()) == [(1, 2.5), (2, None), (3, None)]
