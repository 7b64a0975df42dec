"""CSV and Parquet sinks and sources on small made-up rows."""

import struct

import pytest

from hydrodam.sources import files


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up register rows with awkward text.
    rows = [(1, 'comma, inside', "007"), (2, 'a "quoted" word', ""), (3, "line\nbreak\r\nand CR", None),
            (4, "  outer spaces  ", "Ñandú – Çay"), (5, None, "-99")]
    df = spark.createDataFrame(rows, "id long, name string, code string")
    path = str(tmp_path / "out")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, schema=df.schema, multiline=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_with_row_index_and_geometry(spark, tmp_path):
    wkb = struct.pack("<BIdd", 1, 1, 30.0, 40.0)
    df = spark.createDataFrame([(20, wkb), (10, None), (30, wkb)], "k long, shape binary")
    path = str(tmp_path / "geo")
    files.write_csv(df, path, index_by="k", quote_empty=False)
    back = files.read_csv(spark, path, schema="i long, k long, shape string", multiline=True)
    assert sorted(tuple(r) for r in back.collect()) == [
        (0, 10, None), (1, 20, "POINT (30 40)"), (2, 30, "POINT (30 40)")]


def test_parquet_sink_replaces_only_its_own_output(spark, tmp_path):
    path = str(tmp_path / "p")
    files.write_parquet(spark.range(3), path)
    files.write_parquet(spark.range(5), path)
    assert files.read_parquet(spark, path).count() == 5
    foreign = tmp_path / "foreign"
    spark.range(2).write.parquet(str(foreign))
    with pytest.raises(Exception):
        files.write_parquet(spark.range(9), str(foreign))
    assert spark.read.parquet(str(foreign)).count() == 2
