"""Labels that come to texts, against a plain join."""

from pyspark.sql import functions as F

from hydrodam.llm import text_labels


def plan(rows, capsys):
    """The physical plan, without how cached rows were made."""
    rows.explain()
    return capsys.readouterr().out.split("InMemoryRelation")[0]


def test_labels_come_to_texts_that_stay_in_place(spark, tmp_path, capsys):
    path = str(tmp_path / "texts")
    # Made-up texts in three files, one longer than a bitmap; some keys are null or repeated.
    key = F.when(F.col("id") % 50 != 0, F.col("id") % 99_000)
    (spark.range(120_000).select(key.alias("k"), F.concat(F.lit("text "), "id").alias("text"))
     .coalesce(3).write.parquet(path))
    labels = (spark.range(0, 110_000, 3).select(F.col("id").alias("k"), (F.col("id") % 7 % 2).cast("int").alias("bad"))
              .union(spark.sql("select * from values (3L, 1), (3L, 1), (3L, 0), (6L, null), (null, 1) as t(k, bad)")))
    placed = text_labels.read_placed(spark, path, "k", "text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        maps = text_labels.label_maps(placed, labels, "k", "bad").cache()
        maps.count()
        got, wanted = text_labels.with_labels(placed, maps), spark.read.parquet(path).join(labels, "k")
        assert "SortMergeJoin" in plan(wanted, capsys)
        assert "BroadcastHashJoin" in (own := plan(got, capsys)) and "SortMergeJoin" not in own
        assert got.columns == wanted.columns == ["k", "text", "bad"]
        assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty() and got.count() > 30_000
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with maps too large to broadcast
        got = text_labels.with_labels(placed, maps)
        assert "SortMergeJoin" in plan(got, capsys) and got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty()
        maps.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
