"""Labels brought to long texts, instead of the texts to their labels.

A join by key shuffles whole texts as soon as the labels are too many to
broadcast.  Here only the keys and places (file and row) of texts meet the
labels.  What comes of it is a bit for each text and label: at Spark's usual
limit, labels of some 40 million texts can still be broadcast.  Beyond that
Spark sorts both sides, as in any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPAN_BITS = 15  # a bitmap of Spark's bitmap_construct_agg stands for 2 ** 15 rows
PLACE = ["file", "span"]


def read_placed(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Columns of a Parquet table, and where each row lies: file, span and the row ``at`` in it."""
    row = F.col("_metadata.row_index")
    return spark.read.parquet(path).select(
        *columns, F.col("_metadata.file_path").alias("file"), F.shiftright(row, SPAN_BITS).alias("span"),
        row.bitwiseAND((1 << SPAN_BITS) - 1).cast("int").alias("at"))


def label_maps(placed: DataFrame, labels: DataFrame, key: str, label: str) -> DataFrame:
    """For each span of rows and each label, a bitmap of the rows that have it.
    A row that has a label several times is in as many bitmaps."""
    again = Window.partitionBy(*PLACE, "at", label).orderBy(label)
    return (placed.select(key, *PLACE, "at").join(labels.select(key, label), key).repartition(*PLACE)
            .withColumn("nth", F.row_number().over(again))
            .groupBy(*PLACE, label, "nth").agg(F.bitmap_construct_agg("at").alias("bits")).drop("nth"))


def has_bit(bits: Column, at: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, at.bitwiseAND(7)) == 1


def with_labels(placed: DataFrame, maps: DataFrame) -> DataFrame:
    """The rows that a join with the labels by key would give."""
    return placed.join(maps, PLACE).where(has_bit(F.col("bits"), F.col("at"))).drop(*PLACE, "at", "bits")
