"""Removing passages of lines that an earlier place already has.

Every three consecutive lines of a document form a window.  Windows are hashed
and matched across all documents; where a window was seen before, its lines
go.  "Before" means a smaller document id, or an earlier line of the same
document that the window does not overlap.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW = 3


def window_hashes(text: Column) -> Column:
    """One struct (a, b) of two 64-bit hashes for each window of lines, null for
    windows of blank lines only; empty for texts with fewer lines."""
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.struct(
        F.xxhash64(line).alias("a"), F.hash(line).alias("b"), (F.trim(line) == "").alias("blank")))
    count = F.greatest(F.size(lines) - WINDOW + 1, F.lit(0))
    # Shifted copies side by side, so that a text is split a few times and not once for each window.
    shifted = F.arrays_zip(*[F.slice(lines, k + 1, count) for k in range(WINDOW)])

    def window(rows: Column) -> Column:
        own = [rows[str(k)] for k in range(WINDOW)]
        blank = reduce(Column.__and__, [line["blank"] for line in own])
        return F.when(~blank, F.struct(F.xxhash64(*[line["a"] for line in own]).alias("a"),
                                       F.hash(*[line["b"] for line in own]).alias("b")))

    return F.transform(shifted, window)


@F.arrow_udf(StringType())
def without_lines(texts: pa.Array, starts: pa.Array) -> pa.Array:
    """Texts without the lines that the windows at the given starts cover."""
    def cut(text, at):
        if text is None or at is None:
            return text
        gone = {i + k for i in at for k in range(WINDOW)}
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pa.array([cut(text.as_py(), at.as_py()) for text, at in zip(texts, starts)], pa.string())


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the shortened texts, and ``n_lines_removed``.

    The first place of a window keeps it, and texts of fewer than three lines
    stay whole, as do null texts.  ``key`` must be unique and not null."""
    windows = (docs.select(F.col(f"`{key}`").alias("doc"), F.posexplode(window_hashes(F.col(f"`{text}`"))))
               .where("col is not null").select("doc", F.col("pos").alias("line"), "col.*"))
    first = (windows.groupBy("a", "b").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    later = (windows.join(first, ["a", "b"])
             .where((F.col("doc") != F.col("first.doc")) | (F.col("line") >= F.col("first.line") + WINDOW))
             .groupBy("doc").agg(F.collect_set("line").alias("starts")))
    covered = F.size(F.array_distinct(F.flatten(F.transform("starts", lambda i: F.sequence(i, i + WINDOW - 1)))))
    # Only texts that lose lines leave the JVM.  Nondeterministic, so that a filter on the
    # result doesn't cut every text again, in a second Python worker for each task.
    cut = without_lines.asNondeterministic()(F.when(F.col("starts").isNotNull(), F.col(f"`{text}`")), F.col("starts"))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_lines_removed")]
    return (docs.join(later.withColumnRenamed("doc", "__doc"), F.col(f"`{key}`") == F.col("__doc"), "left")
            .select(*rest, F.coalesce(cut, F.col(f"`{text}`")).alias(text),
                    F.when(F.col("starts").isNull(), 0).otherwise(covered).cast("long").alias("n_lines_removed")))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without repeated passages of lines: doc_id, text and the
    number of lines removed."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
