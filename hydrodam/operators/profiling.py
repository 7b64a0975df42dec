"""Profiling and exploration operators: counts, distinct values, key overlap,
seeded samples, column profiles, marker profiles and repeated keys.

All of them are single-pass aggregations or top-k selections; none gathers a
table or a group on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrodam.functions.names import col
from hydrodam.functions.sentinels import is_sentinel


def count_where(df: DataFrame, predicate: Column, name: str = "rows") -> DataFrame:
    return df.where(predicate).agg(F.count(F.lit(1)).alias(name))


def count_by_year(df: DataFrame, column: str, since: int = 1900, name: str = "rows",
                  missing: int | None = None) -> DataFrame:
    """Rows per value of a year column from ``since`` on; empty years are absent.
    ``missing`` is an extra marker value to leave out (NULL always is)."""
    c = col(column)
    keep = c.isNotNull() & (c >= since)
    if missing is not None:
        keep = keep & (c != missing)
    return df.where(keep).groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows in the given order (a per-partition top-k, then a merge)."""
    return df.orderBy(*order).limit(k)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(col(column).alias(column)).distinct()


def key_overlap(a: DataFrame, a_col: str, b: DataFrame, b_col: str,
                name: str = "shared_ids") -> DataFrame:
    """Number of distinct values present in both columns (NULL matches NULL),
    compared as 64-bit integers."""
    # De-duplicating each side first collapses a frequent value map-side,
    # before any shuffle; joining the two distinct sets (NULL-safe) then
    # matches each shared value exactly once.
    left = a.select(col(a_col).cast("bigint").alias("v")).distinct()
    right = b.select(col(b_col).cast("bigint").alias("w")).distinct()
    return (left.join(right, left["v"].eqNullSafe(right["w"]), "inner")
            .agg(F.count(F.lit(1)).alias(name)))


def hash_order_key(key: Column, seed: int) -> Column:
    """A seeded pseudo-random sort key: lower-case hex MD5 of '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def sample_n(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly min(n, rows) rows, chosen by a seeded hash of ``key``
    (ties broken by the key), with their 1-based rank in that order."""
    h = hash_order_key(col(key), seed)
    picked = df.withColumn("_h", h).orderBy(F.col("_h"), col(key)).limit(n)
    # The window only ever sees the n picked rows.
    w = Window.orderBy(F.col("_h"), col(key))
    return picked.withColumn("rank", F.row_number().over(w).cast("int")).drop("_h")


def describe(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, column_name, data_type, nullable and
    null_count, from a single aggregation pass over the data."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(col(f.name).isNull()).alias(f"c{i}")
                      for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.lit(bool(f.nullable)).alias("nullable"),
                              F.col(f"c{i}").cast("bigint").alias("null_count"))
                     for i, f in enumerate(fields)])
    return counts.select(F.inline(rows))


def sentinel_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per raw column: NULL cells, NaN cells and exact -99 / '-99' markers."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x{i}"))
        aggs.append(F.count_if(is_sentinel(c, f.dataType)).alias(f"s{i}"))
    totals = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"),
                              F.lit(f.name).alias("column_name"),
                              F.col(f"n{i}").cast("bigint").alias("nulls"),
                              F.col(f"x{i}").cast("bigint").alias("nans"),
                              F.col(f"s{i}").cast("bigint").alias("sentinels"))
                     for i, f in enumerate(fields)])
    return totals.select(F.inline(rows))


def repeated_keys(df: DataFrame, table_name: str, key: str | None = None) -> DataFrame:
    """Key values (first column by default) held by two or more rows, with the
    number of rows and whether all of them are identical.

    Rows are compared by a 64-bit hash of all their columns (NULL = NULL,
    NaN = NaN, binary by bytes), so only the key and three numbers a key are
    shuffled, however wide the table is.
    """
    k = col(key or df.columns[0])
    cells = [col(c) for c in df.columns]
    row = F.xxhash64(*cells, *[c.isNull() for c in cells])  # the hash itself skips NULLs
    return (df.select(k.alias("_k"), row.alias("_row")).groupBy("_k")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("_row").alias("_least"), F.max("_row").alias("_most"))
            .where("copies > 1")
            .select(F.lit(table_name).alias("table_name"),
                    F.col("_k").cast("bigint").alias("key_value"), "copies",
                    (F.col("_least") == F.col("_most")).alias("identical")))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled count per table, stacked: table_name, row_count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_MARKER = r"^(-99|(?i:na|nan|null))?$"
_NUMBER = r"[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?"


def text_kinds(df: DataFrame, table: str) -> DataFrame:
    """Per text column: its non-null cells, and the shares of them that are
    missing-value markers, numbers, or numbers with a unit.  One scan."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = [F.regexp_replace(col(n), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "") for n in names]
    counts = [F.struct(F.lit(n).alias("column_name"), F.count(c).alias("cells"),
                       F.count_if(c.rlike(_MARKER)).alias("marker"),
                       F.count_if(c.rlike(f"^{_NUMBER}$") & ~c.rlike(_MARKER)).alias("number"),
                       F.count_if(c.rlike(rf"^{_NUMBER}[\s\p{{Z}}]*[A-Za-z]+$")).alias("unit"))
              for n, c in zip(names, cells)]
    kind = "array<struct<column_name:string,cells:bigint,marker:bigint,number:bigint,unit:bigint>>"
    share = lambda kind: F.try_divide(kind, "cells").alias(f"{kind}_share")
    return (df.agg(F.array(*counts).cast(kind).alias("found")).select(F.inline("found"))
            .select(F.lit(table).alias("table_name"), "column_name", "cells", share("marker"), share("number"), share("unit")))


def revisions(df: DataFrame, key: str, stage: str, year: str) -> DataFrame:
    """Per key whose rows differ: the number of different rows, the stages and
    years they give, and the columns in which they differ.  Floats are compared
    with NaN equal to NaN."""
    def differs(c: str) -> Column:
        known = F.count_if(col(c).isNotNull())
        return (F.min(col(c)) < F.max(col(c))) | ((known > 0) & (known < F.count("*")))

    changed = F.array_sort(F.array_compact(F.array(*[F.when(differs(c), F.lit(c.lower())) for c in df.columns if c != key])))
    stages = F.array_sort(F.collect_set(F.upper(F.regexp_replace(col(stage), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))))
    years = F.array_sort(F.collect_set(F.when(col(year) != -99, col(year))))
    return (df.distinct().groupBy(col(key).alias(key.lower()))
            .agg(F.count("*").alias("entries"), stages.alias("stages"), years.alias("years"), changed.alias("changed_columns"))
            .where("entries > 1"))
