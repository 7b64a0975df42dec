"""What changed between two releases of a keyed table.

Rows are first compared by a key and two hashes of all their cells, so however
wide the table is, only three numbers a row are shuffled.  The rows themselves
are read again for those keys alone whose hashes differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrodam.functions.names import col


def _hashes(df: DataFrame, columns: list[str]) -> list[Column]:
    cells = [col(c) if c in df.columns else F.lit(None) for c in columns]
    cells += [c.isNull() for c in cells]  # the hashes themselves skip nulls
    return [F.xxhash64(*cells), F.hash(*cells)]


def changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key that differs: the key, ``change`` ('added', 'withdrawn' or
    'changed') and, where changed, ``changed_columns`` in alphabetical order.

    Null equals null and NaN equals NaN.  Repeated equal rows count once.  Where
    a release has several different rows for a key, a column has changed if its
    set of values has.  A column that one release lacks counts as null there.
    Rows without a key are left out."""
    columns = sorted({*old.columns, *new.columns} - {key})
    sides = {"old": old.where(col(key).isNotNull()), "new": new.where(col(key).isNotNull())}
    hashed = [df.select(col(key).alias("key"), F.lit(side).alias("side"), F.struct(*_hashes(df, columns)).alias("row"))
              for side, df in sides.items()]
    rows = lambda side: F.array_sort(F.collect_set(F.when(F.col("side") == side, F.col("row"))))
    differing = (hashed[0].unionByName(hashed[1]).groupBy("key").agg(rows("old").alias("old"), rows("new").alias("new"))
                 .where("old != new").select("key", (F.size("old") > 0).alias("was"), (F.size("new") > 0).alias("is"))
                 .withColumn("change", F.when(~F.col("was"), "added").when(~F.col("is"), "withdrawn").otherwise("changed")))

    # Values as sets of structs, because a set on its own would leave nulls out.
    kept = []
    for side, df in sides.items():
        own = [F.struct((col(c) if c in df.columns else F.lit(None)).alias("v")).alias(f"c{i}") for i, c in enumerate(columns)]
        wanted = differing.where("change = 'changed'").select("key")
        kept.append(df.select(col(key).alias("key"), *own).join(wanted, "key", "left_semi")
                    .groupBy("key").agg(*[F.array_sort(F.collect_set(f"c{i}")).alias(f"{side}{i}") for i in range(len(columns))]))
    names = F.array_compact(F.array(*[F.when(F.col(f"old{i}") != F.col(f"new{i}"), F.lit(c)) for i, c in enumerate(columns)],
                                    F.lit(None).cast("string")))
    compared = kept[0].join(kept[1], "key").select("key", names.alias("changed_columns"))
    return (differing.join(compared, "key", "left").where("change != 'changed' OR size(changed_columns) > 0")
            .select(F.col("key").alias(key), "change", "changed_columns"))
