"""Queries and rows that share a cell meet in blocks of bounded size.

A cell may hold any share of all rows.  Its rows and its queries are dealt into
parts by a hash, and each pair of parts is compared in a task of its own, so
that no group grows with the data and no pair of rows is ever sent anywhere.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS, QUERIES = 32_768, 4096  # in a block, about
AT_ONCE = 128  # queries compared with all rows of a block in one product


def meet(rows: DataFrame, queries: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
         schema: str) -> DataFrame:
    """What ``compare`` returns for each pair of blocks with the same ``cell``.  Both
    tables need a column ``id``; columns that neither names are passed on."""
    parts = lambda df, size, name: df.groupBy("cell").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    shapes = parts(rows, ROWS, "across").join(parts(queries, QUERIES, "down"), "cell")
    own = lambda count: F.pmod(F.xxhash64(F.lit(7), "id"), count).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = rows.join(shapes, "cell").withColumn("x", own("across")).withColumn("y", each("down")).drop("across", "down")
    right = queries.join(shapes, "cell").withColumn("y", own("down")).withColumn("x", each("across")).drop("across", "down")
    right = right.select(*[F.col(c).alias(c) for c in right.columns])  # both may come from one table
    return left.groupBy("cell", "x", "y").cogroup(right.groupBy("cell", "x", "y")).applyInPandas(compare, schema)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def best(owner: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The places of each owner's first ``count`` entries, by falling score, then by id."""
    order = np.lexsort([ids, -scores, owner])
    starts = np.flatnonzero(np.append(True, owner[order][1:] != owner[order][:-1]))[:len(order)]
    nth = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[nth < count]
