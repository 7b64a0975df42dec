"""Near-duplicate vectors by cosine, with an epsilon grid order join.

For unit vectors, a cosine of at least c means a distance of at most epsilon =
sqrt(2 - 2c).  Vectors are turned to their principal dimensions and sorted by
the cells, epsilon wide, that they lie in along the leading ones.  The sequence
is cut into intervals, and two intervals are joined only if their bounding
boxes come within epsilon of each other.  A join halves its intervals again and
again, skips halves that are provably too far apart, and compares the small
ones that are left by matrix products.

Equal vectors count as one with a weight.  A join of two intervals returns
link counts and, in place of all pairs, the smallest vector of each local group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrodam.llm import sampling
from hydrodam.llm.components import components
from hydrodam.workspace import checkpoint_root

INTERVAL = 2048  # vectors in an interval, about
LEAF = 256       # vectors compared at once
AXES = 6         # leading dimensions that order and bound the vectors
SAMPLE = 10_000  # vectors that the principal dimensions are taken from; any would give right results


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, no infinite component, not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def units(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of length 1; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def near_pairs(a: np.ndarray, b: np.ndarray, lead_a: np.ndarray, lead_b: np.ndarray, cosine: float,
               same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a and b with at least this cosine; if both are the same, each pair once."""
    reach = np.sqrt(2 - 2 * cosine) + 1e-9

    def join(i: int, j: int, k: int, m: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if same and m <= i + 1:
            return
        gap = np.maximum(lead_a[i:j].min(0) - lead_b[k:m].max(0), lead_b[k:m].min(0) - lead_a[i:j].max(0))
        if np.sum(np.maximum(gap, 0) ** 2) > reach ** 2:
            return
        if max(j - i, m - k) > LEAF:
            if j - i >= m - k:
                yield from join(i, (i + j) // 2, k, m)
                yield from join((i + j) // 2, j, k, m)
            else:
                yield from join(i, j, k, (k + m) // 2)
                yield from join(i, j, (k + m) // 2, m)
            return
        left, right = np.nonzero(a[i:j] @ b[k:m].T >= cosine)
        left, right = left + i, right + k
        keep = left < right if same else slice(None)
        yield left[keep], right[keep]

    yield from join(0, len(a), 0, len(b))


def groups(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that each row is connected with."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right):
            np.minimum.at(new, side, least)
            np.minimum.at(new, label[side], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def interval_joiner(cosine: float, width: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For applyInPandas over the vectors of one or two intervals: each vector that
    has links, its number of links by weight, and the smallest vector of its group."""
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort([rows.id, *np.stack(rows.place).T[::-1], rows.interval])
        rows = rows.iloc[order].reset_index(drop=True)
        data, lead = units(rows.vector, width), np.stack(rows["lead"])
        cut = int((rows.interval == rows.interval[0]).sum())
        same = rows.low[0] == rows.high[0]
        if not same and cut == len(rows):
            return pd.DataFrame({"id": [], "to": [], "links": []}, dtype="int64")
        b = slice(0, None) if same else slice(cut, None)
        a = slice(0, None) if same else slice(0, cut)
        found = list(near_pairs(data[a], data[b], lead[a], lead[b], cosine, same))
        left = np.concatenate([np.zeros(0, int), *(x for x, _ in found)])
        right = np.concatenate([np.zeros(0, int), *(y for _, y in found)]) + b.start
        weight = rows.copies.to_numpy()
        links = (np.bincount(left, weight[right], len(rows)) + np.bincount(right, weight[left], len(rows))).astype(int)
        ids = rows.id.to_numpy()
        out = pd.DataFrame({"id": ids, "to": ids[groups(len(rows), left, right)], "links": links})
        return out[links > 0]

    return join


def principal_axes(vectors: DataFrame, width: int, count: int) -> np.ndarray:
    """The directions in which a bounded sample of the vectors spreads most."""
    sample = sampling.sample(vectors.select("id", "vector"), SAMPLE, count, "id").select("vector").toPandas()
    if sample.empty:
        return np.zeros((width, AXES))
    spread = np.linalg.eigh(np.cov(units(sample.vector, width).T, bias=True).reshape(width, width))[1][:, ::-1]
    return np.pad(spread[:, :AXES], ((0, 0), (0, max(0, AXES - width))))


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """One row per vector: ``id``, ``n_links`` (other vectors with at least this
    cosine, in double precision) and ``component_id``, the smallest id reachable
    by links, itself included.  Null, zero and non-finite vectors link with
    nothing; shorter vectors count as filled up with zeros.  ``key`` must be a
    unique number."""
    checkpoint_root(vectors.sparkSession)
    given = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    one = (given.where(usable(F.col("vector"))).groupBy("vector")
           .agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint())
    count, width = one.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).head()
    axes, reach = principal_axes(one, width, count), float(np.sqrt(2 - 2 * cosine))

    @F.pandas_udf("array<double>")
    def leading(rows: pd.Series) -> pd.Series:
        return pd.Series(list(units(rows, width) @ axes))

    cells = [F.floor(F.col("lead")[i] / reach) for i in range(AXES)]
    placed = (one.withColumn("lead", leading.asNondeterministic()("vector")).withColumn("place", F.array(*cells))
              .repartitionByRange(max(1, -(-count // INTERVAL)), "place", "id")
              .withColumn("interval", F.spark_partition_id()).checkpoint())

    # Intervals within reach of each other: matched by cells of the first dimension, then by their boxes.
    box = [f(F.col("lead")[i]).alias(f"{name}{i}") for i in range(AXES) for name, f in (("min", F.min), ("max", F.max))]
    boxes = placed.groupBy("interval").agg(*box)
    cell = lambda name: F.floor(F.col(f"{name}0") / reach)
    left = boxes.withColumn("cell", F.explode(F.sequence(cell("min") - 1, cell("max") + 1))).alias("a")
    right = boxes.withColumn("cell", F.explode(F.sequence(cell("min"), cell("max")))).alias("b")
    gap = lambda i: F.greatest(F.col(f"a.min{i}") - F.col(f"b.max{i}"), F.col(f"b.min{i}") - F.col(f"a.max{i}"), F.lit(0.0))
    near = sum(F.pow(gap(i), F.lit(2)) for i in range(AXES)) <= reach ** 2 + 1e-9
    pairs = (left.join(right, F.col("a.cell") == F.col("b.cell")).where(near & (F.col("a.interval") <= F.col("b.interval")))
             .select(F.col("a.interval").alias("low"), F.col("b.interval").alias("high")).distinct())
    sides = pairs.withColumn("interval", F.explode(F.array_distinct(F.array("low", "high"))))
    found = (placed.join(sides, "interval").groupBy("low", "high")
             .applyInPandas(interval_joiner(cosine, width), "id long, to long, links long").checkpoint())

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (one.join(counts, "id", "left").join(components(found, "id", "to"), "id", "left")
               .select(F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "id").alias("component")))
    return (given.join(classes, F.col("vector") == F.col("same"), "left")
            .select("id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; ``kept`` marks one of each."""
    found = similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return (found.withColumnRenamed("id", "vec_id").withColumn("kept", F.col("vec_id") == F.col("component_id")))
