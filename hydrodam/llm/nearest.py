"""Nearest vectors by inner product, with multiprobe p-stable hashing.

A p-stable hash projects a vector on a random normal direction and tells in which
interval it falls; a bucket is a tuple of such intervals.  Each table has its own
directions, and every vector is filed in one bucket of each.  A query doesn't only
look into its own bucket: it visits buckets with perturbed intervals too, in the
order in which they are likely to hold its neighbours, and the candidates of all
tables are ranked by their exact inner products.

How likely a bucket is to hold neighbours, and how many must be visited to find
``recall`` of them, is measured on a bounded sample of the vectors.  The number of
hashes grows with the table, so that buckets keep their size.  Where vectors point
in all directions alike, no index can leave out much, and most buckets are visited.

Equal vectors are looked up once, however many there are.  The sample's own rows show
how well a neighbour must score at least, so blocks of candidates give few rows back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrodam.llm import sampling
from hydrodam.llm.blocks import AT_ONCE, ROWS, best, matrix, meet
from hydrodam.llm.embedding_dedup import usable
from hydrodam.workspace import checkpoint_root

TABLES = 2
BUCKET = ROWS      # vectors in a bucket, about
SAMPLE = 10_000    # vectors that the index is fitted to
TRIED = 200        # of these, how many serve as queries there
SPAN = np.arange(-4, 5)  # intervals around the likeliest one that a query may visit
MOST_PROBES = 2048  # per table; where more are needed, buckets are made larger


@dataclass
class Table:
    """One hash table: directions, shifts, the width of an interval, and how the
    projections of neighbours follow from that of the query."""
    directions: np.ndarray
    shifts: np.ndarray
    width: float
    slope: float
    spread: float
    codes: np.ndarray  # odd numbers that turn intervals into a bucket's number
    start: int

    def bucket(self, vectors: np.ndarray) -> np.ndarray:
        intervals = np.floor((vectors @ self.directions + self.shifts) / self.width).astype(np.int64)
        return intervals @ self.codes + self.start

    def probes(self, queries: np.ndarray, count: int) -> np.ndarray:
        """The numbers of each query's ``count`` likeliest buckets, likeliest first."""
        found, chances = np.full((len(queries), 1), self.start), np.zeros((len(queries), 1))
        for place, shift, code in zip((queries @ self.directions).T, self.shifts, self.codes):
            middle = self.slope * place[:, None] + shift
            interval = np.floor(middle / self.width) + SPAN
            above = lambda edge: 1 / (1 + np.exp(-1.702 * (edge * self.width - middle) / self.spread))  # near the normal
            chance = np.log(np.maximum(above(interval + 1) - above(interval), 1e-30))
            chances = (chances[:, :, None] + chance[:, None]).reshape(len(queries), -1)
            found = (found[:, :, None] + (interval.astype(np.int64) * code)[:, None]).reshape(len(queries), -1)
            # The best buckets begin with the best beginnings, so the others can go.
            order = np.argsort(-chances, axis=1, kind="stable")[:, :count]
            chances, found = np.take_along_axis(chances, order, 1), np.take_along_axis(found, order, 1)
        return found


def fit(sample: np.ndarray, count: int, near: int, recall: float, seed: int = 9) -> tuple[list[Table], int]:
    """Hash tables for ``count`` vectors, and the number of buckets to visit in each."""
    rng = np.random.default_rng(seed)
    queries = sample[:TRIED]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    neighbours = np.argsort(-scores, axis=1)[:, :min(near, len(sample) - 1)]
    hashes = int(np.ceil(np.log(max(count / BUCKET, 1)) / np.log(4)))
    while hashes and neighbours.size:
        tables = []
        for _ in range(TABLES):
            directions = rng.normal(size=(sample.shape[1], hashes))
            places = sample @ directions
            width = float(places.std()) or 1.0
            query, close = places[:len(queries), None], places[neighbours]
            slope = float((query * close).sum() / max((query ** 2).sum() * close.shape[1], 1e-300))
            tables.append(Table(directions, rng.uniform(0, width, hashes), width, slope,
                                max(float((close - slope * query).std()), width / 100),
                                rng.integers(-2 ** 62, 2 ** 62, hashes) | 1, int(rng.integers(2 ** 62))))
        probes = 1
        while True:
            hit = np.any([(t.probes(queries, probes)[:, None] == t.bucket(sample)[neighbours][:, :, None]).any(2) for t in tables], axis=0)
            if hit.mean() >= recall:
                return tables, probes
            if probes >= min(MOST_PROBES, len(SPAN) ** hashes):
                break
            probes = int(np.ceil(1.25 * probes))
        hashes -= 1  # larger buckets
    return [], 1


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, always summed in the same order, so that equal vectors score the same."""
    total = np.zeros(len(a))
    for x, y in zip(a.T, b.T):
        total += x * y
    return total


def nearest_in_block(width: int, count: int):
    """For ``meet``: the ``count`` rows of a block with the largest inner products
    with each query, as far as they reach its ``least`` score."""
    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"one": [], "two": [], "first": [], "score": [], "ids": []})]
        if len(rows) and len(queries):
            data, ids = matrix(rows.vector, width), rows.id.to_numpy()
            largest = np.abs(data).max() + 1e-300
            for at in range(0, len(queries), AT_ONCE):
                some = queries[at:at + AT_ONCE]
                asked = matrix(some.vector, width)
                scores = asked @ data.T
                last = np.partition(scores, -count, axis=1)[:, -count] if count < len(data) else np.full(len(some), -np.inf)
                slack = 1e-12 * width * largest * np.abs(asked).max(1)  # for rounding, until scores are exact
                query, row = np.nonzero(scores >= (np.maximum(last, some.least.to_numpy()) - slack)[:, None])
                exact = inner_products(asked[query], data[row])
                kept = best(query, exact, ids[row], count)
                query, row = query[kept], row[kept]
                found.append(pd.DataFrame({"one": some.one.to_numpy()[query], "two": some.two.to_numpy()[query],
                                           "first": ids[row], "score": exact[kept], "ids": rows.ids.to_numpy()[row]}))
        return pd.concat(found[1:] or found)

    return compare


def nearest(vectors: DataFrame, asked: Column, count: int = 20, key: str = "vec_id", vector: str = "embedding",
            recall: float = 0.96) -> DataFrame:
    """``query``, ``rank`` (from 1), ``id`` and ``score`` for the ``count`` rows found
    nearest to each row for which ``asked`` holds: those with the largest inner
    product in double precision, ties to the smaller id, the row itself left out.

    Null and zero vectors, and those with a null or non-finite component, take no
    part; shorter vectors count as filled up with zeros.  ``key`` must be a unique
    number.  ``recall`` is the share of neighbours to find, measured on a sample.
    Queries that visited too few rows are compared with all."""
    checkpoint_root(vectors.sparkSession)
    value = F.col(f"`{vector}`").cast("array<double>")
    given = (vectors.select(F.col(f"`{key}`").alias("id"), value.alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"))
             .where(F.col("id").isNotNull() & usable(F.col("vector")))
             .withColumns({"one": F.xxhash64("vector"), "two": F.xxhash64(F.lit(1), "vector")}))
    same = ["one", "two"]
    # Of equal vectors, only the smallest ids can be among the nearest; one more, as a row isn't its own neighbour.
    nth = F.row_number().over(Window.partitionBy(*same).orderBy("id"))
    one = (given.withColumn("nth", nth).where(F.col("nth") <= count + 1).groupBy(*same)
           .agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("ids"), F.min_by("vector", "id").alias("vector")).checkpoint())
    total, width = one.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).head()
    queries = one.join(given.where("asked").select(*same).distinct(), same, "left_semi").drop("ids")

    sample = sampling.sample(one.select("id", "vector"), SAMPLE, total, "id").toPandas()

    @F.pandas_udf("array<long>")
    def own_buckets(batch: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack([t.bucket(matrix(batch, width)) for t in tables], axis=1)))

    @F.pandas_udf("array<long>")
    def visited_buckets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            data, found = matrix(batch, width), []
            for at in range(0, len(data), 256):
                found += list(np.concatenate([t.probes(data[at:at + 256], probes) for t in tables], axis=1))
            yield pd.Series(found, dtype=object)

    known = matrix(sample.vector, width)
    tables, probes = fit(known, total, count, recall)

    @F.pandas_udf("double")
    def least_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """What the last of the nearest scores at least, as the sample has so many that do."""
        for batch in batches:
            found = [np.full(0, 0.0)]
            for at in range(0, len(batch), AT_ONCE):
                scores = matrix(batch[at:at + AT_ONCE], width) @ known.T
                found.append(np.partition(scores, -count - 1, axis=1)[:, -count - 1] if count < len(known) else np.full(len(scores), -np.inf))
            yield pd.Series(np.concatenate(found))

    queries = queries.withColumn("least", least_score.asNondeterministic()("vector")).checkpoint()
    schema = "one long, two long, first long, score double, ids array<long>"
    compare = nearest_in_block(width, count + 1)
    everywhere = lambda df: df.withColumn("cell", F.lit(0).cast("long"))
    if tables:
        filed = one.withColumn("cell", F.explode(own_buckets.asNondeterministic()("vector")))
        found = meet(filed, queries.withColumn("cell", F.explode(visited_buckets.asNondeterministic()("vector"))), compare, schema).checkpoint()
        enough = (found.groupBy(*same).agg(F.count_distinct("first").alias("rows"))
                  .where(F.col("rows") >= min(count + 1, total)).select(*same))
        found = found.unionByName(meet(everywhere(one), everywhere(queries.join(enough, same, "left_anti")), compare, schema))
    else:
        found = meet(everywhere(one), everywhere(queries), compare, schema)

    # A row found in both tables has the same score and id, so it gets the same rank.
    order = Window.partitionBy(*same).orderBy(F.desc("score"), "first")
    entry = F.transform("ids", lambda i: F.struct((-F.col("score")).alias("minus"), i.alias("id")))
    lists = (found.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= count + 1)
             .groupBy(*same).agg(F.flatten(F.collect_set(entry)).alias("found"))
             .select(*same, F.slice(F.array_sort("found"), 1, count + 1).alias("found")))
    others = F.slice(F.filter("found", lambda x: x.id != F.col("query")), 1, count)
    return (given.where("asked").select(F.col("id").alias("query"), *same).join(lists, same)
            .select("query", F.posexplode(others).alias("place", "other"))
            .select("query", (F.col("place") + 1).cast("int").alias("rank"), F.col("other.id").alias("id"), (-F.col("other.minus")).alias("score")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    found = nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
