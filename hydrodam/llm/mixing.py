"""Mixing sources to target weights.

The mix is counted in blocks of equally many words.  Sainte-Laguë's method
gives each block in turn to the source with the highest quotient of target
and odd numbers, and then shares a source's blocks among its shards in the
same way.  Within a shard, documents stand in a seeded random order, and a run
of blocks from a seeded place on is taken, around the end if need be.  So
documents are taken whole but for the two at the ends of a run, every total is
met to within about a block, and the same seed gives the same mix.

Only one row per source and shard reaches the driver: one for each source, and
a few thousand more however large the corpus is.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hydrodam.workspace import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"


def apportion(blocks: int, weights: Sequence[float], most: Sequence[int]) -> list[int]:
    """Blocks for each party by highest quotients weight / (2 * blocks + 1), and
    no more than ``most`` for each.  Ties go to the earlier party."""
    total, blocks = sum(weights), min(blocks, sum(most))
    # Everyone wins at least this much: rounding can move half a block a party to the others.
    least = max(0, blocks - len(weights) / 2) / total if total else 0
    won = [min(m, max(0, int(least * w - 0.5))) for w, m in zip(weights, most)]
    waiting = [(-w / (2 * n + 1), i) for i, (w, n, m) in enumerate(zip(weights, won, most)) if n < m]
    heapq.heapify(waiting)
    for _ in range(blocks - sum(won)):
        _, i = heapq.heappop(waiting)
        won[i] += 1
        if won[i] < most[i]:
            heapq.heappush(waiting, (-weights[i] / (2 * won[i] + 1), i))
    return won


def targets(sizes: Sequence[int], weights: Sequence[float], repeats: float) -> list[float]:
    """Shares the sum of all sizes by weight.  A target stops at ``repeats``
    times its source's size, and the excess is shared again by weight."""
    capped: set[int] = set()
    while True:
        left = sum(sizes) - sum(repeats * sizes[i] for i in capped)
        weight = sum(w for i, w in enumerate(weights) if i not in capped)
        out = [repeats * s if i in capped else left * w / weight for i, (s, w) in enumerate(zip(sizes, weights))]
        over = {i for i, (t, s) in enumerate(zip(out, sizes)) if i not in capped and t > repeats * s}
        if not over:
            return out
        capped |= over


def cycled(names: Sequence[str | None]) -> list[float]:
    """Weights 5, 2, 1 and again for sources in order."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(names))]


def small_table(spark: SparkSession, rows: Sequence[tuple], **kinds: pa.DataType) -> DataFrame:
    """Rows from the driver, as Arrow data.  Tuples would be read by Python workers of
    their own on every executor, which stay there and hold memory."""
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())]
    return spark.createDataFrame(pa.table(columns, names=list(kinds)))


def mix(docs: DataFrame, weigh: Callable[[Sequence[str | None]], Sequence[float]] = cycled, key: str = "doc_id",
        text: str = "text", source: str = "source", repeats: int = 3, block: int = 64, seed: int = 17,
        shard_words: int = 1 << 20, shards: int = 4096) -> DataFrame:
    """One row per document: key, source, size (its words), source_size, target
    (words the mix wants of its source) and taken (words it takes of the
    document, repeats counted, at most ``repeats`` times its size).

    ``weigh`` gets the sources in code-point order, null last, and returns their
    weights.  A null source is a source of its own; a null text has no words.
    A shard holds ``shard_words`` words, or more where that made over ``shards``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sized = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"),
                        F.coalesce(F.regexp_count(f"`{text}`", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    found = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                   key=lambda r: (r.source is None, (r.source or "").encode()))
    names, sizes = [r.source for r in found], [r["size"] for r in found]
    total = sum(sizes)
    wanted = targets(sizes, weigh(names), repeats) if total else [0.0] * len(names)
    per_shard = max(shard_words, -(-total // shards))
    plan = small_table(spark, [(n, s, float(t), -(-s // per_shard) or 1) for n, s, t in zip(names, sizes, wanted)],
                       name=pa.string(), source_size=pa.int64(), target=pa.float64(), shards=pa.int64())
    order = F.xxhash64(F.lit(seed), "key")
    dealt = (sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "key"), "shards")))

    held = {(r.source, r.shard): r["size"] for r in dealt.groupBy("source", "shard").agg(F.sum("size").alias("size")).collect()}
    room = lambda words: repeats * -(-words // block)
    won = apportion(round(sum(wanted) / block), wanted, [room(s) for s in sizes])
    quotas = []
    for name, blocks in zip(names, won):
        own = sorted((shard, words) for (n, shard), words in held.items() if n == name)
        quotas += [(name, shard, words, quota) for (shard, words), quota in
                   zip(own, apportion(blocks, [w for _, w in own], [room(w) for _, w in own]))]
    shares = small_table(spark, quotas, name=pa.string(), at=pa.int64(), words=pa.int64(), quota=pa.int64())

    inside = Window.partitionBy("source", "shard").orderBy(order, "key").rowsBetween(Window.unboundedPreceding, 0)
    # Place the run of taken words on the shard's circle of words, rounds first.
    taken = F.least(F.col("quota") * block, F.col("words") * repeats)
    rounds, run = F.expr("taken div greatest(words, 1)"), F.expr("taken % greatest(words, 1)")
    begin = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), F.greatest("words", F.lit(1)))
    overlap = lambda a, b: F.greatest(F.lit(0), F.least("stop", b) - F.greatest("start", a))
    return (dealt.withColumn("stop", F.sum("size").over(inside)).withColumn("start", F.col("stop") - F.col("size"))
            .join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("at")))
            .withColumn("taken", taken).withColumns({"begin": begin, "rounds": rounds, "run": run})
            .withColumn("end", F.col("begin") + F.col("run"))
            .select(F.col("key").alias(key), "source", "size", "source_size", "target",
                    F.when(F.col("size") == 0, 0).otherwise(
                        F.col("size") * F.col("rounds") + overlap(F.col("begin"), F.least("end", "words"))
                        + overlap(F.lit(0), F.col("end") - F.col("words"))).cast("long").alias("taken")))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by source takes."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mix(docs).drop("source")
