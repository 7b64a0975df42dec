"""Groups of linked rows: connected components of an edge table.

Edges are turned into stars around the smallest id of each group by repeated
joins and minimum aggregations, so neither a hub with very many links nor a
long chain is ever gathered in one place.  Every round is checkpointed to the
shared folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrodam.workspace import checkpoint_root


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable from it, for every
    id that has a link to another one.  Ids without links are absent; repeated
    links, links to itself and links with a null end change nothing."""
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.greatest(left, right).alias("id"), F.least(left, right).alias("to"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("id") != F.col("to")))
             .distinct().checkpoint())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).head()) != before:
        before = now
        edges = small_star(large_star(edges)).checkpoint()
    roots = edges.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct()
    return edges.withColumnRenamed("to", "component").unionByName(roots)


def large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
    least = both.groupBy("id").agg(F.min("to").alias("least"))
    return (both.join(least, "id").where("to > id")
            .select(F.col("to").alias("id"), F.least("id", "least").alias("to")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Links every smaller neighbour of a node, and the node, to the smallest of them."""
    least = edges.groupBy("id").agg(F.min("to").alias("least"))
    moved = edges.join(least, "id").where("to != least").select(F.col("to").alias("id"), F.col("least").alias("to"))
    return moved.unionByName(least.withColumnRenamed("least", "to")).distinct()
