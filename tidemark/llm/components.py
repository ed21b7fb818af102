"""Connected components of a link table by alternating star contractions.

Every round is two aggregates and two joins over the links; nothing but a
checksum of the links reaches the driver, and a hub with many links is an
aggregate, never a list. The number of rounds grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Links may repeat, point either way or join a node to itself; rows with a
    null end are ignored. Without links the result is empty.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
        & (F.size(F.array_distinct(F.array("a", "b"))) == 2)).distinct().checkpoint()
    before = None
    while (now := _checksum(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    hubs = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.toDF("node", "component").union(hubs).distinct()


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node next to it."""
    both = edges.union(edges.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(
        F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b"), F.col("least"))
    return moved.union(least).toDF("a", "b").distinct()
