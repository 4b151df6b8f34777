"""Connected components of a link table, by repeated joins that shrink every component to a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mark(edges: DataFrame) -> tuple:
    """A row count and an order-free digest, to notice when a round changed nothing."""
    digest = F.bit_xor(F.xxhash64("node", "low"))
    return tuple(edges.agg(F.count("*"), digest).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node below the least one."""
    both = edges.union(edges.select("low", "node"))
    least = both.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "node"))
    larger = both.filter("low > node").join(least, "node")
    return larger.select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and all its smaller neighbours below the least of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    smaller = edges.join(least, "node").filter("low <> least")
    moved = smaller.select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least.select("node", "least")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of ``links``; the component is its least node.

    A distributed union-find: alternating large-star and small-star rounds, each
    two joins and aggregations over the links, until a round changes nothing.
    Only one count and one digest per round reach the driver.  Each round is
    checkpointed to shared storage, so a lost executor costs no earlier round.
    Self-links and nulls are ignored; no links give no rows.
    """
    a, b = F.col(left), F.col(right)
    edges = links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    edges = edges.distinct().checkpoint()
    before = _mark(edges)
    while before[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _mark(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).union(roots)
