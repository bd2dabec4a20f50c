"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has an edge, as ``(id, component_id)``.

    ``edges`` holds pairs ``(a, b)`` in either direction; loops and repeats are
    harmless. Alternating star steps hang every node below the smallest neighbour
    until each component is one star around its smallest id. Minima are aggregated
    before the shuffle, so a node with very many neighbours costs one row per task, and
    each round is checkpointed, so a lost executor repeats one round at most. Edges that
    already form such stars need no round.
    """
    tree = cut_lineage(_oriented(edges.select("a", "b")))
    while not _only_stars(tree):
        tree = cut_lineage(_small_star(_large_star(tree)))
    return tree.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(
        tree.select("low", "low").distinct()
    )


def _only_stars(tree: DataFrame) -> bool:
    """Whether each node either hangs below a single node or has nodes below it, not both."""
    ends = tree.select(F.col("high").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below"))
    ends = ends.union(tree.select("low", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    open_nodes = nodes.where("above > 1 or (above = 1 and below = 1)")
    return open_nodes.agg(F.count(F.lit(1))).first()[0] == 0


def _oriented(pairs: DataFrame) -> DataFrame:
    a, b = pairs.columns
    return pairs.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    ).distinct()


def _large_star(tree: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = tree.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        tree.select("low", "high")
    )
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = both.join(least, "node").where("near > node").select("near", "least")
    return _oriented(moved)


def _small_star(tree: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = tree.groupBy("high").agg(F.min("low").alias("least"))
    moved = tree.join(least, "high").select("low", "least")
    return _oriented(moved.union(least.select("high", "least")))
