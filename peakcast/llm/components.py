"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakcast.session import cut_lineage


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Each edge's larger end linked to the least node beside its smaller end.

    The least neighbour is an aggregate joined back, not a window, so a node
    with very many neighbours is pre-aggregated and its join partition can be
    split.
    """
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    joined = both.join(least, "u").select("u", "v", F.least("u", "m").alias("m"))
    large = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return large.where("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node's smaller neighbours, and itself, linked to the least of them."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    joined = down.join(least, "u")
    moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("u", "m")).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the two-column ``edges``.

    The component is its least node.  Rounds grow with the logarithm of the
    graph's width; each is written to the checkpoint folder.
    """
    current = cut_lineage(edges.toDF("a", "b").where("a <> b").distinct())
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(now) == state or now[0] == 0:
            break
        state = tuple(now)
        current = cut_lineage(_small_star(_towards_minimum(current)))
    roots = current.select("b").distinct()
    return current.select("a", "b").union(roots.select("b", "b")).toDF("node", "component")
