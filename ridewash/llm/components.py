"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewash.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); nodes that are linked share a root.

    Each round moves every node to its first neighbour in a fixed random order and joins what has
    met, so a path shrinks by a constant factor and a star in two rounds.  A node with very many
    edges is safe: minima are taken before the shuffle, and both sides of each join come straight
    from an exchange, so that adaptive execution can split a large partition.  Rows with a null
    node or with equal nodes are ignored.
    """
    order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("node"))
    edges = reliable_checkpoint(_both_ways(edges.select("a", "b")))
    roots = None
    while not edges.isEmpty():
        step = edges.groupBy("a").agg(F.min(order("b")).alias("first"))
        step = reliable_checkpoint(step.select("a", F.least("first", order("a"))["node"].alias("to")))
        moved = step.select(F.col("a").alias("root"), "to")
        if roots is None:
            roots = step.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        roots = reliable_checkpoint(roots)
        edges = edges.join(step, "a").select(F.col("to").alias("a"), F.col("b").alias("root"))
        edges = edges.join(moved, "root").select("a", F.col("to").alias("b"))
        edges = reliable_checkpoint(_both_ways(edges))
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _both_ways(edges: DataFrame) -> DataFrame:
    edges = edges.filter(F.col("a") != F.col("b"))
    return edges.union(edges.select("b", "a")).distinct()
