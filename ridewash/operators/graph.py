"""Graph algorithms over station networks, as iterated DataFrame joins.

Edge tables are small relative to trips (one row per distinct pair), and
every iteration is a join plus a grouped aggregation.  Lineage is cut with
``checkpoint()`` into the session's checkpoint folder, so plans stay short
and a lost executor recomputes at most a few iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewash.session import reliable_checkpoint, work_path

CHECKPOINT_EVERY = 5


def _connected_components(edges: DataFrame, left: str = "name", right: str = "id") -> DataFrame:
    """The iterations of ``connected_components``."""
    e = reliable_checkpoint(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct())
    labels = reliable_checkpoint(e.select("r").distinct().withColumn("label", F.col("r")))
    rounds = 0
    while True:
        rounds += 1
        left_labels = e.join(labels, "r").groupBy("l").agg(F.min("label").alias("label"))
        new = reliable_checkpoint(
            e.join(left_labels, "l")
            .groupBy("r")
            .agg(F.min("label").alias("new"))
            .join(labels, "r")
            .select("r", F.least("new", "label").alias("label"), (F.col("new") < F.col("label")).alias("changed"))
        )
        changed = new.filter("changed").limit(1).count() > 0
        labels = new.select("r", "label")
        if not changed:
            break
    left_labels = e.join(labels, "r").groupBy("l").agg(F.min("label").alias("label"))
    nodes = left_labels.select(F.lit("left").alias("side"), F.col("l").alias("node"), "label").unionByName(
        labels.select(F.lit("right").alias("side"), F.col("r").alias("node"), "label")
    )
    sizes = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "label").select("side", "node", F.col("label").alias("component"), "component_size")


def _pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-6,
    max_iter: int = 1000,
) -> DataFrame:
    """The iterations of ``pagerank``."""
    from ridewash.operators.joins import MAX_BROADCAST_ROWS

    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("d"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("s").agg(F.sum("w").alias("ow"))
    e = e.join(out_w, "s").select("s", "d", (F.col("w") / F.col("ow")).alias("p"))
    e = reliable_checkpoint(e.repartition("d"))
    nodes = reliable_checkpoint(e.select(F.col("s").alias("n")).union(e.select(F.col("d").alias("n"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("n").alias("node"), F.lit(0.0).alias("score"))
    small = n <= MAX_BROADCAST_ROWS
    base = 1.0 / n
    # x holds nodes with incoming edges; every other node stays at ``base``.
    x = reliable_checkpoint(e.select("d").distinct().select(F.col("d").alias("s"), F.lit(base).alias("x")))
    prev = x
    for i in range(1, max_iter + 1):
        vec = F.broadcast(x) if small else x
        x = (
            e.join(vec, "s", "left")
            .groupBy("d")
            .agg((F.lit(damping) * F.sum(F.col("p") * F.coalesce("x", F.lit(base))) + F.lit(base)).alias("x"))
            .withColumnRenamed("d", "s")
        )
        if i % CHECKPOINT_EVERY == 0:
            x = reliable_checkpoint(x)
            change = F.abs(F.col("x") - F.col("px")) / F.col("x")
            largest = x.join(prev.withColumnRenamed("x", "px"), "s").agg(F.max(change)).first()[0]
            prev = x
            if largest <= tol:
                break
    else:
        raise RuntimeError(f"PageRank did not settle within {max_iter} iterations")
    scores = nodes.join(x.withColumnRenamed("s", "n"), "n", "left").select("n", F.coalesce("x", F.lit(base)).alias("x"))
    scores = reliable_checkpoint(scores)
    total = scores.agg(F.sum("x")).first()[0]
    return scores.select(F.col("n").alias("node"), (F.col("x") / F.lit(total)).alias("score"))


def _label_propagation(edges: DataFrame, a: str = "a", b: str = "b", weight: str = "weight") -> DataFrame:
    """The iterations of ``label_propagation``."""
    one_way = edges.select(F.col(a).alias("u"), F.col(b).alias("v"), F.col(weight).cast("double").alias("w")).filter("u <> v")
    both_ways = one_way.union(one_way.select(F.col("v").alias("u"), F.col("u").alias("v"), "w"))
    links = reliable_checkpoint(both_ways.groupBy("u", "v").agg(F.sum("w").alias("w")))
    nodes = edges.select(F.col(a).alias("n")).union(edges.select(F.col(b).alias("n"))).distinct()
    labels = reliable_checkpoint(nodes.withColumn("label", F.col("n")))
    while True:
        votes = (
            links.join(labels.select(F.col("n").alias("v"), "label"), "v")
            .groupBy("u", "label")
            .agg(F.sum("w").alias("score"))
            .join(labels.select(F.col("n").alias("u"), F.col("label").alias("own")), "u")
        )
        own_score = F.sum(F.when(F.col("label") == F.col("own"), F.col("score")).otherwise(0.0))
        best = votes.groupBy("u", "own").agg(F.min(F.struct((-F.col("score")).alias("loss"), "label")).alias("best"), own_score.alias("score"))
        gain = -F.col("best.loss") - F.col("score")
        wishes = reliable_checkpoint(best.select("u", "own", F.col("best.label").alias("new"), gain.alias("gain")).filter("gain > 0"))
        if wishes.isEmpty():
            return labels.select(F.col("n").alias("node"), F.col("label").alias("community"))
        mine, other = (wishes.select(*[F.col(c).alias(f"{side}_{c}") for c in wishes.columns]) for side in ("my", "their"))
        in_the_way = (F.col("my_new") == F.col("their_own")) | (F.col("my_own") == F.col("their_new"))
        goes_first = (F.col("their_gain") > F.col("my_gain")) | ((F.col("their_gain") == F.col("my_gain")) & (F.col("their_u") < F.col("my_u")))
        waiting = (
            links.select(F.col("u").alias("my_u"), F.col("v").alias("their_u"))
            .join(mine, "my_u")
            .join(other, "their_u")
            .filter(in_the_way & goes_first)
            .select(F.col("my_u").alias("u"))
        )
        moves = wishes.join(waiting, "u", "left_anti").select(F.col("u").alias("n"), "new")
        labels = reliable_checkpoint(labels.join(moves, "n", "left").select("n", F.coalesce("new", "label").alias("label")))


EDGES_PER_PARTITION = 1_000_000


def in_own_session(edges: DataFrame, algorithm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of ``algorithm(edges)``, computed in a session of its own.

    The tables of an iteration are small and already partitioned, so planning every stage anew only
    costs time.  Adaptive execution is therefore off, and the edge count sets the number of shuffle
    partitions.  Other queries of the caller's session keep their settings.
    """
    spark = edges.sparkSession
    edges_path, result_path = work_path(spark, "edges"), work_path(spark, "graph")
    edges.write.parquet(edges_path)
    own = spark.newSession()
    own.conf.set("spark.sql.adaptive.enabled", "false")
    edges = own.read.schema(edges.schema).parquet(edges_path)
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.shuffle.partitions", str(max(1, min(most, math.ceil(edges.count() / EDGES_PER_PARTITION)))))
    result = algorithm(edges)
    result.write.parquet(result_path)
    return spark.read.schema(result.schema).parquet(result_path)


def connected_components(edges: DataFrame, left: str = "name", right: str = "id") -> DataFrame:
    """Components of a bipartite graph, labelled by their smallest ``right`` value.

    ``edges`` holds distinct (left, right) pairs.  Labels spread by min-label
    propagation (two hops per round: right -> left -> right) until no right
    node's label changes.  Returns (side, node, component, component_size)
    with side ``"left"`` or ``"right"``.
    """
    return in_own_session(edges, lambda e: _connected_components(e, left, right))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight", damping: float = 0.85, tol: float = 1e-6, max_iter: int = 1000) -> DataFrame:
    """Weighted PageRank with uniform teleport; dangling nodes jump uniformly.

    Iterates ``x <- d * W x + 1/N`` (``W`` column-normalised by out-weight),
    whose solution is proportional to the PageRank vector with dangling
    mass spread uniformly, so no global sum is needed inside the loop; the
    result is normalised to sum to 1 at the end.

    The edge table is hash-partitioned by destination once and
    checkpointed; each iteration joins it with the node vector and sums per
    destination without another shuffle.  The vector is broadcast when its
    size is within the checked bound.  Stops when no node's score changes by
    more than ``tol`` of itself over ``CHECKPOINT_EVERY`` iterations, so small
    nodes are as exact as large ones; fails if ``max_iter`` comes first.
    """
    return in_own_session(edges, lambda e: _pagerank(e, src, dst, weight, damping, tol, max_iter))


def label_propagation(edges: DataFrame, a: str = "a", b: str = "b", weight: str = "weight") -> DataFrame:
    """Weighted community detection by label propagation, run until no label changes.

    Edges are undirected (both directions are added); self loops are
    ignored.  Every node starts with a label of its own and wishes for the
    neighbouring label with the largest total edge weight, ties to the
    smallest label, if that outweighs its present one.  Of two neighbours of
    which one would take the label that the other gives up, the one that
    gains more moves first.  So each round raises the total weight of edges
    within communities, and the rounds must end.  Returns (node, community).
    """
    return in_own_session(edges, lambda e: _label_propagation(e, a, b, weight))
