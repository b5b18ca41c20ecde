"""A Merkle manifest of a dataset: a tree for each source, one over all sources, and a proof for each row.

Rows are the leaves of their source's tree.  While a tree has more than one node, every 16
consecutive ones become the digest of their joined hexadecimal digests.  The roots of the sources,
in the order of their names, are the leaves of one last tree, whose root stands for the dataset.

A tree is reduced by superblocks of 4096 nodes, so that no task holds more of it, however large a
source is.  The digests outside a superblock that its rows need for their proofs are few: they
are found from the top down, and meet the rows in one cogrouped step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewash.session import stored

ARITY = 16
LEVELS = 3
# monotonically_increasing_id() holds the partition's number above these bits.
ROW_BITS = 33
OUTER = "tree string, block long, size long, proof array<string>, subroot string"
PROVED = "doc_id long, leaf string, subroot string, proof array<string>, folded string"


def row_digest(*columns: Column | str) -> Column:
    """The SHA-256 of a row's values: ``-`` for null, else the length in UTF-8 bytes, ``:`` and the value."""

    def field(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def prove_rows(rows: DataFrame, leaf: Column, presented: Column | None = None, source_col: str = "source", id_col: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """A proof for every row of ``rows``, and whether what was presented for it passes that proof.

    ``leaf`` is the digest of the row.  ``presented`` is that of the copy to check; where it is null,
    the row itself is checked.  Returned are doc_id, leaf, subroot (the source's root), root (the
    dataset's), proof, folded_root and verified.  ``proof`` holds two texts for each level, bottom up: the
    joined digests left of the row's own node and those right of it.  ``folded_root`` is the root that they
    give for the presented digest, and ``verified`` tells whether it is the dataset's.

    A source's rows are ordered by id, nulls first, then by digest, so repeated rows are leaves of
    their own.  A null source is one source and comes first.  Other columns of ``rows`` are ignored.
    ``levels`` sets how many levels of a tree one task reduces at once.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    leaves = rows.select(
        F.col(id_col).cast("long").alias("doc_id"),
        source.alias("tree"),
        leaf.alias("digest"),
        (F.lit(None) if presented is None else presented).cast("string").alias("presented"),
        F.monotonically_increasing_id().alias("row"),
    )
    leaves = _numbered(stored(leaves, "merkle-leaves"), ["tree", "doc_id", "digest", "row"])
    trees = _layers(leaves, levels)
    subroots = trees.pop().withColumns({"name": F.col("tree"), "tree": F.lit(""), "subroot": F.col("digest")}).drop("at", "size", "below", "block")
    tops = _layers(_numbered(subroots, ["tree", "name"]).withColumns({"below": F.col("name"), "block": F.lit(0).cast("long")}), levels)
    top = tops.pop()
    root = top.select("digest").first()
    outer = top.select(F.lit("").alias("tree"), "block", F.col("below_size").alias("size"), F.array().cast("array<string>").alias("proof"), "subroot")
    for nodes in [*reversed(tops), *reversed(trees[1:])]:
        outer = _cogrouped(nodes, outer, _extend, OUTER, levels)
    folded = F.col("folded").alias("folded_root")
    dataset = F.lit(root["digest"] if root else None).cast("string")
    return _cogrouped(leaves, outer, _prove, PROVED, levels).select("doc_id", "leaf", "subroot", dataset.alias("root"), "proof", folded, (F.col("folded") == dataset).alias("verified"))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, their place in their tree in the given order, and ``size``, the tree's number of rows.

    Every task numbers one range of the order, so a tree may span many of them.
    """
    ranges = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "merkle-order")
    ranges = ranges.withColumn("part", F.shiftright("place", ROW_BITS))
    parts = ranges.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranges.join(parts, ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the roots of their superblocks, again and again until each tree has one node."""
    layers = [nodes]
    while len(layers) == 1 or (layers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        layers.append(stored(_reduced(layers[-1], levels), "merkle-layer"))
    return layers


def _reduced(nodes: DataFrame, levels: int) -> DataFrame:
    """The root of each superblock, which is a node of the next layer."""
    runs = f"transform(sequence(0, (size(nodes) - 1) div {ARITY}), i -> sha2(array_join(slice(nodes, i * {ARITY} + 1, {ARITY}), ''), 256))"
    blocks = nodes.groupBy("tree", "size", F.expr(f"at div {ARITY**levels}").alias("at")).agg(F.sort_array(F.collect_list(F.struct("at", "digest")))["digest"].alias("nodes"))
    for level in range(levels):
        # The whole tree decides how often it is reduced, also where its last superblock is small.
        blocks = blocks.withColumn("nodes", F.when(F.col("size") > ARITY**level, F.expr(runs)).otherwise(F.col("nodes")))
    return blocks.select(
        "tree",
        "at",
        F.expr(f"(size - 1) div {ARITY**levels} + 1").alias("size"),
        F.col("nodes")[0].alias("digest"),
        F.col("tree").alias("below"),
        F.col("at").alias("block"),
        F.col("size").alias("below_size"),
        F.lit(None).cast("string").alias("subroot"),
    )


def _cogrouped(nodes: DataFrame, outer: DataFrame, finish, schema: str, levels: int) -> DataFrame:
    """``finish`` applied to each superblock of ``nodes`` and the digests outside it, several small trees at a time."""
    block = ARITY**levels
    groups = max(nodes.count() // block, 1)
    small = F.pmod(F.xxhash64("tree"), F.lit(groups)).cast("string")
    key = lambda number: F.when(F.col("size") > block, F.concat_ws("/", "tree", number)).otherwise(small).alias("superblock")
    nodes = nodes.withColumn("superblock", key(F.expr(f"at div {block}")))
    outer = outer.withColumn("superblock", key(F.col("block")))
    return nodes.groupBy("superblock").cogroup(outer.groupBy("superblock")).applyInPandas(lambda own, outside: finish(own, outside, levels), schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _with_proofs(nodes: pd.DataFrame, outer: pd.DataFrame, levels: int) -> Iterator[tuple]:
    """Each node as a named tuple, its proof up to the dataset's root, and its source's root."""
    outward = {(row.tree, row.block): row for row in outer.itertuples(index=False)}
    nodes = nodes.assign(block_at=nodes["at"] // ARITY**levels).sort_values(["tree", "at"])
    for key, some in nodes.groupby(["tree", "block_at"], sort=False):
        digests, size, siblings = some["digest"].tolist(), some["size"].iloc[0], []
        while size > 1 and len(siblings) < levels:
            runs = [digests[i : i + ARITY] for i in range(0, len(digests), ARITY)]
            siblings.append([("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))])
            digests, size = [_sha256("".join(run)) for run in runs], -(-size // ARITY)
        outside = outward[key]
        beyond = list(outside.proof)
        for i, node in enumerate(some.itertuples(index=False)):
            inside = [side for level, pairs in enumerate(siblings) for side in pairs[i // ARITY**level]]
            yield node, inside + beyond, outside.subroot


def _extend(nodes: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    """What the superblocks below ``nodes`` need from outside."""
    rows = [(node.below, node.block, node.below_size, proof, node.subroot or subroot) for node, proof, subroot in _with_proofs(nodes, outer, levels)]
    return pd.DataFrame(rows, columns=["tree", "block", "size", "proof", "subroot"])


def _prove(leaves: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The proof of every leaf, and the root that it gives for what was presented."""
    rows = [(row.digest, subroot, proof, fold(row.presented or row.digest, proof)) for row, proof, subroot in _with_proofs(leaves, outer, levels)]
    found = pd.DataFrame(rows, columns=["leaf", "subroot", "proof", "folded"])
    found.insert(0, "doc_id", leaves.sort_values(["tree", "at"])["doc_id"].astype("Int64").array)
    return found


def fold(digest: str, proof: list[str]) -> str:
    """The root that a leaf's digest and its proof give."""
    for left, right in zip(proof[::2], proof[1::2]):
        digest = _sha256(left + digest + right)
    return digest
