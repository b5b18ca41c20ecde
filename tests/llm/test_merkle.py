"""Proofs of the dataset manifest against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ridewash.llm import merkle
from tests.llm.rows import CLASHING

FIELDS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reduce_tree(nodes):
    """The root of ``nodes``, and each one's siblings up to it as (left, right) texts."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            start = where[i] // 16 * 16
            path.append(("".join(nodes[start : where[i]]), "".join(nodes[where[i] + 1 : start + 16])))
            where[i] //= 16
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows, presented):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, digest(r)))
        trees[source] = own, *reduce_tree([digest(r) for r in own])
    root, above = reduce_tree([trees[s][1] for s in sources])
    found = []
    for source, outside in zip(sources, above):
        own, subroot, paths = trees[source]
        for row, path in zip(own, paths):
            folded = presented.get(row[0]) or digest(row)
            for left, right in path + outside:
                folded = sha(left + folded + right)
            found.append((row[0], digest(row), subroot, root, "".join(a + b for a, b in path + outside), folded, folded == root))
    return found


def rows_of(sizes):
    rows = [(i, source, f"text {i}") for source, n in sizes.items() for i in range(first_id(source), first_id(source) + n)]
    return [*rows, (None, "a", None), (7_000_000, None, ""), (7_000_001, "é", "Ünï"), (7_000_001, "é", "Ünï"), (7_000_001, "é", "other")]


def first_id(source):
    return sum(source.encode()) * 10_000


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_match_a_plain_tree(spark, levels):
    rows = rows_of({"a": 300, "b": 17, "c": 16, "d": 1} | ({f"s{i}": 1 + i % 3 for i in range(20)} if levels == 1 else {}))
    changed = {r[0]: digest((*r[:2], "changed")) for r in rows if r[0] is not None and r[0] % 5 == 0}
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({name: F.lit("clash") for name in [*CLASHING, "tree", "at", "size", "digest"]})
    presented = F.when(F.col("doc_id") % 5 == 0, merkle.row_digest("doc_id", "source", F.lit("changed")))
    # One level at a time takes the trees through several layers.
    proved = merkle.prove_rows(docs, merkle.row_digest(*FIELDS), presented, levels=levels)
    found = [(r.doc_id, r.leaf, r.subroot, r.root, "".join(r.proof), r.folded_root, r.verified) for r in proved.collect()]
    order = lambda r: (str(r[0]), r[1], r[4])
    assert sorted(found, key=order) == sorted(expected(rows, changed), key=order)
    assert {r[0] for r in found if not r[6]} == set(changed)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, text string")
    row = merkle.prove_rows(one, merkle.row_digest(*FIELDS)).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == [] and row.verified
    assert merkle.prove_rows(one.limit(0), merkle.row_digest(*FIELDS)).count() == 0
