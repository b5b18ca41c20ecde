"""Exact copies, near copies and similar embeddings against comparisons of all pairs."""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
import xxhash

from ridewash.llm import embedding_dedup, simhash_dedup
from ridewash.llm.components import connected_components
from ridewash.llm.embedding_dedup import similar_embeddings
from ridewash.llm.exact_dedup import exact_groups
from ridewash.llm.simhash_dedup import covering_masks, fingerprint, near_duplicate_groups
from tests.llm.rows import TEXTS, components, documents


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block_chars", [3, 50, 16384])
def test_exact_groups_match_a_comparison_of_texts(spark, block_chars):
    found = exact_groups(documents(spark), block_chars=block_chars).collect()
    body = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for doc, text in TEXTS:
        groups.setdefault(body(text), []).append((-len(text or ""), doc is None, doc or 0, doc))
    expected = sorted(
        (str(doc), str(min(groups[body(text)])[3]), len(groups[body(text)]), hashlib.sha256(body(text).encode()).hexdigest()) for doc, text in TEXTS
    )
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_groups_of_an_empty_table(spark):
    assert exact_groups(documents(spark, [])).count() == 0


def test_fingerprints_follow_their_definition(monkeypatch):
    monkeypatch.setattr(simhash_dedup, "SHINGLES_AT_ONCE", 7)
    for _, text in TEXTS:
        assert fingerprint(text) == plain_print(text)


def test_masks_hide_every_choice_of_bits():
    masks = covering_masks(2)
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i, j in itertools.combinations(range(64), 2))
    draw = random.Random(1)
    masks = covering_masks(4)
    for _ in range(5000):
        bits = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(not m & bits for m in masks)


@pytest.mark.parametrize("bucket_rows", [3, 16384])
def test_near_duplicates_match_a_comparison_of_all_pairs(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash_dedup, "BUCKET_ROWS", bucket_rows)
    draw = random.Random(2)
    rows = list(TEXTS)
    for doc in range(100, 260):
        words = rows[draw.randrange(len(rows))][1] or "nothing here"
        words = words.split() or ["none"]
        words[draw.randrange(len(words))] = draw.choice(["new", "other", "words"])
        rows.append((doc, " ".join(words)))
    prints = [plain_print(text) for _, text in rows]
    roots = components(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    first = {}
    for (doc, _), root in zip(rows, roots):
        if doc is not None:
            first[root] = min(doc, first.get(root, doc))
    expected = sorted((str(doc), f"{p:016x}", str(first.get(root))) for (doc, _), p, root in zip(rows, prints, roots))
    found = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in found) == expected


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(60)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    edges = spark.createDataFrame([*path, *star, (5000, 5000), (None, 7)], "a long, b long")
    groups = {}
    for row in connected_components(edges).collect():
        groups.setdefault(row.root, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(1000, 1050))]


@pytest.mark.parametrize("band_rows", [40, 8192])
def test_similar_embeddings_match_all_cosines(spark, monkeypatch, band_rows):
    monkeypatch.setattr(embedding_dedup, "BAND_ROWS", band_rows)
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 16)
    draw = np.random.default_rng(3)
    rows = []
    for _ in range(40):
        centre = draw.normal(size=16)
        rows += [(centre + draw.normal(size=16) * draw.choice([0, 0.1, 0.33, 0.4])).tolist() for _ in range(draw.integers(1, 8))]
    rows += [None, [], [0.0] * 16, [1.0, None], [math.nan] * 16, [math.inf] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], [1e300, 2e300]]
    table = spark.createDataFrame([(i + 5, v, "x", "y") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, row string, n string")

    def cosine(i, j):
        a, b = rows[i], rows[j]
        if not a or not b or len(a) != len(b) or any(x is None or not math.isfinite(x) for x in a + b):
            return 0
        a, b = (np.array(v) / (np.abs(v).max() or 1) for v in (a, b))
        return a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) if a.any() and b.any() else 0

    linked = {(i, j) for i in range(len(rows)) for j in range(len(rows)) if i != j and cosine(i, j) >= 0.9}
    roots = components(len(rows), lambda i, j: (i, j) in linked)
    expected = [(i + 5, sum((i, j) in linked for j in range(len(rows))), r + 5, r == i) for i, r in enumerate(roots)]
    assert [tuple(r) for r in similar_embeddings(table).orderBy("vec_id").collect()] == expected


def test_similar_embeddings_of_an_empty_table(spark):
    assert similar_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
