"""Links between embeddings of high cosine similarity, screened with 8-bit tile products."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewash.llm.components import connected_components
from ridewash.session import reliable_checkpoint

BAND_ROWS = 8192
TILE_ROWS = 512
PAIRS_AT_ONCE = 65536
ROUNDING = 1e-9


def similar_embeddings(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """How many others each vector is linked to by a cosine of ``threshold`` or more, and its group.

    One row for each row of ``vectors``: vec_id, n_links, component_id (the smallest vec_id reachable
    by links, itself included) and kept (vec_id = component_id).  Vectors that are null, empty or
    zero, or that hold null or non-finite numbers, link with nothing; so do vectors of different
    lengths.  Repeated rows link with each other.  Other columns are ignored.

    The rows are dealt into bands of about ``BAND_ROWS``, and each two bands meet in one task: the
    work grows with the square of the number of vectors, what a task holds does not.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    usable = F.coalesce((F.size(vector_col) > 0) & ~F.exists(vector_col, bad) & F.exists(vector_col, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("vec_id"), F.when(usable, F.col(vector_col)).alias("vector"))
    rows = reliable_checkpoint(rows)
    bands = max(1, -(-rows.count() // BAND_ROWS))
    band = F.pmod(F.xxhash64("row"), F.lit(bands)).cast("int")
    dealt = rows.filter("vector is not null").select("row", "vector", F.size("vector").alias("size"), band.alias("band"), F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("other"))
    dealt = dealt.select("row", "vector", "size", "band", F.least("band", "other").alias("i"), F.greatest("band", "other").alias("j"))
    found = reliable_checkpoint(
        dealt.groupBy("size", "i", "j").applyInPandas(lambda part: _compare(part, threshold), "row long, root long, n long")
    )
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    roots = connected_components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    rows = rows.select("row", "vec_id").join(counts, "row", "left").join(roots.withColumnRenamed("node", "row"), "row", "left")
    rows = reliable_checkpoint(rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "row").alias("root")))
    groups = reliable_checkpoint(rows.groupBy("root").agg(F.min("vec_id").alias("component_id")))
    return rows.join(groups, "root").select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


class _Quantised:
    """Unit vectors, their 8-bit form, and a bound of the error that this form makes."""

    def __init__(self, vectors: np.ndarray):
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(axis=1) / 127
        whole = np.rint(self.unit / self.scale[:, None])
        self.error = np.linalg.norm(self.unit - whole * self.scale[:, None], axis=1) + ROUNDING
        # Products of whole numbers this small are exact in single precision.
        self.whole = whole.astype(np.float32 if 127 * 127 * whole.shape[1] < 2**24 else np.float64)


def _compare(part: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between two bands (or inside one): their number for each row, and one root for each set."""
    part = part.sort_values(["band", "row"], ignore_index=True)
    q = _Quantised(np.stack(part["vector"].to_numpy()).astype(np.float64))
    n, own = len(part), part["i"].iloc[0] == part["j"].iloc[0]
    split = n if own else int((part["band"] == part["i"].iloc[0]).sum())
    links, label = np.zeros(n, np.int64), np.arange(n)
    for top in range(0, split, TILE_ROWS):
        a = slice(top, min(top + TILE_ROWS, split))
        for left in range(top if own else split, n, BAND_ROWS):
            b = slice(left, min(left + BAND_ROWS, n))
            linked = _linked(q, a, b, threshold)
            if own:
                linked &= np.arange(b.start, b.stop)[None, :] > np.arange(a.start, a.stop)[:, None]
            links[a] += linked.sum(axis=1)
            links[b] += linked.sum(axis=0)
            hit = np.flatnonzero(linked.any(axis=0))
            _merge(label, a.start + linked[:, hit].argmax(axis=0), b.start + hit)
            i, j = np.nonzero(linked[:, hit] & (label[a][:, None] != label[b][hit][None, :]))
            _merge(label, a.start + i, b.start + hit[j])
    row, some = part["row"].to_numpy(), links > 0
    return pd.DataFrame({"row": row[some], "root": row[label[some]], "n": links[some]})


def _linked(q: _Quantised, a: slice, b: slice, threshold: float) -> np.ndarray:
    """Which pairs reach the threshold; only those that the error bounds leave open are recomputed."""
    near = (q.whole[a] @ q.whole[b].T) * q.scale[a, None] * q.scale[b]
    slack = q.error[a, None] + (1 + q.error[a, None]) * q.error[b]
    linked = near - slack >= threshold
    i, j = np.nonzero((near + slack >= threshold) & ~linked)
    for k in range(0, len(i), PAIRS_AT_ONCE):
        x, y = i[k : k + PAIRS_AT_ONCE], j[k : k + PAIRS_AT_ONCE]
        linked[x, y] = np.einsum("ij,ij->i", q.unit[a][x], q.unit[b][y]) >= threshold
    return linked


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked rows one label; a label is the position of a row that carries it."""
    while True:
        low, high = np.minimum(label[i], label[j]), np.maximum(label[i], label[j])
        if (low == high).all():
            return
        np.minimum.at(label, high, low)
        while (label != label[label]).any():
            label[:] = label[label]
