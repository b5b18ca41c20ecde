"""Near-duplicate documents by SimHash, with covering masks that miss no pair within the radius."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewash.llm.components import connected_components
from ridewash.session import reliable_checkpoint

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 65536
BUCKET_ROWS = 16384


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text: a bit is set if more than half of the shingles' hashes have it.

    A-Z are lower-cased, words end at ``[\\x20\\x09-\\x0D]``, and shingles count as often as they
    occur.  A shorter text is one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, n: at + n + 1, initial=0))
    ends = starts[min(shingle_words, len(words)) :]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts[i : i + SHINGLES_AT_ONCE], ends[i : i + SHINGLES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides any given ``radius`` bits.

    Every bit gets a non-zero vector of radius + 1 binary digits, and the mask of a non-zero vector v
    keeps the bits whose vectors have an odd product with v.  Any ``radius`` vectors leave some v
    with an even product with all of them, so two fingerprints that differ there look equal under
    its mask.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << bit for bit in range(BITS) if (vectors[bit % len(vectors)] & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents linked, directly or through others, by fingerprints within ``radius`` bits.

    One row for each row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and component_id,
    the smallest doc_id of the group (null if none of its rows has an id).  A null text counts as
    empty; repeated rows belong to the same group.  Other columns of ``docs`` are ignored.
    """

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(text, shingle_words)) for text in texts], dtype="int64")

    rows = reliable_checkpoint(docs.select(F.col(id_col).alias("doc_id"), prints(F.col(text_col)).alias("print")))
    # Copies are one node of the graph, however many they are.
    nodes = reliable_checkpoint(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(_links(nodes.select("print"), radius))
    nodes = nodes.join(roots.withColumnRenamed("node", "print"), "print", "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    groups = reliable_checkpoint(nodes.groupBy("root").agg(F.min("first_id").alias("component_id")))
    nodes = reliable_checkpoint(nodes.join(groups, "root").select("print", "component_id"))
    return rows.join(nodes, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Enough links (a, b) between distinct fingerprints to connect all that are within ``radius``.

    Fingerprints that agree under a mask share a bucket.  A bucket of more than ``BUCKET_ROWS`` is
    dealt into parts, and each two parts are compared in a task of their own.
    """
    keys = [F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in enumerate(covering_masks(radius))]
    rows = prints.select("print", F.explode(F.array(*keys)).alias("b")).select("print", "b.mask", "b.key")
    large = rows.groupBy("mask", "key").agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("parts")).filter("parts > 1")
    large = reliable_checkpoint(large)
    if large.isEmpty():
        rows = rows.select("mask", "key", F.lit(0).alias("i"), F.lit(0).alias("j"), "print")
    else:
        rows = rows.join(large, ["mask", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        part = F.pmod(F.xxhash64("print"), F.col("parts"))
        rows = rows.select("mask", "key", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "print")
        rows = rows.select("mask", "key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "print")
    bucket = ["mask", "key", "i", "j"]
    rows = rows.repartition(*bucket).sortWithinPartitions(*bucket, "print")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (batch[bucket] == batch[bucket].iloc[-1]).all(axis=1).to_numpy() if len(batch) else np.zeros(0, bool)
            held = batch[last]
            yield _bucket_links(batch[~last], bucket, radius)
        if held is not None:
            yield _bucket_links(held, bucket, radius)

    return rows.mapInPandas(link, "a long, b long").distinct()


def _bucket_links(rows: pd.DataFrame, bucket: list[str], radius: int) -> pd.DataFrame:
    """Links that span what is connected inside each bucket; ``rows`` are sorted by bucket."""
    prints = rows["print"].to_numpy(np.int64).view(np.uint64)
    if len(prints) < 2:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    same = np.ones(len(prints) - 1, bool)
    for column in bucket:
        values = rows[column].to_numpy()
        same &= values[1:] == values[:-1]
    near = np.bitwise_count(prints[1:] ^ prints[:-1]) <= radius
    starts = np.flatnonzero(np.concatenate([[True], ~same]))
    first = np.repeat(starts, np.diff(np.append(starts, len(prints))))
    # A bucket in which each fingerprint is near the one before it is connected as it stands.
    broken = np.zeros(len(prints), bool)
    broken[first[1:][same & ~near]] = True
    whole = np.flatnonzero(same & ~broken[first[1:]]) + 1
    a, b = [prints[first[whole]]], [prints[whole]]
    sizes = np.diff(np.append(starts, len(prints)))
    for start, size in zip(starts[broken[starts] & (sizes > 2)], sizes[broken[starts] & (sizes > 2)]):
        for root, members in _reached(prints[start : start + size], radius):
            a.append(np.full(len(members), root))
            b.append(members)
    return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})


def _reached(prints: np.ndarray, radius: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Each connected set of fingerprints: its first one, and groups of the others."""
    while len(prints) > 1:
        root, front, prints = prints[0], prints[:1], prints[1:]
        while len(front) and len(prints):
            near = (np.bitwise_count(front[:64, None] ^ prints[None, :]) <= radius).any(axis=0)
            if near.any():
                yield root, prints[near]
            front = np.concatenate([front[64:], prints[near]])
            prints = prints[~near]
