"""Groups of documents whose texts are equal apart from white space, found by naming blocks.

A text is cut into blocks of a fixed size.  The distinct blocks are sorted and numbered, and the
number is the block's name; then adjacent names are paired and the pairs named in the same way,
until one name is left for each document.  Equal names mean equal texts, without exception.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewash.session import reliable_checkpoint

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 16384) -> DataFrame:
    """Which documents have equal texts, and which one of each group to keep.

    Texts are compared without the characters ``[\\x20\\x09-\\x0D]``.  Of equal texts the one with the
    most code points in the original stays, then the smallest id.  One row for each row of ``docs``:
    doc_id, keep_id, group_size, kept, text_sha256 (of the compared text).  A null text equals an
    empty one.  Repeated rows are members like any other, and one of them is kept; a null id comes
    after all others.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.select("doc_id", F.char_length("text").alias("chars"), F.regexp_replace("text", WHITE_SPACE, "").alias("body"))
    blocks = F.regexp_extract_all("body", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    docs = docs.select("doc_id", "chars", F.sha2("body", 256).alias("text_sha256"), blocks.alias("blocks"))
    rows, names = _named_blocks(docs)

    parts = rows.select("row", F.greatest(F.size("keys"), F.lit(1)).alias("parts"), F.posexplode_outer("keys").alias("at", "key"))
    parts = parts.select("row", "parts", F.coalesce("at", F.lit(0)).alias("at"), "key.k1", "key.k2")
    parts = reliable_checkpoint(parts.join(names, ["k1", "k2"], "left").select("row", "parts", "at", F.coalesce("name", F.lit(-1)).alias("name")))
    longest, level = parts.agg(F.max("parts")).first()[0] or 1, 0
    done = parts.filter("parts = 1").select("row", F.lit(0).alias("level"), "name")
    while longest > 1:
        longest, level = (longest + 1) // 2, level + 1
        parts = _named_pairs(parts.filter("parts > 1"))
        done = done.union(parts.filter("parts = 1").select("row", F.lit(level), "name"))

    members = reliable_checkpoint(rows.drop("keys").join(done, "row"))
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = members.groupBy("level", "name").agg(F.count("*").alias("group_size"), best.alias("best"))
    groups = reliable_checkpoint(groups.select("level", "name", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")))
    return members.join(groups, ["level", "name"]).select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def _named_blocks(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with a narrow key for each block, and the integer name of each key.

    Blocks are sorted and named by their whole text, so that only the distinct ones are shuffled.
    Documents then find the names by a 128-bit key, which spares them a second shuffle of the text.
    Should two different blocks ever share a key, all keys are made anew with other seeds.
    """
    for seed in count(0, 2):
        key = lambda b: F.struct(F.xxhash64(F.lit(seed), b).alias("k1"), F.xxhash64(F.lit(seed + 1), b).alias("k2"))
        rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "chars", "text_sha256", F.transform("blocks", key).alias("keys"))
        rows = reliable_checkpoint(rows)
        blocks = docs.select(F.explode("blocks").alias("block")).distinct().sortWithinPartitions("block")
        names = blocks.select(key(F.col("block")).alias("key"), F.monotonically_increasing_id().alias("name"))
        names = reliable_checkpoint(names.select("key.k1", "key.k2", "name"))
        if names.groupBy("k1", "k2").count().filter("count > 1").isEmpty():
            return rows, names


def _named_pairs(parts: DataFrame) -> DataFrame:
    """Half as many parts for each row, each named after the two adjacent names that it joins."""
    side = lambda k: F.max(F.when(F.col("at") % 2 == k, F.col("name")))
    pairs = parts.groupBy("row", F.ceil(F.col("parts") / 2).alias("parts"), F.floor(F.col("at") / 2).alias("at"))
    pairs = reliable_checkpoint(pairs.agg(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right")))
    names = pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
    names = reliable_checkpoint(names.withColumn("name", F.monotonically_increasing_id()))
    return reliable_checkpoint(pairs.join(names, ["left", "right"]).select("row", "parts", "at", "name"))
