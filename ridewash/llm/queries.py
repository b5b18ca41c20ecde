"""Each corpus operator applied to the whole tables of a folder: ``(spark, table_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewash.llm.alignment import align_tokens, score_links
from ridewash.llm.bpe import encode_and_decode
from ridewash.llm.embedding_dedup import similar_embeddings
from ridewash.llm.exact_dedup import exact_groups
from ridewash.llm.language_id import identify_languages
from ridewash.llm.license_scan import find_notices
from ridewash.llm.packing import pack_documents
from ridewash.llm.secret_scan import KNOWN_FORMS, find_secrets
from ridewash.llm.sharding import numbered_in_shards, shard_of
from ridewash.llm.simhash_dedup import near_duplicate_groups
from ridewash.llm.token_counts import count_tokens
from ridewash.llm.toxicity import learn_toxicity, toxicity_score, with_labels
from ridewash.session import work_path
from ridewash.sources.tables import table_path

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 1
SHARDS = 8
PLAIN_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, "documents"))


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_text(name: str) -> str:
    with open(tokenizer_path(name), encoding="utf-8") as file:
        return file.read()


def _fold(folds: int):
    """A fixed part of the documents, from 0 to ``folds`` - 1, to hold some out of learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 4-word shingles, at most 4 different bits."""
    return near_duplicate_groups(read_documents(spark, table_dir), shingle_words=4, radius=4)


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's tokens as unpadded sequences of at most 2048, with a checksum of each."""
    pieces = pack_documents(read_documents(spark, table_dir), tokenizer_text("byte_bpe_50k.json"), END_OF_DOCUMENT, CONTEXT_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")


def encoded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return encode_and_decode(read_documents(spark, table_dir), tokenizer_text("word_bpe_49k.json")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 2048 tokens.

    The cache of counts is a new one for each run; jobs that keep one pass its path to
    ``count_tokens``.
    """
    counts = count_tokens(read_documents(spark, table_dir), tokenizer_path("word_bpe_49k.json"), work_path(spark, "token-counts"), drops_white_space=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def exact_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents with equal texts apart from white space, and the one of each to keep."""
    return exact_groups(read_documents(spark, table_dir))


def sharded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's shard and place in it, and its shard if one more were added."""
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id")
    rows = read_documents(spark, table_dir).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, SHARDS).alias("shard"),
        shard_of(key, SHARDS + 1).alias("grown_shard"),
    )
    return numbered_in_shards(rows, ["doc_id", "text_crc32", "size"])


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name one."""
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    found = identify_languages(read_documents(spark, table_dir).withColumn("lang", F.when(~held_out, F.col("lang"))))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")


def read_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, "labels"))


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels of four fifths of them."""
    docs = read_documents(spark, table_dir)
    model = learn_toxicity(with_labels(docs, read_labels(spark, table_dir).filter(_fold(5) != 0)))
    scored = docs.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_notices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which licence notices every document holds, and where the three plain phrases stand."""
    found = read_documents(spark, table_dir).select("doc_id", find_notices().alias("found")).select("doc_id", "found.*")
    plain = F.filter("matches", lambda m: (m["edits"] == 0) & m["phrase"].isin(*PLAIN_PHRASES))
    found = found.withColumn("plain", plain)
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(F.col(c)["label"])), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("plain").cast("long").alias("n_base"),
        F.array_min(F.col("plain")["word"]).alias("first_word"),
        F.array_max(F.col("plain")["word"]).alias("last_word"),
        labels("plain").alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.col("matches")["similarity"]), F.lit(0.0)).alias("score"),
        "matches",
    )


def secrets_in_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The secrets in every document: how many of each known form, and where all of them stand."""
    found = read_documents(spark, table_dir).select("doc_id", find_secrets().alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KNOWN_FORMS]
    return found.select("doc_id", *counts, F.sha2(joined(of_kind(*KNOWN_FORMS)), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def aligned_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual the pairs of their tokens are."""
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        aligned = align_tokens(read_documents(spark, table_dir), tokenizer_text("byte_bpe_50k.json"), file.read())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def similar_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more, and the one of each to keep."""
    return similar_embeddings(spark.read.parquet(table_path(table_dir, "embeddings")), threshold=0.9)
