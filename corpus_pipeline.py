"""From raw documents to training sequences: filter, deduplicate and pack a corpus.

Every stage takes the documents that the one before it kept, and its result is written before the
next one reads it, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewash.llm.exact_dedup import exact_groups
from ridewash.llm.language_id import identify_languages
from ridewash.llm.packing import pack_documents
from ridewash.llm.queries import CONTEXT_TOKENS, END_OF_DOCUMENT, read_documents, read_labels, tokenizer_text
from ridewash.llm.simhash_dedup import near_duplicate_groups
from ridewash.llm.toxicity import learn_toxicity, toxicity_score, with_labels
from ridewash.session import work_path

KEY = "corpus_row_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity score is under 0.5, learned from the labelled ones; null and empty texts stay."""
    model = learn_toxicity(with_labels(docs, read_labels(spark, sf_dir)))
    return docs.filter(toxicity_score(docs, model) < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in a language that the corpus names; null texts and texts without letters go."""
    docs = _with_keys(docs)
    known = identify_languages(docs, id_col=KEY).filter("NOT rejected").select(F.col("doc_id").alias(KEY))
    return docs.join(known, KEY, "left_semi").drop(KEY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of texts that are equal apart from white space."""
    docs = _with_keys(docs)
    return _one_row_each(docs, exact_groups(docs, id_col=KEY).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: 4-word shingles, at most 4 different bits."""
    docs = _with_keys(docs)
    groups = near_duplicate_groups(docs, shingle_words=4, radius=4, id_col=KEY)
    return _one_row_each(docs, groups.filter("doc_id = component_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens; a null text gives the end mark alone."""
    return pack_documents(docs, tokenizer_text("byte_bpe_50k.json"), END_OF_DOCUMENT, CONTEXT_TOKENS)


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, which sorts by doc_id, nulls last, and tells different texts apart.

    The key follows from the row alone, so a second run of the plan gives the same one, and no copy
    of the texts has to be stored with it.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs.withColumn(KEY, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", digest.alias("digest")))


def _one_row_each(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row of ``docs`` for each key in the doc_id column of ``chosen``, however often the row is repeated."""
    return docs.dropDuplicates([KEY]).join(chosen.select(F.col("doc_id").alias(KEY)), KEY, "left_semi").drop(KEY)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of a folder's documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = work_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
