"""Token counts that are computed once for each content and tokenizer, then read from a cache."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewash.session import reliable_checkpoint

CACHE_SCHEMA = "content string, n_tokens long, tokenizer string"
CHUNKS = re.compile(r"[^ \t\n\r\f\v]+")
CHUNKS_HELD = 400_000
TEXTS_AT_ONCE = 256


def single_spaces(text: Column) -> Column:
    """Runs of ``[\\x20\\x09-\\x0D]`` as one space: the same content to a tokenizer that drops white space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


class TokenCounter:
    """Counts the tokens that a tokenizer file's own library gives, without added special tokens."""

    def __init__(self, name: str, content: bytes, word_by_word: bool):
        """``word_by_word``: the tokenizer drops white space, so its words can be counted one by one."""
        if name.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.lengths = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(content.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.lengths = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.word_by_word = word_by_word
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> Iterator[int]:
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[i : i + TEXTS_AT_ONCE]
            if not self.word_by_word:
                yield from self.lengths(some)
                continue
            chunks = [CHUNKS.findall(text) for text in some]
            found = set().union(*chunks)
            new = list(found - self.known.keys())
            if len(self.known) + len(new) > CHUNKS_HELD:
                self.known, new = {}, list(found)
            self.known.update(zip(new, self.lengths(new)))
            for own in chunks:
                yield sum(map(self.known.__getitem__, own))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, drops_white_space: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``.

    ``cache_path`` is a Parquet table, made if it is missing, of counts by the digests of a content and
    a tokenizer file.  Only distinct contents that it lacks are encoded, and their counts are added
    to it.  With ``drops_white_space``, texts that differ in white space alone share a count.

    A null text counts as empty.  Repeated rows are counted once and returned as often as they
    occur.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    shared = spark.sparkContext.broadcast((tokenizer_path, content, drops_white_space))
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), (single_spaces(text) if drops_white_space else text).alias("normal"))
    texts = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "normal", F.sha2("normal", 256).alias("content"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            yield pd.DataFrame({"content": batch["content"], "n_tokens": list(counter.count(batch["normal"].tolist()))})

    known = _cached(spark, cache_path, version)
    missing = texts if known is None else texts.join(known, "content", "left_anti")
    missing = missing.groupBy("content").agg(F.first("normal").alias("normal"))
    counted = missing.mapInPandas(count, "content string, n_tokens long").withColumn("tokenizer", F.lit(version))
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache_path)
    known = _cached(spark, cache_path, version)
    return texts.select("doc_id", "n_bytes", "content").join(known, "content").select("doc_id", "n_bytes", "n_tokens")


def _cached(spark, path: str, version: str) -> DataFrame | None:
    """The stored counts of one tokenizer, or None if there is no cache yet."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    # Two jobs that ran at the same time may both have stored a content.
    return reliable_checkpoint(stored.filter(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
