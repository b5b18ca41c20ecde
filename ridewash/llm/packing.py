"""Training sequences without padding: documents split into pieces of power-of-two length."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LENGTH = 2048
TEXTS_AT_ONCE = 64
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
# The split pattern of byte-level BPE vocabularies of this kind.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as that pattern sees it, in runs too long for its look-ahead: the matcher gives up at about a million.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoder(vocabulary: str, pattern: str = WORDS) -> tiktoken.Encoding:
    """An encoder for the JSON text of a byte-level BPE tokenizer; its ids must be merge ranks."""
    spec, byte = json.loads(vocabulary), byte_characters()
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [spec["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or merged != sorted(merged):
        raise ValueError("not a plain byte-level BPE vocabulary ordered by merge rank")
    return tiktoken.Encoding("byte_level", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


class LongTextEncoder:
    """Token ids of a byte-level vocabulary for texts with white-space runs of any length."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self.words = byte_level_encoder(vocabulary)
        self.special = tuple(self.words.special_tokens_set)

    @cached_property
    def spaces(self) -> tiktoken.Encoding:
        return byte_level_encoder(self.vocabulary, r"\s+")

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; special tokens in it are encoded as such.

        The split pattern makes one piece of a white-space run, without its last character if a word
        follows.  Long runs are cut out at just these places and encoded on their own.
        """
        parts, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(self.special, end):
                end -= 1
            parts += [self._words(text[start : run.start()]), self.spaces.encode_to_numpy(text[run.start() : end])]
            start = end
        return np.concatenate([*parts, self._words(text[start:])])

    def _words(self, text: str) -> np.ndarray:
        return self.words.encode_to_numpy(text, allowed_special="all")


def piece_lengths(tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Powers of two, longest first, that add up to ``tokens``; none is over ``max_length``."""
    whole, rest = divmod(tokens, max_length)
    return [max_length] * whole + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, max_length: int = MAX_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids, closed by ``end_id``, as pieces of power-of-two length.

    Each piece is a training sequence of its own: no sequence crosses documents, and none is
    padded.  Sequences of one length form a bucket, from which batches are drawn.  One row for each
    piece: doc_id, start (the document's ids before it), length, doc_tokens, ids (unsigned 32-bit,
    little-endian), sequence_id, offset (always 0) and bucket (the length).

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer and ``max_length`` a power of two.
    A null text counts as empty, and special tokens inside texts are encoded as such.  Repeated rows
    are packed as often as they occur.  Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = LongTextEncoder(shared.value)
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.iloc[i : i + TEXTS_AT_ONCE]
                rows = [(doc, *piece) for doc, text in zip(some["doc_id"], some["text"]) for piece in _pieces(encoder, text, end_id, max_length)]
                pieces = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])
                yield pieces.astype({"doc_id": "Int64"})

    pieces = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(split, PIECES)
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.col("length").alias("bucket"))


def _pieces(encoder: LongTextEncoder, text: str, end_id: int, max_length: int) -> Iterator[tuple[int, int, int, bytes]]:
    ids = np.append(encoder.encode(text), end_id).astype("<u4")
    start = 0
    for length in piece_lengths(len(ids), max_length):
        yield start, length, len(ids), ids[start : start + length].tobytes()
        start += length


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences as one folder of Parquet files per length."""
    pieces.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
