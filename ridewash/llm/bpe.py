"""BPE encoding and decoding, with a segment tree over the ranks of adjacent pairs."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridewash.llm.packing import byte_characters

CHUNKS = re.compile(r"[^ \t\n\r\f\v]+")
CHUNKS_HELD = 500_000
TEXTS_AT_ONCE = 256
# Latin letters, whose case and kind no Unicode version changes.
LATIN_END = "\u0370"
SYMBOLS_AT_ONCE = 1 << 18
# From this width on, all equal pairs of a word are merged at once.
WIDE = 128
NONE = np.iinfo(np.int64).max


class SegmentTreeBpe:
    """Merges symbols by rank, in all words of a batch at once.

    The leaves of a word's tree hold the ranks of its adjacent pairs, so that its root is the lowest
    rank, the leftmost one if there are several.  A merge changes three leaves and what is above
    them; a word is done when its root holds no rank.

    In a long word, all pairs of the lowest rank are merged together, from left to right.  That gives
    the same tokens, since a merge makes only pairs of higher ranks.
    """

    def __init__(self, vocab: dict[str, int], merges: list[list[str] | str], suffix: str):
        self.size = max(vocab.values(), default=0) + 1
        self.first = np.full(0x200, -1, np.int64)
        self.final = np.full(0x200, -1, np.int64)
        for code in range(0x200):
            self.first[code] = vocab.get(chr(code), -1)
            self.final[code] = vocab.get(chr(code) + suffix, -1)
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        made = dict(zip(self.merged.tolist(), range(len(pairs))))
        if any(max(made.get(vocab[a], -1), made.get(vocab[b], -1)) >= rank for rank, (a, b) in enumerate(pairs)):
            raise ValueError("a merge comes before those that make its parts")
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of]

    def _leaf(self, a: np.ndarray, b: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """The rank of each pair of symbols with its place, which decides between equal ranks."""
        wanted = a * self.size + b
        found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[found] == wanted, self.rank_of[found] * width + at, NONE)

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each non-empty word of byte-level characters, 32 bits each."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        result = [b""] * len(words)
        widths = np.int64(1) << np.ceil(np.log2(lengths)).astype(np.int64)
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            step = max(1, SYMBOLS_AT_ONCE // width)
            for i in range(0, len(rows), step):
                some = rows[i : i + step]
                symbols, held = self._merge([words[r] for r in some], lengths[some], width)
                ends = (4 * np.cumsum(held.sum(axis=1))).tolist()
                ids = symbols[held].astype("<i4").tobytes()
                for r, start, end in zip(some.tolist(), [0, *ends], ends):
                    result[r] = ids[start:end]
        return result

    def _merge(self, words: list[str], lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that are left of each word, and where they stand."""
        n, places = len(words), np.arange(width)
        held = places < lengths[:, None]
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = np.zeros((n, width + 1), np.int64)
        symbols[:, :width][held] = self.first[codes]
        symbols[np.arange(n), lengths - 1] = self.final[codes[np.cumsum(lengths) - 1]]
        tree = np.full((n, 2 * width), NONE)
        pair = places < lengths[:, None] - 1
        row, at = np.nonzero(pair)
        tree[row, width + at] = self._leaf(symbols[row, at], symbols[row, at + 1], at, width)
        for start in (width >> level for level in range(1, width.bit_length())):
            tree[:, start : 2 * start] = tree[:, 2 * start : 4 * start].reshape(n, start, 2).min(axis=2)
        # Neighbours of each place; ``width`` and -1 stand for none.
        after = np.tile(np.arange(1, width + 2), (n, 1))
        after[np.arange(n), lengths - 1] = width
        before = np.tile(np.arange(-1, width), (n, 1))

        def put(rows: np.ndarray, at: np.ndarray, leaf: np.ndarray | int) -> None:
            node = width + at
            tree[rows, node] = leaf
            while width > 1 and node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] < NONE) if width > 1 else np.zeros(0, np.int64)
        while len(rows):
            words, (rank, at) = rows, np.divmod(tree[rows, 1], width)
            if width >= WIDE:
                rows, rank, at = self._equal_pairs(tree, rows, rank, after)
            gone = after[rows, at]
            then = after[rows, gone]
            symbols[rows, at] = self.merged[rank]
            held[rows, gone] = False
            after[rows, at] = then
            before[rows, then] = at
            ahead = before[rows, at]
            put(rows, gone, NONE)
            put(rows, at, np.where(then < width, self._leaf(symbols[rows, at], symbols[rows, then], at, width), NONE))
            if (some := ahead >= 0).any():
                put(rows[some], ahead[some], self._leaf(symbols[rows[some], ahead[some]], symbols[rows[some], at[some]], ahead[some], width))
            rows = words[tree[words, 1] < NONE]
        return symbols[:, :width], held

    @staticmethod
    def _equal_pairs(tree: np.ndarray, rows: np.ndarray, rank: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, rank, place) of all pairs with the lowest rank of their word, without those that overlap one to their left."""
        width, node = tree.shape[1] // 2, np.ones(len(rows), np.int64)
        while node[0] < width:
            rows, rank, node = np.tile(rows, 2), np.tile(rank, 2), np.concatenate([2 * node, 2 * node + 1])
            lowest = tree[rows, node] // width == rank
            rows, rank, node = rows[lowest], rank[lowest], node[lowest]
        order = np.lexsort((node, rows))
        rows, rank, at = rows[order], rank[order], node[order] - width
        # In a run of equal symbols, every other pair is merged.
        starts = np.ones(len(rows), bool)
        starts[1:] = (rows[1:] != rows[:-1]) | (after[rows[:-1], at[:-1]] != at[1:])
        places = np.arange(len(rows))
        taken = (places - places[starts][np.cumsum(starts) - 1]) % 2 == 0
        return rows[taken], rank[taken], at[taken]


class WordBpeTokenizer:
    """A tokenizer whose words never cross white space, from the JSON text of its file.

    Normalising and splitting are those of the file; merging is the segment tree's.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model, normal = parsed["model"], (parsed["normalizer"] or {}).get("normalizers", [])
        splits = (parsed["pre_tokenizer"] or {}).get("pretokenizers", [])
        kinds = [step["type"] for step in [*normal, *splits]]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or parsed["decoder"]:
            raise ValueError("not a BPE tokenizer of lower-case words without white space")
        self.library = Tokenizer.from_str(spec)
        self.words = regex.compile(splits[0]["pattern"]["Regex"])
        self.byte_level = {byte: char for char, byte in byte_characters().items()}
        self.bpe = SegmentTreeBpe(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.special_texts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: token for token, i in (model["vocab"] | self.special).items()}
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text.  Chunks between white space are encoded once while remembered."""
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            some = [CHUNKS.findall(text) for text in texts[i : i + TEXTS_AT_ONCE]]
            found = set().union(*some)
            new = list(found - self.known.keys())
            if len(self.known) + len(new) > CHUNKS_HELD:
                self.known, new = {}, list(found)
            self._learn(new)
            for chunks in some:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), "<i4")

    def _learn(self, chunks: list[str]) -> None:
        latin = [chunk for chunk in chunks if chunk.isascii() or max(chunk) < LATIN_END]
        rare = set(chunks).difference(latin)
        rare.update(chunk for chunk in latin if "<|" in chunk)
        latin = [chunk for chunk in latin if chunk not in rare] if rare else latin
        lines = unicodedata.normalize("NFC", "\n".join(latin)).lower().split("\n")
        words = dict(zip(latin, map(self.words.findall, lines)))
        distinct = list(set().union(*words.values()))
        ids = dict(zip(distinct, self.bpe.encode([w.encode().decode("latin-1").translate(self.byte_level) for w in distinct])))
        self.known.update((chunk, b"".join(map(ids.__getitem__, own))) for chunk, own in words.items())
        self.known.update((chunk, self._encode_rare(chunk)) for chunk in rare)

    def _encode_rare(self, chunk: str) -> bytes:
        """The ids of a chunk with special tokens or other scripts, split by the library itself."""
        ids = []
        for text in self.special_texts.split(chunk) if self.special else [chunk]:
            if text in self.special:
                ids.append(self.special[text].to_bytes(4, "little"))
            elif text:
                split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
                ids += self.bpe.encode([word for word, _ in split])
        return b"".join(ids)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, special ones included, joined by spaces; unknown ids are left out."""
        return " ".join(filter(None, map(self.tokens.get, ids.tolist())))


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs``: its token ids, and the text that they give.

    ``tokenizer`` is the JSON text of the tokenizer's file.  A null text counts as empty; repeated rows
    are returned as often as they occur.  Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = WordBpeTokenizer(shared.value)
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.iloc[i : i + TEXTS_AT_ONCE]
                ids = list(bpe.encode(some["text"].tolist()))
                yield pd.DataFrame({"doc_id": some["doc_id"].astype("Int64").array, "ids": ids, "decoded": list(map(bpe.decode, ids))})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(run, "doc_id long, ids array<int>, decoded string")


def decode(docs: DataFrame, tokenizer: str, ids_col: str = "ids") -> Column:
    """The text of each stored array of token ids; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = WordBpeTokenizer(shared.value)
        for arrays in batches:
            yield pd.Series([None if ids is None else bpe.decode(ids) for ids in arrays], dtype=object)

    return text(F.col(ids_col))
