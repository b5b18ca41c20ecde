"""Interpolated Kneser-Ney character models, one column per class.

Words are the unit of text: each is padded at the front, closed by an end mark and read
character by character, so a document's log-likelihood is the sum over its n-grams.  Spark counts the
n-grams of the whole corpus and computes their probabilities.  The most frequent ones go to every task
as sorted hash arrays that numpy searches for many words at once; all others are joined.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewash.session import stored

WORD_CHARACTERS = re.compile(r"[^\W\d_]+")
LETTERS = regex.compile(r"\p{L}+")
START, END = "\x02", "\x03"
DISCOUNT = 0.75
UNSEEN_CHARACTER = 1 / 0x110000
CHUNKS_HELD = 500_000
TEXTS_AT_ONCE = 256
GRAMS_SCHEMA = "label string, gram string, n long"


def letter_runs(text: str) -> list[str]:
    """The runs of letters in ``text``; fractions, small digits and the like aren't letters."""
    found = WORD_CHARACTERS.findall(text)
    if text.isascii() or all(map(str.isalpha, found)):
        return found
    return LETTERS.findall(text)


def gram_counts(texts: DataFrame, order: int) -> DataFrame:
    """How often each character n-gram of length ``order`` occurs per label.

    ``texts`` has the columns ``label`` (string) and ``text``; every row counts in full.  Each task
    first adds up its own distinct words, so a frequent word or label sends few rows.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                seen[label].update(text.split())
            if sum(map(len, seen.values())) > CHUNKS_HELD:
                yield _grams(seen, order)
                seen.clear()
        yield _grams(seen, order)

    return (
        texts.select(F.col("label").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInPandas(count, GRAMS_SCHEMA)
        .groupBy("label", "gram")
        .agg(F.sum("n").alias("n"))
    )


def _grams(seen: dict[str, Counter], order: int) -> pd.DataFrame:
    rows: list[tuple[str, str, int]] = []
    for label, chunks in seen.items():
        grams: Counter = Counter()
        for chunk, n in chunks.items():
            for word in letter_runs(chunk.lower()):
                padded = START * (order - 1) + word + END
                for i in range(len(word) + 1):
                    grams[padded[i : i + order]] += n
        rows += [(label, gram, n) for gram, n in grams.items()]
    return pd.DataFrame(rows, columns=["label", "gram", "n"])


def gram_probabilities(counts: DataFrame, columns: list[list[str]]) -> DataFrame:
    """(gram, n, logs) for every n-gram in ``counts``: its occurrences, and by column log P(last character | those before it).

    Each column learns from the counts of some labels.  A shorter n-gram counts once for each different
    character seen before it.  The shortest are done first, and every longer one adds to what its ending
    has, so each step is one join, and the rows with equal first characters are never more than there are
    characters.
    """
    names = [f"c{i}" for i in range(len(columns))]
    held = lambda labels: F.sum(F.when(F.col("label").isin(*labels), F.col("n")).otherwise(0)).cast("double")
    levels = [stored(counts.groupBy("gram").agg(F.sum("n").alias("n"), *[held(labels).alias(name) for labels, name in zip(columns, names)]), "grams")]
    ending = F.expr("substring(gram, 2)")
    for _ in range(counts.select(F.max(F.length("gram"))).first()[0] - 1):
        kinds = [F.count_if(F.col(name) > 0).cast("double").alias(name) for name in names]
        levels.append(stored(levels[-1].groupBy(ending.alias("gram")).agg(F.sum("n").alias("n"), *kinds), "grams"))
    shorter = None
    for grams in reversed(levels):
        start = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))
        sums = {f"total_{name}": F.sum(name).over(start) for name in names} | {f"kinds_{name}": F.sum(F.signum(name)).over(start) for name in names}
        grams = grams.withColumns(sums)
        if shorter is not None:
            grams = grams.join(shorter.select(F.col("gram").alias("ending"), *[F.col(f"p_{name}").alias(f"lower_{name}") for name in names]), ending == F.col("ending"))
        shorter = stored(grams.select("gram", "n", *[_smoothed(name, F.lit(UNSEEN_CHARACTER) if shorter is None else F.col(f"lower_{name}")) for name in names]), "gram-probabilities")
    return shorter.select("gram", "n", F.array(*[F.log(f"p_{name}") for name in names]).alias("logs"))


def _smoothed(name: str, lower: Column) -> Column:
    """What a count keeps above the discount, as a share, and its part of what the discounts leave to shorter n-grams."""
    total = F.col(f"total_{name}")
    share = (F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"kinds_{name}") * lower) / total
    return F.when(total > 0, share).otherwise(lower).alias(f"p_{name}")


def _hash(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of character codes."""
    h = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        h = (h ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class GramTable:
    """The logarithms of the most frequent n-grams, found by their hashes in one sorted array."""

    def __init__(self, grams: list[str], logs: np.ndarray, order: int):
        keys = _hash(_codes("".join(grams)).reshape(-1, order))
        by_key = np.argsort(keys)
        self.keys, self.logs, self.order = keys[by_key], logs[by_key], order

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, dict[int, list[str]]]:
        """The log-likelihood of each lower-case word by column, and the n-grams of words that the table lacks."""
        if not words:
            return np.zeros((0, self.logs.shape[1])), {}
        padded = [START * (self.order - 1) + word + END for word in words]
        codes = _codes("".join(padded))
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.cumsum(lengths + self.order - 1) - (lengths + self.order - 1)
        firsts = np.cumsum(lengths) - lengths
        rows = np.arange(lengths.sum()) + np.repeat(starts - firsts, lengths)
        wanted = _hash(np.lib.stride_tricks.sliding_window_view(codes, self.order)[rows])
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        known = self.keys[at] == wanted
        rare: dict[int, list[str]] = defaultdict(list)
        for place in np.flatnonzero(~known).tolist():
            word = int(np.searchsorted(firsts, place, "right")) - 1
            rare[word].append(padded[word][place - firsts[word] :][: self.order])
        return np.add.reduceat(np.where(known[:, None], self.logs[at], 0.0), firsts, axis=0), rare


class ChunkScores:
    """Scores of the white-space separated chunks of texts, each scored once while it is remembered.

    The row of a chunk holds the log-likelihoods of its words by column, then its number of
    characters with an end mark for each word.
    """

    def __init__(self, table: GramTable):
        self.table = table
        self.index: dict[str, int] = {}
        self.rare: dict[str, list[str]] = {}
        self.rows = np.zeros((0, table.logs.shape[1] + 1))

    def of(self, texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
        """For each text, the sum of its chunks' rows, and its n-grams that the table lacks."""
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            some = [text.split() for text in texts[i : i + TEXTS_AT_ONCE]]
            found = set().union(*some)
            new = list(found - self.index.keys())
            if len(self.index) + len(new) > CHUNKS_HELD:
                self.index, self.rare, new = {}, {}, list(found)
            self._learn(new)
            for chunks in some:
                rows = self.rows[np.fromiter(map(self.index.__getitem__, chunks), np.int64, len(chunks))]
                yield rows.sum(axis=0), [gram for chunk in chunks if chunk in self.rare for gram in self.rare[chunk]] if self.rare else []

    def _learn(self, chunks: list[str]) -> None:
        start, end = len(self.index), len(self.index) + len(chunks)
        if end > len(self.rows):
            self.rows = np.concatenate([self.rows[:start], np.zeros((max(end, 2 * start) - start, self.rows.shape[1]))])
        words = [letter_runs(chunk.lower()) for chunk in chunks]
        place = {word: i for i, word in enumerate(dict.fromkeys(word for found in words for word in found))}
        sums, rare = self.table.word_scores(list(place))
        scores = np.column_stack([sums, np.fromiter(map(len, place), np.float64, len(place)) + 1])
        flat = np.fromiter((place[word] for found in words for word in found), np.int64)
        owner = np.repeat(np.arange(len(chunks)), [len(found) for found in words])
        self.rows[start:end] = np.stack([np.bincount(owner, column, len(chunks)) for column in scores[flat].T], axis=1)
        self.index.update(zip(chunks, range(start, end)))
        if rare:
            lacking = {chunk: [gram for word in found for gram in rare.get(place[word], ())] for chunk, found in zip(chunks, words)}
            self.rare.update((chunk, grams) for chunk, grams in lacking.items() if grams)
