"""How the tokens of two tokenizers correspond: overlaps, common cuts, and the usual partner of each token."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewash.llm.packing import LongTextEncoder
from ridewash.session import stored

CHARACTERS_AT_ONCE = 1_000_000
PAIRS_AT_ONCE = 8_000_000
# The pairs in most documents, whose counts every task holds; the others are joined.
FREQUENT_PAIRS = 500_000
ID_BITS = 16
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


class PlainByteLevel(LongTextEncoder):
    """A byte-level tokenizer that takes the strings of special tokens as ordinary text."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        self.special = ()
        self.pieces = token_table({i: self.words.decode_single_token_bytes(i) for i in range(self.words.n_vocab)})

    def _words(self, text: str) -> np.ndarray:
        return self.words.encode_to_numpy(text, disallowed_special=())

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encode(" " + text).astype(np.int64) for text in texts]


class Pieces:
    """A sentencepiece tokenizer, which itself puts a space before every text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = token_table({i: self._bytes(i) for i in range(self.model.get_piece_size())})

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


def token_table(pieces: dict[int, bytes]) -> np.ndarray:
    """The bytes of each token, by id."""
    if max(pieces) >> ID_BITS:
        raise ValueError(f"token ids must be under {1 << ID_BITS}")
    table = np.full(max(pieces) + 1, b"", object)
    table[list(pieces)] = list(pieces.values())
    return table


class Aligner:
    """Aligns the tokens that a byte-level tokenizer (A) and a sentencepiece one (B) give for the same texts."""

    def __init__(self, vocabulary: str, model: bytes):
        self.sides = PlainByteLevel(vocabulary), Pieces(model)
        self.lengths = [np.fromiter(map(len, side.pieces), np.int64, len(side.pieces)) for side in self.sides]
        # Each id as text with the sign that follows it: the next token, the other side, or the next group.
        self.names = [np.array([[f"{i}{sign}" for i in range(len(side.pieces))] for sign in signs], object) for side, signs in zip(self.sides, (",|", ",;"))]

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """(tokens of A, tokens of B, groups, groups as text, links) of each text."""
        ids = [side.encode_all(texts) for side in self.sides]
        for i, text in enumerate(texts):
            whole = (" " + text).encode()
            if not text or any(b"".join(side.pieces[own[i]].tolist()) != whole for side, own in zip(self.sides, ids)):
                ids[0][i] = ids[1][i] = np.zeros(0, np.int64)
        tokens = [self._tokens(own, lengths) for own, lengths in zip(ids, self.lengths)]
        a, b = tokens
        # Each start falls into one token of the other side; a start that both share counts once.
        of_a = pd.merge_asof(a[["start", "doc"]], b[["start", "doc", "id"]], on="start", by="doc")
        of_b = pd.merge_asof(b[["start", "doc", "id"]], a[["start", "doc", "id"]].assign(other=a["start"]), on="start", by="doc", suffixes=("", "_a"))
        of_b = of_b[of_b["other"] != of_b["start"]]
        links = np.concatenate([a["id"].to_numpy() << ID_BITS | of_a["id"].to_numpy(np.int64), of_b["id_a"].to_numpy(np.int64) << ID_BITS | of_b["id"].to_numpy()])
        owner = np.concatenate([a["doc"], of_b["doc"]])
        links = links[np.lexsort((links, owner))].astype("<u4")
        cuts = np.intersect1d(a["end"], b["end"], assume_unique=True)
        written = self._written(a, b, cuts)
        count = lambda docs: np.bincount(docs, minlength=len(texts)).tolist()
        n_a, n_b, n_links = count(a["doc"]), count(b["doc"]), count(owner)
        n_groups = count(a["doc"].to_numpy()[np.searchsorted(a["end"], cuts)])
        token = link = 0
        for i in range(len(texts)):
            groups = "".join(written[token : token + n_a[i] + n_b[i]])[:-1]
            yield n_a[i], n_b[i], n_groups[i], groups, links[link : link + n_links[i]].tobytes()
            token, link = token + n_a[i] + n_b[i], link + n_links[i]

    def _tokens(self, ids: list[np.ndarray], lengths: np.ndarray) -> pd.DataFrame:
        """The tokens of all texts in a row, with the bytes before them and up to their end."""
        flat = np.concatenate([np.zeros(0, np.int64), *ids])
        end = np.cumsum(lengths[flat])
        return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(own) for own in ids]), "start": end - lengths[flat], "end": end, "id": flat})

    def _written(self, a: pd.DataFrame, b: pd.DataFrame, cuts: np.ndarray) -> list[str]:
        """The ids of every group as text: those of A, then those of B."""
        result = np.empty(len(a) + len(b), object)
        last = [np.searchsorted(side["end"], cuts) for side in (a, b)]
        for own, other, names, after in ((a, last[1], self.names[0], False), (b, last[0], self.names[1], True)):
            group = np.searchsorted(cuts, own["end"])
            # Tokens of the other side in earlier groups, or for B up to and with this one.
            before = np.concatenate([[0], other + 1])[group + after]
            at_cut = (cuts[group] == own["end"]).astype(np.int64)
            result[np.arange(len(own)) + before] = names[at_cut, own["id"]]
        return result.tolist()


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a sentencepiece model (B) align in every row of ``docs``.

    ``vocabulary`` is the JSON text of A's file, ``model`` the content of B's.  Both encode a space and the text, without special tokens.
    One row for each text: doc_id, n_a, n_b, n_groups, ``groups`` and ``links``.  Groups lie between the
    places where tokens of both sides end, and read ``a1,a2|b1;a3|b2,b3``.  Links are the pairs of tokens
    that overlap, each as an unsigned 32-bit number: A's id in the upper half, B's in the lower.

    Texts that are null or empty, or that the tokens don't give back byte for byte, have no tokens.
    Repeated rows are returned as often as they occur.  Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            part = batch["text"].str.len().cumsum() // CHARACTERS_AT_ONCE
            for _, some in batch.groupby(part.to_numpy(), sort=False):
                rows = pd.DataFrame(aligner.align(some["text"].tolist()), columns=["n_a", "n_b", "n_groups", "groups", "links"])
                rows.insert(0, "doc_id", some["doc_id"].astype("Int64").array)
                yield rows

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, docs, best): in how many rows of ``aligned`` each pair of ids is linked, and whether that is A's most.

    Each task first adds up the pairs of its own texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for links in batch["links"]:
                held.append(np.unique(np.frombuffer(links, "<u4")))
                size += len(held[-1])
                if size > PAIRS_AT_ONCE:
                    yield added(held)
                    held, size = [], 0
        yield added(held)

    def added(held: list[np.ndarray]) -> pd.DataFrame:
        pairs, docs = np.unique(np.concatenate([np.zeros(0, "<u4"), *held]), return_counts=True)
        return pd.DataFrame({"pair": pairs.astype(np.int64), "docs": docs})

    counts = aligned.select("links").mapInPandas(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return counts.select("pair", "docs", (F.col("docs") == most).alias("best"))


def score_links(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` with its links weighed by how usual they are in the whole of it.

    Added are n_links, n_best (links to the partner that A's token has in most texts, ties included) and
    count_sum (the number of texts with the same pair, summed over the links); ``links`` goes.  The
    ``frequent`` most common pairs are looked up in every task.  All others are joined, where no pair is
    common enough to hold up a task.
    """
    spark = aligned.sparkSession
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(pair_counts(aligned), "pair-counts")
    table = counts.orderBy(F.desc("docs"), "pair").limit(frequent).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast([table[name].to_numpy() for name in ("pair", "docs", "best")])

    @F.pandas_udf("n_links long, n_best long, count_sum long, rare array<long>")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs, docs, best = shared.value
        for batch in batches:
            yield pd.DataFrame([weighed(np.frombuffer(links, "<u4"), pairs, docs, best) for links in batch], columns=["n_links", "n_best", "count_sum", "rare"])

    def weighed(links: np.ndarray, pairs: np.ndarray, docs: np.ndarray, best: np.ndarray) -> tuple[int, int, int, np.ndarray]:
        if not len(pairs):
            return len(links), 0, 0, links.astype(np.int64)
        at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
        known = pairs[at] == links
        return len(links), int(best[at[known]].sum()), int(docs[at[known]].sum()), links[~known].astype(np.int64)

    found = stored(aligned.select("*", weigh("links").alias("weighed")).drop("links"), "weighed-links")
    rare = found.select("row", F.explode("weighed.rare").alias("pair")).join(counts, "pair")
    rare = rare.groupBy("row").agg(F.count_if("best").alias("rare_best"), F.sum("docs").alias("rare_sum"))
    both = lambda known, other: (F.col(f"weighed.{known}") + F.coalesce(other, F.lit(0))).alias(known)
    kept = [c for c in found.columns if c not in ("row", "weighed")]
    return found.join(rare, "row", "left").select(*kept, "weighed.n_links", both("n_best", "rare_best"), both("count_sum", "rare_sum"))
