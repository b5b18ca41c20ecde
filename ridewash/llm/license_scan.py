"""Short licence notices in texts, found also when they are slightly misspelt."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The notices that are searched, in normalised words, and the label of each.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "creative commons attribution": "cc-by",
    "apache license version 2 0": "apache-2.0",
    "licensed under the apache license": "apache-2.0",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "dedicated to the public domain": "public-domain",
}
LETTERS_PER_EDIT = 10
NOT_IN_WORDS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
TO_WORDS = bytes.maketrans(NOT_IN_WORDS, b" " * len(NOT_IN_WORDS))
MATCHES = "n_words long, matches array<struct<phrase string, label string, word long, words long, edits int, similarity double>>"


@dataclass
class Notice:
    """A phrase, its label, the edits allowed in it, and seeds of which one survives them."""

    phrase: str
    label: str

    def __post_init__(self):
        text = self.phrase.encode()
        self.length = len(text)
        self.edits = self.length // LETTERS_PER_EDIT
        cuts = [self.length * k // (self.edits + 1) for k in range(self.edits + 2)]
        self.seeds = [(at, text[at:end]) for at, end in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(b"(?b)(?<![^ ])(?:%b){e<=%d}(?![^ ])" % (regex.escape(text, literal_spaces=True), self.edits))

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, edits) of each place in normalised ``text`` with a space at both ends.

        Every place within the allowed edits holds one seed unchanged, so only the surroundings of
        seeds are matched.
        """
        spans = set()
        for at, seed in self.seeds:
            hit = text.find(seed)
            while hit >= 0:
                start = max(hit - at - self.edits, 0)
                if match := self.pattern.search(text, start, min(hit - at + self.length + self.edits + 1, len(text))):
                    spans.add((*match.span(), sum(match.fuzzy_counts)))
                hit = text.find(seed, hit + 1)
        best = None
        for span in sorted(spans):
            if best and span[0] < best[1]:
                best = min(best, span, key=lambda s: s[2])
                continue
            if best:
                yield best
            best = span
        if best:
            yield best


def find_notices(text_col: str = "text", notices: dict[str, str] | None = None) -> Column:
    """A struct (n_words, matches) for each text.

    A-Z are lower-cased, and words are runs of digits, letters and non-ASCII characters.  A match is
    a notice whose words stand consecutively, with at most one edit for every ten letters: its
    phrase and label, its first word (from 0) and number of words, the edits, and the share of
    letters without an edit.  A null text counts as empty.
    """
    searched = [Notice(phrase, label) for phrase, label in (notices or NOTICES).items()]

    @F.pandas_udf(MATCHES)
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_scan(text, searched) for text in texts], columns=["n_words", "matches"])

    return find(F.col(text_col))


def _scan(text: str | None, notices: list[Notice]) -> tuple[int, list[dict]]:
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(TO_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    found = [(notice, *match) for notice in notices for match in notice.find(joined)]
    if not found:
        return len(words), []
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    first, beyond = np.searchsorted(spaces, [[start, end] for _, start, end, _ in found]).T.tolist()
    return len(words), [
        {"phrase": notice.phrase, "label": notice.label, "word": word - 1, "words": last - word + 1, "edits": edits, "similarity": 1 - edits / notice.length}
        for (notice, _, _, edits), word, last in zip(found, first, beyond)
    ]
