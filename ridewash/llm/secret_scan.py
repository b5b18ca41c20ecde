"""Passwords, keys and tokens in texts: known forms, and strings too random to be words."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_LENGTH = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
KNOWN_FORMS = ("assign", "access", "hex")

# Strings that look random but give nothing away: UUIDs, plain numbers, and words joined by signs.
HARMLESS = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9+=_/-]+",
    r"[a-zA-Z]?[a-z]+([+=_/-]+[a-zA-Z]?[a-z]+)*",
)
SCALE = 1 << 32
SPANS = "array<struct<kind string, start long, end long>>"


@dataclass(frozen=True)
class RandomStrings:
    """Runs of one class of characters, and the entropy in bits from which a window of them counts as random."""

    kind: str
    characters: str
    window: int
    bits: float

    def spans(self, text: str, harmless: re.Pattern) -> Iterator[tuple[int, int]]:
        """(start, end) of each stretch of random windows in the runs of ``text`` that aren't ``harmless``."""
        for run in re.finditer(f"[{self.characters}]{{{self.window},}}", text):
            if not harmless.fullmatch(run[0]):
                yield from ((run.start() + a, run.start() + b) for a, b in self._random(run[0]))

    def _random(self, run: str) -> Iterator[tuple[int, int]]:
        """Stretches of overlapping windows whose Shannon entropy reaches ``bits``.

        A window's entropy is log2(w) - sum(n * log2(n)) / w over the counts n of its characters.  When
        it moves by one place, two counts change, and the sum with them; it is kept in whole numbers, so
        that no error builds up in a long run.
        """
        size = self.window
        parts = [0, *(round(SCALE * n * math.log2(n)) for n in range(1, size + 1))]
        most = SCALE * size * (math.log2(size) - self.bits)
        counts = Counter(run[:size])
        total = sum(parts[n] for n in counts.values())
        start = end = None
        for at in range(len(run) - size + 1):
            if at:
                gone, new = run[at - 1], run[at + size - 1]
                total += parts[counts[gone] - 1] - parts[counts[gone]]
                counts[gone] -= 1
                total += parts[counts[new] + 1] - parts[counts[new]]
                counts[new] += 1
            if total > most:
                continue
            if start is not None and at > end:
                yield start, end
                start = None
            start, end = at if start is None else start, at + size
        if start is not None:
            yield start, end


# Random strings of these lengths nearly always have more entropy, and words of these letters less.
RANDOM = (RandomStrings("random-hex", "0-9A-Fa-f", 24, 3.0), RandomStrings("random-text", "A-Za-z0-9+/_=-", 24, 4.0))


def find_secrets(text_col: str = "text", random: tuple[RandomStrings, ...] = RANDOM, harmless: tuple[str, ...] = HARMLESS) -> Column:
    """The secrets in each text as (kind, start, end), by start; places are in characters, the end exclusive.

    - ``assign``: a word such as ``password`` with a value of six characters or more
    - ``access``: a cloud access key of twenty characters or more
    - ``hex``: 24 or more lower-case hexadecimal digits
    - the kinds of ``random``: strings with windows of high entropy.  They are left out where one of the
      patterns ``harmless`` matches the whole string, and inside other spans.

    A null text counts as empty, which has no secrets.
    """
    allowed = re.compile("|".join(harmless) or r"(?!)")

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([_scan(text, random, allowed) if text else [] for text in texts], dtype=object)

    return find(F.col(text_col))


def _scan(text: str, random: tuple[RandomStrings, ...], harmless: re.Pattern) -> list[dict]:
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)]
    for order, kind in enumerate(random, len(KNOWN_FORMS)):
        # Spans of one kind don't overlap, so the last one that starts before a new one decides.
        known = sorted(found)
        furthest, i = 0, 0
        for start, end in kind.spans(text, harmless):
            while i < len(known) and known[i][0] <= start:
                furthest, i = max(furthest, known[i][2]), i + 1
            if end > furthest:
                found.append((start, order, end))
    names = [*KNOWN_FORMS, *(kind.kind for kind in random)]
    return [{"kind": names[order], "start": start, "end": end} for start, order, end in sorted(found)]
