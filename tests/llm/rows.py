"""Small tables of invented documents, with odd rows and columns that clash with inner names."""

from pyspark.sql import functions as F

CLASHING = ["row", "name", "print", "root", "component_id", "kept", "content", "ids", "label", "shard", "_group", "level", "found"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

WORDS = "the quick brown fox jumps over a lazy dog while many small birds sing in old trees near our quiet river bank".split()


def sentence(start: int, length: int, step: int = 1) -> str:
    return " ".join(WORDS[(start + i * step * (1 + i // len(WORDS))) % len(WORDS)] for i in range(length))


# Invented texts: nulls, empties, white space only, copies, near copies, long ones, rare characters.
TEXTS = [
    (1, sentence(0, 40)),
    (2, sentence(0, 40).replace(" ", "\n", 3)),
    (3, "  " + sentence(0, 40) + " \t"),
    (4, sentence(0, 40) + " extra"),
    (5, None),
    (6, ""),
    (7, " \n\t\x0b\x0c\r "),
    (8, sentence(3, 900, 7)),
    (9, sentence(3, 900, 7) + " tail"),
    (10, "ΑΣ İstanbul çá ﬁ 漢字かな交じり文 😀😀 \x1c \xa0   1234567 it's we'll DON'T"),
    (11, "x" * 3000 + " " + "ab" * 700),
    (12, "one two three"),
    (13, "ONE  two three"),
    (14, "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>"),
    (14, "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>"),
    (None, "one two three"),
    (15, "ends with a null byte \x00 and �"),
]


def documents(spark, rows=None):
    """A table of ``rows`` (doc_id, text), by default ``TEXTS``, with clashing columns."""
    rows = TEXTS if rows is None else rows
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    return docs.withColumns({name: F.lit("clash") for name in CLASHING})


def components(n, linked):
    """The smallest position reachable from each of ``n`` positions, by trying all pairs."""
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(n)]
