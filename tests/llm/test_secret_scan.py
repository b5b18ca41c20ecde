"""Secrets in texts.  All passwords, keys and tokens here are made up for the tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from ridewash.llm.queries import read_documents, secrets_in_documents
from ridewash.llm.secret_scan import HARMLESS, KNOWN_FORMS, RANDOM, find_secrets
from tests.llm.rows import documents


def scan(spark, rows):
    found = documents(spark, rows).select("doc_id", find_secrets().alias("f")).collect()
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.f] for r in found}


def test_known_forms(spark):
    hexa = "0123456789abcdef" * 2
    rows = [
        (1, "Password: 'hunter22' and token=abc"),
        (2, 'é😀 "API_KEY" = "a.b-c_d=" apikey==12345'),
        (3, "AKIA" + "Q7" * 8 + " AKIA" + "Q7" * 7 + "Q"),
        (4, hexa + hexa.upper() + " " + hexa[:23]),
        (5, None),
        (6, ""),
        (7, "paſſword=secrets"),
    ]
    found = scan(spark, rows)
    assert found[1] == [("assign", 0, 19)]
    assert found[2] == [("assign", 4, 24), ("assign", 26, 39)]
    assert found[3] == [("access", 0, 20)]
    assert found[4] == [("hex", 0, 42), ("random-hex", 0, 64)]
    assert found[5] == found[6] == found[7] == []


def test_random_strings_are_told_from_words(spark):
    draw = random.Random(3)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(200)]
    words = ["Donaudampfschifffahrtsgesellschaftskapitaen", "path/to/some-long_file/name-of-a-module", "8" * 40, "x" * 3000, "123e4567-e89b-42d3-a456-426614174000", "31415926535897932384626433832795"]
    found = scan(spark, [(i, f"see {w}.") for i, w in enumerate([*words, *keys])])
    # Long numbers are hexadecimal digits too.
    assert all(kind == "hex" for i in range(len(words)) for kind, _, _ in found[i])
    assert sum(any(s[0] == "random-text" for s in found[len(words) + i]) for i in range(200)) >= 195


def entropy(text):
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def test_windows_match_their_entropy(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices("0123456789abcdefXYZ", weights=[1 + (i // 100) % 3 * k for k in range(19)], k=1)[0] for i in range(900)) for _ in range(20)]
    harmless = re.compile("|".join(HARMLESS))
    for text in texts:
        for kind in RANDOM:
            marked = set()
            for run in re.finditer(f"[{kind.characters}]+", text):
                for at in range(run.start(), run.end() - kind.window + 1):
                    if not harmless.fullmatch(run[0]) and entropy(text[at : at + kind.window]) >= kind.bits:
                        marked.update(range(at, at + kind.window))
            spans = list(kind.spans(text, harmless))
            assert {i for a, b in spans for i in range(a, b)} == marked and all(a < b for a, b in spans)


def test_a_million_characters_without_a_space(spark):
    draw = random.Random(5)
    found = scan(spark, [(1, "".join(draw.choices(string.ascii_letters + string.digits, k=1_200_000)))])
    assert sum(end - start for _, start, end in found[1]) > 1_000_000


def test_known_forms_of_all_documents(spark, sf001, odd):
    """Each pattern as it is described, matched without a bound on its length."""
    patterns = [r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "(AKIA[A-Z0-9]+)", "([0-9a-f]+)"]
    least = [6, 20, 24]
    for folder in (sf001, odd):
        texts = {r.doc_id: r.text or "" for r in read_documents(spark, folder).select("doc_id", "text").collect()}
        for row in secrets_in_documents(spark, folder).collect():
            spans = [(m.start(), i, m.end()) for i, p in enumerate(patterns) for m in re.finditer(p, texts[row.doc_id]) if len(m[1]) >= least[i]]
            assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == i for s in spans) for i in range(3)]
            joined = ",".join(f"{KNOWN_FORMS[i]}:{a}:{b}" for a, i, b in sorted(spans))
            assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
            assert set(joined.split(",")) - {""} <= set(row.spans.split(","))


def test_no_rows(spark):
    assert documents(spark, []).select(find_secrets().alias("f")).count() == 0
    assert documents(spark, [(1, "a")]).select(F.size(find_secrets())).first()[0] == 0
