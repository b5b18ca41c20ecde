"""Alignment of two tokenizers against their libraries and a comparison of all pairs of tokens."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ridewash.llm.alignment import align_tokens, score_links
from ridewash.llm.packing import byte_characters
from ridewash.llm.queries import aligned_documents, read_documents, tokenizer_path, tokenizer_text
from tests.llm.rows import TEXTS, documents


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


def spans(pieces):
    end, found = 0, []
    for i, piece in pieces:
        found.append((i, end, end + len(piece)))
        end += len(piece)
    return found, b"".join(piece for _, piece in pieces)


def aligned(text, libraries):
    """(tokens of A, tokens of B, groups, links) of a text."""
    a, b = libraries
    if not text:
        return [], [], [], []
    byte = byte_characters()
    ids = a.encode(" " + text, add_special_tokens=False)
    left, joined_a = spans([(i, bytes(byte[c] for c in a.id_to_token(i))) for i in ids.ids])
    as_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    right, joined_b = spans([(i, as_bytes(i)) for i in b.encode(text)])
    if {joined_a, joined_b} != {(" " + text).encode()}:
        return [], [], [], []
    cuts = sorted({end for *_, end in left} & {end for *_, end in right})
    inside = lambda tokens, low, high: ",".join(str(i) for i, start, end in tokens if low <= start and end <= high)
    groups = [f"{inside(left, low, high)}|{inside(right, low, high)}" for low, high in zip([0, *cuts], cuts)]
    return left, right, groups, [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e]


def expected(rows, libraries):
    found = [(doc, *aligned(text, libraries)) for doc, text in rows]
    docs = Counter(pair for *_, links in found for pair in set(links))
    most = Counter()
    for (i, _), n in docs.items():
        most[i] = max(most[i], n)
    return [
        (doc, len(a), len(b), len(groups), len(links), sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links), ";".join(groups))
        for doc, a, b, groups, links in found
    ]


@pytest.mark.parametrize("frequent", [0, 50, 500_000])
def test_alignment_matches_all_pairs_of_tokens(spark, libraries, frequent):
    rows = [*TEXTS, (20, "▁ a"), (21, "  two  spaces \n\n  x\t\ty "), (22, "naïve café 😀\u0000x")]
    rows = [(doc, text and text[:2500]) for doc, text in rows]
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        found = align_tokens(documents(spark, rows), tokenizer_text("byte_bpe_50k.json"), file.read())
    found = score_links(found, frequent).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows, libraries), key=str)


def test_documents_match_their_digests(spark, libraries):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = [tuple(r) for r in read_documents(spark, folder).select("doc_id", "text").collect()]
    found = aligned_documents(spark, folder).collect()
    some = {(r.doc_id, r.n_a, r.n_b, r.n_groups, r.groups_sha256) for r in found}
    for doc, text in [t for t in texts if len(t[1] or "") < 1500][:60]:
        a, b, groups, _ = aligned(text, libraries)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        assert (doc, len(a), len(b), len(groups), digest) in some
    assert len(found) == len(texts)


def test_no_rows(spark):
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        assert score_links(align_tokens(documents(spark, []), tokenizer_text("byte_bpe_50k.json"), file.read())).count() == 0
