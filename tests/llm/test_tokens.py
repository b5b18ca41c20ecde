"""Encoding, counting and packing against the tokenizers' own libraries."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridewash.llm import token_counts
from ridewash.llm.bpe import WordBpeTokenizer, decode, encode_and_decode
from ridewash.llm.packing import pack_documents, piece_lengths, write_buckets
from ridewash.llm.queries import tokenizer_path, tokenizer_text
from ridewash.llm.token_counts import count_tokens
from tests.llm.rows import TEXTS, documents


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


def test_encoding_equals_the_library_on_random_texts(word_tokenizer):
    draw = random.Random(4)
    alphabet = "aabcdeeiostnrlTHE  \n'1.,!<|>éßñΣİ́ͅ漢😀\xa0\x1c\x85 ﬁİǅ" + "".join(map(chr, range(0x530, 0x5A0)))
    texts = ["".join(draw.choices(alphabet, k=draw.randrange(60))) for _ in range(1500)] + [t or "" for _, t in TEXTS]
    own = WordBpeTokenizer(tokenizer_text("word_bpe_49k.json"))
    for text, ids, encoding in zip(texts, own.encode(texts), word_tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == encoding.ids, text
        assert own.decode(ids) == word_tokenizer.decode(encoding.ids, skip_special_tokens=False)


def test_encoded_and_decoded_documents(spark, word_tokenizer):
    spec = tokenizer_text("word_bpe_49k.json")
    found = encode_and_decode(documents(spark), spec)
    found = found.select("*", decode(found, spec).alias("again")).collect()
    expected = []
    for doc, text in TEXTS:
        ids = word_tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((str(doc), ids, word_tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in found) == sorted(expected)
    assert all(r.decoded == r.again for r in found)


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        WordBpeTokenizer(tokenizer_text("byte_bpe_50k.json"))


@pytest.mark.parametrize("name, drops", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False), ("piece_bpe_32k.model", False)])
def test_counts_come_from_the_library_and_then_from_the_cache(spark, tmp_path, monkeypatch, name, drops):
    path, cache = tokenizer_path(name), str(tmp_path / "cache")
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        length = lambda text: len(model.encode(text))
    else:
        model = Tokenizer.from_file(path)
        length = lambda text: len(model.encode(text, add_special_tokens=False).ids)
    expected = sorted((str(doc), len((text or "").encode()), length(text or "")) for doc, text in TEXTS)
    counts = lambda rows=None: sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark, rows), path, cache, drops).collect())
    assert counts() == expected
    stored = spark.read.parquet(cache).count()
    assert stored == spark.read.parquet(cache).select("content").distinct().count() < len(TEXTS)
    assert counts([*TEXTS, (99, "a new text")])[-1] == ("None", 13, expected[-1][2])
    assert spark.read.parquet(cache).count() == stored + 1


def test_counts_of_an_empty_table(spark, tmp_path):
    assert count_tokens(documents(spark, []), tokenizer_path("word_bpe_49k.json"), str(tmp_path / "cache")).count() == 0


def test_pieces_are_powers_of_two():
    for tokens in [1, 2, 3, 2047, 2048, 2049, 10000]:
        lengths = piece_lengths(tokens)
        assert sum(lengths) == tokens and all(n & (n - 1) == 0 and n <= 2048 for n in lengths)


def test_packed_pieces_join_to_the_documents(spark, tmp_path):
    model = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    pieces = pack_documents(documents(spark), tokenizer_text("byte_bpe_50k.json"), end_id=1, max_length=256)
    write_buckets(pieces, str(tmp_path / "packed"))
    rows = spark.read.parquet(str(tmp_path / "packed")).orderBy("sequence_id").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.offset == 0 and r.length == r.bucket == len(r.ids) // 4 for r in rows)
    found = {}
    for row in rows:
        found.setdefault(row.doc_id, []).append(row)
    for doc, text in TEXTS:
        expected = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        ids = [i for r in found[doc] for i in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == expected * (2 if doc == 14 else 1)
        assert {r.doc_tokens for r in found[doc]} == {len(expected)}


def test_white_space_runs_of_any_length_are_packed(spark):
    model = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    texts = [head + space * 12000 + tail for space in (" ", "\n", "\xa0\t") for head in ("", "a") for tail in ("", "b", "\x1c", "<|endoftext|>")]
    texts += ["a" + "\n" * 1_200_000 + "b", " " * 1_200_000]
    pieces = pack_documents(documents(spark, list(enumerate(texts))), tokenizer_text("byte_bpe_50k.json"), end_id=1)
    found = {}
    for row in pieces.orderBy("doc_id", "start").collect():
        found.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    for i, text in enumerate(texts):
        assert found[i] == [*model.encode(text, add_special_tokens=False).ids, 1]


def test_packing_an_empty_table(spark):
    assert pack_documents(documents(spark, []), tokenizer_text("byte_bpe_50k.json"), 1).count() == 0
