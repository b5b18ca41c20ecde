"""Languages, toxicity, licence notices and shards."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewash.llm import sharding
from ridewash.llm.char_models import gram_counts, gram_probabilities
from ridewash.llm.language_id import identify_languages
from ridewash.llm.license_scan import find_notices
from ridewash.llm.queries import document_languages, document_toxicity, license_notices, read_documents, read_labels
from ridewash.llm.sharding import jump_hash, numbered_in_shards, shard_of, write_shards
from ridewash.llm.toxicity import learn_toxicity, toxicity_score
from tests.llm.rows import TEXTS, documents


def test_character_probabilities_match_a_plain_model(spark):
    texts = [("a", "abab baba abba c"), ("b", "bbb aab ca"), ("b", None), ("", "zab ac")]
    columns, order, discount = [["a"], ["b"], ["a", "b"]], 3, 0.75
    found = {r.gram: r for r in gram_probabilities(gram_counts(spark.createDataFrame(texts, "label string, text string"), order), columns).collect()}
    padded = [(label, "\x02\x02" + word + "\x03") for label, text in texts for word in (text or "").split()]
    grams = [(label, word[i : i + order]) for label, word in padded for i in range(len(word) - order + 1)]
    assert {g: r.n for g, r in found.items()} == Counter(g for _, g in grams)
    for column, labels in enumerate(columns):
        levels = [Counter(g for label, g in grams if label in labels)]
        for _ in range(order - 1):
            levels.insert(0, Counter(g[1:] for g in levels[0]))
        for gram in found:
            p = 1 / 0x110000
            for length, level in enumerate(levels, 1):
                end = gram[-length:]
                same = {g: n for g, n in level.items() if g[:-1] == end[:-1]}
                if total := sum(same.values()):
                    p = max(level[end] - discount, 0) / total + discount * len(same) / total * p
            assert np.isclose(found[gram].logs[column], np.log(p))


def test_rare_ngrams_count_as_frequent_ones_do(spark):
    docs = documents(spark).withColumn("lang", F.when(F.col("doc_id") < 5, "en").when(F.col("doc_id") == 10, "xx"))
    few, all_held = ({(r.doc_id, r.lang, round(r.score, 9), r.rejected) for r in identify_languages(docs, frequent=n).collect()} for n in (5, 500_000))
    assert few == all_held and len({r[1] for r in few}) == 3


def test_languages_of_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).join(read_documents(spark, sf001).select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.98
    assert not any(r.rejected for r in found) and all(0 <= r.score <= 1 for r in found)


def test_texts_without_a_language_are_rejected(spark, sf001):
    examples = read_documents(spark, sf001).select(F.lit(None).cast("long").alias("doc_id"), "text", "lang")
    docs = documents(spark, [(1, None), (2, ""), (3, "123 !! ½ ²"), (4, "the and of that with"), (5, "漢字 かな"), (6, "zqxj qqzx xjzq wqzk")])
    found = identify_languages(docs.select("doc_id", "text", "lang").unionByName(examples)).filter("doc_id IS NOT NULL")
    found = [(r.lang, r.rejected) for r in found.orderBy("doc_id").collect()]
    assert found[:4] == [("und", True), ("und", True), ("und", True), ("en", False)]
    assert found[4][1] and found[5][1]


def test_documents_in_a_language_that_was_not_learned_are_rejected(spark, sf001):
    docs = read_documents(spark, sf001).filter("length(text) > 200")
    for unknown in ("de", "en"):
        found = identify_languages(docs.withColumn("lang", F.when(F.col("lang") != unknown, F.col("lang"))))
        found = found.select("doc_id", F.col("rejected").cast("int").alias("rejected")).join(docs.select("doc_id", (F.col("lang") == unknown).alias("new")), "doc_id")
        shares = {r.new: r.share for r in found.groupBy("new").agg(F.avg("rejected").alias("share")).collect()}
        assert shares[True] > 0.9 and shares[False] < 0.01


def test_models_without_examples(spark):
    docs = documents(spark)
    none = docs.limit(0)
    assert {r.lang for r in identify_languages(docs).collect()} == {"und"} and identify_languages(none).count() == 0
    scores = docs.select(toxicity_score(docs, learn_toxicity(none.withColumn("toxic", F.lit(1))))).collect()
    assert all(0 <= r[0] < 0.5 for r in scores)


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = document_toxicity(spark, folder).join(read_labels(spark, folder), "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted for r in found if r.toxic == 0]) < 0.04
    assert np.mean([r.predicted for r in found if r.toxic == 1]) > 0.9
    toxic, ordinary = [r.score for r in found if r.toxic == 1], [r.score for r in found if r.toxic == 0]
    assert np.mean([a > b for a in toxic for b in ordinary]) > 0.94


def test_one_insult_in_a_long_text_is_found(spark):
    draw = random.Random(5)
    plain = lambda n: " ".join(draw.choices(["the", "river", "stone", "walks", "under", "green", "hills", "and", "sings"], k=n))
    # Invented labels: one made-up insult marks the toxic texts.
    learned = [(i, plain(40) + (" grumblefink" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(200)]
    models = learn_toxicity(spark.createDataFrame(learned, "doc_id long, text string, toxic int"))
    docs = documents(spark, [(1, plain(3000)), (2, plain(3000) + " Grumblefink! " + plain(3000)), (3, ""), (4, None), (5, "river")])
    scores = [r[1] for r in docs.select("doc_id", toxicity_score(docs, models)).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [False, True, False, False, False]


@pytest.mark.parametrize("chosen", [{"discounts": (1.5, 8.0)}, {}])
def test_a_phrase_of_ordinary_words_is_found(spark, chosen):
    draw = random.Random(7)
    words = ["go", "and", "die", "river", "stone", "walks", "under", "green", "hills", "sings", "the", "you", "we", "will", "old", "trees"]
    # Invented labels: a threat made of words that all texts use marks the toxic ones.
    texts = [(i, draw.choices(words, k=60), int(i % 5 == 0)) for i in range(1200)]
    texts = [(i, " ".join([*w[:30], "go and die", *w[30:]]) if toxic else " ".join(w).replace("go and die", "go"), toxic) for i, w, toxic in texts]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.filter("doc_id < 600"), **chosen)
    found = docs.filter("doc_id >= 600").select("toxic", (toxicity_score(docs, model) >= 0.5).alias("found")).collect()
    assert all(r.found for r in found if r.toxic) and np.mean([r.found for r in found if not r.toxic]) < 0.02


def test_a_few_wrong_labels_do_not_hide_the_toxic_texts(spark):
    draw = random.Random(6)
    plain = lambda: " ".join(draw.choices(["the", "river", "stone", "walks", "under", "green", "hills", "and", "sings"], k=40))
    # Invented labels: one made-up insult marks the toxic texts, and four of them are labelled as ordinary on purpose.
    texts = [(i, plain() + (" grumblefink" if i % 5 == 0 else ""), int(i % 5 == 0 and i % 100 != 0)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity_score(docs, learn_toxicity(docs))).collect()}
    assert all((score >= 0.5) == (i % 5 == 0) for i, score in scores.items())


def test_notices_with_and_without_edits(spark):
    rows = [
        (1, "x CC-BY, and (cc by) again; All rights  reserved."),
        (2, "GNU General Public Licence; al rights reserved"),
        (3, "acc by ccby cc bye small rights reserved generously"),
        (4, None),
        (5, ""),
        (6, "é all rights\nreserved " * 300),
        (7, "Permission is hereby granted, free of charg"),
    ]
    docs = documents(spark, rows)
    found = {r.doc_id: r.f for r in docs.select("doc_id", find_notices().alias("f")).collect()}
    short = lambda doc: [(m.label, m.word, m.words, m.edits) for m in found[doc].matches]
    assert found[1].n_words == 10 and short(1) == [("cc-by", 1, 2, 0), ("cc-by", 4, 2, 0), ("reserved", 7, 3, 0)]
    assert short(2) == [("gpl", 1, 3, 1), ("reserved", 4, 3, 1)]
    assert short(3) == [] and found[4].n_words == found[5].n_words == 0
    assert [m.word for m in found[6].matches] == list(range(1, 1200, 4))
    assert short(7) == [("mit", 0, 8, 1)]


def test_plain_phrases_match_a_search_of_words(spark, sf001):
    texts = {r.doc_id: r.text for r in read_documents(spark, sf001).select("doc_id", "text").collect()}
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for row in license_notices(spark, sf001).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert row.n_words == len(words) and row.n_base == len(places)
        assert row.first_word == min((i for i, _ in places), default=None) and row.last_word == max((i for i, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


def test_keys_move_only_into_a_new_shard():
    keys = np.random.default_rng(6).integers(0, 2**63, 20000).astype(np.uint64)
    before = jump_hash(keys, 1)
    assert not before.any()
    for shards in range(2, 12):
        after = jump_hash(keys, shards)
        moved = after != before
        assert (after[moved] == shards - 1).all() and abs(moved.mean() - 1 / shards) < 0.02
        before = after


def test_slots_have_no_gaps(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sharding, "SLOT_GROUP_ROWS", 20)
    rows = spark.range(500).select("id", F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id")).alias("key"))
    rows = numbered_in_shards(rows.select("id", "key", shard_of(F.col("key"), 4).alias("shard")), ["key", "id"])
    write_shards(rows, str(tmp_path / "shards"))
    found = {}
    for row in spark.read.parquet(str(tmp_path / "shards")).collect():
        found.setdefault(row.shard, []).append(row.slot)
    assert sum(map(len, found.values())) == 500 and len(found) == 4
    assert all(sorted(slots) == list(range(len(slots))) for slots in found.values())


def test_sharding_an_empty_table(spark):
    docs = documents(spark, []).drop("shard").select("doc_id", shard_of(F.col("doc_id"), 8).alias("shard"))
    assert numbered_in_shards(docs, ["doc_id"]).count() == 0


def test_labels_of_held_out_documents_do_not_matter(spark, tmp_path):
    draw = random.Random(9)
    # Invented labels: one made-up insult marks the toxic texts.
    texts = [(i, " ".join(draw.choices(["river", "stone", "walks", "green", "hills"], k=20)) + (" grumblefink" if i % 4 == 0 else "")) for i in range(200)]
    found = []
    for name, flipped in (("as labelled", 0), ("flipped", 1)):
        folder = tmp_path / name
        spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(folder / "documents.parquet"))
        labels = [(i, int(i % 4 == 0) ^ (flipped if zlib.crc32(str(i).encode()) % 5 == 0 else 0)) for i, _ in texts]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(folder / "labels.parquet"))
        found.append({r.doc_id: r.score for r in document_toxicity(spark, str(folder)).collect()})
    assert found[0] == found[1]
    assert all((score >= 0.5) == (i % 4 == 0) for i, score in found[0].items())
