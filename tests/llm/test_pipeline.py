"""The corpus pipeline's stages on small invented documents."""

import random
from pathlib import Path

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from ridewash.session import checkpoint_root
from tests.llm.rows import SCHEMA, documents, sentence


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents and labels, with a made-up insult in the toxic ones."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, sentence(i * 3, 60 + i, 1 + i % 7) + (" grumblefink" if i % 10 == 0 else ""), "en", "s", 1) for i in range(200)]
    rows += [(300, rows[1][1].replace(" ", "  "), "en", "s", 1), (301, None, None, None, None), (302, "12 34", None, None, None), (303, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("kept"))
    docs.write.parquet(path + "/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(0, 200)], "doc_id long, quality int, toxic int").write.parquet(path + "/labels.parquet")
    return path


def test_the_whole_pipeline(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert kept and not kept & {*range(0, 200, 10), 1, 301, 302, 303}


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_repeated_rows_and_rows_without_an_id_are_kept_once(spark, folder, stage):
    texts = [sentence(i, 60, 3 + i) for i in range(3)]
    docs = documents(spark, [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2]), (3, texts[2])])
    kept = stage(spark, docs, folder)
    assert sorted((str(r.doc_id), texts.index(r.text)) for r in kept.collect()) == [("1", 0), ("3", 2), ("None", 1)]


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_dedup_stages_store_no_copy_of_the_texts(spark, folder, stage):
    rnd = random.Random(5)
    texts = [rnd.randbytes(100_000).hex(" ", 4) for _ in range(40)]
    docs = documents(spark, list(enumerate(texts)))
    work = Path(checkpoint_root(spark).removeprefix("file:"))
    size = lambda: sum(p.stat().st_size for p in work.rglob("*") if p.is_file())
    before = size()
    assert stage(spark, docs, folder).count() == len(texts)
    assert size() - before < sum(map(len, texts)) / 2


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).count() == 0
    stage(spark, documents(spark), folder).collect()
