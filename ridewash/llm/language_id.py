"""Language identification with Kneser-Ney character models, one per language."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewash.llm.char_models import ChunkScores, GramTable, gram_counts, gram_probabilities
from ridewash.session import stored

ORDER = 4
# The n-grams that every task holds; the others are joined.
FREQUENT_GRAMS = 500_000
UNDETERMINED = "und"
CERTAINTY_CHARACTERS = 24
TRIAL_PARTS = 8
USUAL = 0.75
MARGIN = 1.25


def identify_languages(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT_GRAMS) -> DataFrame:
    """(doc_id, lang, score, rejected) for every row of ``docs``, learned from those whose ``lang_col`` isn't null.

    ``lang`` is the language whose model gives the lowest cross-entropy per character, or ``und``
    if the text is null or has no letter.  A text is rejected if its cross-entropy reaches the limit
    of that language, or that of letters drawn at random, which compete as one more model.
    ``score`` (0 to 1) is the share of the chosen language among all of these.  Ties go to the first
    language in alphabetical order.

    One in ``TRIAL_PARTS`` texts, equal ones together, is also scored by a model of the others.  A
    language's limit lies ``MARGIN`` above the cross-entropy that the share ``USUAL`` of its texts
    stays under there.  A language without such texts has no limit of its own.

    All texts and all their n-grams count, however rare.  Repeated rows are returned as often as they
    occur.  Other columns of ``docs`` are ignored.
    """
    trial = F.pmod(F.xxhash64(text_col), F.lit(TRIAL_PARTS)) == 0
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"), trial.alias("trial"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    label = F.when(F.col("lang").isNotNull(), F.concat(F.col("trial").cast("int").cast("string"), "lang")).otherwise("")
    counts = stored(gram_counts(texts.select(label.alias("label"), "text"), ORDER), "gram-counts")
    langs = sorted({r.label[1:] for r in counts.select("label").distinct().collect()} - {""})
    if not langs:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    # A column for each language, then one without its trial texts.
    grams = stored(gram_probabilities(counts, [["0" + lang, "1" + lang] for lang in langs] + [["0" + lang] for lang in langs]), "gram-logs")
    entropies = _entropies(texts, grams, frequent)
    return _decided(entropies, langs, chance=math.log(grams.select(F.right("gram", F.lit(1))).distinct().count()))


def _entropies(texts: DataFrame, grams: DataFrame, frequent: int) -> DataFrame:
    """(doc_id, lang, trial, characters, entropies): the cross-entropy per character of each text by column."""
    columns = len(grams.select("logs").first()[0])
    table = grams.orderBy(F.desc("n"), "gram").limit(frequent).select("gram", "logs").toArrow()
    logs = table["logs"].combine_chunks().flatten().to_numpy().reshape(-1, columns)
    shared = texts.sparkSession.sparkContext.broadcast(GramTable(table["gram"].to_pylist(), logs, ORDER))

    @F.pandas_udf("sums array<double>, characters double, rare array<string>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chunks = ChunkScores(shared.value)
        for batch in batches:
            yield pd.DataFrame([(row[:-1], row[-1], rare) for row, rare in chunks.of(batch.tolist())], columns=["sums", "characters", "rare"])

    found = stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", "trial", score("text").alias("known")), "language-scores")
    places = range(columns)
    rare = found.select("row", F.explode("known.rare").alias("gram")).join(grams, "gram")
    rare = rare.groupBy("row").agg(F.array(*[F.sum(F.col("logs")[i]) for i in places]).alias("rest"))
    total = lambda i: F.col("known.sums")[i] + F.coalesce(F.col("rest")[i], F.lit(0.0))
    entropies = F.array(*[F.try_divide(-total(i), F.col("known.characters")) for i in places])
    return found.join(rare, "row", "left").select("doc_id", "lang", "trial", F.col("known.characters").alias("characters"), entropies.alias("entropies"))


def _decided(entropies: DataFrame, langs: list[str], chance: float) -> DataFrame:
    """The language of each text, by its entropies and the limits that the trial texts set."""
    names = F.array(*map(F.lit, langs))
    own = F.element_at("entropies", (len(langs) + F.array_position(names, F.col("lang"))).cast("int"))
    usual = entropies.filter("trial AND lang IS NOT NULL AND characters > 0").groupBy("lang").agg(F.percentile_approx(own, USUAL).alias("usual"))
    limits = {r.lang: r.usual + MARGIN for r in usual.collect()}
    best = entropies.withColumn("entropies", F.slice("entropies", 1, len(langs))).withColumn("best", F.array_min("entropies"))
    place = F.array_position("entropies", F.col("best")).cast("int")
    steepness = F.least("characters", F.lit(float(CERTAINTY_CHARACTERS)))
    # Shares are taken against the best language, so that none grows too large.
    share = lambda entropy: F.exp(F.least((F.col("best") - entropy) * steepness, F.lit(700.0)))
    shares = F.aggregate("entropies", F.lit(0.0), lambda total, entropy: total + share(entropy)) + share(F.lit(chance))
    limit = F.element_at(F.array(*[F.lit(min(limits.get(lang, math.inf), chance)) for lang in langs]), place)
    letters = F.col("characters") > 0
    return best.select(
        "doc_id",
        F.when(letters, F.element_at(names, place)).otherwise(UNDETERMINED).alias("lang"),
        F.when(letters, 1 / shares).otherwise(0.0).alias("score"),
        F.when(letters, F.col("best") >= limit).otherwise(True).alias("rejected"),
    )
