"""Toxicity scores from class-conditional Kneser-Ney models of word sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewash.llm.word_models import DISCOUNTS, START, WordModels, learn_words, words_of
from ridewash.session import reliable_checkpoint

STEEPNESS = 2.0
LEAST_THRESHOLD = 1.0
LABELS_PER_CLASS = 20_000
# The longest expression, in words, that is judged on its own.
WINDOW = 5
WORDS_AT_ONCE = 200_000
# The labelled texts of each class are cut into this many parts, each of which is scored by a model of the others.
FOLDS = 4


def with_labels(docs: DataFrame, labels: DataFrame, per_class: int = LABELS_PER_CLASS) -> DataFrame:
    """(doc_id, text, toxic) of documents to learn from: at most ``per_class`` labels of each class.

    The labels are chosen by a hash of their doc_id.  Their bounded number lets every task hold them,
    so that no text has to move.
    """
    labels = labels.select("doc_id", "toxic")
    chosen = [labels.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")


@dataclass(frozen=True)
class ToxicityModel:
    """Models of both classes, and the difference between them that counts as toxic."""

    models: WordModels
    threshold: float


def learn_toxicity(docs: DataFrame, toxic_col: str = "toxic", text_col: str = "text", discounts: tuple[float, ...] = DISCOUNTS) -> ToxicityModel:
    """A model of toxic (1) and ordinary (0) texts; rows with neither label are left out.

    All rows and all their words count.  A pair of words backs off to its second word, and both classes
    back off from there to the same counts of single words, so a rare expression is about equally likely
    in both.

    The threshold comes from the same rows: each of ``FOLDS`` parts, equal texts together, is scored by a
    model of the others, and the difference that best tells the two classes apart is taken.

    ``discounts`` has one figure for each length of word sequences.  Pairs are what finds phrases made of
    ordinary words.  With a lower figure for them rarer phrases count, but large corpora give more false alarms.
    """
    fold = F.pmod(F.xxhash64(text_col), F.lit(FOLDS)).cast("int")
    texts = docs.filter(F.col(toxic_col).isin(0, 1)).select((FOLDS * F.col(toxic_col).cast("int") + fold).alias("part"), F.col(text_col).alias("text"))
    # Two columns for each model: ordinary, then toxic.  The last model learns from everything.
    columns = [[toxic * FOLDS + part for part in range(FOLDS) if part != left_out] for left_out in range(FOLDS + 1) for toxic in (0, 1)]
    models = learn_words(texts, columns, 2, discounts)
    difference = _difference(docs.sparkSession, models, F.col("text"), F.col("part") % FOLDS)
    scored = reliable_checkpoint(texts.select((F.col("part") >= FOLDS).alias("toxic"), difference.alias("difference")))
    return ToxicityModel(models, _threshold(scored))


def _threshold(scored: DataFrame) -> float:
    """The difference with the greatest F1 score, midway to the next lower one.

    F1 weighs the toxic rows above the threshold against all rows above it and all toxic ones, so a
    few rows with a wrong label change it little, wherever their differences lie.
    """
    # Rounded differences are few, however many rows there are.
    steps = scored.groupBy(F.round("difference", 2).alias("difference")).agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("rows"))
    steps = steps.orderBy(F.desc("difference")).toPandas()
    if not steps["toxic"].any():
        return LEAST_THRESHOLD
    f1 = 2 * steps["toxic"].cumsum() / (steps["rows"].cumsum() + steps["toxic"].sum())
    best = int(f1.to_numpy().argmax())
    return max(float(steps["difference"][best : best + 2].mean()), LEAST_THRESHOLD)


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """How likely each text is toxic, from 0 to 1.

    The whole text and every expression of up to ``WINDOW`` words are compared by the difference of
    their log-likelihoods under both models, divided by the square root of their length, as chance
    differences add up at that pace.  The most toxic one counts: an insult is as bad in a long text as
    in a short one.  A difference equal to the model's threshold gives 0.5.  Null texts, texts without
    letters, and all texts while one class has no examples get the score of a difference of 0.
    """
    difference = _difference(docs.sparkSession, model.models, F.col(text_col), F.lit(FOLDS))
    return 1 / (1 + F.exp(STEEPNESS * (model.threshold - difference)))


def _difference(spark: SparkSession, models: WordModels, text: Column, which: Column) -> Column:
    """The most toxic expression's difference, by the model that ``which`` numbers."""
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def worst(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, numbers in batches:
            yield pd.Series([_worst(_word_differences(shared.value, text, 2 * number)) for text, number in zip(texts, numbers)], dtype="float64")

    return worst(text, which)


def _word_differences(models: WordModels, text: str | None, column: int) -> np.ndarray:
    """How much likelier each word is in toxic texts than in ordinary ones, as a logarithm."""
    context = len(models.levels) - 1
    ids = models.ids([START] * context + words_of(text))
    # Every piece of a long text starts with the last words of the one before.
    pieces = [models.probabilities(ids[i : i + WORDS_AT_ONCE + context], slice(column, column + 2)) for i in range(0, len(ids) - context, WORDS_AT_ONCE)]
    ordinary, toxic = np.log(np.concatenate([np.ones((0, 2)), *pieces])).T
    return toxic - ordinary


def _worst(differences: np.ndarray) -> float:
    if not len(differences):
        return 0.0
    sums = np.concatenate([[0.0], np.cumsum(differences)])
    lengths = {*range(1, min(WINDOW, len(differences)) + 1), len(differences)}
    return max(float((sums[n:] - sums[:-n]).max()) / n**0.5 for n in lengths)
