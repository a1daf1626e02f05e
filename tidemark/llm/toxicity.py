"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

Positive-unlabelled learning: unlabelled text holds some toxic documents too, so its risk
as "not toxic" is corrected by the toxic share of the corpus (the class prior). The
corrected part may not fall below zero; when it would, the step goes the other way, which
keeps a flexible model from fitting the few positives by heart.

The class prior is the toxic share of the labelled rows where these include confirmed clean
ones. With toxic examples alone it is estimated: a word can't be rarer in unlabelled text than
the toxic documents there make it, so the word whose share falls most, from the toxic examples
to the unlabelled text, bounds the prior.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table

POSITIVES = 5_000      # confirmed toxic documents to learn from, at most
UNLABELLED = 15_000    # unlabelled documents to learn from, at most
EVIDENCE = 5.0         # standard errors by which a word's share of toxic documents must differ
STEPS, RATE, DECAY = 300, 0.05, 1e-4
FOLDS = 5              # fold 0 is held out

_WORDS = re.compile(r"\w+")


def words_of(text: str | None) -> list[int]:
    """Hashes of a text's distinct words."""
    return [zlib.crc32(word.encode()) for word in set(_WORDS.findall(text.lower()))] if text else []


def fit_nnpu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float | None = None) -> dict[int, float]:
    """Word weights of a logistic model over documents as word hashes; the key -1 is the intercept.

    Only words that the two samples use differently beyond chance have a weight. Without a
    ``prior`` it is estimated from them.
    Minimises the non-negative risk prior * R_p(+) + max(0, R_u(-) - prior * R_p(-)) with Adam.
    """
    docs = positive + unlabelled
    names, word = np.unique(np.concatenate(docs), return_inverse=True)
    row = np.repeat(np.arange(len(docs)), [len(doc) for doc in docs])
    toxic = np.bincount(word[row < len(positive)], minlength=len(names))
    both = np.bincount(word, minlength=len(names))
    share = both / len(docs)
    error = np.sqrt(share * (1 - share) * (1 / len(positive) + 1 / len(unlabelled)))
    telling = np.abs(toxic / len(positive) - (both - toxic) / len(unlabelled)) > EVIDENCE * error
    if prior is None:
        among_unlabelled, marks = (both - toxic) / len(unlabelled), telling & (toxic / len(positive) > share)
        # One standard error more, so that a word rare by chance doesn't set the bound.
        bound = (among_unlabelled + np.sqrt((among_unlabelled + 1 / len(unlabelled)) / len(unlabelled)))[marks] \
            / (toxic / len(positive))[marks]
        prior = float(np.clip(bound.min(initial=0.5), 0.001, 0.99))
    held = telling[word]
    row, word, names = row[held], (np.cumsum(telling) - 1)[word[held]], names[telling]
    is_positive = np.arange(len(docs)) < len(positive)
    weights = np.zeros(len(names) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    share = np.where(is_positive, 1 / max(1, len(positive)), 1 / max(1, len(unlabelled)))
    for step in range(1, STEPS + 1):
        z = np.bincount(row, weights[word], len(docs)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        negative = np.where(is_positive, -prior, 1.0) * share      # weights of the loss as "not toxic"
        if (negative * np.logaddexp(0, z)).sum() >= 0:
            slope = negative * chance + np.where(is_positive, prior * share * (chance - 1), 0)
        else:
            slope = -negative * chance
        gradient = np.append(np.bincount(word, slope[row], len(names)), slope.sum())
        gradient[:-1] += DECAY * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return {**dict(zip(names.tolist(), weights.tolist())), -1: float(weights[-1])}


def _fold(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS


def _word_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"words": [sorted(words_of(text)) for text in batch["text"]]})


def learn(docs: DataFrame, labels: DataFrame, prior: float | None = None, positives: int = POSITIVES,
          unlabelled: int = UNLABELLED) -> dict[int, float]:
    """A model from the documents outside fold 0 and their ``toxic`` labels.

    At most ``positives`` toxic and ``unlabelled`` other documents are learnt from, the first in
    the order of a hash of their ids; copies in them, and repeated rows, count once. ``prior`` is
    the toxic share of the corpus, worked out when not given. Without a toxic or an unlabelled
    example every text scores 0.
    """
    learning = labels.where((_fold(F.col("doc_id")) != 0) & F.col("toxic").isNotNull()) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic_share = learning.agg(F.avg("toxic")).first()[0]

    def sample(ids: DataFrame, most: int) -> list[np.ndarray]:
        chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumnRenamed("doc_id", "_id")
        texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"), "left_semi")
        found = texts.select("text").mapInPandas(_word_sets, "words array<long>").toArrow()
        return [np.frombuffer(words, np.int64) for words in sorted(
            {words.values.to_numpy().tobytes() for words in found["words"]})]

    if not toxic_share:
        return {-1: -30.0}
    toxic_docs = sample(learning.where("toxic = 1").select("doc_id"), positives)
    other_docs = sample(docs.where(_fold(F.col("doc_id")) != 0).select("doc_id"), unlabelled)
    if not toxic_docs or not other_docs:
        return {-1: -30.0}
    return fit_nnpu(toxic_docs, other_docs, prior or (float(toxic_share) if toxic_share < 1 else None))


def toxicity(text: Column, model: dict[int, float]) -> Column:
    """The score, 0 to 1, of whole texts; a null text scores as an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known, base = model.get, model[-1]
        z = np.array([base + sum(known(word, 0.0) for word in words_of(text)) for text in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score 0.5 or more, all columns unchanged, repeated rows included."""
    return docs.where(toxicity(F.col("text"), learn(docs, labels)) < 0.5)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; fold 0 of the labels is never learnt from."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
