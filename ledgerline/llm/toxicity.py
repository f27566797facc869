"""Toxic text, learnt from confirmed toxic examples and unlabelled text.

Documents that nobody marked are not clean: some are toxic too.  The classifier minimises the
non-negative positive-unlabelled risk of Kiryo and others: with the share ``prior`` of toxic
documents, the loss of calling unlabelled text clean, less ``prior`` times that of calling toxic
text clean, estimates the loss on clean text; training steps back where that estimate falls
below zero, which would mean overfitting.

Inputs are words and beginnings of words, for the sake of inflected forms, that are much more
frequent in toxic examples than in clean text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import fold, read
from ledgerline.llm.wordhash import LETTERS, word_hashes

STEMS = (4, 6)
FOLDS, HELD_OUT = 5, 0


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode(), LETTERS, STEMS)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights and, last, the bias of a logistic model with the lowest non-negative risk.

    Rows are texts and columns inputs, each there or not.  Steps only touch inputs that are there,
    so many rare ones cost little.
    """

    def sides(x: np.ndarray):
        rows, inputs = np.nonzero(x)
        at = lambda w: _logistic(np.bincount(rows, w[inputs], len(x)) + w[-1])
        mean = lambda values: np.append(np.bincount(inputs, values[rows], x.shape[1]), values.sum()) / len(x)
        return at, mean

    (at_positive, mean_positive), (at_unlabelled, mean_unlabelled) = sides(positive), sides(unlabelled)
    w = np.zeros(positive.shape[1] + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        at_p, at_u = at_positive(w), at_unlabelled(w)
        clean = -np.log1p(-np.minimum(at_u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(at_p, 1 - 1e-12)).mean()
        clean_slope = mean_unlabelled(at_u) - prior * mean_positive(at_p)
        slope = prior * mean_positive(at_p - 1) + clean_slope if clean >= 0 else -clean_slope
        slope[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def telling_words(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, least: int = 3, times: float = 10.0, deviations: float = 4.0) -> np.ndarray:
    """Sorted hashes of the words that are in many more toxic examples than clean texts lead to expect.

    Unlabelled texts hold toxic ones too, a share of ``prior``.  How often a word is in clean texts
    is what is left of its unlabelled count without theirs, so ``times`` can be reached however
    many texts are toxic.  That the word is no chance find is tested on the counts themselves.
    """
    words, count = np.unique(np.concatenate([*positive, np.empty(0, np.uint64)]), return_counts=True)
    other, other_count = np.unique(np.concatenate([*unlabelled, np.empty(0, np.uint64)]), return_counts=True)
    at = np.minimum(np.searchsorted(other, words), max(len(other) - 1, 0))
    elsewhere = np.where(other[at] == words, other_count[at], 0) if len(other) else np.zeros(len(words))
    expected = elsewhere * len(positive) / max(len(unlabelled), 1)
    clean = np.maximum(expected - prior * count, 0) / (1 - prior)
    excess = (count - expected) / np.sqrt(expected + 0.5)
    return words[(count >= least) & (count >= times * clean) & (excess >= deviations)]


def present(words: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Whether each of the ``chosen`` hashes is among ``words``."""
    out = np.zeros(len(chosen), bool)
    if len(chosen) and len(words):
        at = np.minimum(np.searchsorted(chosen, words), len(chosen) - 1)
        out[at[chosen[at] == words]] = True
    return out


def distinct_sets(sets: list[np.ndarray], lowest: int = 4) -> list[np.ndarray]:
    """One set of each group of near copies, which mostly share their lowest hashes.

    Else the words of a text with many copies would look as telling as an insult.
    """
    return list({words[:lowest].tobytes(): words for words in sets}.values())


def _word_sets(docs: DataFrame) -> list[np.ndarray]:
    """Distinct word hashes of each document of a sample, taken on the executors, without near copies."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(_words(t.as_py())).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary())], ["words"])

    found = docs.select("text").mapInArrow(hashed, "words binary").toArrow()["words"].to_pylist()
    return distinct_sets([np.frombuffer(words, np.uint64) for words in found])


def train(docs: DataFrame, labels: DataFrame, most_positive: int = 1_500, most_unlabelled: int = 4_000) -> tuple[np.ndarray, np.ndarray]:
    """Chosen word hashes and model weights from documents outside the held-out fold.

    At most ``most_positive`` toxic examples and ``most_unlabelled`` other documents are read,
    picked by a hash of the id; this bounds what the driver holds.  The share of toxic documents
    comes from all labels of the learning folds; if they mark no clean document it is unknown, and
    taken as half.  Without toxic examples every document scores 0.  If all words of the
    examples are as common in other documents, every document scores the share of toxic ones.
    """
    learn = fold(F.col("doc_id"), FOLDS) != HELD_OUT
    marked = labels.where(learn & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    counts = marked.agg(F.avg(F.col("toxic").cast("double")), F.sum("toxic")).first()
    if not counts[1]:
        return np.empty(0, np.uint64), np.array([-30.0])
    pick = lambda ids, most: F.broadcast(ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct())
    texts = docs.select("doc_id", "text")
    positive = _word_sets(texts.join(pick(marked.where("toxic = 1"), most_positive), "doc_id"))
    unlabelled = _word_sets(texts.join(pick(docs.where(learn), most_unlabelled), "doc_id"))
    prior = max(float(counts[0]), 1e-4) if counts[0] < 1 else 0.5
    if not positive or not unlabelled:
        return np.empty(0, np.uint64), np.array([-30.0])
    chosen = telling_words(positive, unlabelled, prior)
    if not len(chosen):
        # Few distinct examples, or mostly toxic text: no word stands out, so all that lean to toxic text count.
        chosen = telling_words(positive, unlabelled, prior, least=1, times=2.0, deviations=0.0)
    if not len(chosen):
        return chosen, np.array([np.log(prior / (1 - prior))])
    matrix = lambda sets: np.array([present(s, chosen) for s in sets])
    return chosen, fit_positive_unlabelled(matrix(positive), matrix(unlabelled), prior)


def scorer(chosen: np.ndarray, weights: np.ndarray):
    """Column function from a text to its toxicity, 0 to 1; NULL texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [present(_words(t.as_py()), chosen) @ weights[:-1] for t in texts]
        return pa.array(_logistic(np.array(found, dtype=float) + weights[-1]))

    return score


def clean_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those whose toxicity reaches ``threshold``, all columns as they were."""
    score = scorer(*train(docs, labels))
    return docs.where(score(F.col("text")) < threshold)


def score_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out fifth are never read."""
    docs = read(spark, root, "documents")
    score = scorer(*train(docs, read(spark, root, "labels")))
    found = docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), score(F.col("text")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
