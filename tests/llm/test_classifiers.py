"""Held-out accuracy of the classifiers, and their results for odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import quality, toxicity
from ledgerline.llm.wordhash import LETTERS, word_hashes


def _held_out(scored, labels, name: str) -> tuple[np.ndarray, np.ndarray]:
    rows = scored.where("held_out").join(labels, "doc_id").where(f"{name} is not null").select("predicted", name).toPandas()
    return rows["predicted"].to_numpy(), rows[name].to_numpy()


def test_quality_on_held_out_documents(spark, medium_root):
    found, true = _held_out(quality.score_all_documents(spark, medium_root), spark.read.parquet(f"{medium_root}/labels.parquet"), "quality")
    assert (found == true).mean() >= 0.95


def test_toxicity_on_held_out_documents(spark, large_root):
    found, true = _held_out(toxicity.score_all_documents(spark, large_root), spark.read.parquet(f"{large_root}/labels.parquet"), "toxic")
    assert found[true == 0].mean() <= 0.01
    assert found[true == 1].mean() >= 0.85


@pytest.mark.parametrize(("share", "found"), [(0.25, 0.8), (0.5, 0.6)])
def test_toxicity_where_many_documents_are_toxic(spark, large_root, share, found):
    labels = spark.read.parquet(f"{large_root}/labels.parquet").where("toxic is not null")
    toxic = labels.where("toxic = 1")
    clean = labels.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(round(toxic.count() * (1 - share) / share))
    labels = toxic.unionAll(clean).cache()
    docs = spark.read.parquet(f"{large_root}/documents.parquet").join(labels.select("doc_id"), "doc_id")
    score = toxicity.scorer(*toxicity.train(docs, labels))
    held = docs.where(toxicity.fold(F.col("doc_id"), toxicity.FOLDS) == toxicity.HELD_OUT).join(labels.select("doc_id", "toxic"), "doc_id")
    rows = held.select("toxic", (score(F.col("text")) >= 0.5).cast("int").alias("predicted")).toPandas()
    assert rows.predicted[rows.toxic == 1].mean() >= found
    assert rows.predicted[rows.toxic == 0].mean() <= 0.1


def test_odd_documents_get_a_score(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i * 3, i % 2, int(i % 3 == 0)) for i in range(20)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    for module in (quality, toxicity):
        for marks in (labels, labels.limit(0)):
            score = module.scorer(*(module.train(odd_docs, marks) if module is toxicity else [module.train(odd_docs, marks)]))
            rows = odd_docs.select(score(odd_docs["text"]).alias("score")).collect()
            assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.clean_documents(no_docs, labels).count() == 0
    assert toxicity.clean_documents(odd_docs, labels.limit(0)).columns == odd_docs.columns


def test_many_copies_of_one_toxic_text_are_found(spark):
    """Made-up texts: the toxic ones differ only in a number, so they count as a single example."""
    toxic = [(i, f"you are a wretched blorkhead number {i} and everybody here knows it") for i in range(150)]
    clean = [(i, f"you are welcome here and everybody knows that road {i % 7} is {'long wide quiet old'.split()[i % 4]}") for i in range(150, 400)]
    docs = spark.createDataFrame(toxic + clean, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(400)], "doc_id long, toxic int")
    assert {r.doc_id for r in toxicity.clean_documents(docs, labels).collect()} == set(range(150, 400))
    same = spark.createDataFrame([(i, "the same text") for i in range(400)], "doc_id long, text string")
    assert toxicity.clean_documents(same, labels).count() == 400


def test_every_telling_word_is_an_input():
    positive = [np.array([i % 500], np.uint64) for i in range(5_000)]
    assert toxicity.telling_words(positive, [np.array([1_000], np.uint64)] * 5_000, 0.1).tolist() == list(range(500))


def test_risk_recovers_hidden_positives():
    rng = np.random.default_rng(3)
    positive = (rng.random((300, 4)) < [0.9, 0.8, 0.1, 0.1]).astype(float)
    hidden = (rng.random((200, 4)) < [0.9, 0.8, 0.1, 0.1]).astype(float)
    clean = (rng.random((1_800, 4)) < [0.01, 0.01, 0.1, 0.1]).astype(float)
    w = toxicity.fit_positive_unlabelled(positive, np.vstack([hidden, clean]), 0.1)
    score = lambda x: x @ w[:-1] + w[-1] > 0
    assert score(hidden).mean() > 0.85 and score(clean).mean() < 0.03


def test_word_hashes_depend_on_the_word_alone():
    words = word_hashes("One two\ttwo ONE über über\n".encode())
    assert len(words) == 6 and words[0] == words[3] and words[1] == words[2] and words[4] == words[5] and len(set(words.tolist())) == 3
    long = word_hashes(("ab " * 700_000 + "c" * 1_500_000 + " ab").encode())
    assert len(long) == 700_002 and long[0] == long[-1] == long[699_999]
    assert word_hashes(b"a-b, a", LETTERS).tolist()[0] == word_hashes(b"a").tolist()[0]
    assert len(word_hashes(b"")) == 0
