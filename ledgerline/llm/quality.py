"""Document quality by gradient-boosted trees over text statistics.

Statistics are cut into histogram bins, so a tree level is found from sums of gradients per bin
instead of from sorted rows.  All trees are complete, with their tests and leaves in flat arrays:
numpy walks a batch of documents down every tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import fold, read
from ledgerline.llm.wordhash import word_hashes

FOLDS, HELD_OUT = 4, 2
STATISTICS = [
    "log of length", "upper case among letters", "digits", "white space", "symbols", "exclamation marks", "full stops and commas",
    "line breaks", "bytes beyond ASCII", "vertical bars", "word length", "distinct words", "most frequent word", "words repeated at once",
]


def _are(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


_UPPER, _LOWER, _DIGITS = (_are("".join(map(chr, range(a, b)))) for a, b in ((65, 91), (97, 123), (48, 58)))
_GROUPS = np.array(
    [_DIGITS, _are(" \t\n\x0b\f\r"), _are("#$%&*~^_=+<>{}[]\\/@"), _are("!"), _are(".,"), _are("\n"), np.arange(256) > 127, _are("|")], dtype=float
)


def statistics(text: str) -> np.ndarray:
    """The figures named in ``STATISTICS``; all 0 for an empty text."""
    data = text.encode()
    if not data:
        return np.zeros(len(STATISTICS))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = counts[_UPPER].sum(), counts[_LOWER].sum()
    shares = _GROUPS @ counts / len(data)
    words = word_hashes(data)
    size = max(len(words), 1)
    _, repeats = np.unique(words, return_counts=True)
    again = (words[1:] == words[:-1]).sum() / size
    length = (len(data) - shares[1] * len(data)) / size
    return np.array([np.log1p(len(data)), upper / max(upper + lower, 1), *shares, length, len(repeats) / size, max(repeats, default=0) / size, again])


@dataclass
class Forest:
    """Complete trees of one depth: node ``i`` leads to ``2 i + 1`` and, above its limit, ``2 i + 2``."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees, inner = self.feature.shape
        node = np.zeros((len(rows), trees), int)
        every, row = np.arange(trees), np.arange(len(rows))[:, None]
        while trees and len(rows) and node[0, 0] < inner:
            node = 2 * node + 1 + (rows[row, self.feature[every, node]] > self.limit[every, node])
        total = self.start + self.leaf[every, node - inner].sum(axis=1) if trees else np.full(len(rows), self.start)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, least: float = 1.0) -> Forest:
    """Boost ``trees`` trees on the logistic loss.  One label only gives a constant score near it."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    if len(rows) == 0 or labels.min() == labels.max():
        return Forest(np.empty((0, 0), int), np.empty((0, 0)), np.empty((0, 0)), start)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.array([np.searchsorted(edges[:, f], rows[:, f]) for f in range(rows.shape[1])])
    inner = 2**depth - 1
    feature, limit, leaf = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    total = np.full(len(rows), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), int)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            place = (node - first) * bins
            best = np.full(width, 1e-6)
            for f in range(len(binned)):
                g, h = (np.bincount(place + binned[f], x, width * bins).reshape(width, bins) for x in (slope, curve))
                left_g, left_h = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                all_g, all_h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = left_g**2 / (left_h + least) + (all_g - left_g) ** 2 / (all_h - left_h + least) - all_g**2 / (all_h + least)
                gain[(left_h < least) | (all_h - left_h < least)] = 0
                cut = gain.argmax(1)
                better = gain[np.arange(width), cut] > best
                best[better] = gain[np.arange(width), cut][better]
                feature[t, first : first + width][better] = f
                limit[t, first : first + width][better] = edges[cut[better], f]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > limit[t, node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, curve))
        leaf[t] = rate * g / (h + least)
        total += leaf[t, node - inner]
    return Forest(feature, limit, leaf, start)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Forest:
    """Trees from labelled documents outside the held-out fold.

    At most ``most_rows`` of them are read, picked by a hash of the id.  Their statistics are
    taken on the executors; the driver gets a few numbers for each.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(rows, pa.list_(pa.float64()))], ["quality", "row"])

    marked = labels.where((fold(F.col("doc_id"), FOLDS) != HELD_OUT) & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_rows)
    found = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("text", "quality").mapInArrow(measured, "quality int, row array<double>").toArrow()
    rows = found["row"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
    return grow(rows, found["quality"].to_numpy().astype(float))


def scorer(forest: Forest):
    """Column function from a text to the probability that its quality label is 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t.as_py() or "") for t in texts]).reshape(-1, len(STATISTICS))
        return pa.array(np.concatenate([forest.score(rows[at : at + 1_024]) for at in range(0, len(rows), 1_024)] or [np.empty(0)]))

    return score


def score_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; labels of the held-out quarter are never read."""
    docs = read(spark, root, "documents")
    score = scorer(train(docs, read(spark, root, "labels")))
    found = docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), score(F.col("text")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
