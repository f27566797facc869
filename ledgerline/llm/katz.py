"""Score text with a bigram model that backs off after Katz.

A word seen after its history has its Good-Turing discounted share of the history's count; any
other word has its own probability times the history's backoff weight.  The weight is what the
discounts freed, divided by the probability of all words not seen there, so each history's
probabilities sum to one.  Single words are discounted alike, and what that frees is the
probability of one unknown word.

Texts are dealt into blocks of bounded size.  A block asks for the counts of its distinct words
and word pairs, each a 64-bit hash, and gets them back in the order in which it asked.  So a
frequent pair costs one entry for each block, however often it occurs.  The counts are stored
in a table partitioned by the length of the gram.  With them, each token is looked up in the
longer order first and in the shorter one where that has no entry.  Backoff weights are added
last, since only texts that the model did not learn from need them.  The number of tasks grows
with the blocks, so a task handles no more text in a larger corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import fold, read, saved
from ledgerline.llm.wordhash import word_hashes

FOLDS, HELD_OUT = 7, 2
END = np.uint64(1)
TRUSTED_ABOVE = 5
LEFT_BY_TRUSTED = 1e-3
BLOCK_CHARACTERS = 8 << 20
BLOCKS_IN_A_PART, BLOCKS_IN_A_TASK = 4, 2


class Order(NamedTuple):
    """Discounted counts of grams of one length: ``kept[r]`` is what a count of r keeps."""

    kept: np.ndarray
    total: int
    distinct: int

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts <= TRUSTED_ABOVE, self.kept[np.minimum(counts, TRUSTED_ABOVE)], counts * (1 - LEFT_BY_TRUSTED))


def discounted_order(spectrum: list[int]) -> Order:
    """Good-Turing discounts, after Katz's formula, from the number of grams seen once, twice and so on.

    The last two entries of ``spectrum`` are the sum of all counts and the number of grams.
    Where a small table gives no factor between 0 and 1, the count less a half stands for it.
    """
    *found, total, distinct = [0, *spectrum]
    beyond = (TRUSTED_ABOVE + 1) * found[TRUSTED_ABOVE + 1] / found[1] if found[1] else 1.0
    kept = [0.0]
    for r in range(1, TRUSTED_ABOVE + 1):
        turing = (r + 1) * found[r + 1] / (r * found[r]) if found[r] else 0.0
        factor = (turing - beyond) / (1 - beyond) if beyond < 1 else 0.0
        kept.append(r * factor if 0 < factor < 1 else r - 0.5)
    return Order(np.array(kept), total, distinct)


def unknown_share(words: Order, spectrum: list[int]) -> float:
    """What the discounts of single words free: the probability of an unknown word."""
    freed = sum((r - words.kept[r]) * spectrum[r - 1] for r in range(1, TRUSTED_ABOVE + 1))
    trusted = words.total - sum(r * spectrum[r - 1] for r in range(1, TRUSTED_ABOVE + 1))
    return (freed + trusted * LEFT_BY_TRUSTED) / words.total if words.total else 1.0


class Tokens:
    """Words of some texts in order, an end token after each text and before the first."""

    def __init__(self, texts: pa.ChunkedArray):
        parts = [np.append(word_hashes((t.as_py() or "").encode()), END) for t in texts]
        self.sizes = np.array([len(p) for p in parts])
        self.text = np.repeat(np.arange(len(parts)), self.sizes)
        words = np.concatenate(parts)
        self.words, self.word = np.unique(words, return_inverse=True)
        self.history = np.roll(self.word, 1)
        pairs = np.roll(words, 1) * np.uint64(0x9E3779B97F4A7C15) + words
        pairs = (pairs ^ (pairs >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        self.pairs, self.pair = np.unique(pairs ^ (pairs >> np.uint64(32)), return_inverse=True)


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with the block of each text and whether it is held out, and the number of blocks."""
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARACTERS + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    return docs.select(block, "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "text"), blocks


def gram_counts(texts: DataFrame, blocks: int) -> DataFrame:
    """Counts in the learnt texts of each block's words (length 1) and word pairs (length 2).

    ``counts`` holds 64-bit integers in the order of the grams' hashes, in one part for every
    few blocks.  One further row for each part, without a block, has its ``spectrum``:
    the grams seen once, twice and so on, the sum of counts and the number of grams.
    """
    parts = blocks // BLOCKS_IN_A_PART + 1
    limits = np.array([i * (1 << 64) // parts for i in range(1, parts)], np.uint64)

    def asked(table: pa.Table) -> pa.Table:
        tokens = Tokens(table["text"])
        learnt = ~table["held_out"].to_numpy()[tokens.text]
        rows = []
        for length, grams, at in ((1, tokens.words, tokens.word), (2, tokens.pairs, tokens.pair)):
            n = np.bincount(at[learnt], minlength=len(grams)).astype(np.int32)
            ends = np.searchsorted(grams, limits)
            for part, (few, times) in enumerate(zip(np.split(grams, ends), np.split(n, ends))):
                if len(few):
                    rows.append({"block": table["block"][0].as_py(), "length": length, "part": part, "grams": few.tobytes(), "n": times.tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("length", pa.int32()), ("part", pa.int32()), ("grams", pa.binary()), ("n", pa.binary())]))

    def answered(table: pa.Table) -> pa.Table:
        asked_for = table["grams"].to_pylist()
        grams, at = np.unique(np.frombuffer(b"".join(asked_for), np.uint64), return_inverse=True)
        counts = np.bincount(at, np.frombuffer(b"".join(table["n"].to_pylist()), np.int32), len(grams)).astype(np.int64)
        ends = np.cumsum([len(g) // 8 for g in asked_for])[:-1]
        seen = counts[counts > 0]
        spectrum = [*np.bincount(np.minimum(seen, TRUSTED_ABOVE + 2), minlength=TRUSTED_ABOVE + 3)[1:-1].tolist(), int(seen.sum()), len(seen)]
        length, part = table["length"][0].as_py(), table["part"][0].as_py()
        rows = [{"block": b, "counts": c.tobytes()} for b, c in zip(table["block"].to_pylist(), np.split(counts[at], ends))]
        rows = [row | {"length": length, "part": part} for row in [*rows, {"spectrum": spectrum}]]
        return pa.Table.from_pylist(
            rows, pa.schema([("block", pa.int64()), ("part", pa.int32()), ("counts", pa.binary()), ("spectrum", pa.list_(pa.int64())), ("length", pa.int32())])
        )

    wanted = texts.groupBy("block").applyInArrow(asked, "block long, length int, part int, grams binary, n binary")
    return wanted.repartition(2 * parts, "length", "part").groupBy("length", "part").applyInArrow(answered, "block long, part int, counts binary, spectrum array<long>, length int")


def score(docs: DataFrame) -> DataFrame:
    """Log10 probability of each text of ``docs`` (doc_id, text), learnt from the other folds.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score, one row for
    each input row; ``base_score`` is that of single words with one added to each count.  NULL
    and empty texts have the end token alone.
    """
    texts, blocks = in_blocks(docs)
    tasks = blocks // BLOCKS_IN_A_TASK + 1
    texts = texts.repartition(tasks, "block")
    counts = saved(gram_counts(texts, blocks), "length")
    sums = counts.where("block is null").select("length", F.posexplode("spectrum").alias("at", "n")).groupBy("length", "at").agg(F.sum("n").alias("n"))
    spectra = {1: [0] * (TRUSTED_ABOVE + 3), 2: [0] * (TRUSTED_ABOVE + 3)}
    for r in sums.collect():
        spectra[r["length"]][r["at"]] = r["n"]
    words, pairs = discounted_order(spectra[1]), discounted_order(spectra[2])
    unknown = unknown_share(words, spectra[1])

    def scored(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens(table["text"])
        answers = answers.sort_by([("length", "ascending"), ("part", "ascending")])
        found = np.frombuffer(b"".join(answers["counts"].to_pylist()), np.int64)
        alone, together = found[: len(tokens.words)], found[len(tokens.words) :][tokens.pair]
        before = alone[tokens.history]
        single = np.where(alone > 0, words.discounted(alone) / max(words.total, 1), unknown)
        share = pairs.discounted(together)
        each = np.log(np.where(together > 0, share / np.maximum(before, 1), single[tokens.word]))
        base = np.log10((alone + 1) / (words.total + words.distinct + 1))

        per_text = lambda values: np.add.reduceat(values, np.cumsum(tokens.sizes) - tokens.sizes)
        row = (table["block"][0].as_py() << 32) + np.arange(len(table))
        scores = pa.table(
            {
                "row": row, "doc_id": table["doc_id"], "held_out": table["held_out"], "n": tokens.sizes, "known": per_text((alone > 0)[tokens.word].astype(np.int64)),
                "base": per_text(base[tokens.word]), "full": per_text(each), "kind": ["text"] * len(table),
            }
        )

        missing = (together == 0) & (before > 0)
        owed, n = np.unique(tokens.text[missing] * len(tokens.words) + tokens.history[missing], return_counts=True)
        history = tokens.words[owed % len(tokens.words)].view(np.int64)
        owed = pa.table({"row": row[owed // len(tokens.words)], "history": history, "n": n, "kind": ["backed off"] * len(n)})

        learnt = ~table["held_out"].to_numpy()[tokens.text]
        at, times = tokens.history[learnt], together[learnt]
        freed = np.bincount(at, (1 - share[learnt] / times) / before[learnt], len(alone)).astype(float)
        followed = np.bincount(at, single[tokens.word[learnt]] / times, len(alone)).astype(float)
        known = np.flatnonzero(freed)
        weights = pa.table(
            {"history": tokens.words[known].view(np.int64), "base": freed[known], "full": followed[known], "kind": ["history"] * len(known)}
        )
        return pa.concat_tables([scores, owed, weights], promote_options="default")

    kind = dict(docs.dtypes)["doc_id"]
    columns = f"row long, doc_id {kind}, held_out boolean, n long, known long, base double, full double, kind string, history long"
    answers = counts.where("block is not null").repartition(tasks, "block")
    parts = saved(texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, columns), "kind")

    # Stored, since Spark splits a frequent history's rows only in a join that no aggregate feeds.
    weights = saved(parts.where("kind = 'history'").groupBy("history").agg(F.log(F.sum("base") / (1 - F.sum("full"))).alias("weight")))
    owed = parts.where("kind = 'backed off'").select("row", "history", "n").join(weights, "history")
    owed = owed.groupBy("row").agg(F.sum(F.col("n") * F.col("weight")).alias("owed"))
    return parts.where("kind = 'text'").join(owed, "row", "left").select(
        "doc_id", "held_out", F.col("n").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(words.total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), ((F.col("full") + F.coalesce("owed", F.lit(0.0))) / F.lit(float(np.log(10)))).alias("score"),
    )


def score_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Model score of every document beside that of single words."""
    return score(read(spark, root, "documents"))
