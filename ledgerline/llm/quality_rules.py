"""Quality rules that people can read, learnt from labelled documents.

Two fixed rules turn away very short and very repetitive texts.  For the others a decision list is
learnt by sequential covering: a rule grows condition by condition towards documents labelled as
poor, loses its last conditions again where other labelled documents don't bear them out, and the
next rule is learnt from what is left.  The list ends up as one Spark condition.

Every step of learning is an aggregate over all labelled documents, of which only the counts for
each statistic and threshold reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import UPPER, WHITE, WHITE_RUN, read, saved

WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: What a rule can test: shares of characters, of words and of lines.
STATISTICS = {
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "digit_share": "n_digits / word_chars",
    "word_length": "word_chars / n_words",
    "distinct_words": "n_distinct_words / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
Condition = tuple[str, str, float]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _count_of(characters: str) -> Column:
    return F.length("text") - F.length(F.translate("text", characters, ""))


def _covered(windows: Column) -> Column:
    """Number of words in the windows that occur more than once."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda all_, x, i: (F.get(all_, i - 1)["h"] == x["h"]) | (F.get(all_, i + 1)["h"] == x["h"])
    again = _with(ordered, lambda all_: F.filter(all_, lambda x, i: F.coalesce(same(all_, x, i), F.lit(False))))
    places = F.sort_array(F.transform(again, lambda x: x["i"]))
    steps = _with(places, lambda p: F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measured(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of each row of ``docs`` (doc_id, text); a NULL text is empty.

    Windows of ``WINDOW`` words are compared by 64-bit hashes, put together from those of their halves.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    plain = F.btrim("text", F.lit(WHITE))
    words = texts.select(
        "doc_id", F.length(F.translate("text", WHITE, "")).alias("word_chars"), _count_of(SYMBOLS).alias("n_symbols"), _count_of(UPPER).alias("n_capitals"),
        _count_of("0123456789").alias("n_digits"), F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "").alias("lines"),
        F.when(plain != "", F.transform(F.split(plain, WHITE_RUN), lambda w: F.xxhash64(w))).otherwise(F.array().cast("array<long>")).alias("words"),
    )
    pairs = lambda hashes, apart: _with(hashes, lambda h: F.zip_with(h, F.slice(h, apart + 1, F.greatest(F.size(h), F.lit(1))), lambda a, b: F.xxhash64(a, b)))
    windows = pairs(pairs(pairs(F.col("words"), 1), 2), 4)
    windows = F.slice(windows, F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))
    found = words.select("*", windows.alias("windows"))
    repeated = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered(F.col("windows"))).otherwise(0)
    counts = {
        "n_words": F.size("words"), "n_distinct_words": F.size(F.array_distinct("words")), "n_repeat_words": repeated,
        "n_lines": F.size("lines"), "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    same = ["word_chars", "n_symbols", "n_capitals", "n_digits"]
    return found.select("doc_id", *[F.col(c).cast("long").alias(c) for c in same], *[c.cast("long").alias(name) for name, c in counts.items()])


def condition(rule: list[Condition]) -> str:
    """A rule as SQL over the counts of :func:`measured`."""
    return " and ".join(f"{STATISTICS[name]} {sign} {limit!r}D" for name, sign, limit in rule)


def verdict(rules: list[list[Condition]]) -> Column:
    """Whether a document is kept: the first rule that applies turns it away."""
    first = F.when(F.expr(BASE_FAILED), False)
    for rule in rules:
        first = first.when(F.expr(condition(rule)), False)
    return first.otherwise(True)


def _thresholds(marked: DataFrame, most: int) -> dict[str, list[float]]:
    """Values half-way between neighbouring quantiles of poor and of good documents."""
    steps = [i / most for i in range(most + 1)]
    found = marked.groupBy("poor").agg(*[F.percentile_approx(F.expr(s), steps, 10_000).alias(name) for name, s in STATISTICS.items()]).collect()
    limits = {}
    for name in STATISTICS:
        values = sorted({v for row in found for v in row[name] or []})
        limits[name] = [(a + b) / 2 for a, b in zip(values, values[1:])]
    return limits


def _gain(poor: int, good: int, before: tuple[int, int]) -> float:
    """FOIL's gain: what a condition adds to the purity of a rule, for each poor document left in it."""
    return poor * (log2(poor / (poor + good)) - log2(before[0] / sum(before))) if poor else 0.0


def _grown(rows: DataFrame, limits: dict[str, list[float]], most_conditions: int) -> list[Condition]:
    """A rule for the poor documents of ``rows``, made pure step by step."""
    rule: list[Condition] = []
    while len(rule) < most_conditions:
        left = rows.where(condition(rule)) if rule else rows
        bins = [F.struct(F.lit(name).alias("name"), F.size(F.filter(F.lit(limits[name]), lambda x: x < F.expr(s))).alias("bin")) for name, s in STATISTICS.items() if limits[name]]
        if not bins:
            break
        counts: dict[str, list[list[int]]] = {name: [[0, 0] for _ in range(len(values) + 1)] for name, values in limits.items()}
        for r in left.select("poor", F.inline(F.array(*bins))).groupBy("name", "bin").agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")).collect():
            counts[r["name"]][r["bin"]] = [r["poor"], r["good"]]
        best = (0.0, None)
        for name, values in limits.items():
            total = tuple(map(sum, zip(*counts[name])))
            below = [0, 0]
            for limit, (poor, good) in zip(values, counts[name]):
                below = [below[0] + poor, below[1] + good]
                above = [total[0] - below[0], total[1] - below[1]]
                best = max(best, (_gain(*above, total), (name, ">", limit)), (_gain(*below, total), (name, "<=", limit)), key=lambda x: x[0])
        if not best[1]:
            break
        rule.append(best[1])
    return rule


def _pruned(rows: DataFrame, rule: list[Condition], least: float) -> list[Condition]:
    """The beginning of ``rule`` that serves best on other documents; nothing if it's wrong too often."""
    starts = [rule[: i + 1] for i in range(len(rule))]
    sums = [F.struct(F.count_if(F.expr(condition(s)) & F.col("poor")).alias("poor"), F.count_if(F.expr(condition(s)) & ~F.col("poor")).alias("good")) for s in starts]
    found = rows.agg(F.array(*sums).alias("found")).first()["found"]
    worth = [((r["poor"] - r["good"]) / max(r["poor"] + r["good"], 1), r["poor"], -i) for i, r in enumerate(found)]
    best = max(worth)
    return starts[-best[2]] if best[1] and best[0] >= 2 * least - 1 else []


def learn(counts: DataFrame, labels: DataFrame, most_rules: int = 8, most_conditions: int = 3, least_precision: float = 0.9, quantiles: int = 32) -> list[list[Condition]]:
    """Ordered rules that recognise documents of quality 0 among those that pass the fixed rules.

    ``counts`` comes from :func:`measured`.  Two of three labelled documents grow rules, the others
    prune them; a rule stays if ``least_precision`` of those that it turns away there are poor.
    Without labels of both kinds there are no rules.
    """
    known = labels.where("quality is not null").select(F.col("doc_id").alias("_id"), (F.col("quality") == 0).alias("poor"))
    marked = counts.where(f"not ({BASE_FAILED})").join(known, F.col("doc_id") == F.col("_id"))
    rest = saved(marked.withColumn("grows", F.crc32(F.col("doc_id").cast("string")) % 3 != 0))
    limits, rules = _thresholds(rest, quantiles), []
    while len(rules) < most_rules:
        rule = _grown(rest.where("grows"), limits, most_conditions)
        rule = _pruned(rest.where("not grows"), rule, least_precision) if rule else rule
        if not rule:
            break
        rules.append(rule)
        rest = rest.where(f"not ({condition(rule)})")
    return rules


def judge(docs: DataFrame, labels: DataFrame, **options) -> tuple[DataFrame, list[list[Condition]]]:
    """The counts of every row of ``docs`` with base_failed and kept, and the rules behind them."""
    counts = saved(measured(docs))
    rules = learn(counts, labels, **options)
    return counts.withColumns({"base_failed": F.expr(BASE_FAILED), "kept": verdict(rules)}), rules


def judge_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    found, _ = judge(read(spark, root, "documents"), read(spark, root, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
