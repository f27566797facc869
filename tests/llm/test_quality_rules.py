"""Counts against plain Python, and rules against labels that they didn't learn from."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.quality_rules import WINDOW, condition, judge, learn, measured, verdict


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
    seen: dict[tuple, list[int]] = {}
    for i in range(len(words) - WINDOW + 1):
        seen.setdefault(tuple(words[i : i + WINDOW]), []).append(i)
    repeated = {j for places in seen.values() if len(places) > 1 for i in places for j in range(i, i + WINDOW)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def repetitive():
    """Made-up texts whose windows repeat in all ways: at once, overlapping, apart, at both ends."""
    few, many = "a b c d e f g h", " ".join(f"w{i}" for i in range(30))
    return [f"{few} {few}", f"{few} a {few}", "a " * 9, "a " * 8, f"{few} {many} {few}", f"{many}\n{many}\n\n \n{many}", f"  {few}\t{few[2:]} a ", "#|<> $%&* x\n#|<> $%&* x", "é ü\x0bö\x1cß x"]


def test_counts(spark, odd_texts, repetitive):
    texts = odd_texts + repetitive
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measured(docs).collect()}
    assert found == {i: counts(t) for i, t in enumerate(texts)}


def test_held_out_labels(spark, large_root, odd_docs):
    docs, labels = (spark.read.parquet(f"{large_root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found, rules = judge(docs, labels.where(~held_out))
    shares = found.join(labels.where(held_out), "doc_id").where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in shares}
    assert rules and kept[1] >= 0.99 and kept[0] <= 0.1
    assert measured(odd_docs).where(verdict(rules) & (F.col("n_words") < 20)).count() == 0


def test_a_rule_takes_the_conditions_it_needs(spark):
    """Poor texts, made up for the test, are those with many symbols and long words; either alone is fine."""
    columns = ["word_chars", "n_symbols", "n_capitals", "n_digits", "n_distinct_words", "n_repeat_words", "n_lines", "n_dup_lines"]
    symbols, length = F.expr("id % 10 >= 7"), F.expr("floor(id / 10) % 10 >= 6")
    rows = spark.range(3_000).select(F.col("id").alias("doc_id"), F.lit(100).alias("n_words"), *[F.lit(1).alias(c) for c in columns])
    rows = rows.withColumns({"n_capitals": F.lit(0), "n_digits": F.lit(0), "word_chars": F.expr("400 + 40 * (floor(doc_id / 10) % 10)"), "n_symbols": F.expr("(doc_id % 10) * word_chars / 100")})
    labels = spark.range(3_000).select(F.col("id").alias("doc_id"), (~(symbols & length)).cast("int").alias("quality"))
    rules = learn(rows, labels)
    assert rules and all({name for name, _, _ in rule} == {"symbol_share", "word_length"} for rule in rules)
    wrong = rows.join(labels, "doc_id").where(verdict(rules) != (F.col("quality") == 1))
    assert wrong.count() == 0, condition(rules[0])


def test_odd_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, None, 1), (3, 0, 1), (None, 1, 1), (3, 1, 1)], "doc_id long, quality int, text int")
    found, rules = judge(odd_docs, labels)
    assert rules == [] and found.count() == odd_docs.count()
    assert found.where("kept = base_failed").count() == 0
    assert judge(no_docs, labels)[0].count() == 0
    assert judge(odd_docs, labels.limit(0))[1] == []
