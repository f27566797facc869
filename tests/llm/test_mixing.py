from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.mixing import key_bin, mix, mixed_documents


def _targets(sizes: dict) -> dict:
    """Budgets by weight, the excess over twice a source's size reshared until none is left."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    capped: dict = {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(capped.values())
        free = [s for s in names if s not in capped]
        found = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: 2 * sizes[s] for s in free if found[s] > 2 * sizes[s]}
        if not over:
            return found | capped
        capped |= over


def _check(docs) -> None:
    rows = {r.doc_id: r for r in docs.collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in rows.items()}
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, r in rows.items():
        sizes[r.source] += size[i]
        largest[r.source] = max(largest[r.source], size[i])
    targets = _targets(sizes)
    found = mix(docs)[0].collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[r.source])
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 2
        assert r.copies >= int(r.target / r.source_size + 1e-9) if r.source_size else True
        taken[r.source] += r.copies * r.size
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6
    again = {(r.doc_id, r.copies) for r in mix(docs.repartition(5))[0].collect()}
    assert again == {(r.doc_id, r.copies) for r in found}


def test_sources_meet_their_targets(odd_docs, documents):
    _check(odd_docs)
    _check(documents)


def test_documents_come_as_often_as_they_are_taken(odd_docs, no_docs):
    copies = {r.doc_id: r.copies for r in mix(odd_docs)[0].collect() if r.copies}
    mixed = mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == copies
    assert mixed_documents(no_docs).count() == 0


def test_better_documents_are_preferred(spark):
    rows = [(i, "plain words in a row" if i % 2 else "pl@@ w### i# @ r@@", s) for i in range(2_000) for s in ["a"]] + [(i, "other words", "b") for i in range(2_000, 6_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix(docs, weights=(1, 6), share=0.9)[0].where("source = 'a' and copies = 1").collect()
    assert found and sum(r.doc_id % 2 for r in found) > 0.7 * len(found)


@pytest.mark.parametrize("weight", [0.05, 0.3, 1.0])
def test_no_bin_holds_much_of_a_source(spark, weight):
    draws = spark.range(200_000).select((F.log((F.col("id") + 0.5) / 200_000) / weight).alias("draw"))
    bins = draws.groupBy(key_bin(F.col("draw"), 65_536).alias("bin")).agg(F.count("*").alias("n"), F.max("draw").alias("largest"), F.min("draw").alias("smallest"))
    assert bins.agg(F.max("n")).first()[0] < 0.001 * 200_000
    ordered = bins.orderBy("bin").collect()
    assert all(a.smallest > b.largest for a, b in zip(ordered, ordered[1:]))
