"""The Merkle manifest against digests taken one by one in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import merkle
from ledgerline.llm.merkle import FAN_OUT, prove


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row, text: str | None) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf the digests before and after it in each run on its way up."""
    paths, level, at = [[] for _ in digests], digests, list(range(len(digests)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = level[i // FAN_OUT * FAN_OUT :][:FAN_OUT]
            path.append(("".join(run[: i % FAN_OUT]), "".join(run[i % FAN_OUT + 1 :])))
        level = [digest("".join(level[i : i + FAN_OUT])) for i in range(0, len(level), FAN_OUT)]
        at = [i // FAN_OUT for i in at]
    return level[0], paths


def expected(rows, received) -> list[tuple]:
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r.source == s), key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text))) for s in sources]
    trees = [tree([leaf(r, r.text) for r in group]) for group in groups]
    root, tops = tree([subroot for subroot, _ in trees])
    found = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            folded = leaf(row, received(row.text))
            for before, after in path + top:
                folded = digest(before + folded + after)
            proof = digest("".join(before + after for before, after in path + top))
            found.append((row.doc_id, row.source, leaf(row, row.text), subroot, root, proof, folded, folded == root))
    return found


def assert_proved(docs, received=lambda text: text, **columns):
    key = lambda row: tuple(str(v) for v in row)
    assert sorted(map(tuple, prove(docs, **columns).collect()), key=key) == sorted(expected(docs.collect(), received), key=key)


def test_odd_documents(odd_docs):
    assert_proved(odd_docs, lambda text: text and text.replace("o", "0"), text=F.replace("text", F.lit("o"), F.lit("0")))


def test_trees_of_different_heights(spark):
    sizes = {None: 1, "": 16, "a": 17, "é": 257, "b": 2, **{f"s{i}": 1 for i in range(14)}}
    rows = [(i, "en", s, i, f"text {i}") for s, n in sizes.items() for i in range(n)]
    assert_proved(spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars long, text string").repartition(5))


def test_repeated_rows_and_missing_ids(spark):
    rows = [(i, None, "a", None, t) for i, t in [(1, "x"), (1, "x"), (None, "y"), (None, None), (None, ""), (2, "x")]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars long, text string")
    assert_proved(docs)
    assert prove(docs.where("doc_id = 2")).first().root == leaf(docs.where("doc_id = 2").first(), "x")


def test_no_documents(no_docs):
    assert prove(no_docs).count() == 0


@pytest.mark.parametrize("field", merkle.FIELDS)
def test_every_field_counts(odd_docs, field):
    docs = odd_docs.where("doc_id < 30")
    found = prove(docs, **{field: F.when(F.col("doc_id") == 9, F.lit("7")).otherwise(F.col(field))})
    assert [r.doc_id for r in found.where("not verified").collect()] == [9]
