"""Duplicate operators against brute-force versions over the same rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.exact_dedup import exact_groups, first_copies
from ledgerline.llm.line_dedup import LineRuns, drop_repeated_lines, lines_of
from ledgerline.llm.simhash import near_duplicates, one_of_each_group


def _texts(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def _check_exact(docs, **options) -> None:
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in _texts(docs).items()}
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    found = exact_groups(docs, **options).collect()
    assert len(found) == len(texts)
    for r in found:
        group = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_equal_texts_share_a_group(odd_docs, documents):
    _check_exact(odd_docs)
    _check_exact(documents, block_bytes=500)


def test_contents_with_one_digest_stay_apart(odd_docs):
    _check_exact(odd_docs, block_bytes=4_096, digest=lambda block: F.octet_length(block).cast("long"))


def test_first_copies_keep_all_columns_and_one_row_of_a_repeated_id(odd_docs, no_docs):
    once = first_copies(odd_docs)
    assert once.columns == odd_docs.columns
    expected = sorted(r.doc_id for r in exact_groups(odd_docs).where("kept").collect())
    assert sorted(r.doc_id for r in once.collect()) == expected
    assert sorted(r.doc_id for r in first_copies(odd_docs.unionAll(odd_docs)).collect()) == expected
    assert first_copies(no_docs).count() == 0
    without_id = odd_docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    assert first_copies(without_id).count() == 1


def _fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _check_near(docs) -> None:
    prints = {i: _fingerprint(t) for i, t in _texts(docs).items()}
    smallest = {i: i for i in prints}
    changed = True
    ids = sorted(prints)
    near = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 2]
    while changed:
        changed = False
        for a, b in near:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    found = near_duplicates(docs).collect()
    assert len(found) == len(prints)
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {i: (prints[i], smallest[i]) for i in prints}


def test_near_duplicates_match_all_pairs(odd_docs, documents):
    _check_near(odd_docs)
    _check_near(documents)


def test_one_document_of_each_near_duplicate_group_stays(odd_docs, no_docs):
    kept = one_of_each_group(odd_docs.unionAll(odd_docs))
    groups = {r.component_id for r in near_duplicates(odd_docs).collect()}
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert one_of_each_group(no_docs).count() == 0


@pytest.mark.parametrize("doc_id", [None, 7])
def test_unlike_texts_without_ids_of_their_own_all_stay(spark, doc_id):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue", "grey")]
    docs = spark.createDataFrame([(doc_id, t) for t in [*texts, texts[0], texts[1].upper()]], "doc_id long, text string")
    assert sorted(r.text.lower() for r in one_of_each_group(docs).collect()) == sorted(texts)


def _check_lines(docs, **options) -> None:
    texts = _texts(docs)
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    owner: dict[str, int] = {}
    for i in sorted(texts):
        for line in texts[i].split("\n"):
            owner.setdefault(key(line), i)
    found = drop_repeated_lines(docs, **options).collect()
    assert Counter(r.doc_id for r in found) == Counter(list(texts))
    for r in found:
        lines = texts[r.doc_id].split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == r.doc_id]
        assert (r.n_lines, r.n_dropped, r.text) == (len(lines), len(lines) - len(stay), "\n".join(stay))


def test_repeated_lines_stay_in_the_first_document(odd_docs, documents, no_docs):
    _check_lines(odd_docs)
    _check_lines(documents, batches=5)
    assert drop_repeated_lines(no_docs).count() == 0


def test_text_ids_and_long_lists_of_lines(spark):
    texts = {f"id {i:03}": "\n".join([f"a line of document {i}", *(f"line {n} that comes {i % 3} times" for n in range(i, 400))]) for i in range(0, 60, 7)}
    docs = spark.createDataFrame([*texts.items(), ("id", "a line of document 7"), ("é", None), ("", "a line of document 14\n\n")], "doc_id string, text string")
    _check_lines(docs, batches=2)


def test_a_later_session_continues_the_runs(spark, scratch, documents):
    middle = documents.approxQuantile("doc_id", [0.5], 0)[0]
    whole = {r.doc_id: r for r in drop_repeated_lines(documents).collect()}
    for part in (documents.where(F.col("doc_id") <= middle), documents.where(F.col("doc_id") > middle)):
        again = [drop_repeated_lines(part, runs=LineRuns(spark.newSession(), f"{scratch}/lines")).collect() for _ in range(2)]
        assert sorted(again[0]) == sorted(again[1]) == sorted(whole[r.doc_id] for r in part.select("doc_id").collect())


@pytest.mark.parametrize("doc_id", [None, 7])
def test_lines_go_only_from_the_texts_that_repeat_them(spark, doc_id):
    shared = "a line that both texts have"
    texts = [f"the first line of one\nits second line\n{shared}", f"{shared}\nthe only other line", "a text of one line"]
    found = drop_repeated_lines(spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string")).collect()
    assert sorted(r.n_lines for r in found) == [1, 2, 3] and sum(r.n_dropped for r in found) == 1
    assert sorted(line for r in found for line in r.text.split("\n")) == sorted({line for t in texts for line in t.split("\n")})


def test_runs_are_compacted_and_hold_each_line_once(spark, documents):
    runs = LineRuns(spark, fan_out=2)
    lines = lines_of(documents)
    for part in range(5):
        runs.add(lines.where(F.col("doc_id") % 5 == part))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert runs.all().count() == lines.select("first", "second").distinct().count()
