"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; each is the majority over the hashes of a text's word shingles.
Two documents are linked when their fingerprints differ in few bits.  By the pigeonhole
principle, fingerprints cut into more blocks than they differ in bits agree on some blocks, so
linked ones meet in a join on blocks, where the bit distance is then verified.

Documents of one fingerprint are one node, so copies cost nothing beyond their fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.common import read, rows_kept, saved, text_key
from ledgerline.llm.components import smallest_reachable

SEED = 42
CHUNK = 16_384


def fingerprint(text: str, words: int) -> int:
    """SimHash of ``text`` over its shingles of ``words`` words; 0 for a text without words."""
    line = b" ".join(text.encode().lower().split())
    if not line:
        return 0
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.concatenate([spaces, [len(line)]])
    size = min(words, len(starts))
    starts, ends = starts[: len(starts) - size + 1].tolist(), ends[size - 1 :].tolist()
    total = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = [xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[at : at + CHUNK], ends[at : at + CHUNK])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_key and fingerprint (64 bits in a long) of each document; NULL texts are empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or "", words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(found, pa.int64())], ["doc_id", "text_key", "fingerprint"])

    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    return rows.mapInArrow(hashed, f"doc_id {kind}, text_key long, fingerprint long")


def _blocks(bits: Column, distance: int, spare: int) -> list[Column]:
    """Keys of ``bits``: every choice of ``spare`` blocks from ``distance + spare`` blocks."""
    count = distance + spare
    edges = [64 * i // count for i in range(count + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    keys = []
    for chosen in combinations(masks, spare):
        mask = sum(chosen)
        keys.append(bits.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
    return keys


def links(nodes: DataFrame, distance: int, spare: int = 3) -> DataFrame:
    """Pairs of distinct fingerprints (a < b) that differ in at most ``distance`` bits.

    ``nodes`` has one row for each ``fingerprint``.  More ``spare`` blocks make longer keys: fewer
    chance meetings, but more keys for each fingerprint.  A pair is found under the first key it
    shares and under no other.
    """
    keys = lambda c: _blocks(F.col(c), distance, spare)
    found = nodes.select("fingerprint", F.posexplode(F.array(*keys("fingerprint"))).alias("nth", "block"))
    a, b = found.withColumnRenamed("fingerprint", "a"), found.withColumnRenamed("fingerprint", "b")
    first = F.array_position(F.array(*[x == y for x, y in zip(keys("a"), keys("b"))]), True) - 1
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    met = a.alias("x").join(b.alias("y"), (F.col("x.nth") == F.col("y.nth")) & (F.col("x.block") == F.col("y.block")) & near)
    return met.where(F.col("x.nth") == first).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) with its fingerprint and group.

    Returns doc_id, text_key, fingerprint, hub and component_id, the smallest doc_id that links
    lead to.  Texts without words have fingerprint 0 and are linked like any others.  NULL ids take
    part, and name a group only if it has no other id.  Where ids are NULL or repeated, groups can
    share a component_id; ``hub``, the smallest fingerprint of a group, is its own.
    """
    prints = saved(fingerprints(docs, words))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    groups = smallest_reachable(nodes, links(nodes, distance), "fingerprint", "smallest")
    return prints.join(groups.withColumnRenamed("label", "component_id"), "fingerprint")


def one_of_each_group(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they were."""
    found = near_duplicates(docs, words, distance)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.groupBy("hub").agg(F.min(F.struct("doc_id", "text_key")).alias("kept")).select("kept.*")
    return rows_kept(docs, kept)


def group_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
