"""Nearest neighbours by a block matrix join.

Queries and candidates are dealt into blocks of bounded size, and each block of queries meets each
block of candidates in a task of its own.  There, tile by tile, a product of int8 vectors gives every
cosine with a bound on its quantisation error, pairs that can't be among the nearest go, and the
others are computed again from the original vectors.  Heaps keep the nearest of each query over the
tiles of a task; the few left of each task are ranked together.  No candidate is skipped.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read, saved

TILE_ROWS = 1_024
BLOCK_BYTES = 16 << 20
LEAST_BLOCKS = 32


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 steps (held as float32 for a fast exact product), step and error size."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / step).astype(np.int8)
    error = np.linalg.norm(unit - whole * step, axis=1)
    return whole.astype(np.float32), step[:, 0], error


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, in double precision; large components don't overflow."""
    a, b = a / np.abs(a).max(axis=1, keepdims=True), b / np.abs(b).max(axis=1, keepdims=True)
    return np.einsum("ij,ij->i", a, b) / (np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b)))


def _tile(ids, vectors, block, heaps: list[list], k: int) -> None:
    """Offer the rows of one tile to the heaps of (score, -id)."""
    query_ids, queries, (whole, step, error) = block
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    other, other_step, other_error = quantised(scaled)
    near = (whole @ other.T).astype(np.float64) * step[:, None] * other_step[None, :]
    slack = error[:, None] * (1 + other_error[None, :]) + other_error[None, :] + 1e-9
    own = query_ids[:, None] == ids[None, :]
    low = np.where(own, -np.inf, near - slack)
    floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
    if len(ids) > k:
        floor = np.maximum(floor, np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k])
    q, c = np.nonzero((near + slack >= floor[:, None]) & ~own)
    for i, score, other_id in zip(q.tolist(), cosines(queries[q], vectors[c]).tolist(), ids[c].tolist()):
        if len(heaps[i]) < k:
            heapq.heappush(heaps[i], (score, -other_id))
        elif (score, -other_id) > heaps[i][0]:
            heapq.heapreplace(heaps[i], (score, -other_id))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) for each row where ``is_query``.

    Returns query_id, rank, vec_id and score, the cosine; ties go to the smaller vec_id.  A row is
    no neighbour of its own id.  Vectors that are NULL, zero or hold a NULL or non-finite
    component take no part, and only vectors of one length are compared.  Of rows with one id
    the smallest vector counts.  Ids are whole numbers.  Without queries or candidates the result
    has no rows.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(F.col("embedding").isNotNull()).where(~bad & some).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = saved(rows.where("vec_id is not null").withColumn("width", F.size("embedding")))
    count = lambda kind: F.ceil(F.count_if(kind) * F.col("width") * 4 / BLOCK_BYTES)
    # Few candidates are cut finer, to keep all tasks busy.
    blocks = saved(rows.groupBy("width").agg(count(is_query).alias("rows"), F.greatest(count(F.lit(True)), F.lit(LEAST_BLOCKS)).alias("columns")))
    dealt = rows.join(blocks, "width")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64(F.lit(n), "vec_id"), F.col(n))
    queries = dealt.where(is_query).select("width", own("rows").alias("row"), every("columns").alias("column"), "vec_id", "embedding")
    others = dealt.where("rows > 0").select("width", every("rows").alias("row"), own("columns").alias("column"), "vec_id", "embedding")
    others = others.toDF("other_width", "other_row", "other_column", "other_id", "other")

    def offered(queries: pa.Table, others: pa.Table) -> pa.Table:
        heaps: list[list] = [[] for _ in range(len(queries))]
        if len(queries) and len(others):
            width, ids = queries["width"][0].as_py(), queries["vec_id"].to_numpy()
            own = _matrix(queries["embedding"].combine_chunks(), width)
            block = (ids, own, quantised(own / np.abs(own).max(axis=1, keepdims=True)))
            for at in range(0, len(others), TILE_ROWS):
                part = others.slice(at, TILE_ROWS)
                _tile(part["other_id"].to_numpy(), _matrix(part["other"].combine_chunks(), width), block, heaps, k)
        out = [(q, -other, score) for q, heap in zip(queries["vec_id"].to_pylist(), heaps) for score, other in heap]
        q, other, score = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(other, pa.int64()), "score": pa.array(score, pa.float64())})

    found = queries.groupBy("width", "row", "column").cogroup(others.groupBy("other_width", "other_row", "other_column")).applyInArrow(offered, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_in_all_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of each whose id is divisible by 50, among all the others."""
    return nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
