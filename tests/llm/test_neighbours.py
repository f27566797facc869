from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.neighbours import nearest, quantised


def _brute(rows: dict[int, list[float]], k: int) -> dict[int, list[int]]:
    good = {i: np.array(v, float) for i, v in rows.items() if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    out = {}
    for q in (i for i in good if i % 50 == 0):
        cos = {i: float(v @ good[q] / np.linalg.norm(v) / np.linalg.norm(good[q])) for i, v in good.items() if i != q and len(v) == len(good[q])}
        out[q] = sorted(cos, key=lambda i: (-round(cos[i], 12), i))[:k]
    return out


def _found(vectors) -> dict[int, list[int]]:
    rows = sorted(nearest(vectors, F.col("vec_id") % 50 == 0).collect(), key=lambda r: (r.query_id, r.rank))
    out: dict[int, list[int]] = {}
    for r in rows:
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_neighbours_match_all_pairs(spark, small_root):
    vectors = spark.read.parquet(f"{small_root}/embeddings.parquet")
    assert _found(vectors) == _brute({r.vec_id: r.embedding for r in vectors.collect()}, 5)


def test_odd_vectors_and_ties(spark):
    rows = {i: [float(i % 7), 1.0, float(i % 3)] for i in range(120)}
    rows |= {200: None, 201: [0.0, 0.0, 0.0], 202: [1.0, None, 0.0], 203: [math.nan, 1.0, 1.0], 204: [math.inf, 1.0, 0.0], 205: [1e300, 1e300, 0.0], 250: [1.0, 2.0]}
    vectors = spark.createDataFrame([(i, v, "n") for i, v in rows.items()], "vec_id long, embedding array<double>, score string")
    found, brute = _found(vectors), _brute({i: v for i, v in rows.items() if i != 205}, 5)
    assert set(found) == set(brute) - {250}
    assert found[50] == brute[50] and found[100] == brute[100]
    assert _found(vectors.limit(0)) == {}


def test_quantisation_error_is_bounded():
    rows = np.random.default_rng(1).normal(size=(200, 48))
    whole, step, error = quantised(rows)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (whole @ whole.T) * step[:, None] * step[None, :]
    assert (np.abs(near - unit @ unit.T) <= error[:, None] * (1 + error[None, :]) + error[None, :] + 1e-6).all()
