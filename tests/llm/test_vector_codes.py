"""Codes and codebooks against plain loops over all vectors and all entries."""

from __future__ import annotations

from math import floor

import numpy as np
import pytest

from ledgerline.llm.vector_codes import BLOCK, Blocks, compress, hilbert_keys

SCHEMA = "vec_id long, label int, embedding array<float>, points int"


def expected(rows, parts=16, entries=64, rounds=2):
    """Codes and codebooks as the definition states them."""
    rows = [r for r in rows if r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    whole = {i: [floor(256 * float(np.float32(x))) for x in r[2]] for i, r in enumerate(rows)}
    size = len(rows[0][2]) // parts
    first = sorted(whole, key=lambda i: (rows[i][0] is None, rows[i][0], rows[i][2]))[:entries]
    cut = lambda i, p: whole[i][p * size : (p + 1) * size]
    books = [[cut(i, p) for i in first] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda i, p: min((apart(cut(i, p), e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            held = [[] for _ in books[p]]
            for i in whole:
                held[nearest(i, p)[1]].append(cut(i, p))
            books[p] = [[sum(c) // len(h) for c in zip(*h)] if h else e for h, e in zip(held, books[p])]
    found = [[nearest(i, p) for p in range(parts)] for i in whole]
    return sorted((str(rows[i][0]), str(rows[i][1]), "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in zip(whole, found)), books


def assert_coded(spark, rows, **options):
    codes, books = compress(spark.createDataFrame(rows, SCHEMA).repartition(3), **options)
    wanted, wanted_books = expected(rows, **options)
    assert books.tolist() == wanted_books
    assert sorted((str(r.vec_id), str(r.label), r.code, r.error) for r in codes.collect()) == wanted


def test_odd_vectors(spark):
    random = np.random.default_rng(3)
    rows = [(i, i % 3 or None, random.normal(size=32).tolist(), 0) for i in range(300)]
    rows += [(5, 1, rows[0][2], 0), (5, 1, rows[0][2], 0), (None, None, rows[1][2], 0), (900, 1, [0.0] * 32, 0), (901, 1, [-3e4, 2e4] * 16, 0)]
    bad = [None, [], [1.0] * 31 + [None], [float("nan")] * 32, [float("inf")] + [0.0] * 31]
    assert_coded(spark, [(-1, 1, v, 0) for v in bad] + rows)


def test_ties_go_to_the_lower_entry(spark):
    rows = [(i, 0, [float(i % 5) / 128] * 16, 0) for i in range(150)]
    assert_coded(spark, rows, entries=7, rounds=3)


def test_few_vectors_and_none(spark):
    assert_coded(spark, [(2, 7, [0.5] * 16, 0), (1, 7, [0.25] * 16, 0)])
    codes, books = compress(spark.createDataFrame([(1, 1, None, 0)], SCHEMA))
    assert codes.count() == 0 and books.size == 0


def test_lengths_that_differ_or_leave_a_remainder(spark):
    rows = [(1, 0, [1.0] * 17, 0), (2, 0, [2.0] * 17, 0), (3, 0, [1.0] * 16, 0)]
    codes, books = compress(spark.createDataFrame(rows, SCHEMA))
    assert {r.vec_id: r.error for r in codes.collect()} == {1: 0, 2: 0}
    assert books.shape == (16, 2, 2)


@pytest.mark.parametrize("axes", [1, 2, 3])
def test_the_curve_moves_one_step_at_a_time(axes):
    grid = np.stack(np.meshgrid(*[np.arange(256 if axes < 3 else 16)] * axes), -1).reshape(-1, axes)
    walked = grid[np.argsort(hilbert_keys(grid if axes < 3 else grid * 17))]
    assert (np.abs(np.diff(walked, axis=0)).sum(1) == 1).all()


def test_short_lists_leave_work_out():
    points = np.random.default_rng(1).integers(-500, 500, (64 * BLOCK, 2))
    order = np.argsort(hilbert_keys(points))
    blocks, entries = Blocks(order, points[order]), points[:64].astype(np.int64)
    assert blocks.short_lists(entries).mean() < 0.2
