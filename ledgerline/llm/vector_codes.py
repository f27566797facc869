"""Compress vectors to a few bytes each: one code for each part of a vector.

Vectors are taken in whole steps of 1/256 and cut into parts.  Each part position has a codebook,
and a part is coded as its nearest entry; the entries move to the mean of their parts in every round.

The parts are packed once into flat blocks.  Parts that follow each other on a Hilbert curve lie
close together, so a block keeps the box around its parts and their sum.  In every round, distances
between box and entries leave a short list for the whole block.  Where one entry is left, the
block's sum goes to it and no part is looked at; else exact integer distances decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read, saved

STEPS = 256
LARGEST = 1 << 24
BLOCK = 64
PACKED_BYTES = 4 << 20


def whole_steps(vectors: np.ndarray, parts: int) -> np.ndarray:
    """(part, vector, position) integers; zeros fill the last part if ``parts`` doesn't divide the length."""
    whole = np.clip(np.floor(vectors.astype(np.float64) * STEPS), -LARGEST, LARGEST).astype(np.int32)
    whole = np.pad(whole, [(0, 0), (0, -whole.shape[1] % parts)])
    return whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place of each row on a Hilbert curve through the box around them all, after Skilling's method."""
    axes = (points[:, :62].astype(np.int64) - points[:, :62].min(0)).T
    bits = max(1, min(8, 62 // len(axes)))
    axes = axes * ((1 << bits) - 1) // np.maximum(axes.max(), 1)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            up = (axis >> bit & 1).astype(bool)
            swapped = np.where(up, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(up, low, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | axis >> bit & 1
    return key


class Blocks:
    """The parts at one position of some vectors, in flat blocks along the curve."""

    def __init__(self, order: np.ndarray, points: np.ndarray):
        """``points`` follow ``order``; the last block is filled up with its last point, which counts once."""
        self.order, n, width = order, *points.shape
        self.points = np.pad(points, [(0, -n % BLOCK), (0, 0)], mode="edge").reshape(-1, BLOCK, width).astype(np.int64)
        self.real = (np.arange(len(self.points) * BLOCK) < n).reshape(-1, BLOCK)
        self.low, self.high = self.points.min(1), self.points.max(1)
        self.sum, self.count = (self.points * self.real[..., None]).sum(1), self.real.sum(1)

    def short_lists(self, entries: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to a part of each block: ties stay in."""
        low, high = self.low[:, None] - entries, entries - self.high[:, None]
        near = (np.maximum(np.maximum(low, high), 0) ** 2).sum(-1)
        far = (np.maximum(np.abs(low), np.abs(high)) ** 2).sum(-1)
        return near <= far.min(1, keepdims=True)

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """For each entry the sum of the parts nearest to it and, last, their number."""
        out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        short = self.short_lists(entries)
        lone = short.sum(1) == 1
        np.add.at(out, short[lone].argmax(1), np.column_stack([self.sum[lone], self.count[lone]]))
        points, real = self.points[~lone], self.real[~lone]
        code, _ = nearest(points, entries, short[~lone])
        np.add.at(out, code[real], np.column_stack([points[real], np.ones(real.sum(), np.int64)]))
        return out


def nearest(points: np.ndarray, entries: np.ndarray, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each of ``points`` in blocks, from each block's short list, and the squared distance.

    On a tie the lower index counts.
    """
    code, distance = np.zeros((2, *points.shape[:2]), np.int64)
    lengths = short.sum(1)
    for length in np.unique(lengths):
        blocks = np.flatnonzero(lengths == length)
        for some in np.array_split(blocks, len(blocks) * BLOCK * length * entries.shape[1] // (1 << 22) + 1):
            listed = np.nonzero(short[some])[1].reshape(-1, length)
            apart = ((points[some][:, :, None] - entries[listed][:, None]) ** 2).sum(-1)
            best = apart.argmin(-1)
            code[some] = np.take_along_axis(listed, best, 1)
            distance[some] = np.take_along_axis(apart, best[..., None], 2)[..., 0]
    return code, distance


def _packed(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """Rows of ``vectors`` (vec_id, label, embedding) packed into blocks, some thousands to a row."""
    most = max(BLOCK, PACKED_BYTES // (4 * width))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = chain.from_iterable((b.slice(at, most) for at in range(0, b.num_rows, most)) for b in batches)
        for piece in pieces:
            flat = piece["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            points = whole_steps(flat, parts)
            order = np.array([np.argsort(hilbert_keys(p), kind="stable") for p in points], np.int32)
            points = np.take_along_axis(points, order[..., None], 1)
            rows = pa.StructArray.from_arrays([piece["vec_id"], piece["label"]], ["vec_id", "label"])
            rows = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
            yield pa.RecordBatch.from_arrays([rows, pa.array([order.tobytes()]), pa.array([points.tobytes()])], ["rows", "curve", "points"])

    kinds = dict(vectors.dtypes)
    return vectors.select("vec_id", "label", "embedding").mapInArrow(pack, f"rows array<struct<vec_id:{kinds['vec_id']},label:{kinds['label']}>>, curve binary, points binary")


def _blocks(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[pa.Array, list[Blocks]]]:
    for i, (curve, points) in enumerate(zip(batch["curve"], batch["points"])):
        order = np.frombuffer(curve.as_py(), np.int32).reshape(parts, -1)
        flat = np.frombuffer(points.as_py(), np.int32).reshape(*order.shape, -1)
        yield batch["rows"][i].values if "rows" in batch.schema.names else None, [Blocks(o, p) for o, p in zip(order, flat)]


def _moved(packed: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the mean of its parts, rounded down."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for _, blocks in _blocks(batch, len(books)):
                total += np.array([b.sums(entries) for b, entries in zip(blocks, books)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "n"])

    sums = packed.select("curve", "points").mapInArrow(summed, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    total.ravel()[sums["at"].to_numpy()] = sums["n"].to_numpy()
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def _coded(packed: DataFrame, books: np.ndarray, columns: str) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, blocks in _blocks(batch, len(books)):
                codes, errors = np.zeros((len(rows), len(books)), np.uint8), np.zeros(len(rows), np.int64)
                for part, (b, entries) in enumerate(zip(blocks, books)):
                    found, distance = nearest(b.points, entries, b.short_lists(entries))
                    codes[b.order, part] = found[b.real]
                    errors[b.order] += distance[b.real]
                text, size = codes.tobytes().hex(), 2 * len(books)
                texts = pa.array([text[i : i + size] for i in range(0, len(text), size)])
                yield pa.RecordBatch.from_arrays([*rows.flatten(), texts, pa.array(errors)], ["vec_id", "label", "code", "error"])

    return packed.mapInArrow(code, columns)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Code every row of ``vectors`` (vec_id, label, embedding); returns the codes and the codebooks.

    Codes have vec_id, label, code (two hex digits for each part, so at most 256 ``entries``) and
    error, the squared distance in whole steps.  Codebooks start as the parts of the vectors with the
    smallest ids (NULL ids last, equal ids by vector); with fewer vectors there are fewer entries.
    Vectors that are NULL or hold a NULL or non-finite component are left out, and so are those
    of another length than the first.  Components beyond 65,536 count as that.  Repeated rows stay.
    Without vectors there are no codes and the codebooks are empty.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").where((F.size("embedding") > 0) & ~bad)
    kinds = dict(vectors.dtypes)
    columns = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    order = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    first = kept.orderBy(*order).first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], columns), np.zeros((parts, 0, 0), np.int64)
    kept = kept.where(F.size("embedding") == len(first["embedding"]))
    start = np.array([r["embedding"] for r in kept.orderBy(*order).limit(entries).collect()])
    books = whole_steps(start, parts).astype(np.int64)
    packed = saved(_packed(kept, parts, len(first["embedding"])))
    for _ in range(rounds):
        books = _moved(packed, books)
    return _coded(packed, books, columns), books


def compress_all_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every vector beside the error of its label and a digest of the codebooks."""
    codes, books = compress(read(spark, root, "embeddings"))
    codes = saved(codes)
    errors = saved(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = codes.join(errors, F.col("label").eqNullSafe(F.col("of")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
