"""Hashes of all words of a text in a few numpy passes over its bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 1 << 20
_RANDOM = np.random.default_rng(20_240)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []

#: Bytes of words: all but white space, or letters alone (those beyond ASCII included).
NOT_WHITE = np.ones(256, bool)
NOT_WHITE[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


def _powers(size: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < size:
        inverse = pow(_BASE, -1, 1 << 64)
        with np.errstate(over="ignore"):
            _POWERS[:] = [np.cumprod(np.append(np.ones(1, np.uint64), np.full(max(size, 1 << 16), x, np.uint64))) for x in (_BASE, inverse)]
    return _POWERS


def _pieces(data: np.ndarray, inside: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes in pieces of bounded size that end between words."""
    at = 0
    while at < len(data):
        end = at + PIECE
        if end < len(data):
            gap = np.flatnonzero(~inside[end:])
            end = end + int(gap[0]) if len(gap) else len(data)
        yield data[at:end], inside[at:end]
        at = end


def word_hashes(text: bytes, letters: np.ndarray = NOT_WHITE, stems: tuple[int, ...] = ()) -> np.ndarray:
    """A 64-bit hash of each word of ``text`` in order, A-Z read as lower case.

    A word's hash is a polynomial of its bytes, taken from running sums: equal words have equal
    hashes wherever they stand.  The first bytes of all words, as many as each of ``stems``
    says, follow the words of each piece.
    """
    data = np.frombuffer(text, np.uint8)
    found = []
    for piece, inside in _pieces(data, letters[data]):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        if stems:
            ends = np.concatenate([ends, *[np.minimum(starts + size, ends) for size in stems]])
            starts = np.tile(starts, len(stems) + 1)
        powers, inverse = _powers(len(piece))
        with np.errstate(over="ignore"):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[piece] * powers[: len(piece)], dtype=np.uint64)])
            h = (sums[ends] - sums[starts]) * inverse[starts]
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            found.append(h ^ (h >> np.uint64(29)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)
