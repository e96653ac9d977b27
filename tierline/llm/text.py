"""Words of whole Arrow batches of texts, found and hashed with array operations.

A worker receives texts as one UTF-8 buffer with offsets.  Words are runs of bytes
of one class, and each gets a 64-bit hash of its bytes (A-Z lower-cased), so that
millions of words are handled without creating a Python object for any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Byte classes: 0 separates words; a change of class starts a new word.
SOLID = np.ones(256, np.uint8)
SOLID[[0x20, *range(0x09, 0x0E)]] = 0
#: As SOLID, but with punctuation and symbols of ASCII as words of their own.
MARKS_APART = SOLID.copy()
MARKS_APART[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 2

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
#: Bytes of text that a worker handles at once; whole arrays of eight bytes stand for each.
PIECE = 1 << 18


def mix(x: np.ndarray | np.uint64) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finishing steps of splitmix64)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]


def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, factor, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_kept: list[np.ndarray] = []


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse; those for a longer text than a piece are not kept."""
    if n > PIECE:
        return _powers(_FACTOR, n), _powers(_INVERSE, n)
    if not _kept:
        _kept.extend((_powers(_FACTOR, PIECE), _powers(_INVERSE, PIECE)))
    return _kept[0], _kept[1]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, size: int = PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about ``size`` bytes each; a longer text stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1
        j = min(max(j, i + 1), n)
        yield i, j
        i = j


class Words(NamedTuple):
    """Words in order of position: text ``t`` has those from ``first[t]`` to ``first[t + 1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = SOLID) -> Words:
    """The words of the texts in ``data``; call it on ``pieces`` of a batch to bound memory."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(offsets), np.int64), none, none, np.zeros(0, np.uint64))
    kind = classes[data]
    edge = np.ones(n + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:n])
    edge[offsets] = True
    solid = kind != 0
    start = np.flatnonzero(edge[:-1] & solid)
    end = np.flatnonzero(edge[1:] & solid) + 1
    power, inverse = _powers_upto(n)
    sums = np.zeros(n + 1, np.uint64)
    np.take(_BYTES, data, out=sums[1:])
    sums[1:] *= power[:n]
    np.cumsum(sums[1:], out=sums[1:])
    key = mix((sums[end] - sums[start]) * inverse[start])
    return Words(np.searchsorted(start, offsets), start, end, key)


def word_batches(column: pa.Array, classes: np.ndarray = SOLID) -> Iterator[tuple[int, int, Words]]:
    """``words`` of a string column, piece by piece, with the range of rows of each piece."""
    data, offsets = utf8(column)
    for i, j in pieces(offsets):
        yield i, j, words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], classes)
