"""Vectorised text helpers for Arrow batches: whole texts as bytes, words and word hashes.

A word is a longest run of bytes other than space and the control characters 9 to 13;
``A``-``Z`` count as ``a``-``z``.  Both hold on UTF-8 bytes, so nothing is decoded.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20  # text handled at once; bounds the temporary arrays, not the texts

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_BYTE_VALUE = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE = _BYTE_VALUE[LOWER]
_BYTE_VALUE[IS_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Give memory that this process has freed back to the system; Python workers live on between tasks and stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after the other, and where each starts (nulls: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes: (rows, bytes, offsets).

    A text is never cut; one longer than ``limit`` comes alone.
    """
    if len(column) == 0:
        return
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield slice(row, end), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a word begins; no word crosses two texts."""
    letter = ~IS_SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = letter[heads]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every lower-cased word, and the index of each text's first word."""
    starts = word_starts(data, offsets)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    place = np.arange(len(data), dtype=np.int64)
    place[starts[0]:] -= np.repeat(starts, np.diff(starts, append=len(data)))
    place[:starts[0]] = 0
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP, dtype=np.uint64))
    values = _BYTE_VALUE[data] * powers[place]
    return mix(np.add.reduceat(values, starts)), first
