"""Hashes of the words and shingles of whole Arrow columns, computed on their bytes."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; a longer word is hashed in one go.
_BLOCK = 1 << 19
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15


#: Text whose words are hashed together, so that the arrays in between stay small.
_SLICE_BYTES = 1_000_000


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def return_memory() -> None:
    """Give freed memory back to the system. Python workers live on between stages, and several may wait beside those at work."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def column_slices(column: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a string column, each with the row it starts at, of about ``limit`` bytes.

    No text is cut: one that is longer is a part of its own. What a part took in memory is returned after it.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + limit, "right")))
        yield start, column.slice(start, stop - start)
        return_memory()
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over the whole range; distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)
_CODES = mix((_LOWER + np.uint64(1)) * np.uint64(_BASE))
_EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    up, down = (np.full(length, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


_POWERS = powers(2 * _BLOCK)


def _stretch_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the rising, separate stretches of bytes."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(stops, begin + _BLOCK, "right")))
        end = stops[last - 1]
        up, down = _POWERS if end - begin < 2 * _BLOCK else powers(end - begin + 1)
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(codes[data[begin:end]] * up[:end - begin], out=sums[1:])
        hashes[first:last] = ((sums[stops[first:last] - begin] - sums[starts[first:last] - begin])
                              * down[starts[first:last] - begin])
        first = last
    return mix(hashes)


def text_hashes(column: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole text of a large string column without nulls."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return _stretch_hashes(data, offsets[:-1] - offsets[0], offsets[1:] - offsets[0], _EXACT_CODES)


def word_hashes(column: pa.Array, any_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of a string column, and where each text's words begin.

    Words are runs of bytes other than blanks, tabs and line ends; with
    ``any_case`` A-Z count as a-z. The second array has one entry more than the
    column. Nulls are empty.
    """
    column, codes = column.cast(pa.large_string()), _CODES if any_case else _EXACT_CODES
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    breaks[1:-1] |= ~inside[:-1] | ~inside[1:]
    starts = np.flatnonzero(inside & breaks[:-1])
    stops = np.flatnonzero(inside & breaks[1:]) + 1
    return _stretch_hashes(data, starts, stops, codes), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, sorted. A text of fewer words has all of them as its one shingle."""
    hashes, bounds = word_hashes(column)

    def joined(runs: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(runs[0]), len(runs), np.uint64)
        for run in runs:
            total = mix(total * np.uint64(_BASE) + run)
        return total

    shingles = joined([hashes[n:len(hashes) - words + 1 + n] for n in range(words)]) if len(hashes) >= words else hashes
    sets = []
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if stop - start >= words:
            sets.append(np.unique(shingles[start:stop - words + 1]))
        else:
            sets.append(joined([hashes[n:n + 1] for n in range(start, stop)]) if stop > start else hashes[:0])
    return sets
