"""Byte-level text handling on Arrow columns, vectorised over whole batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240301)
_BYTE_CODES = _RANDOM.integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACES = _RANDOM.integers(1, 2**64 - 1, 6, dtype=np.uint64) | np.uint64(1)

# White space: space and the ASCII controls from tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        step = np.full(max(n, 1 << 16), _BASE if which == "up" else _BASE_INVERSE)
        step[0] = 1
        _powers[which] = np.cumprod(step)
    return _powers[which][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)


def slices(batches: Iterable[pa.RecordBatch], text: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one text that is longer."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(text))[1])
        begin = 0
        while begin < batch.num_rows:
            fits = int(np.searchsorted(np.cumsum(sizes[begin:]), most, "right"))
            yield batch.slice(begin, max(1, fits))
            begin += max(1, fits)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back and the n + 1 offsets between them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class RollingHash:
    """64-bit hashes of any stretch of the given bytes, equal for equal stretches."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power("up", len(data)), out=self.sums[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        down = _power("down", len(self.sums))
        return mix((self.sums[end] - self.sums[begin]) * down[begin])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of the windows of ``width`` bytes at every position."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width : width + n] - self.sums[:n]) * _power("down", len(self.sums))[:n])


def shingles(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """The distinct word shingles of each text as sorted 64-bit hashes.

    Letters A-Z count as a-z. A text of fewer than ``width`` words has its
    whole word sequence as its only shingle, one without words has none.
    """
    texts = len(offsets) - 1
    if not len(data):
        return [np.zeros(0, np.uint64)] * texts
    data = _LOWER[data]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= ~inside[:-1] | ~inside[1:]
    begin = np.flatnonzero(inside & edge[:-1])
    end = np.flatnonzero(inside & edge[1:]) + 1
    word = RollingHash(data)(begin, end)
    bounds = np.searchsorted(begin, offsets)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(texts), count)
    place = np.arange(len(word)) - bounds[owner]
    size = np.where(place + width <= count[owner], width, np.where(place == 0, np.minimum(count[owner], width), 0))
    value = size.astype(np.uint64) * _PLACES[-1]
    for k in range(width):
        has = np.flatnonzero(size > k)
        value[has] += mix(word[has + k] ^ _PLACES[k]) * _PLACES[k]
    value = mix(value)
    kept = [value[a:b][size[a:b] > 0] for a, b in zip(bounds[:-1], bounds[1:])]
    return [np.unique(v) for v in kept]
