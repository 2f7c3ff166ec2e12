"""Texts of an Arrow column as flat NumPy arrays: words, word hashes and window hashes.

Spark hands a task its texts in Arrow batches, whose binary columns are already one buffer of
bytes plus offsets. The helpers here work on that buffer directly, so that splitting a batch into
words costs a few passes over bytes and no Python object per word. Work arrays are about 40 times
the text they cover, so ``slices`` cuts a batch into pieces of a few megabytes; one longer text is
a piece of its own.

Words are runs of bytes other than the space and the five control characters from tab to
carriage return. These are all ASCII, so UTF-8 texts can be split byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection on unsigned 64-bit integers)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x5851F42D4C957F2D - 2  # odd, and one less is not a multiple of 4
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * SLICE_BYTES), np.uint64(base))
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a binary column into pieces ``(first row, end row, bytes, offsets)``.

    ``offsets`` has one entry more than there are rows and starts at 0. Null cells count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    rows = len(column)
    if not rows:
        return
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=width)[column.offset: column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        end = min(max(end, first + 1), rows)
        yield first, end, data[offsets[first]: offsets[end]], offsets[first: end + 1] - offsets[first]
        first = end


class Rolling:
    """Hashes of any byte ranges of one slice, from one running sum over its bytes."""

    def __init__(self, data: np.ndarray, lower_case: bool = False):
        codes = (_LOWER_CODES if lower_case else _BYTE_CODES)[data]
        codes *= _powers_of(_BASE, len(data)) if len(data) else np.uint64(1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes, out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit hash of each range; equal bytes give equal hashes wherever they stand."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        inverse = _powers_of(_INVERSE, len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of a slice, and for each row the number of its first word.

    The third array has one entry more than there are rows: row ``r`` holds words
    ``first[r]`` to ``first[r + 1]``.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[data]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins = inside[1:-1] & ~inside[:-2]
    begins[filled] |= inside[1:-1][filled]
    finishes = inside[1:-1] & ~inside[2:]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    finishes[last] |= inside[1:-1][last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_STEPS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, 65)], dtype=np.uint64)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the number of the first word of each.

    A row with fewer words, but at least one, gives its whole sequence as one shingle.
    """
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(len(hashes))  # words from here to the row's end
    begins = left >= size
    short = first[:-1][(counts > 0) & (counts < size)]
    begins[short] = True
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        part = padded[k: k + len(hashes)] * _STEPS[k]
        if len(short):
            part[left <= k] = k + 1
        total += part
    at = np.flatnonzero(begins)
    return mix(total[at]), at
