"""Vectorised hashes of byte strings inside a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a batch of texts into runs of whole texts of about ``limit`` bytes.

    Yields the first row, the bytes of the run and where each text starts in them, followed
    by the end.  Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of ``data[i:i + size]`` for each i where it fits.

    Windows of powers of two are joined to larger ones, so the cost grows with the
    logarithm of ``size``."""
    n = len(data) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    part, width, done, total = _BYTE[data], 1, 0, np.zeros(n, np.uint64)
    while True:
        factor = np.uint64(pow(_FACTOR, width, 1 << 64))
        if size & width:
            total = total * factor + part[done:done + n]
            done += width
        if done == size:
            return mixed(total)
        part = part[:-width] * factor + part[width:]
        width *= 2


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def range_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``data[begin:end]`` for many ranges, from one running sum."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * _powers(_FACTOR, len(data)), dtype=np.uint64)])
    return mixed((sums[ends] - sums[begins]) * _powers(_INVERSE, len(data) + 1)[begins])
