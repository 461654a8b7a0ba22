"""Whole-column word splitting and hashing on UTF-8 bytes with numpy.

The functions work on the byte buffer of an Arrow string column, so a batch
of documents costs a handful of vector operations instead of a Python loop
per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; working arrays take about 40 times as much.
SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
#: Bytes other than the six ASCII white-space characters.
NOT_SPACE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = ((_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57))
                | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

# A polynomial hash over 64-bit integers: every byte has a random odd value,
# and the odd base has an inverse, so any substring's hash comes from two
# prefix sums.
_VALUES = np.random.default_rng(20240607).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1), modulo 2**64."""
    known = _powers[base]
    while len(known) < n:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = np.concatenate([known, known * step])
    _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Hashes of substrings of one byte buffer."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data] * _power(_BASE, n), out=self._sums[1:])
        self._back = _power(pow(_BASE, -1, 1 << 64), n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def every(self, width: int) -> np.ndarray:
        """Hashes of all substrings of ``width`` bytes, by start."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._back[:n]) if n > 0 else np.zeros(0, np.uint64)


@dataclass
class Words:
    """Words of several documents, in order, as spans of ``data``."""

    data: np.ndarray    # bytes of all documents, one after the other
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # byte after each word
    bounds: np.ndarray  # words of document i: bounds[i] to bounds[i + 1]

    def hashes(self) -> np.ndarray:
        return RollingHash(self.data).of(self.starts, self.ends)

    def owner(self) -> np.ndarray:
        """Document number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each document's first byte (NULL: no bytes)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and offsets[-1] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, letters: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Cut documents into maximal runs of the bytes marked in ``letters``.

    A-Z become a-z when ``lower`` is set; other characters stay as they are.
    """
    data, offsets = utf8(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a column of about ``size`` bytes; a longer text is whole."""
    _, offsets = utf8(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield texts.slice(start, stop - start)
        start = stop


def sum_by_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of each document's consecutive values (0 where it has none)."""
    total = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
