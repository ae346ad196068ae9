"""Vectorised 64-bit hashes of byte and word spans.

A span's hash is a polynomial over 64-bit codes of its elements, read off
running sums, so every window of a text costs a few array operations however
long it is.  Codes, multiplier and final mixing are fixed: all tasks agree.
"""

from __future__ import annotations

import numpy as np

_MULT = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULT, -1, 1 << 64)
CODES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)
# Elements hashed at a time: the work arrays then stay in the processor's cache.
SLICE = 1 << 15

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 2 * SLICE)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = np.cumprod(have)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Spans:
    """Hashes of spans ``[start, end)`` of one array of element codes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _power_table(_MULT, len(codes)), out=self.sums[1:])
        self.inverse = _power_table(_INVERSE, len(codes) + 1)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return mix(raw + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hash of every window of ``size`` elements."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[size:] - self.sums[:n]) * self.inverse[:n] + np.uint64(size))


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word (run without ASCII white space) of concatenated texts.

    ``bounds`` holds where each text starts, and the end of the last one; no
    word reaches across them.
    """
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    word = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    before = np.concatenate(([False], word[:-1]))
    after = np.concatenate((word[1:], [False]))
    return (np.flatnonzero(word & (~before | cut[:-1])), np.flatnonzero(word & (~after | cut[1:])) + 1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = CODES) -> np.ndarray:
    """Hash of each word; ``codes`` may map several bytes to one code, such as both letter cases."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + SLICE)))
        first = starts[i]
        spans = Spans(codes[data[first:ends[j - 1]]])
        out[i:j] = spans.hash(starts[i:j] - first, ends[i:j] - first)
        i = j
    return out


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every window of ``width`` values."""
    low, have = values, 1
    while have * 2 <= width:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    rest = width - have
    return np.minimum(low[:-rest], low[rest:]) if rest else low
