"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from .hashing import CODES, Spans, word_bounds, word_hashes

SHINGLE_WORDS = 5
# ASCII letters count alike in both cases.
FOLDED = CODES.copy()
FOLDED[0x41:0x5B] = CODES[0x61:0x7B]
_WORDS = 1 << 15


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, end to end, and where each text's begin.

    A text with fewer than ``size`` words, but at least one, has one shingle
    of all its words; a text without words has none.
    """
    starts, ends = word_bounds(data, bounds)
    words = word_hashes(data, starts, ends, FOLDED)
    edges = np.searchsorted(starts, bounds)
    hashes, rows = [], []
    short = np.flatnonzero((np.diff(edges) > 0) & (np.diff(edges) < size))
    for row in short.tolist():
        part = Spans(words[edges[row]:edges[row + 1]])
        hashes.append(part.hash(np.array([0]), np.array([edges[row + 1] - edges[row]])))
        rows.append(np.array([row]))
    for at in range(0, max(0, len(words) - size + 1), _WORDS):
        found = Spans(words[at:at + _WORDS + size - 1]).windows(size)
        row = np.searchsorted(edges, np.arange(at, at + len(found)), "right") - 1
        inside = np.arange(at, at + len(found)) + size <= edges[row + 1]
        hashes.append(found[inside])
        rows.append(row[inside])
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])))
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(bounds)))
