"""Content-chosen anchors of all windows of a text (winnowing).

Every window of ``span`` elements is assigned the short gram inside it with
the smallest hash.  Equal windows choose equal grams at equal places, wherever
they stand, so two texts that share a window also share an anchor: comparing
the few texts at each anchor finds every shared window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from .hashing import SLICE, Spans, window_minima

_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(0xFFFFFFFF00000000)


class Anchors(NamedTuple):
    """Runs of neighbouring windows with one anchor.

    seed: hash of the anchor gram; context: hash of all elements the windows
    cover; start: first window's place in the concatenated texts; count: how
    many windows; row: which text.
    """

    seed: np.ndarray
    context: np.ndarray
    start: np.ndarray
    count: np.ndarray
    row: np.ndarray


def find_anchors(codes: np.ndarray, bounds: np.ndarray, span: int, gram: int,
                 table: np.ndarray | None = None) -> Anchors:
    """Anchors of every window that lies inside one text.

    ``codes`` are 64-bit element codes, or small numbers to look up in
    ``table``.  Work memory does not depend on the length of the texts.
    """
    found = []
    for at in range(0, max(0, len(codes) - span + 1), SLICE):
        piece = codes[at:at + SLICE + span - 1]
        spans = Spans(piece if table is None else table[piece])
        grams = spans.windows(gram)
        # equal hashes in a window: the rightmost wins, in every copy alike
        keys = (grams & _HIGH) | (_LOW - np.arange(len(grams), dtype=np.uint64))
        owner = (_LOW - (window_minima(keys, span - gram + 1) & _LOW)).astype(np.int64)
        first, last = np.searchsorted(bounds, [at, at + len(owner) - 1], "right") - 1
        edges = np.clip(bounds[first:last + 2] - at, 0, len(owner))
        row = np.repeat(np.arange(first, last + 1), np.diff(edges))
        inside = np.flatnonzero(np.arange(len(owner)) + (at + span) <= bounds[row + 1])
        if not len(inside):
            continue
        who, row = owner[inside], row[inside]
        runs = np.flatnonzero(np.concatenate(([True], (who[1:] != who[:-1]) | (row[1:] != row[:-1]))))
        count = np.diff(np.append(runs, len(inside)))
        start = inside[runs]
        found.append((grams[who[runs]], spans.hash(start, start + count + span - 1), start + at, count, row[runs]))
    if not found:
        none = np.zeros(0, dtype=np.int64)
        return Anchors(none.astype(np.uint64), none.astype(np.uint64), none, none, none)
    return Anchors(*(np.concatenate(x) for x in zip(*found)))


def windows_around(codes: np.ndarray, found: Anchors, picked: np.ndarray, span: int,
                   table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every window assigned to the picked anchors."""
    count = found.count[picked]
    steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(found.start[picked], count) + steps
    hashes = np.empty(len(start), dtype=np.uint64)
    order = np.argsort(start, kind="stable")
    i = 0
    while i < len(start):
        first = start[order[i]]
        j = i + int(np.searchsorted(start[order[i:]], first + SLICE))
        at = start[order[i:j]] - first
        piece = codes[first:first + at[-1] + span]
        hashes[order[i:j]] = Spans(piece if table is None else table[piece]).hash(at, at + span)
        i = j
    return hashes, start
