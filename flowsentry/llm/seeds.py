"""Which anchors repeat between blocks, and whether their surroundings differ.

First step of both substring operators: a block asks about each distinct
anchor once; the answer says that an earlier document has the same anchor in
the same context, or that contexts differ and have to be compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import blocks as B
from .anchors import Anchors

EARLIER, OPEN, WIDESPREAD = 1, 2, 3
# An anchor that more blocks than this have is compared window by window, spread over all parts.
WIDESPREAD_BLOCKS = 200
_SEVERAL = np.uint64(0)


def ask(found: Anchors, order: np.ndarray, block: int, parts: int) -> pa.Table:
    """One entry for each distinct anchor: its context (0 if several) and smallest document id."""
    if not len(found.seed):
        return B.pack([])
    at, heads = B.first_of_groups(found.seed)
    seed, context = found.seed[at][heads], found.context[at]
    low, high = np.minimum.reduceat(context, heads), np.maximum.reduceat(context, heads)
    context = np.where(low == high, low | np.uint64(1), _SEVERAL)
    first = np.minimum.reduceat(order[found.row[at]], heads)
    return B.pack([(part, block, 0, B.by_byte(seed[i]), context[i].view(np.uint8).reshape(-1, 8)[:, :6], B.by_byte(first[i]))
                   for part, i in B.to_parts(seed, parts)])


def answer(table: pa.Table) -> pa.Table:
    """For each block, the anchors with an earlier copy of the context and those with other contexts."""
    seed, sender = B.gather(table, "a", np.uint64, by_byte=True)
    packed, _ = B.gather(table, "b", np.uint8)
    context = np.zeros((len(seed), 8), dtype=np.uint8)
    context[:, :6] = packed.reshape(-1, 6)
    context = context.view(np.uint64)[:, 0]
    first, _ = B.gather(table, "c", np.int64, by_byte=True)
    at, heads = B.first_of_groups(seed)
    size = np.diff(np.append(heads, len(seed)))
    low, high = np.minimum.reduceat(context[at], heads), np.maximum.reduceat(context[at], heads)
    least = np.repeat(np.minimum.reduceat(first[at], heads), size)
    same = np.repeat((low == high) & (low != _SEVERAL), size)
    kind = np.where(same, np.where(first[at] > least, EARLIER, 0), OPEN)
    kind[(kind == OPEN) & np.repeat(size > WIDESPREAD_BLOCKS, size)] = WIDESPREAD
    kind[np.repeat(size == 1, size)] = 0
    block = table["block"].to_numpy()
    rows = []
    for value in (EARLIER, OPEN, WIDESPREAD):
        mine = at[kind == value]
        mine = mine[np.argsort(sender[mine], kind="stable")]
        cuts = np.flatnonzero(np.diff(sender[mine])) + 1
        rows += [(0, int(block[sender[i[0]]]), value, seed[i]) for i in np.split(mine, cuts) if len(i)]
    return B.pack(rows)


def known(replies: pa.Table, kind: int) -> np.ndarray:
    """Sorted anchors of one kind in a block's answers."""
    return np.sort(B.gather(replies.filter(pa.compute.equal(replies["kind"], kind)), "a", np.uint64)[0])


def member(values: np.ndarray, known_values: np.ndarray) -> np.ndarray:
    """Which values are among sorted ones."""
    if not len(known_values):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(known_values, values), len(known_values) - 1)
    return known_values[at] == values


class Sorted(NamedTuple):
    """A block's anchors after the answers.

    spans: (row, place, length) of text known to repeat; open: positions of
    the anchors whose contexts have to be compared with others; widespread:
    which of those are too common to be compared in one place.
    """

    spans: np.ndarray
    open: np.ndarray
    widespread: np.ndarray


def settle(found: Anchors, order: np.ndarray, bounds: np.ndarray, replies: pa.Table, span: int,
           within: bool) -> Sorted:
    """Apply the answers, and the same rules inside the block.

    ``within``: a repeat inside one document counts too, from its second place.
    """
    none = np.zeros((0, 3), dtype=np.int32)
    if not len(found.seed):
        return Sorted(none, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool))
    place = found.start - bounds[found.row]
    doc = order[found.row]
    at, heads = B.first_of_groups(found.seed, found.context, doc, place)
    seed, context = found.seed[at], found.context[at]
    size = np.diff(np.append(heads, len(at)))
    several = np.repeat(np.minimum.reduceat(context, heads) != np.maximum.reduceat(context, heads), size)
    runs = np.flatnonzero(np.concatenate(([True], (seed[1:] != seed[:-1]) | (context[1:] != context[:-1]))))
    lead = np.repeat(runs, np.diff(np.append(runs, len(at))))
    d, p = doc[at], place[at]
    repeat = d > d[lead]
    if within:
        repeat |= (d == d[lead]) & (p > p[lead])
    repeat |= member(seed, known(replies, EARLIER))
    widespread = known(replies, WIDESPREAD)
    compare = ~repeat & (several | member(seed, known(replies, OPEN)) | member(seed, widespread))
    cut = at[repeat]
    spans = np.stack([found.row[cut], place[cut], found.count[cut] + span - 1], axis=1).astype(np.int32)
    opened = np.sort(at[compare])
    return Sorted(B.joined_spans(spans), opened, member(found.seed[opened], widespread))


def look_up(asks: DataFrame, answer_with) -> DataFrame:
    """Bring the messages to each part together and send back what it answers."""
    return asks.groupBy("part").applyInArrow(answer_with, B.MESSAGE)
