"""Blocks of documents that look up what other blocks know.

Finding text that repeats anywhere in a corpus takes hashes from every
document, but one row per hash would cost more than the work itself.  So
documents are dealt to blocks of a few megabytes, and a block sends each
*part* of the hash range one packed message holding every hash once.  Parts
see all blocks' messages side by side and answer the blocks.  A key that
occurs in a third of all documents is one entry per block.

The blocks' shuffle of texts is the same in every step, so Spark runs it once
and reuses it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 3 << 20
NO_ID = np.iinfo(np.int64).max
MESSAGE = "part int, block int, kind int, a binary, b binary, c binary, d binary"
_FIELDS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("kind", pa.int32()),
                     *[(x, pa.binary()) for x in "abcd"]])


def block_count(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks hold the texts of a table."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + total // block_bytes


def into_blocks(docs: DataFrame, key: str, text: str, blocks: int, carry: list[str] | None = None) -> DataFrame:
    """(block, id, text, carried columns as carry_0, carry_1...): null texts become empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.pmod(F.xxhash64(F.col(key), body), F.lit(blocks)).cast("int").alias("block"),
                       F.col(key).cast("long").alias("id"), body.alias("text"),
                       *[F.col(f"`{c}`").alias(f"carry_{i}") for i, c in enumerate(carry or [])])


class Texts(NamedTuple):
    """The texts of one block in a fixed order; ``order`` holds ids with null as the largest."""

    table: pa.Table
    order: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def texts_of(table: pa.Table) -> Texts:
    table = table.take(pc.sort_indices(table, [("id", "ascending"), ("text", "ascending")])).combine_chunks()
    order = pc.fill_null(table["id"], int(NO_ID)).to_numpy()
    data, bounds = flat(table["text"])
    return Texts(table, order, data, bounds)


def flat(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column without nulls, and where each text starts (and the last ends)."""
    column = pc.cast(column, pa.large_string())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks else pa.array([], pa.large_string())
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, places, body = column.buffers()
    bounds = np.frombuffer(places, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, dtype=np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(33)) * np.uint64(parts) >> np.uint64(31)).astype(np.int64)


def pack(rows: list[tuple]) -> pa.Table:
    """A message table of (part, block, kind, arrays...) tuples."""
    filled = [(*r[:3], *(x if isinstance(x, bytes) else x.tobytes() for x in r[3:]), *[None] * (7 - len(r)))
              for r in rows]
    return pa.table([pa.array(x, f.type) for x, f in zip(zip(*filled), _FIELDS)] if filled
                    else [pa.array([], f.type) for f in _FIELDS], schema=_FIELDS)


def to_parts(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the hashes that go to each part."""
    part = part_of(hashes, parts)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    for piece in np.split(order, cuts):
        if len(piece):
            yield int(part[piece[0]]), piece


def by_byte(values: np.ndarray) -> np.ndarray:
    """The numbers' first bytes, then all second ones and so on: bytes that are alike take little room when compressed."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T


def _from_bytes(packed: bytes, dtype) -> np.ndarray:
    rows = np.frombuffer(packed, dtype=np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(rows.T).view(dtype).ravel()


def gather(table: pa.Table, column: str, dtype, by_byte: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One packed column of all messages end to end, and the message that each entry came in."""
    read = _from_bytes if by_byte else np.frombuffer
    pieces = [read(x, dtype) for x in table[column].to_pylist() if x is not None]
    if not pieces:
        return np.zeros(0, dtype=dtype), np.zeros(0, dtype=np.int64)
    return np.concatenate(pieces), np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])


def first_of_groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by the keys (first key first), and where a new value of the first key begins."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    head = keys[0][order]
    return order, np.flatnonzero(np.concatenate(([True], head[1:] != head[:-1]))) if len(head) else order


def covered(cuts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which elements lie in any (row, place, length) span; ``bounds`` holds where each row starts."""
    depth = np.zeros(bounds[-1] + 1, dtype=np.int32)
    start = bounds[cuts[:, 0]] + cuts[:, 1]
    np.add.at(depth, start, 1)
    np.add.at(depth, start + cuts[:, 2], -1)
    return np.cumsum(depth[:-1]) > 0


def joined_spans(cuts: np.ndarray) -> np.ndarray:
    """(row, place, length) spans with touching and overlapping ones joined."""
    if not len(cuts):
        return cuts
    cuts = cuts[np.lexsort((cuts[:, 1], cuts[:, 0]))].astype(np.int64)
    offset = cuts[:, 0] << 40
    end = np.maximum.accumulate(offset + cuts[:, 1] + cuts[:, 2])
    new = np.concatenate(([True], offset[1:] + cuts[1:, 1] > end[:-1]))
    at = np.flatnonzero(new)
    stop = end[np.append(at[1:], len(cuts)) - 1] - offset[at]
    return np.stack([cuts[at, 0], cuts[at, 1], stop - cuts[at, 1]], axis=1).astype(np.int32)
