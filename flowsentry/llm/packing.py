"""Best-fit packing of tokenised documents into training sequences.

Only lengths are packed, never texts: documents become pieces of at most one
sequence, and each task packs some ten thousand pieces.  A fixed number of
sequences stays open; a piece goes where it leaves the least space, and when
too many are open the fullest closes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tokens import encoded, encoder, vocabulary_path

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 8192
PIECES_PER_TASK = 60_000
END_ID = 1
VOCABULARY = "word_bpe_49k.json"


def best_fit(lengths: Iterable[int], capacity: int, most_open: int) -> Iterator[tuple[int, int]]:
    """(sequence, offset) of each piece, in the order they come.

    Open sequences are found by their free space: bit n of a number is set if
    one with n free places is open, so the lowest set bit from the piece's
    length upwards is the tightest fit.
    """
    spaces = 0
    open_by_space: dict[int, list[int]] = defaultdict(list)
    count = opened = 0

    def take(space: int) -> int:
        nonlocal spaces, count
        sequence = open_by_space[space].pop()
        if not open_by_space[space]:
            spaces &= ~(1 << space)
        count -= 1
        return sequence

    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit a sequence of {capacity}")
        fits = spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = take(space)
        else:
            space, sequence, opened = capacity, opened, opened + 1
        yield sequence, capacity - space
        if space > length:
            open_by_space[space - length].append(sequence)
            spaces |= 1 << (space - length)
            count += 1
            if count > most_open:
                take((spaces & -spaces).bit_length() - 1)


def token_pieces(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids: key, piece, start, length, ids_crc32.

    Null texts are empty and have the end id alone.  The checksum is over the
    ids as little-endian unsigned 32-bit numbers.
    """
    schema = f"`{key}` long, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, edges in encoded(batches, "text", encoder(vocabulary), end_id):
            size = np.diff(edges)
            pieces = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, size[row] - start)
            raw = memoryview(ids.astype("<u4").tobytes())
            first = (edges[row] + start) * 4
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(first.tolist(), (first + length * 4).tolist())]
            yield pa.record_batch({key: rows.column(0).take(pa.array(row)), "piece": piece.astype(np.int32),
                                   "start": start, "length": length, "ids_crc32": np.array(sums, dtype=np.int64)})

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES,
         tasks: int = 1) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``.

    Pieces are dealt to ``tasks`` by a hash of their row, so each task sees the
    same mix of lengths; in a task they come longest first.  More tasks cost at
    most the space left in their last open sequences.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_task")]
    schema = pieces.select(columns).schema.add("sequence_id", "long").add("offset", "long")

    def place(table: pa.Table) -> pa.Table:
        task = table["_task"][0].as_py()
        table = table.select(columns).sort_by([("length", "descending"), *[(c, "ascending") for c in columns]])
        where = np.array(list(best_fit(table["length"].to_pylist(), capacity, most_open)), dtype=np.int64)
        return (table.append_column("sequence_id", pa.array(where[:, 0] + (task << 32)))
                .append_column("offset", pa.array(where[:, 1])))

    dealt = pieces.select(*columns, F.pmod(F.xxhash64(*columns), F.lit(tasks)).alias("_task"))
    return dealt.groupBy("_task").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES,
                   end_id: int = END_ID) -> DataFrame:
    """Tokenise documents and pack them; one row per piece with its place."""
    tasks = 1 + docs.count() // PIECES_PER_TASK
    return pack(token_pieces(docs, vocabulary, key, text, capacity, end_id), capacity, most_open, tasks)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the corpus packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path(VOCABULARY))
