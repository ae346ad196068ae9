"""Token-id files with constant-time access by document key.

A shard file is raw little-endian ids, 2 bytes each if the vocabulary allows
and else 4, then an index, then a 32-byte footer: magic, index length, document
count, id width (``<8sQQQ``).  The index is a minimal perfect hash: levels of
bit arrays give each key its own slot 0..n-1, and the slot holds a fingerprint
of the key, where its ids start and how many there are.  Keys themselves are
not stored; a key that was never written fails the fingerprint test.

Shards hold ascending key ranges.  Each write gets its own file name and is
named in the ``keys`` table only when its task succeeds, so a repeated task
leaves an unused file at worst.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_run_dir
from ..sources.tables import read_table
from .hashing import mix
from .tokens import encoded, encoder, vocabulary_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
SHARD_BYTES = 24 << 20
_FOOTER = "<8sQQQ"
_MAGIC = b"tokids01"
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_READ_IDS = 4 << 20


class KeyIndex:
    """Minimal perfect hash over distinct 64-bit hashes.

    Level by level, keys are thrown at an array of bits; those alone at their
    bit keep it, the others go on to the next level.  A key's slot is the
    number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.concatenate(([0], np.cumsum([level.sum() for level in levels], dtype=np.int64)))
        self.ranks = [np.cumsum(level) - 1 for level in levels]

    @staticmethod
    def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray) -> KeyIndex:
        levels = []
        while len(hashes):
            size = 8 * (1 + len(hashes) // 4)
            place = cls._place(hashes, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            hashes = hashes[~alone[place]]
        return cls(levels)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 where no level has it."""
        slot = np.full(len(hashes), -1, dtype=np.int64)
        left = np.arange(len(hashes))
        for i, level in enumerate(self.levels):
            place = self._place(hashes[left], i, len(level))
            hit = level[place]
            slot[left[hit]] = self.before[i] + self.ranks[i][place[hit]]
            left = left[~hit]
        return slot

    def dump(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], dtype="<u8")
        return sizes.tobytes() + b"".join(np.packbits(level).tobytes() for level in self.levels)

    @classmethod
    def load(cls, data: memoryview) -> tuple[KeyIndex, int]:
        """The index at the start of ``data``, and where it ends."""
        count = int(np.frombuffer(data, "<u8", 1)[0])
        at, levels = 8 * (count + 1), []
        for size in np.frombuffer(data, "<u8", count, 8).tolist():
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, size // 8, at)).astype(bool))
            at += size // 8
        return cls(levels), at


def key_hashes(keys: pa.Array, copies: np.ndarray) -> np.ndarray:
    """Hash of each key and of which of several rows with that key it is; null is a key of its own."""
    null = keys.is_null().to_numpy(zero_copy_only=False)
    value = keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return mix(mix(value + null.astype(np.uint64)) + copies.astype(np.uint64) * _SPREAD + null.astype(np.uint64))


def _store(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class Shard:
    """Opens one file; ``find`` and ``ids`` give keyed access without reading the rest."""

    def __init__(self, path: str):
        store, name = _store(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        magic, index, count, self.width = struct.unpack(_FOOTER, self.file.read_at(struct.calcsize(_FOOTER), size - struct.calcsize(_FOOTER)))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        data = memoryview(self.file.read_at(index, size - struct.calcsize(_FOOTER) - index))
        self.index, at = KeyIndex.load(data)
        self.prints = np.frombuffer(data, "<u4", count, at)
        self.start = np.frombuffer(data, "<u8", count, at + 4 * count).astype(np.int64)
        self.length = np.frombuffer(data, "<u8", count, at + 12 * count).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for keys that the file doesn't hold."""
        slot = self.index.slots(hashes)
        if len(self.prints):
            slot[self.prints[slot] != hashes.astype(np.uint32)] = -1
        return slot

    def ids(self, start: int, length: int) -> np.ndarray:
        raw = self.file.read_at(length * self.width, start * self.width)
        return np.frombuffer(raw, f"<u{self.width}").astype("<u4")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID, shards: int | None = None) -> DataFrame:
    """Encode texts and write them in ascending key order.

    Writes ``folder/ids/*`` and the table ``folder/keys`` and returns the
    latter: ``key``, ``copy`` (0, or the number among rows with equal keys),
    ``shard`` (in key order) and ``file``.  Null texts have the end id alone;
    null keys come first.
    """
    if shards is None:
        shards = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // SHARD_BYTES
    store, name = _store(f"{folder}/ids")
    store.create_dir(name, recursive=True)
    schema = f"`{key}` long, copy long, shard int, file string"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(vocabulary)
        width = 2 if max(model.model.get_vocab_size(), end_id) <= 1 << 16 else 4
        shard = TaskContext.get().partitionId()
        path = f"{folder}/ids/{shard:06d}-{uuid.uuid4().hex}"
        hashes, lengths, rows_out, last, copy = [], [], [], object(), 0
        sink = None
        for rows, ids, edges in encoded(batches, "text", model, end_id):
            if sink is None:
                target, name = _store(path)
                sink = target.open_output_stream(name)
            keys, copies = rows.column(0), np.zeros(len(rows), dtype=np.int64)
            for i, value in enumerate(keys.to_pylist()):
                copy = copy + 1 if value == last else 0
                copies[i], last = copy, value
            hashes.append(key_hashes(keys, copies))
            lengths.append(np.diff(edges))
            sink.write(ids.astype(f"<u{width}").tobytes())
            rows_out.append((keys, copies))
        if sink is None:
            return
        hashes, lengths = np.concatenate(hashes), np.concatenate(lengths)
        index = KeyIndex.build(hashes)
        slot = index.slots(hashes)
        prints, start, length = (np.zeros(len(slot), dtype=t) for t in ("<u4", "<u8", "<u8"))
        prints[slot], start[slot], length[slot] = hashes.astype(np.uint32), np.cumsum(lengths) - lengths, lengths
        body = b"".join((index.dump(), prints.tobytes(), start.tobytes(), length.tobytes()))
        sink.write(body + struct.pack(_FOOTER, _MAGIC, len(body), len(slot), width))
        sink.close()
        for keys, copies in rows_out:
            yield pa.record_batch({key: keys, "copy": copies, "shard": np.full(len(keys), shard, dtype=np.int32),
                                   "file": pa.array([path] * len(keys))})

    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange(int(shards), "key").sortWithinPartitions("key", "text"))
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/keys")
    return docs.sparkSession.read.parquet(f"{folder}/keys")


def read_token_files(keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """Look every key up in its file: where its ids start in the whole corpus, how many, and their checksum."""
    schema = f"`{key}` long, shard int, start long, n_tokens long, ids_crc32 long, shard_tokens long"

    def read(table: pa.Table) -> pa.Table:
        shard = Shard(table["file"][0].as_py())
        slot = shard.find(key_hashes(table[key].combine_chunks(), table["copy"].to_numpy()))
        if (slot < 0).any():
            raise ValueError("a key is missing from its token file")
        start, length = shard.start[slot], shard.length[slot]
        sums = np.zeros(len(slot), dtype=np.int64)
        order, i = np.argsort(start), 0
        while i < len(order):  # neighbours are read together
            first = start[order[i]]
            j = max(i + 1, int(np.searchsorted(start[order], first + _READ_IDS)))
            last = order[j - 1]
            raw = memoryview(shard.ids(int(first), int(start[last] + length[last] - first)).tobytes())
            for at in order[i:j].tolist():
                a = 4 * int(start[at] - first)
                sums[at] = zlib.crc32(raw[a:a + 4 * int(length[at])])
            i = j
        return pa.table({key: table[key], "shard": table["shard"], "start": start, "n_tokens": length,
                         "ids_crc32": sums, "shard_tokens": np.full(len(slot), shard.length.sum())})

    found = keys.groupBy("file").applyInArrow(read, schema)
    files = found.groupBy("shard").agg(F.first("shard_tokens").alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = files.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return found.join(offsets, "shard").select(key, (F.col("start") + F.col("before")).alias("start"),
                                               "n_tokens", "ids_crc32")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read every document back from them."""
    folder = fresh_run_dir(spark, "token-files")
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), folder,
                                              vocabulary_path(VOCABULARY)))
