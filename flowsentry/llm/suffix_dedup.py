"""Removal of byte strings that repeat between documents: suffix arrays.

The corpus is too large for one suffix array, so texts meet by anchor: the
surroundings of an anchor that occurs in different contexts go to one task,
which sorts their suffixes, takes common-prefix lengths of neighbours and scans
them with a stack.  Each interval of suffixes with a common prefix is a
repeat with all its occurrences; it is maximal if the bytes before them differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.tables import read_table
from . import blocks as B
from . import seeds
from .anchors import find_anchors, windows_around
from .hashing import CODES, SLICE, Spans

SPAN_BYTES = 50
GRAM_BYTES = 20
# Suffixes that are sorted at a time, about; each takes some 300 bytes meanwhile.
SORTED = 1 << 17
_SPANS, _ASK = 3, 4


def suffix_array(data: np.ndarray, start: np.ndarray, end: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ``data[start:end]`` in order, and the prefix length each shares with the one before.

    Suffixes that share fewer than ``least`` bytes with both neighbours are
    left out: they are in no repeat.
    """
    kept = np.arange(len(start))
    if not len(kept):
        return kept, kept
    longest = int((end - start).max())
    beyond = int(start.max()) + longest + 8 - len(data)
    if beyond > 0:
        data = np.append(data, np.zeros(beyond, dtype=np.uint8))
    eights = np.lib.stride_tricks.sliding_window_view(data, 8)
    words = []
    for at in range(0, longest, 8):
        over = np.clip(start + at + 8 - end, 0, 8).astype(np.uint64) * np.uint64(8)  # bits beyond the suffix
        word = eights[start + at].view(">u8")[:, 0].astype(np.uint64)
        words.append(np.where(over == 64, np.uint64(0), word >> (over & np.uint64(63)) << (over & np.uint64(63))))
    order = np.lexsort(words[::-1])
    shared = np.full(len(order) - 1, 8 * len(words))
    differ = np.zeros(len(order) - 1, dtype=np.uint64)
    for i, word in reversed(list(enumerate(words))):
        change = word[order[1:]] ^ word[order[:-1]]
        shared[change != 0] = 8 * i
        differ = np.where(change != 0, change, differ)
    for byte in range(1, 8):
        shared += (differ != 0) & (differ >> np.uint64(64 - 8 * byte) == 0)
    size = (end - start)[order]
    shared = np.concatenate(([0], np.minimum(shared, np.minimum(size[1:], size[:-1]))))
    close = shared >= least
    keep = close | np.append(close[1:], False)
    return kept[order[keep]], np.where(close, shared, 0)[keep]


def repeated_starts(data: np.ndarray, bounds: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Where strings of ``least`` bytes start that occur more than once, slice by slice of their hashes.

    Equal strings are in the same slice, so each slice can be sorted by itself;
    slices bound the memory.  Strings lie within the texts that ``bounds`` parts.
    """
    places = max(len(data) - least + 1, 0)
    hashes = np.empty(places, dtype=np.uint64)
    for at in range(0, places, SLICE):
        hashes[at:at + SLICE] = Spans(CODES[data[at:at + SLICE + least - 1]]).windows(least)
    slices = 1 + places // SORTED
    slot = np.empty(places, dtype=np.int16)
    for at in range(0, places, SLICE):
        slot[at:at + SLICE] = hashes[at:at + SLICE] % np.uint64(slices)
    for edge in bounds[1:]:
        slot[max(edge - least + 1, 0):edge] = -1
    # slices are picked from a few at a time, so that not every slice looks through all places
    some = 1 + int(slices ** 0.5)
    for first in range(0, slices, some):
        near = np.flatnonzero((slot >= first) & (slot < first + some))
        slot_near = slot[near]
        for i in range(first, min(first + some, slices)):
            start = near[slot_near == i]
            here = hashes[start]
            order = np.argsort(here)
            same = here[order[1:]] == here[order[:-1]]
            yield np.sort(start[order[np.append(same, False) | np.concatenate(([False], same))]]) if len(start) else start


def maximal_repeats(shared: np.ndarray, before: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scan the common-prefix intervals of a suffix array with a stack.

    ``before`` is the byte left of each suffix (-1 where its text begins) and
    ``doc`` its document.  Returns (suffix, length): for each occurrence of a
    maximal repeat outside the first document that has it, the longest repeat
    shared with an earlier document.  An interval whose suffixes all follow
    the same byte is no maximal repeat; the one starting a byte earlier covers
    it.  Each occurrence is settled once, so n copies cost n steps, not n
    squared.
    """
    who, how_long = [], []
    stack: list = []  # [length shared with the group below, smallest document, its suffixes, byte before or -1]
    left, docs = before.tolist(), doc.tolist()
    for i, length in enumerate([*shared.tolist(), 0]):
        while stack and stack[-1][0] >= max(length, 1):
            size, least, members, byte = stack.pop()
            below = stack[-1]
            if byte != below[3]:
                below[3] = byte = -1
            if least == below[1]:
                below[2] += members
                continue
            if least < below[1]:
                below[1], below[2], members = least, members, below[2]
            if byte < 0:
                who += members
                how_long += [size] * len(members)
        if i < len(docs):
            stack.append([length, docs[i], [i], left[i]])
    return np.array(who, dtype=np.int64), np.array(how_long, dtype=np.int64)


def _cut_out(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of several stretches end to end."""
    return data[np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)]


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = SPAN_BYTES,
                   gram: int = GRAM_BYTES, blocks: int | None = None,
                   carry: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The blocks of ``docs``, and per block the byte spans that a smaller key's document has too.

    Every string of ``span`` bytes that also starts in a document with a
    smaller key is covered.  Null texts are empty; null keys count as the
    largest; rows of equal key don't count as earlier than one another.
    """
    blocks = blocks or B.block_count(docs, text)
    placed = B.into_blocks(docs, key, text, blocks, carry)

    def ask(table: pa.Table) -> pa.Table:
        texts = B.texts_of(table)
        found = find_anchors(texts.data, texts.bounds, span, gram, CODES)
        return seeds.ask(found, texts.order, table["block"][0].as_py(), blocks)

    def surroundings(left: pa.Table, replies: pa.Table) -> pa.Table:
        texts = B.texts_of(left)
        if not len(texts.order):
            return B.pack([])
        block = left["block"][0].as_py()
        found = find_anchors(texts.data, texts.bounds, span, gram, CODES)
        settled = seeds.settle(found, texts.order, texts.bounds, replies, span, within=False)
        rows = [(block, block, _SPANS, settled.spans)] if len(settled.spans) else []
        here = settled.open[~settled.widespread]
        parts_key, start, size, row = found.seed[here], found.start[here], found.count[here] + span - 1, found.row[here]
        common = settled.open[settled.widespread]
        if len(common):
            hashes, first = windows_around(texts.data, found, common, span, CODES)
            parts_key, start = np.append(parts_key, hashes), np.append(start, first)
            size = np.append(size, np.full(len(first), span))
            row = np.append(row, np.repeat(found.row[common], found.count[common]))
        where = np.stack([row, start - texts.bounds[row]], axis=1).astype(np.int32)
        for part, i in B.to_parts(parts_key, blocks):
            i = i[np.argsort(start[i])]
            rows.append((part, block, _ASK, _cut_out(texts.data, start[i], size[i]), B.by_byte(size[i].astype(np.int32)),
                         B.by_byte(texts.order[row[i]]), B.by_byte(where[i])))
        return B.pack(rows)

    def match(table: pa.Table) -> pa.Table:
        asked = table.filter(pa.compute.equal(table["kind"], _ASK))
        done = table.filter(pa.compute.equal(table["kind"], _SPANS))
        if not len(asked):
            return done
        data, _ = B.gather(asked, "a", np.uint8)
        size, sender = B.gather(asked, "b", np.int32, by_byte=True)
        doc, _ = B.gather(asked, "c", np.int64, by_byte=True)
        where = B.gather(asked, "d", np.int32, by_byte=True)[0].reshape(-1, 2)
        bounds = np.concatenate(([0], np.cumsum(size.astype(np.int64))))
        # suffixes are read in steps of eight bytes, also at the end
        padded = np.append(data, np.zeros(int(size.max()) + 8, dtype=np.uint8))
        texts, cuts = [np.zeros(0, dtype=np.int64)], [np.zeros((0, 3), dtype=np.int64)]
        for start in repeated_starts(data, bounds, span):
            text_of = np.searchsorted(bounds, start, "right") - 1
            order, shared = suffix_array(padded, start, bounds[text_of + 1], span)
            start, text_of = start[order], text_of[order]
            before = np.where(start == bounds[text_of], -1, data[start - 1].astype(np.int64))
            who, length = maximal_repeats(shared, before, doc[text_of])
            source = text_of[who]
            texts.append(source)
            cuts.append(np.column_stack([where[source, 0], where[source, 1] + start[who] - bounds[source], length]))
        source, cuts = np.concatenate(texts), np.concatenate(cuts)
        block, by = asked["block"].to_numpy(), np.argsort(sender[source], kind="stable")
        rows = [(0, int(block[sender[source[i[0]]]]), _SPANS, B.joined_spans(cuts[i]))
                for i in np.split(by, np.flatnonzero(np.diff(sender[source][by])) + 1) if len(i)]
        return pa.concat_tables([done.cast(B.pack([]).schema), B.pack(rows)])

    answers = seeds.look_up(placed.groupBy("block").applyInArrow(ask, B.MESSAGE), seeds.answer)
    texts_around = placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(surroundings, B.MESSAGE)
    return placed, seeds.look_up(texts_around, match)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = SPAN_BYTES,
                   gram: int = GRAM_BYTES, blocks: int | None = None, carry: list[str] | None = None) -> DataFrame:
    """Each document without the bytes that an earlier document has in strings of ``span`` bytes.

    Returns one row per input row: ``key``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (binary: a cut may fall inside a
    character), and after them the columns named in ``carry``.
    """
    carry = carry or []
    placed, spans = repeated_spans(docs, key, text, span, gram, blocks, carry)
    own = "`{}` long, n_bytes long, n_removed long, n_spans long, kept binary".format(key)
    schema = StructType([*StructType.fromDDL(own).fields, *docs.select(*[f"`{c}`" for c in carry]).schema.fields])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        texts = B.texts_of(left)
        edges = texts.bounds
        gone = B.joined_spans(B.gather(right, "a", np.int32)[0].reshape(-1, 3)).astype(np.int64)
        first = np.searchsorted(gone[:, 0], np.arange(len(edges)))
        removed = np.diff(np.concatenate(([0], np.cumsum(gone[:, 2])))[first])
        body, kept = texts.data.tobytes(), []
        for i in range(len(edges) - 1):
            at, pieces = edges[i], []
            for _, place, length in gone[first[i]:first[i + 1]].tolist():
                pieces.append(body[at:edges[i] + place])
                at = edges[i] + place + length
            kept.append(b"".join([*pieces, body[at:edges[i + 1]]]))
        columns = [texts.table["id"], np.diff(edges), removed, np.diff(first).astype(np.int64),
                   pa.array(kept, pa.binary()), *(texts.table[f"carry_{i}"] for i in range(len(carry)))]
        return pa.Table.from_arrays([pa.chunked_array([c]) if isinstance(c, pa.Array) else
                                     c if isinstance(c, pa.ChunkedArray) else pa.chunked_array([pa.array(c)])
                                     for c in columns], schema.names)

    return placed.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(cut, schema)


def repeated_bytes_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the corpus: its bytes, those removed as repeats of earlier documents, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
