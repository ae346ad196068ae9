"""Token ids of many texts, with each distinct word encoded once.

Byte-pair vocabularies never merge across the start of a run of white space,
so a text's ids are those of its words (each with the white space before it)
end to end.  Words repeat far more often than texts do: a worker looks up each
word's ids and encodes only new ones.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .blocks import flat
from .hashing import word_hashes

# White space outside ASCII joins runs that the split below would cut: such texts are encoded whole.
_OTHER_SPACE_BYTES = re.compile(b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MOST_WORDS = 3_000_000
_TEXT_BYTES = 4 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with a ``tokenizers`` file; keeps the ids of words seen before."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True  # in a text they are ordinary characters
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter((i for f in found for i in f), dtype=np.uint32, count=int(count.sum())), count

    def _learn(self, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        new = np.ones(len(hashes), dtype=bool)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            new = self.known[at] != hashes
        if not new.any():
            return
        body = data.tobytes()
        ids, count = self._ids([body[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())])
        known = np.concatenate((self.known, hashes[new]))
        first = np.concatenate((self.first, len(self.ids) + np.cumsum(count) - count))
        count = np.concatenate((self.count, count))
        order = np.argsort(known)
        self.known, self.first, self.count = known[order], first[order], count[order]
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of concatenated UTF-8 texts, and how many each text has."""
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(bounds) - 1, dtype=np.int64)
        if len(self.known) > _MOST_WORDS:
            self._forget()
        space = _SPACE[data]
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        hashes = word_hashes(data, start, end)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(data, distinct, start[example], end[example])
        at = np.searchsorted(self.known, distinct)
        first, count = self.first[at][which], self.count[at][which]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.arange(total[-1]) + np.repeat(first - total[:-1], count)]
        edges = total[np.searchsorted(start, bounds)]
        whole = sorted({int(np.searchsorted(bounds, m.start(), "right")) - 1
                        for m in _OTHER_SPACE_BYTES.finditer(data.tobytes())})
        if not whole:
            return ids, np.diff(edges)
        parts = np.split(ids, edges[1:-1])
        for row in whole:
            parts[row] = self._ids([data[bounds[row]:bounds[row + 1]].tobytes().decode()])[0]
        return np.concatenate(parts), np.array([len(p) for p in parts], dtype=np.int64)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file; it lasts from task to task."""
    return Encoder(path)


def encoded(batches: Iterator[pa.RecordBatch], text: str, model: Encoder,
            last: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their texts' ids: (rows, ids end to end, where each row's ids start).

    Null texts are empty.  ``last`` is appended to every text's ids.
    """
    for batch in batches:
        body = batch.column(batch.schema.get_field_index(text))
        data, bounds = flat(body.fill_null(""))
        row = 0
        while row < len(batch):
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _TEXT_BYTES, "right")) - 1)
            stop = min(stop, len(batch))
            ids, count = model.encode(data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
            ids = np.insert(ids, np.cumsum(count), last)
            yield batch.slice(row, stop - row), ids, np.concatenate(([0], np.cumsum(count + 1)))
            row = stop
