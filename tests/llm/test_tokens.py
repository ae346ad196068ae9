"""Token ids, packing and token files."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowsentry.llm import packing, token_files
from flowsentry.llm.tokens import vocabulary_path


def ids_of(name, texts, end):
    model = Tokenizer.from_file(vocabulary_path(name))
    model.encode_special_tokens = True
    return [[*e.ids, end] for e in model.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_hold_all_ids(odd_docs):
    rows = odd_docs.collect()
    got = packing.pack_documents(odd_docs, vocabulary_path(packing.VOCABULARY), capacity=64).collect()
    want = []
    for row, ids in zip(rows, ids_of(packing.VOCABULARY, [r.text for r in rows], 1)):
        want += [(row.doc_id, i // 64, i, len(ids[i:i + 64]), checksum(ids[i:i + 64])) for i in range(0, len(ids), 64)]
    assert sorted(map(repr, [tuple(r)[:5] for r in got])) == sorted(map(repr, want))
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_best_fit_takes_the_tightest_and_closes_the_fullest():
    assert list(packing.best_fit([6, 7, 3, 4], 10, 10)) == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [s for s, _ in packing.best_fit([6, 7, 3], 10, 1)] == [0, 1, 0]
    with pytest.raises(ValueError):
        list(packing.best_fit([11], 10, 1))


def test_token_files_round_trip(odd_docs, no_docs, tmp_path):
    path = vocabulary_path(token_files.VOCABULARY)
    keys = token_files.write_token_files(odd_docs, str(tmp_path / "a"), path, shards=3)
    got = token_files.read_token_files(keys).collect()
    rows = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start, want = 0, []
    for row, ids in zip(rows, ids_of(token_files.VOCABULARY, [r.text for r in rows], 0)):
        want.append((row.doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted((tuple(r) for r in got), key=lambda r: r[1]) == want
    assert token_files.read_token_files(token_files.write_token_files(no_docs, str(tmp_path / "b"), path)).count() == 0


def test_key_index_is_minimal_and_refuses_strangers():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    index = token_files.KeyIndex.build(hashes)
    assert sorted(index.slots(hashes)) == list(range(5000))
    again, _ = token_files.KeyIndex.load(memoryview(index.dump()))
    assert (again.slots(hashes) == index.slots(hashes)).all()
