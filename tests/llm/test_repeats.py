"""Repeated passages and byte strings against plain sets of all windows."""

import numpy as np
import pyarrow as pa
import pytest

from flowsentry.llm import blocks, seeds, substring_dedup, suffix_dedup


def plain(rows, span, split, within):
    """For each key, which elements earlier windows cover."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        parts = split(text)
        gone, new = [False] * len(parts), []
        for i in range(len(parts) - span + 1):
            window = tuple(parts[i:i + span])
            if window in seen:
                gone[i:i + span] = [True] * span
            elif within:
                seen.add(window)
            new.append(window)
        seen.update(new)
        out[key] = (parts, gone)
    return out


@pytest.mark.parametrize("blocks", [1, 7])
def test_words(passages, blocks):
    want = plain([tuple(r) for r in passages.collect()], 20, str.split, True)
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(passages, blocks=blocks).collect()}
    assert got.keys() == want.keys() and sum(r.n_removed for r in got.values()) > 500
    for key, (words, gone) in want.items():
        assert (got[key].n_words, got[key].n_removed) == (len(words), sum(gone))
        assert got[key].kept_text == " ".join(w for w, g in zip(words, gone) if not g)


@pytest.mark.parametrize("widespread", [200, 1])
def test_bytes(passages, widespread, monkeypatch):
    monkeypatch.setattr(seeds, "WIDESPREAD_BLOCKS", widespread)
    want = plain([tuple(r) for r in passages.collect()], 50, str.encode, False)
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(passages, blocks=6).collect()}
    assert got.keys() == want.keys()
    for key, (data, gone) in want.items():
        assert bytes(got[key].kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert got[key].n_spans == sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


@pytest.mark.parametrize("remove", [substring_dedup.remove_repeats, suffix_dedup.remove_repeats])
def test_odd_rows(odd_docs, no_docs, remove):
    rows = remove(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.n_removed == 0 for r in rows)
    assert remove(no_docs).collect() == []


def test_carried_columns(odd_docs):
    kept = suffix_dedup.remove_repeats(odd_docs, carry=["row", "part"])
    assert sorted(r.part for r in kept.collect()) == list(range(odd_docs.count()))


def test_repeated_suffixes_are_maximal():
    data = np.frombuffer(b"xabcdeyabcdez", np.uint8)
    start = np.array([1, 2, 7, 8])
    order, shared = suffix_dedup.suffix_array(data, start, np.array([6, 6, 12, 12]), 3)
    before = np.array([-1 if s in (1, 7) else data[s - 1] for s in start[order]])
    who, length = suffix_dedup.maximal_repeats(shared, before, np.array([0, 0, 1, 1])[order])
    assert [(start[order[w]], n) for w, n in zip(who, length)] == [(7, 5)]


def test_many_repeats_are_sorted_few_at_a_time():
    """Memory depends on a slice, not on how much text has a common anchor."""
    rng = np.random.default_rng(1)
    half = rng.integers(97, 123, 1_000_000).astype(np.uint8)
    slices = list(suffix_dedup.repeated_starts(np.concatenate([half, half]), np.array([0, len(half), 2 * len(half)]), 50))
    assert sorted(np.concatenate(slices)) == [*range(len(half) - 49), *range(len(half), 2 * len(half) - 49)]
    assert max(map(len, slices)) < 200_000


def test_small_numbers_are_sent_in_few_bytes():
    ids = np.random.default_rng(2).integers(0, 200_000, 4000)
    sent = blocks.by_byte(ids)
    packed, plain_size = (len(pa.compress(x.tobytes(), "lz4_raw", asbytes=True)) for x in (sent, ids))
    assert packed < 0.7 * plain_size
    back, sender = blocks.gather(blocks.pack([(0, 0, 0, sent), (0, 1, 0, sent[:, :0])]), "a", np.int64, by_byte=True)
    assert back.tolist() == ids.tolist() and not sender.any()
