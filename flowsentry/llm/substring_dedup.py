"""Removal of passages that repeat anywhere in a corpus: seed and extend.

Documents are joined on winnowed anchors, short word grams that every copy of
a passage selects alike.  Where an anchor occurs in several contexts, its
occurrences are extended to both sides word by word (as hashes of all
``span``-word stretches around it) until they stop matching earlier ones;
matches that touch are joined to the longest repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import blocks as B
from . import seeds
from .anchors import find_anchors, windows_around
from .hashing import word_bounds, word_hashes

SPAN_WORDS = 20
GRAM_WORDS = 8
_SPANS, _ASK = 3, 4


def _words(texts: B.Texts):
    starts, ends = word_bounds(texts.data, texts.bounds)
    return starts, ends, word_hashes(texts.data, starts, ends), np.searchsorted(starts, texts.bounds)


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = SPAN_WORDS,
                   gram: int = GRAM_WORDS, blocks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The blocks of ``docs``, and per block the word spans that occur earlier.

    A stretch of ``span`` words is repeated if the same words also start in a
    document with a smaller key, or earlier in the same document.  Texts
    without words and null texts have no repeats; null keys count as the
    largest; rows of equal key don't count as earlier than one another.
    """
    blocks = blocks or B.block_count(docs, text)
    placed = B.into_blocks(docs, key, text, blocks)

    def ask(table: pa.Table) -> pa.Table:
        texts = B.texts_of(table)
        _, _, codes, edges = _words(texts)
        return seeds.ask(find_anchors(codes, edges, span, gram), texts.order, table["block"][0].as_py(), blocks)

    def extend(left: pa.Table, replies: pa.Table) -> pa.Table:
        texts = B.texts_of(left)
        if not len(texts.order):
            return B.pack([])
        block = left["block"][0].as_py()
        _, _, codes, edges = _words(texts)
        found = find_anchors(codes, edges, span, gram)
        settled = seeds.settle(found, texts.order, edges, replies, span, within=True)
        rows = [(block % blocks, block, _SPANS, settled.spans)] if len(settled.spans) else []
        hashes, start = windows_around(codes, found, settled.open, span)
        row = np.repeat(found.row[settled.open], found.count[settled.open])
        place = start - edges[row]
        doc = texts.order[row]
        at, heads = B.first_of_groups(hashes, doc, place)
        lead = np.repeat(at[heads], np.diff(np.append(heads, len(at)))) if len(at) else at
        later = at[(doc[at] > doc[lead]) | ((doc[at] == doc[lead]) & (place[at] > place[lead]))]
        if len(later):
            local = np.stack([row[later], place[later], np.full(len(later), span)], axis=1)
            rows.append((block % blocks, block, _SPANS, B.joined_spans(local)))
        one = np.sort(at[heads]) if len(at) else at
        where = np.stack([row[one], place[one]], axis=1).astype(np.int32)
        rows += [(part, block, _ASK, hashes[one[i]], doc[one[i]], where[i])
                 for part, i in B.to_parts(hashes[one], blocks)]
        return B.pack(rows)

    def match(table: pa.Table) -> pa.Table:
        asked = table.filter(pa.compute.equal(table["kind"], _ASK))
        done = table.filter(pa.compute.equal(table["kind"], _SPANS))
        if not len(asked):
            return done
        hashes, sender = B.gather(asked, "a", np.uint64)
        doc, _ = B.gather(asked, "b", np.int64)
        where = B.gather(asked, "c", np.int32)[0].reshape(-1, 2)
        at, heads = B.first_of_groups(hashes)
        least = np.repeat(np.minimum.reduceat(doc[at], heads), np.diff(np.append(heads, len(at))))
        later = at[doc[at] > least]
        later = later[np.argsort(sender[later], kind="stable")]
        block = asked["block"].to_numpy()
        rows = []
        for i in np.split(later, np.flatnonzero(np.diff(sender[later])) + 1):
            if len(i):
                cuts = np.column_stack([where[i], np.full(len(i), span)])
                rows.append((0, int(block[sender[i[0]]]), _SPANS, B.joined_spans(cuts)))
        return pa.concat_tables([done.cast(B.pack([]).schema), B.pack(rows)])

    answers = seeds.look_up(placed.groupBy("block").applyInArrow(ask, B.MESSAGE), seeds.answer)
    matches = placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(extend, B.MESSAGE)
    return placed, seeds.look_up(matches, match)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = SPAN_WORDS,
                   gram: int = GRAM_WORDS, blocks: int | None = None) -> DataFrame:
    """Each document's text without the words of repeated spans.

    Returns one row per input row: ``key``, ``n_words``, ``n_removed`` and
    ``kept_text``, the words that stay joined by one space.
    """
    placed, spans = repeated_spans(docs, key, text, span, gram, blocks)
    schema = f"`{key}` long, n_words long, n_removed long, kept_text string"

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        texts = B.texts_of(left)
        starts, ends = word_bounds(texts.data, texts.bounds)
        edges = np.searchsorted(starts, texts.bounds)
        gone = B.covered(B.gather(right, "a", np.int32)[0].reshape(-1, 3), edges)
        removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[edges])
        kept = []
        for i, body in enumerate(texts.table["text"].to_pylist()):
            words = body.encode().split()
            if removed[i]:
                words = [w for w, out in zip(words, gone[edges[i]:edges[i + 1]].tolist()) if not out]
            kept.append(b" ".join(words).decode())
        return pa.table({key: texts.table["id"], "n_words": np.diff(edges), "n_removed": removed.astype(np.int64),
                         "kept_text": pa.array(kept, pa.string())})

    return placed.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(cut, schema)


def repeated_passage_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the corpus: its words, those removed as repeats, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
