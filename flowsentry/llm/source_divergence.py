"""How far the sources of a corpus differ in their words, language by language.

Tasks count words with Arrow's own functions and send on partial counts, never
words.  The merged counts are dealt by term to *shards*, each a small matrix
of sources by terms; a shard computes its share of every divergence, and the
shares are added up.  All arithmetic is on whole numbers, so the result does
not depend on how the work was cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shared_root
from ..sources.tables import read_table

# Terms are runs of letters: everything else in ASCII separates them.
BREAKS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 3
TOP_TERMS = 200
# Shares are counted in parts per billion, as three steps of a thousand.
SHARE_STEPS = 3
# Text split at a time, partial counts a task holds, and sources x terms of one shard.
SLICE_BYTES = 8 << 20
HELD_COUNTS = 1 << 20
SHARD_CELLS = 1 << 22

_COUNTS = "lang string, source string, term string, n long, docs long"
_KEYS = ["lang", "source", "term"]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _count_slice(batch: pa.RecordBatch) -> pa.Table:
    """(lang, source, term, n, docs) of some documents, and a row without term for each (lang, source)."""
    lang, source = pc.dictionary_encode(batch["lang"]), pc.dictionary_encode(batch["source"])
    words = pc.split_pattern_regex(pc.ascii_lower(pc.cast(batch["text"], pa.large_string())), BREAKS)
    row, word = pc.list_parent_indices(words), pc.list_flatten(words)
    filled = pc.greater(pc.binary_length(word), 0)
    term = pc.dictionary_encode(pc.filter(word, filled))
    by_doc = pa.table({"row": pc.filter(row, filled), "term": term.indices}) \
        .group_by(["row", "term"]).aggregate([([], "count_all")])
    by_source = pa.table({"lang": pc.take(lang.indices, by_doc["row"]), "source": pc.take(source.indices, by_doc["row"]),
                          "term": by_doc["term"], "n": by_doc["count_all"]}) \
        .group_by(_KEYS).aggregate([("n", "sum"), ([], "count_all")])
    counts = pa.table({"lang": pc.take(lang.dictionary, by_source["lang"]),
                       "source": pc.take(source.dictionary, by_source["source"]),
                       "term": pc.cast(pc.take(term.dictionary, by_source["term"]), pa.string()),
                       "n": by_source["n_sum"], "docs": by_source["count_all"]})
    groups = pa.table({"lang": batch["lang"], "source": batch["source"]}).group_by(["lang", "source"]).aggregate([])
    zeros = pa.array(np.zeros(len(groups), dtype=np.int64))
    return pa.concat_tables([counts, pa.table({
        "lang": groups["lang"], "source": groups["source"], "term": pa.nulls(len(groups), pa.string()),
        "n": zeros, "docs": zeros})])


def _merge(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by(_KEYS).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.select([*_KEYS, "n_sum", "docs_sum"]).rename_columns([*_KEYS, "n", "docs"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        for piece in _slices(batch):
            held.append(_count_slice(piece))
            if sum(map(len, held)) > HELD_COUNTS:
                held = [_merge(held)]
                if len(held[0]) > HELD_COUNTS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _merge(held).to_batches()


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(1000000000 * (counts + 1) / total), for counts below ``total``, itself below 9e15."""
    whole, rest = np.zeros_like(counts), counts + 1
    for _ in range(SHARE_STEPS):
        rest = rest * 1000
        whole = whole * 1000 + rest // total
        rest = rest % total
    return whole + 1


def _shard_rows(terms: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """This shard's part of each pair's divergence, and each source's leading terms in it."""
    groups = groups.sort_by("source")
    sources = groups["source"].combine_chunks()
    size, vocabulary = groups["n"].to_numpy(), groups["vocabulary"][0].as_py()
    counts = np.zeros((len(sources), len(terms)), dtype=np.int64)
    # a list column's offsets may start after its first value, which flattening takes care of
    at = np.repeat(np.arange(len(terms)), pc.list_value_length(terms["sources"]).to_numpy())
    counts[pc.index_in(pc.list_flatten(terms["sources"]), value_set=sources).to_numpy(), at] = \
        pc.list_flatten(terms["counts"]).to_numpy()
    share = shares(counts, (size + vocabulary)[:, None])
    overall = shares(counts.sum(axis=0), size.sum() + vocabulary)
    words = terms["term"].combine_chunks()
    rows = {x: [] for x in ("source", "part", "item", "value")}

    def add(source, part, items, values):
        for name, column in (("source", pa.array([source] * len(items), pa.string())),
                             ("part", pa.array([part] * len(items), pa.string())),
                             ("item", items), ("value", pa.array(values, pa.int64()))):
            rows[name].append(pc.cast(column, pa.string()) if name == "item" else column)

    for i, source in enumerate(sources.to_pylist()):
        others = np.flatnonzero(np.arange(len(sources)) != i)
        apart = [int(((share[i] - share[j]) ** 2 // share[j]).sum()) for j in others]
        add(source, "pair", pc.take(sources, pa.array(others)), apart)
        more = np.flatnonzero((counts[i] > 0) & (share[i] > overall))
        value = (share[i][more] - overall[more]) ** 2 // overall[more]
        if len(more) > top:
            lead = value >= np.partition(value, -top)[-top]
            more, value = more[lead], value[lead]
        found = pa.table({"item": pc.take(words, pa.array(more)), "value": value}) \
            .sort_by([("value", "descending"), ("item", "ascending")]).slice(0, top).combine_chunks()
        add(source, "term", found["item"].combine_chunks(), found["value"].to_numpy())
    return pa.table({name: pa.chunked_array(parts) for name, parts in rows.items()})


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source is from the other sources of its language, and the terms that set it apart.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in
    lower case; those in fewer than ``min_docs`` documents of a language are
    left out.  A term's share in a source is its smoothed frequency in parts
    per billion, and a difference of shares is squared and divided by the share
    compared with.  Columns: lang, source, part, item, value and rank.  Part
    ``pair`` has every other source of the language with the sum over all
    terms, part ``term`` the ``top`` terms that are more frequent in the source
    than in the language.

    Nulls count as empty, a repeated row as another document.  A source
    without terms still has its pairs; a language with one source has none.
    No documents give no rows.  Other columns of ``docs`` don't matter.
    The number of pairs grows with the square of a language's sources.
    """
    shared_root(docs.sparkSession)
    filled = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name)
                           for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    # dealt by term once: both groupings below then need no further shuffle
    partial = filled.mapInArrow(_partial_counts, _COUNTS).repartition("lang", "term")
    by_source = partial.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts"))
    kept = by_term.filter(F.col("term").isNull() | (F.col("docs") >= min_docs)).drop("docs").checkpoint()

    sizes = kept.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("s")) \
        .groupBy("lang", F.col("s.sources").alias("source")).agg(F.sum("s.counts").alias("n"))
    vocabulary = kept.groupBy("lang").agg(F.count("term").alias("vocabulary"))
    groups = sizes.join(vocabulary, "lang").checkpoint()
    cells = groups.agg(F.sum("vocabulary")).first()[0] or 0
    shards = 1 + cells // SHARD_CELLS
    terms = kept.filter("term IS NOT NULL").withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    every = groups.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))

    def compare(key, terms: pa.Table, groups: pa.Table) -> pa.Table:
        rows = _shard_rows(terms, groups, top)
        return rows.add_column(0, "lang", pa.array([key[0].as_py()] * len(rows), pa.string()))

    parts = terms.groupBy("lang", "shard").cogroup(every.groupBy("lang", "shard")).applyInArrow(
        compare, "lang string, source string, part string, item string, value long")
    summed = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= top))


def corpus_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the corpus's sources in each language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
