"""Benchmark items inside training documents: size-partitioned MinHash containment search.

Items are partitioned by size.  Each partition keeps the same share of the
hash range, chosen so that its items keep about ``SKETCH`` shingles; an item
whose sketch meets a document's shingles is a candidate, however long the
document is.  Candidates are verified by the exact share of the item's
shingles that the document contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .blocks import flat
from .hashing import mix
from .shingles import shingle_sets

CONTAINMENT = 0.8
SKETCH = 16
_TEXT_BYTES = 2 << 20


def _sketch_limits(sizes: np.ndarray) -> np.ndarray:
    """Upper end of the hash range that items of each size keep: the same for sizes up to the next power of two."""
    least = 2.0 ** np.floor(np.log2(np.maximum(sizes, 1)))
    return np.minimum(1.0, SKETCH / least)


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, bounds = flat(batch.column(column).fill_null(""))
    row = 0
    while row < len(batch):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _TEXT_BYTES, "right")) - 1)
        yield row, stop, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def _place(hashes: np.ndarray) -> np.ndarray:
    """Shingles' places in the range 0..1, independent of the hashes' own order."""
    return mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) / 2.0 ** 64


def item_sketches(items: DataFrame, key: str, text: str) -> DataFrame:
    """(item, hash, reach): each item's sampled shingles; ``reach`` is its partition's share of the hash range."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, bounds in _slices(batch, 1):
                hashes, edges = shingle_sets(data, bounds)
                size = np.diff(edges)
                limit = np.repeat(_sketch_limits(size), size)
                place, item = _place(hashes), np.repeat(np.arange(row, stop), size)
                # the smallest is always kept, so no item has an empty sketch
                first = np.full(len(size) + row, 2.0)
                np.minimum.at(first, item, place)
                keep = (place < limit) | (place == first[item])
                yield pa.record_batch({"item": batch.column(0).take(pa.array(item[keep])),
                                       "hash": hashes[keep].view(np.int64),
                                       "reach": np.maximum(limit[keep], np.nextafter(place[keep], 2.0))})

    rows = items.select(F.col(key).cast("long").alias("item"), F.col(text).alias("text"))
    return rows.mapInArrow(sketch, "item long, hash long, reach double")


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of documents and benchmark items they contain: ``key``, ``item_key``, ``containment``.

    Shingles are five words, in either letter case; an item of fewer words is
    one shingle and is found in documents with exactly those words.  Items and
    documents without words match nothing; repeated items with one key count
    once for each different text; null keys are matched like others.
    """
    sketches = item_sketches(items, item_key, item_text).distinct()
    reach = sketches.agg(F.max("reach")).first()[0] or 0.0

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, bounds in _slices(batch, 1):
                hashes, edges = shingle_sets(data, bounds)
                doc = np.repeat(np.arange(row, stop), np.diff(edges))
                if reach < 1.0:
                    keep = _place(hashes) <= reach
                    hashes, doc = hashes[keep], doc[keep]
                yield pa.record_batch({"doc": batch.column(0).take(pa.array(doc)), "hash": hashes.view(np.int64)})

    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    met = texts.mapInArrow(shingles, "doc long, hash long").join(sketches.select("item", "hash").distinct(), "hash")
    bodies = items.select(F.col(item_key).cast("long").alias("body_of"), F.col(item_text).alias("item_text")).distinct()
    candidates = (met.select("doc", "item").distinct()
                  .join(bodies, F.col("item").eqNullSafe(F.col("body_of")))
                  .groupBy(F.col("doc").alias("found_in")).agg(F.collect_list(F.struct("item", "item_text")).alias("items")))
    schema = f"`{key}` long, `{item_key}` long, containment double"

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            lists = batch.column(2).to_pylist()
            for row, stop, data, bounds in _slices(batch, 1):
                hashes, edges = shingle_sets(data, bounds)
                for i in range(row, stop):
                    have = hashes[edges[i - row]:edges[i - row + 1]]
                    wanted, cuts = shingle_sets(*flat(pa.array([x["item_text"] for x in lists[i]])))
                    inside = np.concatenate(([0], np.cumsum(np.isin(wanted, have))))[cuts]
                    share = np.diff(inside) / np.maximum(np.diff(cuts), 1)
                    found += [(i, lists[i][j]["item"], share[j]) for j in np.flatnonzero(share >= containment).tolist()]
            at, item, share = zip(*found) if found else ((), (), ())
            yield pa.record_batch({key: batch.column(0).take(pa.array(at, pa.int64())),
                                   item_key: pa.array(item, pa.int64()), "containment": pa.array(share, pa.float64())})

    together = texts.join(candidates, F.col("doc").eqNullSafe(F.col("found_in"))).select("doc", "text", "items")
    return together.mapInArrow(verify, schema).groupBy(key, item_key).agg(F.max("containment").alias("containment"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus that contains a benchmark item, with the item and how much of it."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
