"""Documents whose word shingles are nearly the same: a chosen-path Jaccard join.

Each distinct shingle set is kept as ``COORDINATES`` sampled shingles (the
smallest under as many hashes).  A run splits all sets on one coordinate after
another, so that similar sets mostly stay together, until a bucket is small
enough to compare all its sketches.  Several runs, each with its own first
coordinate, bring the recall to its target; sets that often land in large
buckets, such as texts built on a widespread passage, are split more often and
take part in one run for every coordinate.  Sets that met are then compared
exactly, in full.

Equal sets are one node throughout; a group of copies costs as much as one
document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_root
from ..sources.tables import read_table
from .components import connected_components, local_components
from .decontamination import _slices
from .hashing import mix
from .shingles import shingle_sets

SIMILARITY = 0.8
RECALL = 0.9999
COORDINATES = 64
# Comparing a set with so many others costs less than taking it through more splits and runs, and under a second a bucket.
SMALL_BUCKET = 8_192
# Sets with so many large buckets among their first ones go through all runs.
OFTEN_CROWDED = 3
# Sets that are still together after so many splits are all but equal, and more splits would not part them.
DEEPEST = 5
# Shingles and sets compared in one task at a time; larger groups are cut into pairs of pieces.
GROUP_SHINGLES = 1_000_000
GROUP_SETS = 2_000
_EXPECTED_DEPTH = 2
_MULTIPLIERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _set_sketches(hashes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A name for each non-empty set (equal for equal sets), and its sampled shingles."""
    start = edges[:-1]
    name = mix(np.add.reduceat(mix(hashes ^ np.uint64(0xA0761D6478BD642F)), start)
               + np.diff(edges).astype(np.uint64)).view(np.int64)
    sketch = np.empty((len(start), COORDINATES), dtype=np.uint32)
    for i, factor in enumerate(_MULTIPLIERS):
        sketch[:, i] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), start)
    return name, sketch


def _first_paths(run: int, sketch: np.ndarray) -> np.ndarray:
    """Each run starts with a coordinate of its own."""
    return mix(mix(np.full(len(sketch), run + 1, dtype=np.uint64)) + sketch[:, run])


def _next_paths(path: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Each path chooses a coordinate; a set goes on along its shingle there."""
    chosen = (mix(path) % np.uint64(COORDINATES)).astype(np.int64)
    return mix(mix(path) + sketch[np.arange(len(path)), chosen])


def _components_of_bucket(sketch: np.ndarray, least: int) -> np.ndarray:
    """First member of each set's group in one large bucket; every pair is compared, a strip of rows at a time.

    Coordinates are compared by their last byte, which can only add candidates.
    """
    size, columns = len(sketch), np.ascontiguousarray(sketch.astype(np.uint8).T)
    first = np.arange(size)
    for at in range(0, size, 256):
        same = np.zeros((min(256, size - at), size - at), dtype=np.uint8)
        for column in columns:
            same += column[at:at + 256, None] == column[None, at:]
        a, b = np.nonzero(same >= least)
        a, b = a + at, b + at
        new = first[a] != first[b]
        if new.any():
            first = local_components(size, np.concatenate([first, a[new]]), np.concatenate([np.arange(size), b[new]]))
    return first


def _similar_in_buckets(table: pa.Table, least: float) -> pa.Table:
    """Compare the sketches within each bucket; one edge from each node to its group's first."""
    table = table.sort_by([("path", "ascending"), ("node", "ascending")]).combine_chunks()
    path, node = table["path"].to_numpy(), table["node"].to_numpy()
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint32).reshape(-1, COORDINATES)
    least = math.ceil(least * COORDINATES)
    start = np.flatnonzero(np.concatenate(([True], path[1:] != path[:-1]))) if len(path) else np.zeros(0, dtype=np.int64)
    size = np.diff(np.append(start, len(path)))
    first = np.arange(len(path))
    # small buckets side by side, large ones one by one
    a, b, step = [], [], 1
    left = np.flatnonzero(np.repeat(size <= 64, size))
    while len(left):
        left = left[(left + step < len(path))]
        left = left[path[left] == path[left + step]]
        for part in np.array_split(left, 1 + len(left) // 50_000):
            alike = part[(sketch[part] == sketch[part + step]).sum(axis=1) >= least]
            a.append(alike)
            b.append(alike + step)
        step += 1
    if a:
        first = local_components(len(path), np.concatenate(a), np.concatenate(b))
    for i, n in zip(start[size > 64].tolist(), size[size > 64].tolist()):
        first[i:i + n] = i + _components_of_bucket(sketch[i:i + n], least)
    moved = first != np.arange(len(first))
    return pa.table({"a": node[first[moved]], "b": node[moved]})


def _compare(sets: list[np.ndarray], apart: int | None, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets at least that similar; with ``apart``, only pairs across that position."""
    size = np.array([len(s) for s in sets])
    shingle, column, used = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = used > 1
    renumbered = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], renumbered[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(256, 4_000_000 // len(sets))
    for at in range(0, int(shared.sum()), width):
        i, j = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[row[i:j], column[i:j] - at] = 1
        both += has @ has.T
    alike = both >= similarity / (1 + similarity) * (size[:, None] + size[None, :]) - 1e-3
    a, b = np.nonzero(np.triu(alike, 1))
    exact = both[a, b] >= similarity * (size[a] + size[b] - both[a, b]) - 1e-6
    if apart is not None:
        exact &= (a < apart) & (b >= apart)
    return a[exact], b[exact]


def piece_count(sizes: Column) -> Column:
    """Pieces to cut a group into, by its sets' numbers of shingles: the work of a pair of pieces is bounded in both."""
    return (1 + F.floor(F.greatest(F.sum(sizes) / GROUP_SHINGLES, F.count(sizes) / GROUP_SETS))).cast("int")


def similar_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                 recall: float = RECALL) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The join itself: (``key``, node) of every row, (node, links) and (node, component).

    A node is a distinct shingle set, null for texts without words; ``links``
    counts the other nodes at least ``similarity`` alike.  Nodes without links
    are in neither of the last two.
    """
    spark = docs.sparkSession
    shared_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.xxhash64(body)).alias("row"), body.alias("text"),
                        F.col(key).cast("long").alias("key"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, bounds in _slices(batch, 1):
                hashes, edges = shingle_sets(data, bounds)
                full = np.flatnonzero(np.diff(edges))
                node, sketches = np.zeros(stop - start, dtype=np.int64), [None] * (stop - start)
                if len(full):
                    node[full], found = _set_sketches(hashes, np.append(edges[full], edges[-1]))
                    for i, s in zip(full.tolist(), found):
                        sketches[i] = s.tobytes()
                empty = np.diff(edges) == 0
                yield pa.record_batch({"key": batch.column(2).slice(start, stop - start),
                                       "row": batch.column(0).slice(start, stop - start),
                                       "node": pa.array(node, mask=empty), "sketch": pa.array(sketches, pa.binary()),
                                       "size": np.diff(edges)})

    rows = texts.mapInArrow(sketch, "key long, row long, node long, sketch binary, size long").checkpoint()
    nodes = (rows.filter("node IS NOT NULL").groupBy("node")
             .agg(F.min("row").alias("row"), F.first("sketch").alias("sketch"), F.first("size").alias("size")))
    nodes = nodes.checkpoint()

    runs = min(COORDINATES, math.ceil(math.log(1 - recall) / math.log(1 - similarity ** _EXPECTED_DEPTH)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, COORDINATES)
            path = batch.column(0).to_numpy().view(np.uint64)
            yield pa.record_batch({"path": _next_paths(path, found).view(np.int64), "node": batch.column(1)})

    def meet(members: DataFrame, first_run: int, end_run: int, known: DataFrame | None = None):
        """Edges between sets that met in these runs, and the sets that were often in a large first bucket.

        Buckets whose sets are all in one ``known`` component can't add to it and end there.
        """
        def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, COORDINATES)
                for run in range(first_run, end_run):
                    yield pa.record_batch({"path": _first_paths(run, found).view(np.int64), "node": batch.column(0)})

        edges, crowded, level = None, None, members.mapInArrow(begin, "path long, node long")
        for _ in range(DEEPEST):
            if known is None:
                sizes = level.groupBy("path").count().filter("count > 1")
            else:
                sizes = (level.join(known, "node").groupBy("path")
                         .agg(F.count("node").alias("count"), F.min("component").alias("low"), F.max("component").alias("high"))
                         .filter("low < high").select("path", "count"))
            level = level.join(sizes, "path").checkpoint()
            small = level.filter(F.col("count") <= SMALL_BUCKET).join(members, "node")
            met = (small.select(F.pmod("path", F.lit(parts * 4)).alias("part"), "path", "node", "sketch")
                   .groupBy("part").applyInArrow(lambda t: _similar_in_buckets(t, similarity - 0.25), "a long, b long"))
            edges = met if edges is None else edges.union(met)
            level = level.filter(F.col("count") > SMALL_BUCKET).select("path", "node")
            if crowded is None:
                crowded = level.groupBy("node").count().filter(F.col("count") >= OFTEN_CROWDED).select("node")
            if level.isEmpty():
                break
            level = level.join(members, "node").select("path", "node", "sketch").mapInArrow(
                split, "path long, node long")
        else:
            # equal along a whole path: alike enough to be compared in full
            first = level.groupBy("path").agg(F.min("node").alias("a"))
            edges = edges.union(level.join(first, "path").select("a", F.col("node").alias("b")))
        return edges, crowded

    sketches = nodes.select("node", "sketch")
    edges, crowded = meet(sketches, 0, runs)
    crowded = sketches.join(crowded, "node").checkpoint()
    joined = connected_components(edges)
    if runs < COORDINATES and not crowded.isEmpty():
        known = crowded.select("node").join(joined, "node", "left").select(
            "node", F.coalesce("component", "node").alias("component")).checkpoint()
        more, _ = meet(crowded, runs, COORDINATES, known)
        joined = connected_components(joined.select(F.col("component").alias("a"), F.col("node").alias("b")).union(more))

    groups = joined.join(nodes.select("node", "row", "size"), "node")
    pieces = groups.groupBy("component").agg(piece_count(F.col("size")).alias("pieces"))
    groups = groups.join(pieces, "component").withColumn("piece", F.pmod(F.xxhash64("node"), "pieces").cast("int"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, bounds in _slices(batch, 1):
                hashes, edges = shingle_sets(data, bounds)
                full = np.flatnonzero(np.diff(edges))
                if not len(full):
                    continue
                kept = hashes.tobytes()
                part = batch.slice(start, stop - start).take(pa.array(full))
                node, _ = _set_sketches(hashes, np.append(edges[full], edges[-1]))
                sets = pa.array([kept[8 * a:8 * b] for a, b in zip(edges[full].tolist(), edges[full + 1].tolist())],
                                pa.binary())
                yield (pa.RecordBatch.from_arrays([*part.columns[2:], sets],
                                                  ["node", "component", "pieces", "piece", "shingles"])
                       .filter(pa.compute.equal(part.column(2), pa.array(node))))

    members = (texts.select("row", "text").join(groups.select("row", "node", "component", "pieces", "piece"), "row")
               .mapInArrow(full_sets, "node long, component long, pieces int, piece int, shingles binary")
               .dropDuplicates(["node"]))
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    dealt = members.withColumn("other", other).select(
        "node", "component", "piece", "shingles", F.least("piece", "other").alias("low"),
        F.greatest("piece", "other").alias("high"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("component", "low", "high"), F.lit(parts * 4)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("component", "low", "high", "piece", "node")])
        node, piece = table["node"].to_numpy(), table["piece"].to_numpy()
        group = np.stack([table[c].to_numpy() for c in ("component", "low", "high")])
        cuts = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
        links, first = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
        for i, j in zip([0, *cuts], [*cuts, len(node)]):
            if j - i < 2:
                continue
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].slice(i, j - i).to_pylist()]
            crossing = int(np.searchsorted(piece[i:j], group[2, i])) if group[1, i] != group[2, i] else None
            a, b = _compare(sets, crossing, similarity)
            links[i:j] += np.bincount(a, minlength=j - i) + np.bincount(b, minlength=j - i)
            first[i:j] = i + local_components(j - i, a, b)
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked], "first": node[first[linked]]})

    compared = dealt.groupBy("part").applyInArrow(compare, "node long, links long, first long").checkpoint()
    exact = compared.groupBy("node").agg(F.sum("links").alias("links"))
    return (rows.select("key", "node"), exact,
            connected_components(compared.select(F.col("first").alias("a"), F.col("node").alias("b"))))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its class and how many different texts it is linked to.

    Columns: ``key``, ``class_id`` (smallest key of all documents connected by
    links or equal shingles) and ``n_links``.  Texts without words are alone in
    their class; a class of null keys only has a null id.
    """
    rows, links, components = similar_sets(docs, key, text, similarity)
    named = (rows.join(components, "node", "left").join(links, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = named.filter("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("class_id"))
    return named.join(smallest, "component", "left").select(
        F.col("key").alias(key), F.when(F.col("component").isNull(), F.col("key")).otherwise(F.col("class_id")).alias(
            "class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))


def corpus_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the corpus."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
