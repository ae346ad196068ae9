"""Hard negatives for training embeddings: rows of another label that score just below a positive.

Every vector is turned by one random rotation and kept as one bit a dimension,
with its *alignment*, the length of its projection on that code.  What the
code leaves out is orthogonal to it, so by Cauchy-Schwarz a few popcounts give
an interval that surely holds a score.  Rows whose interval can't matter are
left out; the others are scored exactly, on whole numbers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_root
from ..sources.tables import read_table

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# Wanted scores of negatives, in percent of the positive's.
LOW, HIGH = 50, 95
# Components of the vectors in one block, anchors compared at a time, and bits for each component of an anchor.
BLOCK_CELLS = 1 << 22
TILE = 16
PLANES = 8
# A squared length beyond this could bring a score out of 64 bits.
LONGEST = float(1 << 62)


class Codes(NamedTuple):
    """One-bit codes of rotated vectors: packed signs, projection on the code, and length of the rest."""

    bits: np.ndarray
    alignment: np.ndarray
    rest: np.ndarray


def rotation(size: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.Generator(np.random.PCG64(11)).standard_normal((size, size)))[0]


def _packed(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans as 64-bit words."""
    wide = np.zeros((len(signs), -(-signs.shape[1] // 64) * 64), dtype=bool)
    wide[:, :signs.shape[1]] = signs
    return np.packbits(wide, axis=1).view(np.uint64)


def encode(turned: np.ndarray) -> Codes:
    alignment = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    rest = np.sqrt(np.maximum((turned ** 2).sum(axis=1) - alignment ** 2, 0))
    return Codes(_packed(turned >= 0), alignment, rest)


def score_bounds(anchors: np.ndarray, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of each rotated anchor with each coded vector."""
    size = anchors.shape[1]
    low = anchors.min(axis=1)
    step = np.maximum((anchors.max(axis=1) - low) / (2 ** PLANES - 1), 1e-9)
    level = np.rint((anchors - low[:, None]) / step[:, None]).astype(np.int64)
    error = np.linalg.norm(anchors - low[:, None] - level * step[:, None], axis=1)[:, None]
    common = np.zeros((len(anchors), len(codes.bits)))
    for plane in range(PLANES):
        has = _packed(level >> plane & 1 == 1)
        for word in range(has.shape[1]):
            common += np.bitwise_count(has[:, word, None] & codes.bits[None, :, word]) * float(1 << plane)
    ones = np.bitwise_count(codes.bits).sum(axis=1, dtype=np.int64)
    along = (low[:, None] * (2 * ones - size) + step[:, None] * (2 * common - level.sum(axis=1)[:, None])) / np.sqrt(size)
    length = np.linalg.norm(anchors, axis=1)[:, None]
    across = np.sqrt(np.maximum(length ** 2 - np.maximum(np.abs(along) - error, 0) ** 2, 0))
    # one part in a million more, for rounding
    reach = codes.alignment * error + codes.rest * across + 1e-6 * length * (codes.alignment + codes.rest) + 1
    middle = codes.alignment * along
    return middle - reach, middle + reach


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers: by floating point where that is exact, else in 64-bit integers."""
    longest = lambda x: np.sqrt((x ** 2).sum(axis=1).max(initial=0))
    if longest(anchors) * longest(rows) < 1 << 52:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def leading(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return at[np.lexsort((ids[at], -scores[at]))][:count]


class Block(NamedTuple):
    """Vectors of one block as whole numbers, in order of id."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def block_of(table: pa.Table, size: int) -> Block:
    """Vectors filled up with zeros to ``size``; of rows with one id, that with the smallest label and vector."""
    ids = table["id"].to_numpy()
    if len(np.unique(ids)) < len(ids):
        rows = table.select(["id", "label", "vector"]).to_pylist()
        order = sorted(range(len(rows)), key=lambda i: (rows[i]["id"], rows[i]["label"], rows[i]["vector"]))
        first = [i for i, before in zip(order, [None, *order]) if before is None or rows[i]["id"] != rows[before]["id"]]
        table = table.take(pa.array(first))
    table = table.sort_by("id")
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    flat = pc.list_flatten(table["vector"]).to_numpy().astype(np.float64)
    vectors = np.zeros((len(table), size))
    row = np.repeat(np.arange(len(table)), lengths)
    vectors[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(SCALE * flat)
    return Block(table["id"].to_numpy(), table["label"].to_numpy(), vectors)


def _best_positives(anchors: Block, rows: Block, count: int) -> pa.Table:
    turn = rotation(rows.vectors.shape[1])
    found = []
    for label in np.unique(anchors.labels):
        same = np.flatnonzero(rows.labels == label)
        codes = encode(rows.vectors[same] @ turn)
        members = np.flatnonzero(anchors.labels == label)
        for tile in np.split(members, range(TILE, len(members), TILE)):
            low, high = score_bounds(anchors.vectors[tile] @ turn, codes)
            low[anchors.ids[tile][:, None] == rows.ids[same]] = -np.inf
            if len(same) > count:
                alive = same[(high >= np.partition(low, -count, axis=1)[:, -count, None]).any(axis=0)]
            else:
                alive = same
            scores = exact_scores(anchors.vectors[tile], rows.vectors[alive])
            for anchor, score in zip(anchors.ids[tile], scores):
                other = np.flatnonzero(rows.ids[alive] != anchor)
                best = other[leading(score[other], rows.ids[alive[other]], count)]
                found.append((np.full(len(best), anchor), rows.ids[alive[best]], score[best]))
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _best_negatives(anchors: Block, positives: dict, rows: Block, count: int, low: int, high: int) -> pa.Table:
    """The ``count`` best negatives for each (positive id, score) of each anchor among the rows."""
    turn = rotation(rows.vectors.shape[1])
    codes = encode(rows.vectors @ turn)
    found = []
    for at in range(0, len(anchors.ids), TILE):
        tile = slice(at, at + TILE)
        wanted = [[(p, s, -(-low * s // 100), high * s // 100) for p, s in positives[a]] for a in anchors.ids[tile].tolist()]
        least = np.array([min((w[2] for w in x), default=np.inf) for x in wanted])
        most = np.array([max((w[3] for w in x), default=-np.inf) for x in wanted])
        floor, ceiling = score_bounds(anchors.vectors[tile] @ turn, codes)
        unlike = anchors.labels[tile][:, None] != rows.labels
        alive = np.flatnonzero((unlike & (ceiling >= least[:, None]) & (floor <= most[:, None])).any(axis=0))
        scores = exact_scores(anchors.vectors[tile], rows.vectors[alive])
        for anchor, others, score, pairs in zip(anchors.ids[tile], unlike[:, alive], scores, wanted):
            for positive, positive_score, least_score, most_score in pairs:
                fit = np.flatnonzero(others & (score >= least_score) & (score <= most_score))
                best = fit[leading(score[fit], rows.ids[alive[fit]], count)]
                found.append((np.full(len(best), anchor), np.full(len(best), positive),
                              np.full(len(best), positive_score), rows.ids[alive[best]], score[best]))
    return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def mine_hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW,
                        high: int = HIGH) -> DataFrame:
    """The best negatives for the best positives of each anchor row.

    ``anchor`` says which rows are anchors.  Components count as
    ``floor(256 * x)``, a score is the inner product with the anchor, higher
    ones come first and smaller ids break ties.  An anchor's positives are the
    ``positives`` best other rows of its label; for each, the ``negatives`` best
    rows of other labels are returned whose score is ``low`` to ``high`` percent of
    the positive's: anchor_id, positive_id, rank, negative_id, positive_score
    and negative_score.

    Rows with a null id, label or vector or with a component that is null or
    not finite take no part, nor do vectors whose squared length, so scaled, is
    beyond 2^62.  Shorter vectors are filled up with zeros.  Of rows with the same id
    only the one with the smallest label and vector counts.  An empty table
    gives no rows.

    Anchors and rows meet block by block.  The work grows with anchors times
    rows, and rows are sent once for each block of anchors.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    number = F.col(f"`{vector}`").cast("array<double>")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * SCALE).cast("double"), F.lit(2)))
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
                          F.col(f"`{vector}`").alias("vector"), anchor.alias("anchor"),
                          F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))).alias("finite"))
    rows = rows.filter("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND finite").drop("finite")
    rows = rows.filter(length <= LONGEST)
    count, size, anchor_count = rows.agg(F.count("id"), F.max(F.size("vector")), F.count_if("anchor")).first()
    size = max(size or 1, 1)
    in_block = max(BLOCK_CELLS // size, 1)
    row_blocks = max(-(-count // in_block), spark.sparkContext.defaultParallelism)
    anchor_blocks = max(-(-anchor_count // in_block), 1)
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    stored = rows.select("id", "label", "vector", dealt(row_blocks).alias("row_block"),
                         every(anchor_blocks).alias("anchor_block"))
    # columns named anew, as both sides of a cogroup come from the same table
    anchors = rows.filter("anchor").select(*[F.col(c).alias(c) for c in ("id", "label", "vector")],
                                           dealt(anchor_blocks).alias("anchor_block"))
    cell = ["anchor_block", "row_block"]

    def score_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        return _best_positives(block_of(anchors, size), block_of(rows, size), positives)

    def score_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        wanted = {a: [(p["id"], -p["minus"]) for p in best]
                  for a, best in zip(anchors["id"].to_pylist(), anchors["best"].to_pylist())}
        return _best_negatives(block_of(anchors, size), wanted, block_of(rows, size), negatives, low, high)

    def best(score: str, of: str, limit: int) -> Column:
        ordered = F.array_sort(F.collect_list(F.struct((-F.col(score)).alias("minus"), F.col(of).alias("id"))))
        return F.slice(ordered, 1, limit)

    # ids are spread over the blocks, so a common label or vector is in all of them
    candidates = anchors.withColumn("row_block", every(row_blocks)).groupBy(*cell).cogroup(stored.groupBy(*cell)) \
        .applyInArrow(score_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = candidates.groupBy(F.col("anchor_id").alias("id")).agg(
        best("positive_score", "positive_id", positives).alias("best"))
    asked = anchors.join(chosen, "id").withColumn("row_block", every(row_blocks))
    mined = asked.groupBy(*cell).cogroup(stored.groupBy(*cell)).applyInArrow(
        score_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = mined.groupBy("anchor_id", "positive_id", "positive_score").agg(
        best("negative_score", "negative_id", negatives).alias("best"))
    return ranked.select("anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("at", "n")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias("negative_id"),
        "positive_score", (-F.col("n.minus")).alias("negative_score"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh row counts for the next label, as label noise."""
    vectors = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
