"""Forests of classification trees, grown until their leaves are pure.

Rows with equal features and class are first counted, so copies cost nothing.
A bounded sample then gives every tree a *top*: a few cuts that deal the feature
space into regions of about ``REGION_POINTS`` distinct rows.  All rows go to
their region of every tree, and each region grows its subtree in one task, on
exact feature values.  A small table is one region, a large one has many.

The forest is a table with one row per subtree, so it may be larger than any
machine's memory.  A small one is sent to all tasks for scoring; for a large
one the rows go to their region of every tree, where its subtree votes on them.

Rows are dealt to a few trees at a time, and their copies are deleted before
the next trees, so the disk in use doesn't grow with the number of trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ..session import shared_root, shuffles_freed

TREES = 100
REGION_POINTS = 1 << 16
# Distinct rows that the tops are grown from.
SAMPLE_POINTS = 200_000
# Bytes of subtrees that are sent to every task; larger forests stay where they are.
SLICE_BYTES = 32 << 20
# Rows that are dealt to regions, and whose votes are added up, at a time.
DEALT_ROWS = 1 << 16
# Copies of rows on disk at a time, one for each tree that they are dealt to; a large table has this many trees at a time.
DEALT_COPIES = 1 << 26
TREES_AT_ONCE = 8
TOP = -1

FOREST = "tree int, region int, feature binary, cut binary, child binary, share binary"


class Settings(NamedTuple):
    """How trees are grown.

    ``bootstrap`` draws each tree's rows with replacement; ``random_cuts`` takes one random
    cut for each feature instead of the best one; ``per_split`` is how many
    features a split chooses from (None: the square root of all, rounded).
    """

    trees: int = TREES
    bootstrap: bool = True
    random_cuts: bool = False
    per_split: int | None = None
    seed: int = 42


class Tree(NamedTuple):
    """Nodes as arrays: rows with ``feature <= cut`` go to node ``child``, others to the next one.

    Leaves have feature -1, and ``child`` is their row of ``share``, the classes' shares.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    share: np.ndarray

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """What each row's leaf has as ``child``."""
        node = np.zeros(len(x), dtype=np.int64)
        moving = np.flatnonzero(self.feature[node] >= 0)
        while len(moving):
            at = node[moving]
            node[moving] = self.child[at] + (x[moving, self.feature[at]] > self.cut[at])
            moving = moving[self.feature[node[moving]] >= 0]
        return self.child[node]


def _order(key: np.ndarray, keys: int) -> np.ndarray:
    """Positions in ascending order of whole numbers below ``keys``; equal ones stay in order."""
    bits = len(key).bit_length()
    if bits + int(keys).bit_length() > 63:
        return np.argsort(key, kind="stable")
    # plain numbers sort several times faster than positions
    return np.sort(key << bits | np.arange(len(key))) & ((1 << bits) - 1)


def _random_cuts(node, rank, values, y, w, low, high, classes, rng) -> tuple[np.ndarray, np.ndarray]:
    """One random cut for each node, between its smallest and largest value."""
    least, most = values[low], values[high]
    cut = least + rng.random(len(low)) * (most - least)
    cut = np.where(cut < most, cut, least)
    count = np.bincount((2 * node + (values[rank] > cut[node])) * classes + y, w, 2 * len(low) * classes).reshape(-1, classes)
    square, weight = (count ** 2).sum(axis=1), count.sum(axis=1)
    return (square / np.maximum(weight, 1e-300)).reshape(-1, 2).sum(axis=1), cut


def _best_cuts(node, rank, values, y, w, low, high, classes, rng) -> tuple[np.ndarray, np.ndarray]:
    """For each node the cut with the purest sides, from running sums over its sorted values."""
    key = node * len(values) + rank
    order = _order(key, len(low) * len(values))
    key, node, rank, y, w = key[order], node[order], rank[order], y[order], w[order]
    size = np.bincount(node, minlength=len(low))
    start = np.cumsum(size) - size
    since = lambda total: total - np.repeat(np.concatenate(([0.0], total))[start], size)
    group = node * classes + y
    count = np.bincount(group, w, len(low) * classes)
    left = since(np.cumsum(w))
    # weight of the same class in the node up to here: adding w to n turns n*n into n*n + w*(2n + w)
    alike = _order(group, len(count))
    running = np.cumsum(w[alike])
    many = np.bincount(group, minlength=len(count))
    many = many[many > 0]
    own = np.empty(len(w))
    own[alike] = running - np.repeat(np.concatenate(([0.0], running))[np.cumsum(many) - many], many)
    left_square = since(np.cumsum(w * (2 * own - w)))
    across = since(np.cumsum(w * count[group]))
    count = count.reshape(-1, classes)
    square, weight = np.repeat((count ** 2).sum(axis=1), size), np.repeat(count.sum(axis=1), size)
    right, right_square = weight - left, square - 2 * across + left_square
    last = np.append(key[1:] == key[:-1], True)
    last[start + size - 1] = True
    purity = np.where(last, -np.inf, left_square / left + right_square / np.where(last, 1.0, right))
    best = np.maximum.reduceat(purity, start)
    hits = np.flatnonzero(purity == np.repeat(best, size))
    at = hits[np.searchsorted(hits, start)]
    below, above = values[rank[at]], values[rank[np.minimum(at + 1, len(w) - 1)]]
    middle = below + (above - below) / 2
    return best, np.where(middle < above, middle, below)


def grow_tree(x: np.ndarray, y: np.ndarray, w: np.ndarray, classes: int, settings: Settings, rng: np.random.Generator,
              enough: int = 0) -> Tree:
    """One tree, level by level; all nodes of a level are cut at once.

    Nodes end when they are pure or all their rows are equal.  With ``enough``
    they end at that many rows instead, pure or not.
    """
    width = x.shape[1]
    per_split = settings.per_split or max(1, round(np.sqrt(width)))
    cuts = _random_cuts if settings.random_cuts else _best_cuts
    feature, cut, child, share, leaves, nodes_so_far = [], [], [], [], 0, 0
    # values are replaced by their ranks, which sort faster
    values, ranks = zip(*(np.unique(x[:, f], return_inverse=True) for f in range(width)))
    ranks, y = np.stack(ranks).astype(np.int32), y.astype(np.int64)
    # rows stay in the order of their nodes, which are numbered from 0 in each level; every node has rows
    size = np.array([len(y)])
    while len(size):
        made = len(size)
        node, start = np.repeat(np.arange(made), size), np.cumsum(size) - size
        low = np.minimum.reduceat(ranks, start, axis=1) if len(y) else np.zeros((width, made), dtype=np.int64)
        high = np.maximum.reduceat(ranks, start, axis=1) if len(y) else low
        count = np.bincount(node * classes + y, w, made * classes).reshape(made, classes)
        done = size <= enough if enough else (count > 0).sum(axis=1) <= 1
        varies = (high > low).T
        open_ = ~done & varies.any(axis=1)
        drawn = np.where(varies, rng.random(varies.shape), 2.0)
        chosen = varies & open_[:, None] & (drawn <= np.sort(drawn, axis=1)[:, min(per_split, width) - 1, None])
        best = np.full(made, -np.inf)
        by, at = np.full(made, -1, dtype=np.int32), np.zeros(made)
        for f in range(width):
            nodes = np.flatnonzero(chosen[:, f])
            if not len(nodes):
                continue
            rows = np.flatnonzero(np.repeat(chosen[:, f], size))
            purity, value = cuts(np.repeat(np.arange(len(nodes)), size[nodes]), ranks[f, rows], values[f], y[rows], w[rows],
                                 low[f, nodes], high[f, nodes], classes, rng)
            better = purity > best[nodes]
            nodes = nodes[better]
            best[nodes], by[nodes], at[nodes] = purity[better], f, value[better]
        split = by >= 0
        nodes_so_far += made
        number = np.cumsum(split) - 1
        feature.append(by)
        cut.append(at)
        child.append(np.where(split, nodes_so_far + 2 * number, leaves + np.cumsum(~split) - 1))
        share.append(count[~split] / np.maximum(count[~split].sum(axis=1, keepdims=True), 1e-300))
        leaves += int((~split).sum())
        # ranks up to this one are on the left
        limit = np.zeros(made, dtype=np.int64)
        for f in range(width):
            limit[by == f] = np.searchsorted(values[f], at[by == f], "right") - 1
        go = np.flatnonzero(np.repeat(split, size))
        node = node[go]
        side = 2 * number[node] + (ranks[by[node], go] > limit[node])
        go = go[_order(side, 2 * int(split.sum()))]
        ranks, y, w = ranks[:, go], y[go], w[go]
        size = np.bincount(side, minlength=2 * int(split.sum()))
    feature, child, share = np.concatenate(feature), np.concatenate(child), np.concatenate(share).astype(np.float32)
    if not enough:
        # most leaves are pure and point to their class; other equal shares have one row in common
        mixed = share.max(axis=1, initial=0) < 1
        others, same = np.unique(share[mixed], axis=0, return_inverse=True)
        row = share.argmax(axis=1)
        row[mixed] = classes + same.ravel()
        child[feature < 0] = row[child[feature < 0]]
        share = np.concatenate([np.eye(classes, dtype=np.float32), others])
    return Tree(feature.astype(np.int32), np.concatenate(cut), child.astype(np.int32), share)


def _row(tree: int, region: int, grown: Tree) -> dict:
    return {"tree": tree, "region": region, **{name: part.tobytes() for name, part in grown._asdict().items()}}


def _table(rows: list[dict]) -> pa.Table:
    kinds = {"tree": pa.int32(), "region": pa.int32()}
    names = ["tree", "region", *Tree._fields]
    return pa.table({n: pa.array([r[n] for r in rows], kinds.get(n, pa.binary())) for n in names})


def _tree_of(row: dict, classes: int) -> Tree:
    return Tree(np.frombuffer(row["feature"], np.int32), np.frombuffer(row["cut"]), np.frombuffer(row["child"], np.int32),
                np.frombuffer(row["share"], np.float32).reshape(-1, classes))


def _stacked(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[np.ndarray]:
    """Some numeric columns side by side, for about ``DEALT_ROWS`` rows at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(np.stack([batch[c].to_numpy() for c in columns], axis=1))
        rows += len(held[-1])
        if rows >= DEALT_ROWS:
            yield np.concatenate(held)
            held, rows = [], 0
    if rows:
        yield np.concatenate(held)


def _slices(tops: dict[int, Tree], rows: int) -> Iterator[dict[int, Tree]]:
    """The trees that ``rows`` rows are dealt to at a time."""
    trees, some = sorted(tops), max(TREES_AT_ONCE, DEALT_COPIES // max(rows, 1))
    for at in range(0, len(trees), some):
        yield {t: tops[t] for t in trees[at:at + some]}


def _dealt(tree: int, region: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """One message per region with its rows of each array, column by column."""
    order = np.argsort(region, kind="stable")
    pieces = [p for p in np.split(order, np.flatnonzero(np.diff(region[order])) + 1) if len(p)]
    return pa.record_batch({
        "tree": pa.array([tree] * len(pieces), pa.int32()),
        "region": pa.array([int(region[p[0]]) for p in pieces], pa.int32()),
        **{name: pa.array([array[p].T.tobytes() for p in pieces], pa.binary()) for name, array in arrays.items()}})


def grow_forest(rows: DataFrame, features: list[str], classes: int, settings: Settings = Settings(), label: str = "label",
                weight: str | None = None, fold: str | None = None, folds: int = 1) -> DataFrame:
    """The forest as a table: one row per subtree, and the tops as region -1.

    ``rows`` holds finite ``features`` and the class as a number below ``classes``.
    With ``fold`` there are ``folds`` forests in one table, numbered one after the other:
    trees ``f * settings.trees`` and on never see rows of fold ``f``.
    An empty table gives trees of one leaf without a class.
    """
    shared_root(rows.sparkSession)
    spark, width = rows.sparkSession, len(features)
    x = [f"x{i}" for i in range(width)]
    named = rows.select(*[(F.col(f"`{c}`").cast("double") + F.lit(0.0)).alias(n) for c, n in zip(features, x)],
                        F.col(label).cast("double").alias("y"),
                        (F.col(fold).cast("double") if fold else F.lit(-1.0)).alias("fold"),
                        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("w"))
    points = named.groupBy(*x, "y", "fold").agg(F.count("w").cast("double").alias("n"), F.sum("w").alias("w")).checkpoint()
    count = points.count()
    part = min(1.0, SAMPLE_POINTS / max(count, 1))
    # tops are cut so that a region holds about REGION_POINTS of all points
    enough = max(int(REGION_POINTS * part), 1)
    trees = folds * settings.trees
    if count > REGION_POINTS:
        low = F.xxhash64(*x, "y", "fold") < F.lit(int(part * 2.0 ** 64 - 2.0 ** 63) if part < 1 else (1 << 63) - 1)
        sample = points.filter(low).select(*x, "y", "w").toPandas().sort_values([*x, "y"]).to_numpy()
    else:
        sample = np.zeros((0, width + 2))

    def grow_tops(batches):
        for batch in batches:
            grown = []
            for tree in batch["id"].to_pylist():
                rng = np.random.default_rng([settings.seed, tree])
                top = grow_tree(sample[:, :width], sample[:, width].astype(np.int64), sample[:, width + 1], classes,
                                settings, rng, enough)
                grown.append(_row(tree, TOP, top._replace(share=top.share[:0])))
            yield from _table(grown).to_batches()

    tops_table = spark.range(trees, numPartitions=min(trees, 64)).mapInArrow(grow_tops, FOREST).checkpoint()
    tops = {r["tree"]: _tree_of(r.asDict(), classes) for r in tops_table.collect()}

    def deal(batches, some):
        """Rows of each region of some trees, packed into one message."""
        for data in _stacked(batches, [*x, "y", "n", "w", "fold"]):
            for tree, top in some.items():
                mine = data[data[:, -1] != tree // settings.trees] if fold else data
                yield _dealt(tree, top.leaf_of(mine[:, :width]), points=mine[:, :-1])

    def grow(table: pa.Table) -> pa.Table:
        tree, region = table["tree"][0].as_py(), table["region"][0].as_py()
        data = np.concatenate([np.frombuffer(p).reshape(width + 3, -1).T for p in table["points"].to_pylist()])
        data = data[np.lexsort(data.T)]
        rng = np.random.default_rng([settings.seed, tree, region + 1])
        y, n, w = data[:, width].astype(np.int64), data[:, width + 1], data[:, width + 2]
        w = w * rng.poisson(n) / n if settings.bootstrap else w
        drawn = w > 0 if (w > 0).any() else np.ones(len(w), dtype=bool)
        return _table([_row(tree, region, grow_tree(data[drawn, :width], y[drawn], np.where(w > 0, w, n)[drawn], classes,
                                                    settings, rng))])

    grown = []
    with shuffles_freed(spark):
        for some in _slices(tops, count):
            # a set number of partitions: subtrees are much work for few bytes
            tasks = max(spark.sparkContext.defaultParallelism * 3, int(len(some) * max(1, count // REGION_POINTS) // 8))
            dealt = points.mapInArrow(lambda batches, some=some: deal(batches, some), "tree int, region int, points binary")
            grown.append(dealt.repartition(tasks, "tree", "region").groupBy("tree", "region").applyInArrow(grow, FOREST)
                         .checkpoint())
    return reduce(DataFrame.unionByName, grown, tops_table)


def score_forest(rows: DataFrame, features: list[str], forest: DataFrame, classes: int, settings: Settings = Settings(),
                 fold: str | None = None, out: str = "probabilities") -> DataFrame:
    """``rows`` with an array of class probabilities: the mean share of each class over the trees' leaves.

    Rows of fold ``f`` are scored by the trees that did not see them.
    """
    shared_root(rows.sparkSession)
    size = sum(F.octet_length(c) for c in Tree._fields)
    tops = {r["tree"]: _tree_of(r.asDict(), classes) for r in forest.filter(F.col("region") == TOP).collect()}
    grown = forest.filter(F.col("region") != TOP)
    names = rows.columns
    x = [f"_x{i}" for i in range(len(features))]
    asked = rows.select("*", (F.col(fold).cast("double") if fold else F.lit(-1.0)).alias("_fold"),
                        *[(F.col(f"`{c}`").cast("double") + F.lit(0.0)).alias(n) for c, n in zip(features, x)])
    vote = _votes_of_all if (grown.agg(F.sum(size)).first()[0] or 0) <= SLICE_BYTES else _votes_by_region
    scored = vote(asked, x, tops, grown, classes, settings.trees if fold else None)
    total = F.aggregate("_votes", F.lit(0.0), lambda a, b: a + b)
    shares = F.transform("_votes", lambda v: F.when(total > 0, v / total).otherwise(1.0 / classes))
    return scored.select(*[F.col(f"`{c}`") for c in names], shares.alias(out))


def _voted(asked: DataFrame) -> StructType:
    return StructType([*asked.schema.fields, StructField("_votes", ArrayType(DoubleType()))])


def _with_votes(rows: pa.Table | pa.RecordBatch, votes: np.ndarray):
    ends = pa.array(np.arange(len(votes) + 1) * votes.shape[1], pa.int32())
    return type(rows).from_arrays([*rows.columns, pa.ListArray.from_arrays(ends, pa.array(votes.ravel()))],
                                  names=[*rows.schema.names, "_votes"])


def _votes_of_all(asked: DataFrame, x: list[str], tops: dict[int, Tree], grown: DataFrame, classes: int,
                  per_fold: int | None) -> DataFrame:
    """``asked`` with the sum of class shares, from a forest that every task holds."""
    subtrees: dict[int, dict[int, Tree]] = {}
    for r in grown.collect():
        subtrees.setdefault(r["tree"], {})[r["region"]] = _tree_of(r.asDict(), classes)
    sent = asked.sparkSession.sparkContext.broadcast((tops, subtrees))

    def vote(batches):
        tops, subtrees = sent.value
        for batch in batches:
            data, seen = np.stack([batch[c].to_numpy() for c in x], axis=1), batch["_fold"].to_numpy()
            votes = np.zeros((len(data), classes))
            for tree, regions in subtrees.items():
                mine = np.flatnonzero(seen == tree // per_fold) if per_fold else np.arange(len(data))
                region = tops[tree].leaf_of(data[mine])
                for number, subtree in regions.items():
                    at = mine[region == number] if len(regions) > 1 or len(tops[tree].feature) > 1 else mine
                    votes[at] += subtree.share[subtree.leaf_of(data[at])]
            yield _with_votes(batch, votes)

    return asked.mapInArrow(vote, _voted(asked))


def _votes_by_region(asked: DataFrame, x: list[str], tops: dict[int, Tree], grown: DataFrame, classes: int,
                     per_fold: int | None) -> DataFrame:
    """The same from a forest of any size: each subtree is read once, by the task that has its region's rows."""
    # numbers are consecutive within a partition, so the rows dealt together share one or two groups
    asked = asked.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    asked = asked.withColumn("_group", F.floor(F.col("_row") / DEALT_ROWS))
    width, group_rows = len(x), DEALT_ROWS

    def deal(batches, some):
        for rows in _stacked(batches, [*x, "_fold", "_row"]):
            for tree, top in some.items():
                mine = rows[rows[:, width] == tree // per_fold] if per_fold else rows
                yield _dealt(tree, top.leaf_of(mine[:, :width]), points=mine[:, :width], place=mine[:, -1].astype(np.int64))

    def vote(dealt: pa.Table, subtree: pa.Table) -> pa.Table:
        found = []
        for grown_here in subtree.to_pylist():
            tree = _tree_of(grown_here, classes)
            for points, place in zip(dealt["points"].to_pylist(), dealt["place"].to_pylist()):
                leaf, place = tree.leaf_of(np.frombuffer(points).reshape(width, -1).T), np.frombuffer(place, np.int64)
                for group in np.unique(place // group_rows):
                    mine = place // group_rows == group
                    used, which = np.unique(leaf[mine], return_inverse=True)
                    # both numbers are below the rows of a group
                    found.append((int(group), grown_here["tree"], (place[mine] % group_rows).astype(np.uint16).tobytes(),
                                  which.astype(np.uint16).tobytes(), tree.share[used].tobytes()))
        columns = zip(*found) if found else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), *[pa.binary()] * 3])],
                        names=["_group", "tree", "place", "which", "share"])

    def add_up(rows: pa.Table, votes: pa.Table) -> pa.Table:
        at = np.full(group_rows, -1)
        at[rows["_row"].to_numpy() % group_rows] = np.arange(len(rows))
        total = np.zeros((len(rows), classes))
        for place, which, share in zip(*(votes[c].to_pylist() for c in ("place", "which", "share"))):
            total[at[np.frombuffer(place, np.uint16)]] += np.frombuffer(share, np.float32).reshape(-1, classes)[
                np.frombuffer(which, np.uint16)]
        return _with_votes(rows.combine_chunks(), total)

    sent, votes = asked.select(*x, "_fold", F.col("_row").cast("double").alias("_row")), []
    with shuffles_freed(asked.sparkSession):
        for some in _slices(tops, asked.count()):
            dealt = sent.mapInArrow(lambda batches, some=some: deal(batches, some),
                                    "tree int, region int, points binary, place binary")
            subtrees = grown.filter(F.col("tree").between(min(some), max(some)))
            votes.append(dealt.groupBy("tree", "region").cogroup(subtrees.groupBy("tree", "region")).applyInArrow(
                vote, "_group long, tree int, place binary, which binary, share binary").checkpoint())
    votes = reduce(DataFrame.unionByName, votes)
    return asked.groupBy("_group").cogroup(votes.groupBy("_group")).applyInArrow(
        add_up, _voted(asked))
