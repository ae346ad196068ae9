"""Exact k-nearest-neighbour join on Spark, without all-pairs work.

Points are first collapsed into *sites*: one row per distinct (vector, group)
with its multiplicity, so a value repeated by a third of all rows is one site
and never fills a task.  A k-d tree whose splits come from a bounded sample
deals the sites to *regions*.  When only neighbours of the same group count,
every group has its own tree, so a thinly spread group has few regions.

Round 1: every query meets the sites of its own region, keeps those up to its
k-th distance r there, and asks again only in the other regions whose bounding
box lies within r.  Round 2: these regions add their sites up to r.  The union
of those candidates holds every neighbour up to the true k-th distance, ties
included, so the result is exact.

Inside a region a second k-d tree over its sites does the same once more, so
the work of a region grows little faster than its size.  The driver holds the
regions' boxes, at most ``MAX_REGIONS`` of them whatever the data.

With ``eps > 0`` regions farther than r / (1 + eps) are skipped: the
(1 + eps)-approximate search of Arya et al. (1998), cheaper on large tables.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

# Sites of a region, and of a leaf of the tree inside it.
REGION_SITES = 8192
LEAF_SITES = 128
MAX_REGIONS = 1 << 16
SAMPLE_MAX = 200_000
# Queries searched at a time, and query x site x dimension values held at once.
QUERY_CHUNK = 4096
CHUNK_CELLS = 4_000_000
# Boxes are tested with this much more than the distance, for rounding.
SLACK = 1 + 1e-9

# Candidates, with and without coordinates.  Between regions they travel beside questions, which have x and r instead.
ANSWER = pa.schema({"qid": pa.int64(), "nid": pa.int64(), "d": pa.float64(), "nclass": pa.string(), "n": pa.int64()})
PLACED_ANSWER = ANSWER.append(pa.field("nx", pa.list_(pa.float64())))
VISIT, PLACED_VISIT = (pa.schema([*s, ("region", pa.int64()), ("r", pa.float64()), ("x", pa.binary())])
                       for s in (ANSWER, PLACED_ANSWER))


def to_sites(points: DataFrame, features: list[str], group_col: str = "class") -> DataFrame:
    """(site_id, class, mult, f0..fd) per distinct (vector, class); site_id = smallest pid."""
    return points.groupBy(*features, group_col).agg(
        F.min("pid").alias("site_id"), F.count(F.lit(1)).alias("mult"))


# ---- k-d tree ---------------------------------------------------------------------------------

def _balanced_split(rows: np.ndarray) -> tuple[int, float]:
    """Dimension and threshold (left: x <= v) that split the rows most evenly.

    The median alone fails when many rows share the median value; the value
    just below it is tried too, and dimensions are tried by decreasing spread.
    """
    spread = rows.max(axis=0) - rows.min(axis=0)
    best = (1.0, 0, float(rows[0, 0]))
    for d in np.argsort(-spread):
        if spread[d] <= 0:
            break
        col = np.sort(rows[:, d])
        med = col[(len(col) - 1) // 2]
        below = col[col < med]
        for v in ([med, below[-1]] if len(below) else [med]):
            left = np.searchsorted(col, v, side="right")
            score = abs(left / len(col) - 0.5)
            if left < len(col) and score < best[0]:
                best = (score, int(d), float(v))
        if best[0] <= 0.1:
            break
    return best[1], best[2]


def build_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Split dimension and value per internal node of a complete tree (heap order)."""
    n_nodes = (1 << depth) - 1
    dims = np.zeros(max(n_nodes, 1), dtype=np.int64)
    vals = np.zeros(max(n_nodes, 1), dtype=np.float64)

    def split(node, rows):
        if node >= n_nodes:
            return
        if len(rows) < 2:
            dims[node], vals[node] = 0, (float(rows[0, 0]) if len(rows) else 0.0)
            split(2 * node + 1, rows)
            split(2 * node + 2, rows[:0])
            return
        d, v = _balanced_split(rows)
        dims[node], vals[node] = d, v
        split(2 * node + 1, rows[rows[:, d] <= v])
        split(2 * node + 2, rows[rows[:, d] > v])

    split(0, sample)
    return dims, vals


def leaf_of(x: np.ndarray, dims: np.ndarray, vals: np.ndarray, depth: int) -> np.ndarray:
    node = np.zeros(len(x), dtype=np.int64)
    for _ in range(depth):
        go_right = x[np.arange(len(x)), dims[node]] > vals[node]
        node = 2 * node + 1 + go_right
    return node - ((1 << depth) - 1)


class Boxes(NamedTuple):
    """A k-d tree with the bounding box of each leaf's points; empty leaves have infinite boxes."""

    dims: np.ndarray
    vals: np.ndarray
    depth: int
    low: np.ndarray
    high: np.ndarray

    def within(self, x: np.ndarray, r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs where the leaf's box lies within r of the row's point."""
        at, node = np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
        r = r * SLACK
        for _ in range(self.depth):
            along = x[at, self.dims[node]]
            left, right = along - r[at] <= self.vals[node], along + r[at] > self.vals[node]
            at, node = np.concatenate([at[left], at[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
        leaf = node - ((1 << self.depth) - 1)
        gap = np.maximum(np.maximum(self.low[leaf] - x[at], x[at] - self.high[leaf]), 0.0)
        near = np.isfinite(self.low[leaf, 0]) & (np.sqrt((gap * gap).sum(axis=1)) <= r[at])
        return at[near], leaf[near]


def _depth(sites: int, target: int, most: int) -> int:
    """Levels that leave about ``target`` sites in a leaf, with at most ``most`` leaves."""
    return min(max(0, math.ceil(math.log2(max(sites, 1) / target))), int(math.log2(max(most, 1))))


class Sites:
    """The sites of one region, searched by a k-d tree."""

    def __init__(self, x: np.ndarray, ids: np.ndarray, mult: np.ndarray, k: int, exclude_self: bool):
        depth = _depth(len(x), LEAF_SITES, len(x))
        dims, vals = build_tree(x, depth)
        leaf = leaf_of(x, dims, vals, depth)
        self.order = np.argsort(leaf, kind="stable")
        self.x, self.ids, self.mult = x[self.order], ids[self.order], mult[self.order]
        self.start = np.searchsorted(leaf[self.order], np.arange((1 << depth) + 1))
        low, high = np.full((1 << depth, x.shape[1]), np.inf), np.full((1 << depth, x.shape[1]), -np.inf)
        full = np.flatnonzero(np.diff(self.start))
        low[full] = np.minimum.reduceat(self.x, self.start[full])
        high[full] = np.maximum.reduceat(self.x, self.start[full])
        self.tree = Boxes(dims, vals, depth, low, high)
        self.columns = np.ascontiguousarray(self.x.T)
        self.k, self.exclude_self = k, exclude_self

    def _by_leaf(self, x, query, leaf):
        """(queries, sites, squared distances) for the queries of one leaf at a time, rounded otherwise than distances."""
        order = np.argsort(leaf, kind="stable")
        query, leaf = query[order], leaf[order]
        for part in np.split(np.arange(len(leaf)), np.flatnonzero(np.diff(leaf)) + 1):
            if not len(part):
                continue
            sites = slice(self.start[leaf[part[0]]], self.start[leaf[part[0]] + 1])
            step = max(1, CHUNK_CELLS // max(1, (sites.stop - sites.start) * x.shape[1]))
            for at in range(0, len(part), step):
                q = query[part[at:at + step]]
                square = np.zeros((len(q), sites.stop - sites.start))
                for mine, theirs in zip(x[q].T, self.columns[:, sites]):
                    gap = mine[:, None] - theirs
                    gap *= gap
                    square += gap
                yield q, sites, square

    def _pairs(self, x, ids, query, leaf, r):
        """(query, site, distance, count) for each query and leaf, up to r."""
        found = []
        for q, sites, square in self._by_leaf(x, query, leaf):
            i, j = np.nonzero(square <= (r[q] * SLACK)[:, None] ** 2)
            gap = x[q[i]] - self.x[j + sites.start]
            found.append((q[i], j + sites.start, np.sqrt((gap * gap).sum(axis=1))))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        query, site, distance = (np.concatenate(c) for c in zip(*found))
        count = self.mult[site] - (self.exclude_self & (ids[query] == self.ids[site]))
        real = (count > 0) & (distance <= r[query])
        return query[real], site[real], distance[real], count[real]

    def _bound(self, x, leaf, r):
        """r, or less where a query's own leaf has enough sites nearer than that."""
        r, k = r.copy(), self.k - 1 + self.exclude_self
        for q, _, square in self._by_leaf(x, np.arange(len(x)), leaf):
            if square.shape[1] > k:
                r[q] = np.minimum(r[q], np.sqrt(np.partition(square, k, axis=1)[:, k]) * SLACK)
        return r

    def _kth(self, query, distance, count, queries: int) -> np.ndarray:
        """Distance at which each query's counts reach k, infinite where they never do."""
        order = np.lexsort((distance, query))
        query, distance, count = query[order], distance[order], count[order]
        total = np.cumsum(count)
        start = np.searchsorted(query, np.arange(queries))
        enough = np.flatnonzero(total - np.concatenate(([0], total))[start][query] >= self.k)
        r = np.full(queries, np.inf)
        np.minimum.at(r, query[enough], distance[enough])
        return r

    def search(self, x: np.ndarray, ids: np.ndarray, r: np.ndarray):
        """(query, site, distance, count) up to each query's k-th distance among these sites, or r, and that distance."""
        home = leaf_of(x, self.tree.dims, self.tree.vals, self.tree.depth)
        r = self._bound(x, home, r)
        # a leaf of few sites may still have enough points
        far = np.flatnonzero(np.isinf(r))
        query, _, distance, count = self._pairs(x, ids, far, home[far], r)
        r = np.minimum(r, self._kth(query, distance, count, len(x)))
        query, site, distance, count = self._pairs(x, ids, *self.tree.within(x, r), r)
        kth = np.minimum(r, self._kth(query, distance, count, len(x)))
        near = distance <= kth[query]
        return query[near], site[near], distance[near], count[near], kth


# ---- the join ---------------------------------------------------------------------------------

def _feature_matrix(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    return pdf[features].to_numpy(dtype=np.float64, copy=False)


def _region_trees(refs: DataFrame, features: list[str], tree_of) -> dict[str, tuple]:
    """{tree: (dims, vals, depth, number of its first region)}, split by a bounded sample of the sites."""
    sizes = {r["t"]: r["n"] for r in refs.groupBy(tree_of.alias("t")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = max(sum(sizes.values()), 1)
    share = F.create_map(*[F.lit(v) for t, n in sizes.items() for v in (t, min(1.0, SAMPLE_MAX / len(sizes) / n))]) \
        if sizes else F.create_map(F.lit(""), F.lit(1.0))
    drawn = refs.filter(F.pmod(F.xxhash64("site_id"), F.lit(1 << 30)) < share[tree_of] * float(1 << 30))
    sample = drawn.select(tree_of.alias("_t"), *features).toPandas()
    trees, first = {}, 0
    for t in sorted(sizes):
        depth = _depth(sizes[t], REGION_SITES, MAX_REGIONS * sizes[t] // total)
        trees[t] = (*build_tree(_feature_matrix(sample[sample["_t"] == t], features), depth), depth, first)
        first += 1 << depth
    return trees


def _matrix(table: pa.Table, features: list[str]) -> np.ndarray:
    return np.stack([table[c].to_numpy().astype(np.float64, copy=False) for c in features], axis=1)


def _packed(x: np.ndarray) -> pa.Array:
    """Each row's numbers as bytes."""
    ends = np.arange(len(x) + 1, dtype=np.int32) * (x.shape[1] * 8)
    return pa.Array.from_buffers(pa.binary(), len(x), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(x))])


def knn_join(queries: DataFrame | None, refs: DataFrame, features: list[str], k: int, same_group: bool = False,
             exclude_self: bool = True, eps: float = 0.0, group_col: str = "class", places: bool = True,
             strangers: bool = False) -> DataFrame:
    """Candidate neighbours (qid, nid, d, nclass, n, nx) covering each query's k nearest points.

    ``queries``: (qid, group, f...), or None to ask for every site, which moves the
    table once less; ``refs``: sites (site_id, group, mult, f...).
    ``n`` is the number of reference points at that site (one fewer for the
    query's own site when ``exclude_self``).  Every reference point at distance
    up to the query's k-th neighbour distance is listed (ties included).
    With ``same_group`` only references of the query's group count.  ``nx`` holds the
    neighbour's coordinates, most of a candidate's bytes; ``places=False`` leaves it out.
    ``strangers`` is for callers that only want nearest neighbours (k = 1) of another group:
    most queries whose nearest neighbour is of their own group then have no candidates.
    Both tables are read several times: callers materialise what is dear to compute.
    """
    tree_of = F.col(group_col) if same_group else F.lit("")
    trees = _region_trees(refs, features, tree_of)
    width, shrink = len(features), 1.0 / (1.0 + eps)

    def by_tree(pdf):
        """(tree, positions) for the rows whose group has sites."""
        if not same_group:
            return [(trees[""], np.arange(len(pdf)))] if trees else []
        return [(trees[g], at) for g, at in pdf.groupby(group_col, sort=False).indices.items() if g in trees]

    def assign(batches):
        for pdf in batches:
            x, region = _feature_matrix(pdf, features), np.full(len(pdf), -1, dtype=np.int64)
            for (dims, vals, depth, first), at in by_tree(pdf):
                region[at] = first + leaf_of(x[at], dims, vals, depth)
            yield pdf.assign(region=region)[region >= 0]

    def with_region(df):
        return df.mapInPandas(assign, StructType(df.schema.fields + [StructField("region", LongType())]))

    # finding a region again takes less than storing both tables once more
    placed = with_region(refs.select("site_id", group_col, "mult", *features))

    regions = sum(1 << depth for _, _, depth, _ in trees.values())
    low, high = np.full((regions, width), np.inf), np.full((regions, width), -np.inf)
    for r in placed.groupBy("region").agg(F.array(*[F.min(c) for c in features]).alias("low"),
                                          F.array(*[F.max(c) for c in features]).alias("high")).collect():
        low[r["region"]], high[r["region"]] = r["low"], r["high"]
    firsts = sorted((first, t) for t, (_, _, _, first) in trees.items())

    def others_in_reach(x, r, region):
        """(query, region) for the regions of the same tree, other than the queries' own one, that may hold nearer sites."""
        dims, vals, depth, first = trees[max(f for f in firsts if f[0] <= region)[1]]
        some = slice(first, first + (1 << depth))
        query, found = Boxes(dims, vals, depth, low[some], high[some]).within(x, r * shrink)
        away = first + found != region
        return query[away], first + found[away]

    answer, visit = (PLACED_ANSWER if places else ANSWER), (PLACED_VISIT if places else VISIT)

    def search(x, ids, r, here):
        """Candidates among the sites of a region, and each query's k-th distance there, or r."""
        tables, reach = [answer.empty_table()], [r[:0]]
        sites = Sites(_matrix(here, features), here["site_id"].to_numpy(), here["mult"].to_numpy(), k, exclude_self)
        for at in range(0, len(x), QUERY_CHUNK):
            some = slice(at, at + QUERY_CHUNK)
            query, site, distance, count, kth = sites.search(x[some], ids[some], r[some])
            columns = [ids[some][query], sites.ids[site], distance, here[group_col].take(pa.array(sites.order[site])), count]
            if places:
                ends = pa.array(np.arange(len(site) + 1, dtype=np.int32) * width)
                columns.append(pa.ListArray.from_arrays(ends, pa.array(sites.x[site].ravel())))
            tables.append(pa.table(columns, schema=answer))
            reach.append(kth)
        return pa.concat_tables(tables), np.concatenate(reach)

    def at_home(asked, here):
        """What the queries' own region answers, and their questions to other regions."""
        if not len(asked):
            return visit.empty_table()
        x, region = _matrix(asked, features), asked["region"][0].as_py()
        ids, r = asked["qid" if "qid" in asked.column_names else "site_id"].to_numpy(), np.full(len(x), np.inf)
        answers, r = search(x, ids, r, here) if len(here) else (answer.empty_table(), r)
        if strangers:
            # other regions answer no farther than r, so they need no neighbour of the own group to be compared with
            own = asked[group_col].take(pc.index_in(answers["qid"], pa.array(ids)))
            answers = answers.filter(pc.not_equal(answers["nclass"], own))
        query, to = others_in_reach(x, r, region)
        questions = pa.table({"region": to, "qid": ids[query], "r": r[query], "x": _packed(x[query])})
        answers = answers.append_column("region", pa.array(np.full(len(answers), region)))
        return pa.concat_tables([visit.empty_table(), answers, questions], promote_options="default")

    def elsewhere(visits, here):
        """Answers pass; questions are put to the region's sites."""
        answers = visits.filter(pc.is_null(visits["x"])).select(answer.names)
        asked = visits.filter(pc.is_valid(visits["x"]))
        if not len(asked) or not len(here):
            return answers
        x = np.frombuffer(b"".join(asked["x"].to_pylist())).reshape(-1, width)
        return pa.concat_tables([answers, search(x, asked["qid"].to_numpy(), asked["r"].to_numpy(), here)[0]])

    by_region = placed.groupBy("region")
    if queries is None:
        visits = by_region.applyInArrow(lambda here: at_home(here, here), from_arrow_schema(visit))
    else:
        asked = with_region(queries.select("qid", group_col, *features)).groupBy("region")
        visits = asked.cogroup(by_region).applyInArrow(at_home, from_arrow_schema(visit))
    return visits.groupBy("region").cogroup(by_region).applyInArrow(elsewhere, from_arrow_schema(answer))


def neighbour_lists(candidates: DataFrame) -> DataFrame:
    """(qid, nbrs) with nbrs sorted by (distance, neighbour site id); x is null where candidates have no coordinates."""
    place = F.col("nx") if "nx" in candidates.columns else F.lit(None).cast("array<double>")
    return candidates.groupBy("qid").agg(F.array_sort(F.collect_list(
        F.struct(F.col("d").alias("d"), F.col("nid").alias("nid"), F.col("nclass").alias("c"),
                 F.col("n").alias("n"), place.alias("x")))).alias("nbrs"))


def first_k(nbrs, k: int):
    """The first k neighbour points of a sorted site list, one entry per point."""
    # a site stands for n identical points; at most k of them can be among the first k
    expanded = F.flatten(F.transform(nbrs, lambda s: F.array_repeat(
        F.struct(s["d"].alias("d"), s["c"].alias("c"), s["nid"].alias("nid"), s["x"].alias("x")),
        F.least(s["n"], F.lit(k)).cast("int"))))
    return F.slice(expanded, 1, k)
