import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.operators import knn

FEATS = ["attempted_category", "bwd_seg_size_avg", "bwd_pkt_len_mean", "bwd_pkt_len_std",
         "bwd_pkt_len_max", "subflow_bwd_bytes", "pkt_len_std", "pkt_len_mean"]


def _brute(x, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    return np.sort(d, axis=1)[:, :k]



def test_knn_join_tiny_and_duplicates(spark, monkeypatch):
    """Copies, a lone point and a query group with fewer than k members."""
    monkeypatch.setattr(knn, "REGION_SITES", 2)
    monkeypatch.setattr(knn, "LEAF_SITES", 1)
    # made-up points: three copies of one vector, a far point, a few others
    rows = [(0, "a", 0.0, 0.0), (1, "a", 0.0, 0.0), (2, "b", 0.0, 0.0), (3, "a", 1.0, 0.0),
            (4, "b", 5.0, 5.0), (5, "a", 2.0, 2.0), (6, "c", 9.0, 9.0)]
    pts = spark.createDataFrame(rows, "pid long, class string, x double, y double")
    sites = knn.to_sites(pts, ["x", "y"])
    queries = sites.select(F.col("site_id").alias("qid"), "class", "x", "y")
    lists = {r.qid: r.nbrs for r in knn.neighbour_lists(
        knn.knn_join(queries, sites, ["x", "y"], 3)).collect()}
    # site of pid 0 ('a' at origin, two points): nearest others = its copy, 'b' at origin, then (1,0)
    first = [(n.d, n.c, n.n) for n in lists[0]]
    assert first[:2] == [(0.0, "a", 1), (0.0, "b", 1)] or first[:2] == [(0.0, "b", 1), (0.0, "a", 1)]
    assert first[2] == (1.0, "a", 1)
    same = {r.qid: r.nbrs for r in knn.neighbour_lists(
        knn.knn_join(queries, sites, ["x", "y"], 3, same_group=True)).collect()}
    assert 6 not in same  # the only 'c' point has no same-class neighbour
    assert sorted(n.c for n in same[2]) == ["b"]
    # neighbours without coordinates are the same ones
    bare = knn.knn_join(queries, sites, ["x", "y"], 3, places=False)
    assert bare.columns == ["qid", "nid", "d", "nclass", "n"]
    assert {r.qid: [n[:4] for n in r.nbrs] for r in knn.neighbour_lists(bare).collect()} == {
        q: [n[:4] for n in nbrs] for q, nbrs in lists.items()}


def test_thin_groups_have_their_own_regions(spark, monkeypatch):
    monkeypatch.setattr(knn, "REGION_SITES", 40)
    monkeypatch.setattr(knn, "LEAF_SITES", 8)
    rng = np.random.default_rng(4)
    # made-up points on a coarse grid: many ties, and a rare group all over the space
    x = rng.integers(0, 12, (600, 3)).astype(float)
    group = np.where(rng.random(600) < 0.02, "rare", "common")
    pts = spark.createDataFrame([(i, str(g), *map(float, v)) for i, (g, v) in enumerate(zip(group, x))],
                                "pid long, class string, a double, b double, c double")
    sites = knn.to_sites(pts, ["a", "b", "c"]).checkpoint()
    queries = sites.select(F.col("site_id").alias("qid"), "class", "a", "b", "c")
    found = {r.qid: r.nbrs for r in knn.neighbour_lists(
        knn.knn_join(queries, sites, ["a", "b", "c"], 4, same_group=True)).collect()}
    for r in sites.collect():
        same = np.flatnonzero((group == r["class"]) & (np.arange(600) != r.site_id))
        want = np.sort(np.sqrt(((x[same] - [r.a, r.b, r.c]) ** 2).sum(axis=1)))
        assert {n.c for n in found[r.site_id]} == {r["class"]}
        # all points up to the fourth distance are there, ties included
        got = sorted(n.d for n in found[r.site_id] for _ in range(n.n) if n.d <= want[3])
        assert got == want[want <= want[3]].tolist()


def test_all_sites_can_ask_without_a_second_table(spark):
    # made-up points in several regions, so that some neighbours lie across a border
    rng = np.random.default_rng(8)
    rows = [(i, float(a), float(b), "ab"[i % 2]) for i, (a, b) in enumerate(rng.normal(size=(20_000, 2)))]
    sites = knn.to_sites(spark.createDataFrame(rows, "pid long, x double, y double, class string"), ["x", "y"]).checkpoint()
    queries = sites.select(F.col("site_id").alias("qid"), "class", "x", "y")

    def lists(asked):
        found = knn.knn_join(asked, sites, ["x", "y"], 3, places=False)
        return {r.qid: [tuple(n) for n in r.nbrs] for r in knn.neighbour_lists(found).collect()}

    own = lists(None)
    assert own == lists(queries)
    at = np.array([r[1:3] for r in rows])
    for i in range(0, len(rows), 997):
        distance = np.sqrt(((at - at[i]) ** 2).sum(axis=1))
        assert [n[1] for n in own[i][:3]] == np.argsort(distance)[1:4].tolist()


def test_strangers_are_the_nearest_of_other_groups(spark, monkeypatch):
    monkeypatch.setattr(knn, "REGION_SITES", 200)
    # made-up points: two clouds on a grid that overlap a little, with ties and copies
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.integers(0, 60, (1500, 2)), rng.integers(50, 110, (1500, 2))]).astype(float)
    rows = [(i, "ab"[i >= 1500], *map(float, v)) for i, v in enumerate(x)]
    sites = knn.to_sites(spark.createDataFrame(rows, "pid long, class string, x double, y double"), ["x", "y"]).checkpoint()
    group = {r.site_id: r["class"] for r in sites.collect()}

    def nearest(found):
        least = {}
        for r in found:
            least[r.qid] = min(r.d, least.get(r.qid, np.inf))
        return {(r.qid, r.nid, r.d, r.n) for r in found if r.d == least[r.qid] and r.nclass != group[r.qid]}

    every = knn.knn_join(None, sites, ["x", "y"], 1, places=False).collect()
    some = knn.knn_join(None, sites, ["x", "y"], 1, places=False, strangers=True).collect()
    assert nearest(some) == nearest(every) and len(nearest(every)) > 10
    assert len(some) < len(every) / 3
