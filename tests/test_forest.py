import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.operators import forest
from flowsentry.operators.forest import Settings, grow_forest, grow_tree, score_forest

EXACT = Settings(trees=3, bootstrap=False, per_split=3)


def _points(n, seed=0):
    rng = np.random.default_rng(seed)
    x = np.round(rng.standard_normal((n, 3)), 1)
    return x, ((x[:, 0] > 0.2) * 2 + (x[:, 1] > x[:, 2])).astype(int)


@pytest.fixture(scope="module")
def rows(spark):
    x, y = _points(900)
    data = [(i, *map(float, v), int(c), i % 3) for i, (v, c) in enumerate(zip(x, y))]
    return spark.createDataFrame(data + data[:50], "id long, a double, `b c` double, d double, label int, fold int")


def test_first_cut_is_the_best_of_all(spark):
    x, y = _points(300)
    w = np.random.default_rng(1).integers(1, 4, len(y)).astype(float)
    tree = grow_tree(x, y, w, 4, EXACT, np.random.default_rng(0))

    def purity(f, cut):
        sides = [x[:, f] <= cut, x[:, f] > cut]
        return sum((np.bincount(y[s], w[s]) ** 2).sum() / w[s].sum() for s in sides)

    best = max(purity(f, c) for f in range(3) for c in np.unique(x[:, f])[:-1])
    assert purity(tree.feature[0], tree.cut[0]) == pytest.approx(best)
    assert (tree.share[tree.leaf_of(x)].argmax(axis=1) == y).all()


def test_random_cuts_differ_between_seeds():
    x, y = _points(300)
    grow = lambda seed: grow_tree(x, y, np.ones(len(y)), 4, Settings(random_cuts=True), np.random.default_rng(seed))
    trees = [grow(seed) for seed in (1, 2, 1)]
    assert trees[0].cut[0] != trees[1].cut[0] and np.array_equal(trees[0].cut, trees[2].cut)
    assert all((t.share[t.leaf_of(x)].argmax(axis=1) == y).all() for t in trees)


def test_regions_and_slices_cover_all_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(forest, "REGION_POINTS", 60)
    monkeypatch.setattr(forest, "SAMPLE_POINTS", 300)
    monkeypatch.setattr(forest, "SLICE_BYTES", 4000)
    features = ["a", "b c", "d"]
    grown = grow_forest(rows, features, 4, EXACT)
    assert grown.filter("region >= 0").count() > 20
    scored = score_forest(rows, features, grown, 4, EXACT).collect()
    # every tree is grown until its leaves are pure, so each row finds its own class in all trees
    assert len(scored) == 950
    assert all(r.probabilities[r.label] == pytest.approx(1) for r in scored)


def test_a_fold_equals_a_separate_fit(spark, rows):
    features = ["a", "b c", "d"]
    together = score_forest(rows, features, grow_forest(rows, features, 4, EXACT, fold="fold", folds=3), 4, EXACT, "fold")
    alone = score_forest(rows.filter("fold = 1"), features, grow_forest(rows.filter("fold <> 1"), features, 4, EXACT), 4, EXACT)
    order = lambda df: sorted((r.id, tuple(r.probabilities)) for r in df.filter("fold = 1").collect())
    assert order(together) == order(alone)


def test_empty_tables(spark, rows):
    grown = grow_forest(rows.limit(0), ["a"], 2, EXACT)
    assert [r.probabilities for r in score_forest(rows.limit(1), ["a"], grown, 2, EXACT).collect()] == [[0.5, 0.5]]
    assert score_forest(rows.limit(0), ["a"], grown, 2, EXACT).count() == 0


def test_large_forests_are_scored_in_few_jobs(spark, rows, monkeypatch):
    """However many times larger than what tasks can hold, a forest takes one pass and gives the same shares."""
    features = ["a", "b c", "d"]
    grown = grow_forest(rows, features, 4, Settings(trees=12))
    shares = lambda df: sorted((r.id, tuple(np.round(r.probabilities, 9))) for r in df.collect())
    sent = shares(score_forest(rows, features, grown, 4))
    monkeypatch.setattr(forest, "SLICE_BYTES", 500)
    spark.sparkContext.setJobGroup("large forest", "scoring")
    dealt = shares(score_forest(rows, features, grown, 4))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert dealt == sent
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("large forest")) < 15


def test_few_trees_at_a_time(spark, rows, monkeypatch):
    """Rows are dealt to some trees, and these copies deleted, before the next trees; the forest stays the same."""
    features = ["a", "b c", "d"]
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {files.apply(i).getName(): files.apply(i).length() for i in range(files.size())}

    shares = lambda grown: sorted((r.id, tuple(np.round(r.probabilities, 9)))
                                  for r in score_forest(rows, features, grown, 4).collect())
    whole = shares(grow_forest(rows, features, 4, Settings(trees=40)))
    monkeypatch.setattr(forest, "DEALT_COPIES", 1)
    monkeypatch.setattr(forest, "SLICE_BYTES", 500)
    before = shuffled()
    grown = grow_forest(rows, features, 4, Settings(trees=40))
    left = sum(size for name, size in shuffled().items() if name not in before)
    # 40 copies of about 900 rows, each of six numbers, would take several times as much
    assert left < 2 * 900 * 6 * 8
    assert shares(grown) == whole
