import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.operators.features import exact_quantiles
from flowsentry.plans import features as q
from flowsentry.plans import profiling_sql as s

from .compare import assert_same


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_anova_and_rank_match_sql(spark, data_root, duck_factory, where):
    d = f"{data_root}/{where}"
    con = duck_factory(d, ["flow_records"])
    got = {r.feature: r for r in q.anova_f_scores(spark, d).collect()}
    want = {r[0]: r for r in con.sql(s.ANOVA_F_SCORES_SQL).fetchall()}
    assert set(got) == set(want)
    for f, r in got.items():
        w = want[f]
        assert r.ordinal == w[1]
        assert r.f_score == pytest.approx(w[2], rel=1e-6, abs=1e-9), f
    top = [r.feature for r in q.rank_features(spark, d).orderBy("rank").collect()]
    assert set(top) == {r[1] for r in con.sql(s.RANK_FEATURES_SQL).fetchall()}
    # equal columns have equal scores but for the last digits, which depend on the order of summing
    order = sorted(want, key=lambda f: (-float(f"{want[f][2]:.9g}"), want[f][1]))
    assert top == order[:len(top)]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_robust_scale_matches_sql(spark, data_root, duck_factory, where):
    d = f"{data_root}/{where}"
    con = duck_factory(d, ["flow_records"])
    assert_same(q.robust_scale(spark, d), con, s.ROBUST_SCALE_SQL)


def test_approx_robust_scale_rank_error(spark, sf001, duck_factory):
    con = duck_factory(sf001, ["flow_records"])
    n = con.execute("SELECT count(*) FROM flow_records").fetchone()[0]
    for r in q.approx_robust_scale(spark, sf001).collect():
        col = f"coalesce(CASE WHEN isfinite(CAST({r.feature} AS DOUBLE)) THEN CAST({r.feature} AS DOUBLE) END, 0.0)"
        for p, v in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            below, upto = con.execute(f"SELECT count(*) FILTER (WHERE {col} < {v!r}), "
                                      f"count(*) FILTER (WHERE {col} <= {v!r}) FROM flow_records").fetchone()
            assert upto > 0
            # some rank in [below, upto) lies within 0.001 n of p n
            assert below - 0.001 * n <= p * n <= upto + 0.001 * n, (r.feature, p)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 1000])
def test_exact_quantiles_match_numpy(spark, n):
    x = np.random.default_rng(n).normal(size=n)
    hot = np.where(np.arange(n) % 100 == 99, x, 5.0)  # one value in 99% of the rows
    df = spark.createDataFrame(list(zip(x.tolist(), hot.tolist())), "x double, hot double")
    got = {(r.feature, r.p): r.value for r in exact_quantiles(df, ["x", "hot"]).collect()}
    for name, column in (("x", x), ("hot", hot)):
        for p in (0.25, 0.5, 0.75):
            assert got[name, p] == pytest.approx(np.quantile(column, p), abs=1e-12)


def test_quantile_sketches_stay_small(spark):
    """The sketches of all partitions meet in one task, so they must be far smaller than the column."""
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {files.apply(i).getName(): files.apply(i).length() for i in range(files.size())}

    rows, before = spark.range(2_000_001).select(F.pmod(F.col("id") * 7919, F.lit(2_000_001)).cast("double").alias("x")), shuffled()
    found = exact_quantiles(rows, ["x"])
    sent = sum(size for name, size in shuffled().items() if name.startswith("shuffle") and name not in before)
    assert sent < 4_000_000
    assert {r.p: r.value for r in found.collect()} == {0.25: 500_000.0, 0.5: 1_000_000.0, 0.75: 1_500_000.0}
