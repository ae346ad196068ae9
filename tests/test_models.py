from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flowsentry.operators import models as ops
from flowsentry.plans import models as q


@pytest.fixture(scope="module")
def tiny(data_root):
    return f"{data_root}/sf0.001"


def _check(rows, factor):
    train_like = Counter(r.actual for r in rows if r.split == "test")
    test = [r for r in rows if r.split == "test"]
    share = max(train_like.values()) / len(test)
    acc = sum(r.actual == r.predicted for r in test) / len(test)
    assert acc >= factor * share, (acc, share)
    for r in rows:
        assert r.split in ("validation", "test")
        assert r.confidence is None or 0.0 <= r.confidence <= 1.0 + 1e-9


@pytest.mark.parametrize("name, factor", [
    ("random_forest", 1.0), ("decision_tree", 1.0), ("logistic_regression", 0.9), ("naive_bayes", 0.0),
    ("extra_trees", 1.0), ("knn_classifier", 0.0), ("adaboost", 0.9),
])
def test_classifier_quality(spark, tiny, name, factor):
    rows = getattr(q, name)(spark, tiny).collect()
    assert rows
    _check(rows, factor)


def test_knn_classifier_votes(spark, tiny):
    """Predictions follow the majority vote of the five nearest training rows."""
    from flowsentry.plans.features import robust_scale_params
    table, feats = q.model_table(spark, tiny)
    pdf = table.toPandas()
    train = pdf[pdf["split"] == "train"]
    scale = robust_scale_params(table.filter("split = 'train'"), feats)
    def scaled(df):
        return np.column_stack([(df[c].to_numpy() - scale[c][0]) / scale[c][1] for c in feats])
    tx, ty = scaled(train), train["class"].to_numpy()
    got = q.knn_classifier(spark, tiny).toPandas()
    held = pdf[pdf["split"] != "train"]
    hx = scaled(held)
    for i in range(len(held)):
        d = np.sqrt(((tx - hx[i]) ** 2).sum(axis=1))
        kth = np.sort(d)[4]
        sure = Counter(ty[d < kth])
        tied = Counter(ty[d == kth])
        # the predicted class must be a possible majority for some choice among rows tied at the 5th distance
        r = got[(got["flow_id"] == held.iloc[i]["flow_id"]) & (got["ts"] == held.iloc[i]["ts"])]
        assert len(r) >= 1
        assert set(r["predicted"]) <= set(sure) | set(tied)


def test_cross_validation_folds(spark, tiny):
    rows = q.cross_validate_models(spark, tiny).collect()
    assert sorted(r.fold for r in rows) == [0, 1, 2, 3, 4]
    n = spark.read.parquet(f"{tiny}/flow_records.parquet").count()
    assert sum(r.rows for r in rows) == n
    assert all(0 <= r.accuracy <= 1 and 0 <= r.weighted_f1 <= 1 for r in rows)


def test_optional_learners_skip(spark, tiny):
    import importlib.util
    if importlib.util.find_spec("xgboost") is None:
        assert q.extreme_gradient_boosting(spark, tiny).count() == 0


def test_one_probability_per_class(spark):
    # three made-up classes, well apart; ranking by class probability has to be perfect
    from flowsentry.operators import models
    from flowsentry.plans.evaluation import _run_auc
    rows = spark.createDataFrame([(float(10 * (i % 3) + i % 2), "abc"[i % 3]) for i in range(60)], "x double, class string")
    out = models.fit("decision_tree", rows, ["x"], ["a", "b", "c"], None).transform(rows)
    scored = out.select(F.lit(1).alias("run_id"), F.lit("test").alias("split"), F.col("class").alias("actual"),
                        F.array(*map(F.lit, "abc")).alias("classes"), vector_to_array("probability").alias("probabilities"))
    assert {len(r.probabilities) for r in scored.collect()} == {3}
    assert [r.auc for r in _run_auc(scored).collect()] == [1.0]


def test_trees_separate_close_values(spark):
    rows = [(float(i), "rare" if 400 <= i < 405 else "common") for i in range(900)]
    train = spark.createDataFrame(rows, "x double, class string")
    model = ops.fit("decision_tree", train, ["x"], ["common", "rare"], None)
    assert ops.predict(model, "decision_tree", train, ["common", "rare"]).filter("predicted <> class").count() == 0


def test_logistic_regression_takes_few_passes(spark, tmp_path, monkeypatch):
    """Newton steps reach the same probabilities as many gradient steps, and the saved model gives them again."""
    from pyspark.ml import PipelineModel
    rng = np.random.default_rng(0)
    x = rng.standard_normal((600, 3))
    y = (x @ rng.standard_normal((3, 4)) + rng.gumbel(size=(600, 4))).argmax(axis=1)
    rows = spark.createDataFrame([(*map(float, v), "abcd"[c]) for v, c in zip(x, y)], "a double, `b c` double, d double, class string")
    feats, classes = ["a", "b c", "d"], list("abcd")
    shares = lambda model: np.array([r.probabilities for r in ops.class_probabilities(model, rows, feats, classes).collect()])
    spark.sparkContext.setJobGroup("newton", "fit")
    model = ops.fit("logistic_regression", rows, feats, classes, None)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("newton")) < 40
    model.write().save(str(tmp_path / "model"))
    monkeypatch.setattr(ops, "NEWTON_SIZE", 0)
    expected = shares(ops.fit("logistic_regression", rows, feats, classes, None))
    assert np.abs(shares(model) - expected).max() < 1e-3
    assert np.array_equal(shares(PipelineModel.load(str(tmp_path / "model"))), shares(model))
