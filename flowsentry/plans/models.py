"""Classifier queries: train on the training split, score validation and test rows.

Each returns one row per validation or test flow: flow_id, ts, split, actual
class, predicted class and confidence.
"""

from __future__ import annotations

import importlib.util
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.classes import training_class_of
from ..functions.numeric import finite_or
from ..functions.random import DEFAULT_SEED
from ..functions.text import strip_ws
from ..operators import knn, models
from ..operators.boosting import fit_adaboost, vote
from ..operators.evaluate import accuracy_and_f1, confusion_counts
from ..operators.forest import grow_forest, score_forest
from ..operators.gradient_boosting import fit_boosted_trees, score_boosted_trees
from ..operators.svm import fit_separators, margins
from ..sources.tables import ROW_KEY, ROW_RANDOM, model_features, read_with_row_key
from .features import apply_robust_scale, robust_scale_params
from .profiling import validated_features
from .sampling import fold_rows, split_rows

log = logging.getLogger(__name__)

OUT_COLS = ["flow_id", "ts", "split", "actual", "predicted", "confidence"]


def model_table(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                version: str = "4.0", text: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Flows with split, configured features (non-finite as 0) and class; materialised once.

    ``text`` columns are added without outer white space.
    """
    keyed = read_with_row_key(spark, data_dir, "flow_records", seed)
    feats = validated_features(keyed, model_features(spark, data_dir, version), "label")
    n = keyed.count()
    split = split_rows(keyed, n)
    table = split.select("flow_id", "ts", "split", ROW_KEY, ROW_RANDOM,
                         *[finite_or(c, 0.0).alias(c) for c in feats], *[strip_ws(c).alias(c) for c in text or []],
                         training_class_of("label").alias("class"))
    return table.checkpoint(eager=True), feats


def _fit_and_score(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    table, feats = model_table(spark, data_dir)
    train = table.filter(F.col("split") == "train")
    held = table.filter(F.col("split") != "train")
    classes = models.class_list(train)
    scale = robust_scale_params(train, feats) if name in models.SCALED else None
    if name == "adaboost":
        stumps = fit_adaboost(train.withColumn("label", models.class_index(classes)), feats, len(classes))
        scored = models.name_best(vote(held, feats, stumps, len(classes)), classes)
    elif name == "gradient_boosting":
        trees = fit_boosted_trees(train.withColumn("label", models.class_index(classes)), feats, len(classes))
        scored = models.name_best(score_boosted_trees(held, feats, trees), classes)
    elif name == "linear_svm":
        rows = apply_robust_scale(train, scale).withColumn("label", models.class_index(classes)).checkpoint(eager=True)
        separators = fit_separators(rows, feats, len(classes))
        decided = apply_robust_scale(held, scale).withColumn("probabilities", margins(separators, feats))
        # decision values are no probabilities, so there is no confidence
        scored = models.name_best(decided, classes).withColumn("confidence", F.lit(None))
    elif name == "knn_classifier":
        scored = knn_vote(train, held, feats, scale)
    elif name in models.FORESTS:
        scored = models.forest_scores(name, train, held, feats, classes)
    else:
        model = models.fit(name, train, feats, classes, scale)
        scored = models.predict(model, name, held, classes)
    return scored.select("flow_id", "ts", "split", F.col("class").alias("actual"), "predicted",
                         F.col("confidence").cast("double"))


def knn_vote(train: DataFrame, held: DataFrame, feats: list[str], scale: dict, k: int = 5) -> DataFrame:
    """Majority class of the k nearest training rows (ties to the smallest class name)."""
    def scaled(df):
        return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in scale.items()})
    tr = scaled(train).withColumn("pid", F.monotonically_increasing_id())
    sites = knn.to_sites(tr, feats).checkpoint(eager=True)
    q = scaled(held).withColumn("qid", F.monotonically_increasing_id()).checkpoint(eager=True)
    cand = knn.knn_join(q.select("qid", "class", *feats), sites, feats, k, same_group=False, exclude_self=False, places=False)
    votes = knn.neighbour_lists(cand).select("qid", F.explode(knn.first_k(F.col("nbrs"), k)).alias("nb"))
    tally = votes.groupBy("qid", F.col("nb.c").alias("c")).agg(F.count(F.lit(1)).alias("v"))
    best = tally.groupBy("qid").agg(F.min(F.struct((-F.col("v")).alias("nv"), F.col("c").alias("c"))).alias("b"),
                                    F.sum("v").alias("n"))
    picked = best.select("qid", F.col("b.c").alias("predicted"), (-F.col("b.nv") / F.lit(float(k))).alias("confidence"))
    return q.join(picked, "qid")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression (L2, C = 1) on robust-scaled features."""
    return _fit_and_score("logistic_regression", spark, data_dir)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 100 trees on unscaled features."""
    return _fit_and_score("random_forest", spark, data_dir)


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest linear support-vector classifier on robust-scaled features (no probabilities)."""
    return _fit_and_score("linear_svm", spark, data_dir)


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority vote of the five nearest training flows on robust-scaled features."""
    return _fit_and_score("knn_classifier", spark, data_dir)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision tree grown to depth 30 on unscaled features."""
    return _fit_and_score("decision_tree", spark, data_dir)


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on robust-scaled features."""
    return _fit_and_score("naive_bayes", spark, data_dir)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted depth-3 trees, 100 rounds, one score per class, softmax confidence."""
    return _fit_and_score("gradient_boosting", spark, data_dir)


def adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-class AdaBoost (SAMME) over 100 decision stumps."""
    return _fit_and_score("adaboost", spark, data_dir)


def extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 trees on all training rows (no bootstrap): random cuts of sqrt-sized feature subsets."""
    return _fit_and_score("extra_trees", spark, data_dir)


def _optional(module: str, name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    if importlib.util.find_spec(module) is None:
        log.warning("%s is not installed; %s is skipped", module, name)
        table, _ = model_table(spark, data_dir)
        return table.filter(F.lit(False)).select(
            "flow_id", "ts", "split", F.col("class").alias("actual"), F.col("class").alias("predicted"),
            F.lit(None).cast("double").alias("confidence"))
    table, feats = model_table(spark, data_dir)
    train = table.filter(F.col("split") == "train")
    held = table.filter(F.col("split") != "train")
    classes = models.class_list(train)
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    if module == "xgboost":
        from xgboost.spark import SparkXGBClassifier
        learner = SparkXGBClassifier(n_estimators=100, features_col="features", label_col="label")
    else:
        from synapse.ml.lightgbm import LightGBMClassifier
        learner = LightGBMClassifier(numIterations=100, featuresCol="features", labelCol="label")
    model = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"),
                             StringIndexer(inputCol="class", outputCol="label", stringOrderType="alphabetAsc",
                                           handleInvalid="keep"), learner]).fit(train)
    scored = models.predict(model, name, held, classes)
    return scored.select("flow_id", "ts", "split", F.col("class").alias("actual"), "predicted", "confidence")


def extreme_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional extreme gradient boosting, 100 rounds; empty when the learner is not installed."""
    return _optional("xgboost", "extreme_gradient_boosting", spark, data_dir)


def light_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional histogram gradient boosting, 100 rounds; empty when the learner is not installed."""
    return _optional("synapse", "light_gradient_boosting", spark, data_dir)


def cross_validate_models(spark: SparkSession, data_dir: str, folds: int = 5,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Five-fold stratified cross-validation of a 100-tree random forest."""
    keyed = read_with_row_key(spark, data_dir, "flow_records", seed)
    feats = validated_features(keyed, model_features(spark, data_dir), "label")
    table = keyed.select(ROW_KEY, ROW_RANDOM, *[finite_or(c, 0.0).alias(c) for c in feats],
                         training_class_of("label").alias("class"))
    table = fold_rows(table, folds).checkpoint(eager=True)
    classes = models.class_list(table)
    settings = models.FORESTS["random_forest"]
    rows = table.withColumn("label", models.class_index(classes))
    # one table holds the forests of all folds, so counting and dealing rows is done once
    forest = grow_forest(rows, feats, len(classes), settings, fold="fold", folds=folds)
    scored = models.name_best(score_forest(rows, feats, forest, len(classes), settings, fold="fold"), classes)
    counts = confusion_counts(scored.withColumnRenamed("class", "actual"), ["fold"])
    return accuracy_and_f1(counts, ["fold"]).select(F.col("fold").cast("int"), "rows", "accuracy", "weighted_f1")
