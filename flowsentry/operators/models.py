"""Classifiers for flow tables, built on pyspark.ml.

Every model is a ``PipelineModel``: an optional robust-scaling stage (a
``SQLTransformer`` with the training medians and ranges written into it, so it
is saved and loaded with the model), a ``VectorAssembler`` and the learner.
Class labels are indexed in code-point order, so a predicted index maps back
to the sorted class list.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, NaiveBayes
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from .forest import Settings, grow_forest, score_forest
from .logistic import fit_softmax, softmax_stage

log = logging.getLogger(__name__)

# Learners that are forests of exact trees.
FORESTS = {
    "random_forest": Settings(),
    "extra_trees": Settings(bootstrap=False, random_cuts=True),
}
# Learners that see robust-scaled features.
SCALED = {"logistic_regression", "linear_svm", "knn_classifier", "naive_bayes"}
# Classifiers that can be trained: id, display name, learner, trained by default.
CATALOG = [
    ("random_forest", "Random Forest", "random_forest", True),
    ("logistic_regression", "Logistic Regression", "logistic_regression", True),
    ("decision_tree", "Decision Tree", "decision_tree", False),
    ("knn", "K-Nearest Neighbors", "knn_classifier", False),
    ("naive_bayes", "Naive Bayes", "naive_bayes", False),
    ("svm", "Support Vector Machine", "linear_svm", False),
    ("gradient_boosting", "Gradient Boosting", "gradient_boosting", False),
    ("adaboost", "AdaBoost", "adaboost", False),
    ("extra_trees", "Extra Trees", "extra_trees", False),
]
SEED = 42
MAX_DEPTH = 30
# Cut points a tree can use for each feature, plus one: every distinct value up to this many.  A node's counts take
# features x bins x classes x 8 bytes in each task.
MAX_BINS = 1024
# Classes x features up to which logistic regression takes Newton steps, whose curvature has the square of that many
# numbers; wider tables take Spark's gradient steps.
NEWTON_SIZE = 1024


def class_list(train: DataFrame) -> list[str]:
    """Sorted distinct training classes (a small list)."""
    return sorted(r["class"] for r in train.select("class").distinct().collect())


def scaling_stage(params: dict[str, tuple], feats: list[str]) -> SQLTransformer:
    """Robust scaling as a persistable SQL stage: (x - median) / range."""
    exprs = ", ".join(f"(`{c}` - ({params[c][0]!r})) / ({params[c][1]!r}) AS `{c}`" for c in feats)
    others = "* EXCEPT (" + ", ".join(f"`{c}`" for c in feats) + ")"
    return SQLTransformer(statement=f"SELECT {others}, {exprs} FROM __THIS__")


def _learner(name: str, n_train: int, weight_col: str | None):
    reg = 1.0 / max(n_train, 1)  # C = 1 on the summed loss is 1/n on Spark's averaged loss
    if name == "logistic_regression":
        return LogisticRegression(maxIter=1000, regParam=reg, elasticNetParam=0.0, standardization=False,
                                  family="multinomial", **({"weightCol": weight_col} if weight_col else {}))
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=MAX_DEPTH, maxBins=MAX_BINS, seed=SEED,
                                      **({"weightCol": weight_col} if weight_col else {}))
    if name == "naive_bayes":
        return NaiveBayes(modelType="gaussian")
    raise ValueError(f"unknown model {name!r}")


def fit(name: str, train: DataFrame, feats: list[str], classes: list[str], scale: dict | None,
        weight_col: str | None = None) -> PipelineModel:
    """Fit one learner on training rows (features, class[, weight]).

    The class index is no stage of the saved pipeline, so rows without a class
    can be scored and a prediction has one probability per training class.
    """
    names = F.array(*[F.lit(c) for c in classes])
    train = train.withColumn("label", (F.array_position(names, F.col("class")) - 1).cast("double"))
    stages = []
    if name in SCALED and scale is not None:
        stages.append(scaling_stage(scale, list(scale)))
    if name == "logistic_regression" and len(classes) * (len(feats) + 1) <= NEWTON_SIZE:
        scaled = Pipeline(stages=stages).fit(train).transform(train)
        stages.append(softmax_stage(fit_softmax(scaled, feats, len(classes), weight=weight_col), feats))
        return Pipeline(stages=stages).fit(train)
    stages.append(VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="error"))
    stages.append(_learner(name, train.count() if name == "logistic_regression" else 0,
                           weight_col if name in ("logistic_regression", "decision_tree") else None))
    return Pipeline(stages=stages).fit(train)


def class_index(classes: list[str], column: str = "class") -> Column:
    """The class's place in the sorted class list, from 0; null for a class not in it."""
    place = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(column))
    return F.nullif(place, F.lit(0)) - 1


def name_best(scored: DataFrame, classes: list[str]) -> DataFrame:
    """Predicted class and confidence from an array of class probabilities; ties go to the first class."""
    top = F.array_max("probabilities")
    best = F.array_position("probabilities", top).cast("int")
    return scored.withColumn("predicted", F.element_at(F.array(*[F.lit(c) for c in classes]), best)) \
        .withColumn("confidence", top)


def probability_array(scored: DataFrame) -> Column:
    """The column ``probability`` as an array; some learners give a vector."""
    given = isinstance(scored.schema["probability"].dataType, ArrayType)
    return F.col("probability") if given else vector_to_array("probability")


def class_probabilities(model: PipelineModel | DataFrame, rows: DataFrame, feats: list[str], classes: list[str]) -> DataFrame:
    """Rows with the probability of each class, from a pipeline or a forest table."""
    if isinstance(model, DataFrame):
        return score_forest(rows, feats, model, len(classes))
    out = model.transform(rows)
    return out.withColumn("probabilities", probability_array(out))


def forest_scores(name: str, train: DataFrame, held: DataFrame, feats: list[str], classes: list[str]) -> DataFrame:
    """Held rows + predicted + confidence from a forest grown on all training rows."""
    train = train.withColumn("label", class_index(classes))
    forest = grow_forest(train, feats, len(classes), FORESTS[name])
    return name_best(score_forest(held, feats, forest, len(classes), FORESTS[name]), classes)


def predict(model: PipelineModel, name: str, rows: DataFrame, classes: list[str]) -> DataFrame:
    """rows + predicted (class name) + confidence (largest class probability, null without one)."""
    out = model.transform(rows)
    names = F.array(*[F.lit(c) for c in classes])
    predicted = F.element_at(names, F.col("prediction").cast("int") + 1)
    return out.withColumn("predicted", predicted).withColumn("confidence", F.array_max(probability_array(out)))
