"""Quality reports over scored model runs (the model_scores table).

A run is one trained model scoring validation and test rows; every report is
per (run_id, split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import percent_text, shorten
from ..operators import evaluate as ev
from ..sources.tables import read_table

SCORES = "model_scores"
KEYS = ["run_id", "split"]


def _scores(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, SCORES)


def _run_models(scores: DataFrame) -> DataFrame:
    return scores.groupBy("run_id").agg(F.min("model").alias("model"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense confusion matrix of every run and split over the labels seen in it."""
    scores = _scores(spark, data_dir)
    dense = ev.dense_confusion(ev.confusion_counts(scores, KEYS), KEYS)
    return dense.join(_run_models(scores), "run_id").select(
        "run_id", "split", "model", "actual", "predicted", "n")


def confusion_row_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each confusion cell as a percent of its actual-class row, one decimal, halves up."""
    from pyspark.sql import Window
    cm = confusion_matrix(spark, data_dir)
    row_sum = F.sum("n").over(Window.partitionBy("run_id", "split", "actual"))
    # exact rounding of n*100/row_sum to one decimal: floor((2000 n + s) / (2 s)) / 10
    tenths = F.floor((F.col("n") * 2000 + F.col("_s")) / (F.col("_s") * 2))
    return cm.withColumn("_s", row_sum).select(
        "run_id", "split", "actual", "predicted", "n",
        F.when(F.col("_s") > 0, tenths / F.lit(10.0)).otherwise(F.lit(0.0)).alias("row_percent"))


def _auc_rows(scores: DataFrame) -> DataFrame:
    """(run_id, split, class, weight, positive, score) for one-vs-rest AUC of every run."""
    usable = scores.filter(F.col("actual").isNotNull() & F.col("probabilities").isNotNull())
    pairs = usable.select("run_id", "split", "actual", "classes",
                          F.posexplode(F.arrays_zip("classes", "probabilities")).alias("i", "cp"))
    return pairs.select("run_id", "split", F.col("cp.classes").alias("class"), "i",
                        F.size("classes").alias("k"),
                        (F.col("actual") == F.col("cp.classes")).alias("positive"),
                        F.col("cp.probabilities").alias("score"))


def _run_auc(scores: DataFrame) -> DataFrame:
    """AUC per run and split: second class for two-class runs, weighted one-vs-rest otherwise."""
    rows = _auc_rows(scores)
    binary = rows.filter((F.col("k") == 2) & (F.col("i") == 1))
    multi = rows.filter(F.col("k") > 2)
    b = ev.rank_auc(binary.select(*KEYS, "score", "positive"), KEYS).select(*KEYS, "auc")
    m = ev.rank_auc(multi.select(*KEYS, "class", "score", "positive"), [*KEYS, "class"])
    m = m.groupBy(*KEYS).agg(
        F.max(F.when(F.col("auc").isNull(), 1).otherwise(0)).alias("_undefined"),
        (F.sum(F.col("auc") * F.col("n_pos")) / F.sum("n_pos")).alias("auc"))
    m = m.select(*KEYS, F.when(F.col("_undefined") == 0, F.col("auc")).alias("auc"))
    return b.unionByName(m)


def evaluate_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted F1 and AUC of every run and split."""
    scores = _scores(spark, data_dir)
    quality = ev.accuracy_and_f1(ev.confusion_counts(scores, KEYS), KEYS)
    with_prob = scores.filter(F.col("actual").isNotNull()).groupBy(*KEYS).agg(
        F.min(F.col("probabilities").isNotNull()).alias("_has_prob"))
    out = (quality.join(_run_models(scores), "run_id")
           .join(with_prob, KEYS, "left")
           .join(_run_auc(scores), KEYS, "left"))
    return out.select("run_id", "split", "model", "rows", "accuracy", "weighted_f1",
                      F.when(F.col("_has_prob"), F.col("auc")).alias("auc"))


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, F1 and AUC of every run and split as percent text ('N/A' when missing)."""
    m = evaluate_model_runs(spark, data_dir)

    def text(c):
        return F.coalesce(percent_text(F.col(c)), F.lit("N/A"))
    return m.select("run_id", "split", "model", text("accuracy").alias("accuracy_text"),
                    text("weighted_f1").alias("f1_text"), text("auc").alias("auc_text"))


def binary_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ranking AUC of every two-class run and split (second class positive)."""
    scores = _scores(spark, data_dir)
    two = scores.filter((F.size("classes") == 2) & F.col("probabilities").isNotNull()
                        & F.col("actual").isNotNull())
    rows = two.select(*KEYS, (F.col("actual") == F.col("classes")[1]).alias("positive"),
                      F.col("probabilities")[1].alias("score"))
    return ev.rank_auc(rows, KEYS)


def top_probabilities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most probable classes of every scored row, with percent text and a bar."""
    scores = _scores(spark, data_dir).filter(F.col("probabilities").isNotNull())
    pairs = F.transform(F.arrays_zip("classes", "probabilities"),
                        lambda x, i: F.struct(x["classes"].alias("c"), x["probabilities"].alias("p"),
                                              i.alias("i")))
    ordered = F.array_sort(pairs, lambda a, b: F.when(a["p"] > b["p"], -1).when(a["p"] < b["p"], 1)
                           .when(a["i"] < b["i"], -1).when(a["i"] > b["i"], 1).otherwise(0))
    top = scores.select("score_id", F.posexplode(F.slice(ordered, 1, k)).alias("pos", "e"))
    pct = percent_text(F.col("e.p"))
    return top.select(
        "score_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.c").alias("class"),
        F.col("e.p").alias("probability"), F.substring(F.col("e.c"), 1, 25).alias("label25"),
        F.when(F.length(pct) < 6, F.lpad(pct, 6, " ")).otherwise(pct).alias("percent_text"),
        F.repeat(F.lit("█"), F.floor(F.col("e.p") * 20).cast("int")).alias("bar"))


def flow_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benign or attack verdict with confidence text for every scored row."""
    scores = _scores(spark, data_dir)
    benign = F.coalesce(F.col("predicted") == F.lit("BENIGN"), F.lit(False))
    return scores.select(
        "score_id",
        F.when(benign, F.lit("BENIGN")).otherwise(F.concat(F.lit("ATTACK DETECTED - "), F.col("predicted"))).alias("status"),
        (~benign).alias("is_attack"),
        percent_text(F.col("confidence")).alias("confidence_text"))


def validate_model_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored model configuration checked against the flow table's columns."""
    configs = read_table(spark, data_dir, "model_config")
    columns = read_table(spark, data_dir, "flow_records").columns
    cols = F.array(*[F.lit(c) for c in columns])
    missing = F.filter("features", lambda f: ~F.array_contains(cols, f))
    return configs.select(
        "version", F.coalesce(F.col("best_model"), F.lit("random_forest")).alias("best_model"),
        F.size("features").cast("int").alias("n_features"), F.size("classes").cast("int").alias("n_classes"),
        missing.alias("missing_features"),
        (F.array_sort(F.array_distinct("classes")) == F.col("classes")).alias("classes_sorted"),
    ).withColumn("status", F.when(F.size("missing_features") > 0, "missing_features")
                 .when(F.col("n_features") == 0, "empty_features").otherwise("ok"))


def svm_margin_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking AUC of linear support-vector runs by decision value; null for more than two classes."""
    scores = read_table(spark, data_dir, "svm_scores").filter(F.col("actual").isNotNull())
    runs = scores.groupBy(*KEYS).agg(F.max(F.size("classes")).alias("n_classes"))
    two = scores.filter(F.size("classes") == 2).select(
        *KEYS, (F.col("actual") == F.col("classes")[1]).alias("positive"), F.col("margins")[1].alias("score"))
    return runs.join(ev.rank_auc(two, KEYS), KEYS, "left").select(*KEYS, "n_classes", "n_pos", "n_neg", "auc")


def class_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, precision, recall and F1 of every class seen in a run and split."""
    counts = ev.confusion_counts(_scores(spark, data_dir), KEYS)
    side = lambda c: counts.groupBy(*KEYS, F.col(c).alias("class"))
    right = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0))
    rows = (side("actual").agg(F.sum("n").alias("support"), right.alias("hits"))
            .join(side("predicted").agg(F.sum("n").alias("named")), [*KEYS, "class"], "full").na.fill(0))
    share = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    rows = (rows.withColumn("precision", share(F.col("hits"), F.col("named")))
            .withColumn("recall", share(F.col("hits"), F.col("support"))))
    both = F.col("precision") + F.col("recall")
    return rows.select(*KEYS, "class", "support", "precision", "recall",
                       share(2 * F.col("precision") * F.col("recall"), both).alias("f1"))


def confusion_display(spark: SparkSession, data_dir: str, model: str | None = None,
                      split: str | None = None) -> DataFrame:
    """Confusion matrices as display rows with shortened labels; of one model or split if named."""
    cells = confusion_matrix(spark, data_dir)
    for column, value in (("model", model), ("split", split)):
        if value is not None:
            cells = cells.filter(F.col(column) == value)
            if cells.isEmpty():
                raise ValueError(f"no scored run with {column} {value!r}")
    rows = cells.groupBy(*KEYS, "model", "actual").agg(F.array_sort(F.collect_list(F.struct("predicted", "n"))).alias("c"))
    short = lambda c: shorten(c, 12, 10)
    return rows.select(*KEYS, F.array_position(F.col("c.predicted"), F.col("actual")).cast("int").alias("row_no"), "model",
                       short(F.col("actual")).alias("row_label"),
                       F.transform("c.predicted", short).alias("column_labels"), F.col("c.n").alias("counts"))
