"""Model-quality measures over tables of (group, actual, predicted, score) rows.

Confusion counts come from one grouped count; F1 and accuracy from the small
confusion table; AUC from distinct scores with positive and negative counts
and a distributed running sum, so a large evaluation group never has to be
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import sum_before


def confusion_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, actual, predicted, n) for rows with an actual value."""
    return (df.filter(F.col("actual").isNotNull())
            .groupBy(*keys, "actual", "predicted").agg(F.count(F.lit(1)).alias("n")))


def dense_confusion(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Every (actual, predicted) pair over the labels seen in each group, zeros included.

    The label set of a group is small (its classes), so the grid it spans is
    the result itself rather than an intermediate blow-up.
    """
    labels = counts.groupBy(*keys).agg(F.array_sort(F.array_distinct(F.flatten(
        F.collect_list(F.array("actual", "predicted"))))).alias("_labels"))
    grid = (labels.select(*keys, F.explode("_labels").alias("actual"), "_labels")
            .select(*keys, "actual", F.explode("_labels").alias("predicted")))
    return (grid.join(counts, [*keys, "actual", "predicted"], "left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")))


def accuracy_and_f1(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, rows, accuracy, weighted_f1) from confusion counts."""
    per_actual = counts.groupBy(*keys, F.col("actual").alias("label")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))
                                           .otherwise(0)).alias("tp"))
    per_pred = counts.groupBy(*keys, F.col("predicted").alias("label")).agg(F.sum("n").alias("npred"))
    per_label = per_actual.join(per_pred, [*keys, "label"], "full_outer").select(
        *keys, "label", F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("tp", F.lit(0)).alias("tp"), F.coalesce("npred", F.lit(0)).alias("npred"))
    f1 = F.when(F.col("support") + F.col("npred") > 0,
                2.0 * F.col("tp") / (F.col("support") + F.col("npred"))).otherwise(0.0)
    return per_label.groupBy(*keys).agg(
        F.sum("support").cast("bigint").alias("rows"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(f1 * F.col("support")) / F.sum("support")).alias("weighted_f1"))


def rank_auc(scored: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, n_pos, n_neg, auc) from rows of (keys, score, positive boolean).

    AUC = P(score of a positive > score of a negative) + half the ties, which
    equals the rank-sum form with tied scores sharing their average rank.
    Null when a group has no positive or no negative row.
    """
    by_score = scored.groupBy(*keys, "score").agg(
        F.sum(F.when(F.col("positive"), 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col("positive"), 0).otherwise(1)).cast("double").alias("neg"))
    with_before = sum_before(by_score, keys, "score", ["neg"])
    wins = F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))
    agg = with_before.groupBy(*keys).agg(
        F.sum("pos").cast("bigint").alias("n_pos"), F.sum("neg").cast("bigint").alias("n_neg"),
        F.sum(wins).alias("_wins"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select(*keys, "n_pos", "n_neg", auc.alias("auc"))
