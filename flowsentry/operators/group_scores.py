"""One-way ANOVA F scores of many tables at once, each the rows of one group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import finite_or_null


def anova_by_group(df: DataFrame, features: list[str], group: str, class_col: str = "class") -> DataFrame:
    """(``group``, feature, ordinal, f_score, constant) for every group and feature.

    Missing and infinite values count as the mean of their group.  One pass
    gathers moments per group, class and feature; the rest works on those few
    rows.  A score that is not finite is 0.
    """
    wide = df.select(group, F.col(class_col).alias("_class"),
                     *[finite_or_null(c).alias(f"_x{i}") for i, c in enumerate(features)])
    moments = wide.groupBy(group, "_class").agg(F.count(F.lit(1)).alias("n"), *[
        F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("ordinal"), F.count(x).alias("known"), F.avg(x).alias("avg"),
                 F.var_pop(x).alias("var"), F.min(x).alias("low"), F.max(x).alias("high")).alias(f"_m{i}")
        for i, (c, x) in enumerate((c, F.col(f"_x{i}")) for i, c in enumerate(features))])
    rows = moments.select(group, "n", F.inline(F.array(*[f"_m{i}" for i in range(len(features))])))
    table = Window.partitionBy(group, "ordinal")
    own = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.col("avg"))
    rows = rows.withColumn("own", own).withColumn(
        "fill", F.sum(F.col("known") * F.col("own")).over(table) / F.sum("known").over(table))
    absent = F.col("n") - F.col("known")
    mean = F.when(absent == 0, F.col("own")).otherwise(
        (F.coalesce(F.col("known") * F.col("own"), F.lit(0.0)) + absent * F.col("fill")) / F.col("n"))
    rows = rows.withColumn("mean", mean).withColumn("grand", F.sum(F.col("n") * F.col("mean")).over(table)
                                                    / F.sum("n").over(table))
    spread = (F.coalesce(F.col("known") * (F.col("var") + (F.col("own") - F.col("mean")) ** 2), F.lit(0.0))
              + absent * (F.col("fill") - F.col("mean")) ** 2)
    sums = rows.groupBy(group, "feature", "ordinal").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"), F.sum(spread).alias("within"),
        F.sum(F.col("n") * (F.col("mean") - F.col("grand")) ** 2).alias("between"),
        F.min("low").alias("low"), F.max("high").alias("high"))
    score = F.try_divide(F.try_divide("between", (F.col("k") - 1).cast("double")),
                         F.try_divide("within", (F.col("n") - F.col("k")).cast("double")))
    constant = F.coalesce(F.col("low") == F.col("high"), F.lit(True))
    finite = ~constant & score.isNotNull() & ~F.isnan(score) & (score < float("inf"))
    return sums.select(group, "feature", "ordinal", F.when(finite, score).otherwise(0.0).alias("f_score"),
                       constant.alias("constant"))
