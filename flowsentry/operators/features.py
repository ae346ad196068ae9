"""Feature statistics: one-way ANOVA F scores and exact or approximate quartiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_lookup


def anova_f_scores(df: DataFrame, features: list[str], class_col: str = "class") -> DataFrame:
    """(feature, ordinal, f_score, rank, constant) for finite, non-null feature columns.

    Two passes: per-class counts and means (a small table, joined back by a
    size-checked broadcast), then within-class squared deviations from those
    means, which avoids the cancellation of the one-pass sum-of-squares form.
    """
    means = df.groupBy(class_col).agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)])
    dev = join_lookup(df, means, class_col)
    within = dev.agg(
        *[F.sum((F.col(c) - F.col(f"_m{i}")) ** 2).alias(f"w{i}") for i, c in enumerate(features)],
        *[F.min(c).alias(f"lo{i}") for i, c in enumerate(features)],
        *[F.max(c).alias(f"hi{i}") for i, c in enumerate(features)])
    total_n = F.sum("_n").over(Window.partitionBy())
    grand = {i: F.sum(F.col("_n") * F.col(f"_m{i}")).over(Window.partitionBy()) / total_n
             for i in range(len(features))}
    between = means.select(
        F.lit(1).alias("_one"), F.col("_n"),
        *[(F.col("_n") * (F.col(f"_m{i}") - grand[i]) ** 2).alias(f"b{i}") for i in range(len(features))]
    ).groupBy("_one").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("k"),
                          *[F.sum(f"b{i}").alias(f"b{i}") for i in range(len(features))])
    stats = between.join(within.withColumn("_one", F.lit(1)), "_one")
    rows = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("ordinal"),
                 F.col(f"b{i}").alias("ssb"), F.col(f"w{i}").alias("ssw"),
                 (F.col(f"lo{i}").isNull() | (F.col(f"lo{i}") == F.col(f"hi{i}"))).alias("constant"))
        for i, c in enumerate(features)])).alias("r"), "n", "k").select("r.*", "n", "k")
    f = F.try_divide(F.try_divide(F.col("ssb"), (F.col("k") - 1).cast("double")),
                     F.try_divide(F.col("ssw"), (F.col("n") - F.col("k")).cast("double")))
    ok = ~F.col("constant") & f.isNotNull() & ~F.isnan(f) & (F.abs(f) != F.lit(math.inf))
    scored = rows.withColumn("f_score", F.when(ok, f).otherwise(F.lit(0.0)))
    order = Window.orderBy(F.desc("f_score"), F.asc("constant"), F.asc("ordinal"))
    return scored.select("feature", F.col("ordinal").cast("int"), "f_score",
                         F.row_number().over(order).cast("int").alias("rank"), "constant")


def approx_quartiles(df: DataFrame, features: list[str], accuracy: int = 10_000,
                     probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """(feature, q...) from percentile sketches: rank error at most n / accuracy."""
    row = df.agg(*[F.percentile_approx(c, list(probs), accuracy).alias(f"q{i}")
                   for i, c in enumerate(features)])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"q{i}").alias("q")) for i, c in enumerate(features)
    ])).alias("r")).select("r.feature", "r.q")


def exact_quantiles(df: DataFrame, features: list[str], probs=(0.25, 0.5, 0.75),
                    accuracy: int = 10_000) -> DataFrame:
    """(feature, p, value): linear-interpolated quantiles at position p*(n-1), exactly.

    A percentile sketch brackets every needed order statistic inside a narrow
    value band (rank error at most n / accuracy on each side).  One pass counts
    the rows below each band and finds the values next to it; another counts
    the rows of each distinct value inside.  Only those counts are sorted, so a
    value that fills a column is one row, and no task ever holds a column.
    A larger ``accuracy`` leaves fewer rows inside the bands, but the sketches of
    all partitions, which meet in one task, grow with it.  The result is the same.
    Columns must not hold nulls.
    """
    spark = df.sparkSession
    schema = "feature string, p double, value double"
    n = df.count()
    if n == 0:
        return spark.createDataFrame([], schema)
    margin = 2.0 / accuracy
    ends = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    sketch = df.agg(*[F.percentile_approx(F.col(c).cast("double"), ends, accuracy).alias(f"b{i}")
                      for i, c in enumerate(features)]).collect()[0]
    bands = [(c, p, sketch[i][j], sketch[i][len(probs) + j]) for i, c in enumerate(features)
             for j, p in enumerate(probs)]
    x = [F.col(c).cast("double") for c, _, _, _ in bands]
    around = df.agg(*[F.struct(F.count(F.when(v < lo, 1)), F.max(F.when(v < lo, v)), F.min(F.when(v > hi, v)))
                      for v, (_, _, lo, hi) in zip(x, bands)]).collect()[0]
    inside = F.filter(F.array(*[F.struct(F.lit(i).alias("band"), F.when(v.between(lo, hi), v).alias("x"))
                                for i, (v, (_, _, lo, hi)) in enumerate(zip(x, bands))]),
                      lambda b: b["x"].isNotNull())
    counts = df.select(F.inline(inside)).groupBy("band", "x").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("band").orderBy("x"))
    ranks = counts.select("band", "x", (upto - F.col("n")).alias("from"), upto.alias("to"))
    marks = spark.createDataFrame(
        [(i, c, float(p), *around[i], math.floor(p * (n - 1)), p * (n - 1) % 1.0)
         for i, (c, p, _, _) in enumerate(bands)],
        "band int, feature string, p double, below long, prev double, next double, rank long, part double")

    def holds(rank):
        return F.max(F.when((F.col("from") <= rank - F.col("below")) & (rank - F.col("below") < F.col("to")), F.col("x")))

    found = ranks.join(F.broadcast(marks), "band").groupBy("feature", "p", "below", "prev", "next", "rank", "part").agg(
        holds(F.col("rank")).alias("v0"), holds(F.col("rank") + 1).alias("v1"))
    # the band may end between the two values: the other one is next to it
    v0 = F.when(F.col("rank") < F.col("below"), F.col("prev")).otherwise(F.col("v0"))
    v1 = F.coalesce("v1", "next", v0)
    return found.select("feature", "p", (v0 + (v1 - v0) * F.col("part")).alias("value"))
