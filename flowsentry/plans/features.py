"""Feature ranking and robust scaling queries over the flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.classes import class_of
from ..functions.numeric import finite_or
from ..operators import clean, features as feat
from ..sources.tables import feature_columns, read_table

FLOWS = "flow_records"


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA F score of every measurement column across classes."""
    flows = read_table(spark, data_dir, FLOWS)
    feats = feature_columns(flows)
    labelled = flows.filter(F.col("label").isNotNull()).select(
        class_of("label").alias("class"), *feats)
    filled = clean.impute_mean(labelled, feats, zero_when_empty=False)
    return feat.anova_f_scores(filled, feats).select("feature", "ordinal", "f_score", "rank")


def rank_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most class-separating features by F score."""
    scores = anova_f_scores(spark, data_dir)
    return scores.filter(F.col("rank") <= k).select("rank", "feature", "f_score")


def _zero_filled(spark, data_dir):
    flows = read_table(spark, data_dir, FLOWS)
    feats = feature_columns(flows)
    return flows.withColumns({c: finite_or(c, 0.0) for c in feats}), feats


def robust_scale_params(df: DataFrame, feats: list[str], exact: bool = True) -> dict[str, tuple]:
    """{feature: (median, scale)} with scale = q3 - q1, or 1 when that is 0."""
    if exact:
        q = feat.exact_quantiles(df, feats).collect()
        vals = {(r["feature"], round(r["p"], 2)): r["value"] for r in q}
        out = {}
        for c in feats:
            q1, med, q3 = vals[(c, 0.25)], vals[(c, 0.5)], vals[(c, 0.75)]
            out[c] = (med, (q3 - q1) if q3 != q1 else 1.0)
        return out
    rows = feat.approx_quartiles(df, feats).collect()
    out = {}
    for r in rows:
        q1, med, q3 = r["q"]
        out[r["feature"]] = (med, (q3 - q1) if q3 != q1 else 1.0)
    return out


def apply_robust_scale(df: DataFrame, params: dict[str, tuple]) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in params.items()})


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features scaled by exact median and interquartile range (null and non-finite as 0)."""
    df, feats = _zero_filled(spark, data_dir)
    params = robust_scale_params(df, feats, exact=True)
    return apply_robust_scale(df, params).select("flow_id", "ts", *feats, "label")


def approx_robust_scale(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles, median and scale per feature from percentile sketches (one pass)."""
    df, feats = _zero_filled(spark, data_dir)
    q = feat.approx_quartiles(df, feats, accuracy)
    q1, med, q3 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    return q.select("feature", q1.alias("q1"), med.alias("median"), q3.alias("q3"),
                    F.when(q3 - q1 == 0, F.lit(1.0)).otherwise(q3 - q1).alias("scale"))
