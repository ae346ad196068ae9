"""Flow-table profiling queries: class balance, statistics, cleaning views.

Each function takes a session and the folder holding the tables, and returns
a DataFrame over the whole flow table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from ..functions.classes import class_of, training_class_of
from ..functions.numeric import finite_or
from ..functions.text import strip_ws
from ..operators import clean, profile
from ..operators.joins import join_lookup
from ..operators.ranking import dense_positions
from ..session import fresh_run_dir
from ..sources.tables import feature_columns, model_features, read_table

log = logging.getLogger(__name__)

FLOWS = "flow_records"
# Class values removed by the class-filter example queries.
REMOVED_CLASSES = ["Infiltration", "Web-Injection"]


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLOWS)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class with their share of all rows and their rank by size."""
    flows = _flows(spark, data_dir)
    return profile.class_distribution(flows.select(class_of("label").alias("class")))


def flow_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row class-balance profile of the flow table with the recommended method."""
    flows = _flows(spark, data_dir)
    counts = profile.class_counts(flows.select(class_of("label").alias("class")))
    prof = profile.profile_from_counts(counts, num_features=len(flows.columns) - 1)
    return prof.select("total_rows", "num_classes", "majority_class", "majority_count",
                       "minority_class", "minority_count", "ratio", "severity", "size_category",
                       "num_features", "dimensionality", "is_multiclass", "recommended",
                       "alternatives")


def recommend_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balancing recommendation for each sensor's own class profile."""
    flows = _flows(spark, data_dir)
    counts = (flows.select("sensor", class_of("label").alias("class"))
              .groupBy("sensor", "class").agg(F.count(F.lit(1)).alias("n")))
    prof = profile.profile_from_counts(counts, num_features=len(flows.columns) - 1,
                                       group_cols=["sensor"], fail_when_unlabelled=False)
    return prof.select("sensor", "num_classes", "total_rows", "ratio", "recommended", "alternatives")


def ratio_display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's ratio of smallest to largest class as short text."""
    ratio = recommend_balancing(spark, data_dir).filter(F.col("ratio").isNotNull()).select("sensor", "ratio")
    share = F.col("ratio") * 100
    tiny = F.concat(F.regexp_replace(F.format_string("%.2e", share), "e-0", "e-"), F.lit(" (1:"),
                    F.round(1 / F.col("ratio")).cast("bigint").cast("string"), F.lit(")"))
    return ratio.withColumn("ratio_text", F.when(share >= 1, F.format_string("%.1f%%", share))
                            .when(share >= 0.01, F.format_string("%.2f%%", share)).otherwise(tiny))


def second_highest_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The majority class and the second-largest class size (downsampling target)."""
    flows = _flows(spark, data_dir)
    counts = profile.class_counts(flows.select(class_of("label").alias("class")))
    return profile.second_highest(counts)


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and column counts by kind (numeric, text) of the flow table."""
    flows = _flows(spark, data_dir)
    num, txt = clean.column_kinds(flows)
    return flows.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows")).select(
        "total_rows",
        F.lit(len(flows.columns)).cast("int").alias("total_columns"),
        F.lit(len(num)).cast("int").alias("numeric_columns"),
        F.lit(len(txt)).cast("int").alias("categorical_columns"))


def preview_flows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` flows by ts, flow_id, then every other column (nulls first)."""
    flows = _flows(spark, data_dir)
    rest = [c for c in flows.columns if c not in ("ts", "flow_id")]
    order = [F.col(c).asc_nulls_first() for c in ["ts", "flow_id", *rest]]
    # a top-n sort: each partition keeps its n best rows, then one small merge
    return flows.orderBy(*order).limit(n)


def validated_features(flows: DataFrame, features: list[str], target: str) -> list[str]:
    """Check a feature list and target against a table's columns before reading rows."""
    if not features:
        raise ValueError("the feature list is empty")
    if target in features:
        raise ValueError(f"the target {target!r} is among the features")
    if target not in flows.columns:
        raise ValueError(f"the target {target!r} is not a column of the table")
    missing = [f for f in features if f not in flows.columns]
    if missing:
        raise ValueError(f"features missing from the table: {missing}")
    return features


def select_features(spark: SparkSession, data_dir: str, version: str = "4.0",
                    target: str = "label") -> DataFrame:
    """The flow table projected onto a configured feature list and the target."""
    flows = _flows(spark, data_dir)
    features = validated_features(flows, model_features(spark, data_dir, version), target)
    return flows.select(*[F.col(f"`{c}`") for c in features], F.col(target))


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate feature with its kind and, for text features, its category values."""
    flows = _flows(spark, data_dir)
    fields = [f for f in flows.schema.fields if f.name not in ("label", "ts")]
    numeric = [(i + 1, f.name) for i, f in enumerate(fields) if isinstance(f.dataType, NumericType)]
    text = [(i + 1, f.name) for i, f in enumerate(fields) if not isinstance(f.dataType, NumericType)]
    spark_ = flows.sparkSession
    num_rows = spark_.createDataFrame(numeric, "ordinal int, name string").select(
        "ordinal", "name", F.lit("numeric").alias("kind"),
        F.lit(None).cast("string").alias("value"), F.lit(None).cast("int").alias("value_index"))
    if not text:
        return num_rows
    values = flows.select(F.explode(F.array(*[
        F.struct(F.lit(o).alias("ordinal"), F.lit(n).alias("name"),
                 strip_ws(F.col(n).cast("string")).alias("value")) for o, n in text
    ])).alias("p")).select("p.*").filter(F.col("value").isNotNull()).distinct()
    indexed = dense_positions(values, "name", "value", "value_index")
    cat_rows = indexed.select("ordinal", "name", F.lit("categorical").alias("kind"), "value", "value_index")
    return num_rows.unionByName(cat_rows)


def filter_classes(spark: SparkSession, data_dir: str,
                   values: list[str] | None = None) -> DataFrame:
    """The flow table without the rows of the given classes (unlabelled rows kept)."""
    values = REMOVED_CLASSES if values is None else values
    flows = _flows(spark, data_dir)
    report = clean.check_removal(flows, values)
    log.info("removed %d rows, %d remain; class counts now %s",
             report["removed_rows"], report["remaining_rows"], report["class_counts"])
    return clean.filter_classes(flows, values)


def remaining_classes(spark: SparkSession, data_dir: str,
                      values: list[str] | None = None) -> DataFrame:
    """Distinct stripped labels (null as its own value) minus a removal list."""
    values = REMOVED_CLASSES if values is None else values
    flows = _flows(spark, data_dir)
    distinct = flows.select(class_of("label").alias("class")).distinct()
    removal = flows.sparkSession.createDataFrame([(v,) for v in values], "class string")
    # null-safe anti join: a null class is never in the removal list, so it stays
    return distinct.join(F.broadcast(removal), distinct["class"].eqNullSafe(removal["class"]), "left_anti")


def inf_to_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features as double with non-finite values turned into nulls."""
    flows = _flows(spark, data_dir)
    feats = feature_columns(flows)
    return clean.inf_to_missing(flows, feats).select("flow_id", "ts", *feats, "label")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features as double with missing and non-finite values set to the column mean."""
    flows = _flows(spark, data_dir)
    feats = feature_columns(flows)
    return clean.impute_mean(flows, feats).select("flow_id", "ts", *feats, "label")


# Text attributes of reputation records filled by their most frequent value.
REPUTATION_TEXT = ["country_code", "domain", "usage_type", "isp"]


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reputation records with missing text attributes set to the column mode."""
    rep = read_table(spark, data_dir, "ip_reputation")
    return clean.impute_mode(rep, REPUTATION_TEXT).select("ip_address", "fetched_at", *REPUTATION_TEXT)


def _distinct_key(df: DataFrame, name: str) -> "F.Column":
    """A text key per value that compares like the value; null for null and NaN."""
    t = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(t, (FloatType, DoubleType)):
        d = c.cast("double")
        # -0.0 and 0.0 are one value; NaN is missing
        norm = F.when(d == 0.0, F.lit(0.0)).otherwise(d)
        return F.when(F.isnan(d), None).otherwise(norm.cast("string"))
    return c.cast("string")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-missing values of every flow-table column."""
    flows = _flows(spark, data_dir)
    cols = flows.columns
    pairs = flows.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("o"), _distinct_key(flows, c).alias("v")) for i, c in enumerate(cols)
    ])).alias("p")).select("p.o", "p.v").filter(F.col("v").isNotNull())
    counted = pairs.distinct().groupBy("o").agg(F.count(F.lit(1)).alias("distinct_count"))
    names = spark.createDataFrame([(i + 1, c) for i, c in enumerate(cols)], "ordinal int, column_name string")
    return (names.join(counted, names["ordinal"] == counted["o"], "left")
            .select("ordinal", "column_name",
                    F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count")))


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct non-missing values per column estimated by HyperLogLog sketches (one pass)."""
    flows = _flows(spark, data_dir)
    cols = flows.columns
    row = flows.agg(*[F.approx_count_distinct(_distinct_key(flows, c), rsd).alias(f"c{i}")
                      for i, c in enumerate(cols)])
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                 F.col(f"c{i}").cast("double").alias("distinct_estimate")) for i, c in enumerate(cols)
    ])).alias("p"))
    return stacked.select("p.*")


def training_frame(flows: DataFrame, features: list[str]) -> DataFrame:
    """Features as finite doubles (non-finite and null set to 0) and the training class."""
    return flows.withColumns({c: finite_or(c, 0.0) for c in features}).withColumn(
        "target_class", training_class_of("label"))


def prepare_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numeric training table with an encoded class label; writes it and its label dictionary."""
    flows = _flows(spark, data_dir)
    feats = feature_columns(flows)
    table = training_frame(flows, feats)
    dictionary = clean.label_dictionary(table.select("target_class"))
    run = fresh_run_dir(spark, "prepare_training_table", out_dir)
    dictionary.coalesce(1).write.parquet(f"{run}/label_dictionary")
    dictionary = spark.read.parquet(f"{run}/label_dictionary")
    encoded = join_lookup(table, dictionary, "target_class")
    out = encoded.select("flow_id", "ts", *feats, "target_class", "label_index")
    out.write.parquet(f"{run}/training_table")
    return spark.read.parquet(f"{run}/training_table")


