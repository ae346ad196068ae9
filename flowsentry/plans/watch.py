"""Watching scanned hosts, sensors and model configurations over time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.classes import class_of
from ..operators import exposure
from ..operators.group_scores import anova_by_group
from ..session import fresh_run_dir
from ..sources.tables import feature_columns, read_table
from . import bundles, recon

log = logging.getLogger(__name__)


def port_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports of scanned hosts that opened or closed between two observations, over all scans."""
    return exposure.port_changes(read_table(spark, data_dir, "port_observations"))


def attacked_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open services that attack flows reach, with the CVEs related to their versions."""
    return exposure.attacked_services(recon.stored_report(spark, data_dir), read_table(spark, data_dir, "flow_records"))


def rank_features_per_sensor(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most class-separating features of each sensor's labelled flows.

    Scores equal to nine significant digits are ties, which go to features
    that vary, then to column order.
    """
    flows = read_table(spark, data_dir, "flow_records")
    features = feature_columns(flows)
    labelled = flows.filter(F.col("label").isNotNull()).select("sensor", class_of("label").alias("class"), *features)
    scores = anova_by_group(labelled, features, "sensor")
    rounded = F.format_string("%.8e", "f_score").cast("double")
    order = Window.partitionBy("sensor").orderBy(rounded.desc(), "constant", "ordinal")
    return (scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("sensor", "rank", "feature", "f_score"))


def publish_model_configs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The best usable bundle of each configuration version, by validation accuracy.

    A new folder of the job gets the result as table ``model_config``, which
    scoring jobs read like that of any data folder, and the versions without a
    usable bundle as ``versions_without_bundle``.
    """
    saved = bundles.current_bundles(spark, data_dir).filter("version IS NOT NULL")
    needed = ("features", "classes", "model_file", "validation_accuracy")
    usable = ~F.isnan("validation_accuracy")
    for column in needed:
        usable = usable & F.col(column).isNotNull()
    kept = F.struct(F.col("model").alias("best_model"), F.col("name").alias("bundle_name"), "features", "classes",
                    "validation_accuracy", "test_accuracy")
    best = F.min_by(F.when(usable, kept), F.when(usable, F.struct(-F.col("validation_accuracy"), F.col("name"))))
    versions = saved.groupBy("version").agg(best.alias("best"))
    run = fresh_run_dir(spark, "model_configs", out_dir)
    versions.filter("best IS NULL").select("version").write.parquet(f"{run}/versions_without_bundle.parquet")
    versions.filter("best IS NOT NULL").select("version", "best.*").write.parquet(f"{run}/model_config.parquet")
    log.info("model configurations written to %s", run)
    return read_table(spark, run, "model_config")
