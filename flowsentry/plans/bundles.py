"""What is known of saved model bundles, from the table of all saves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import percent_text
from ..operators.models import CATALOG
from ..sources.tables import read_table


def current_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest save of each name."""
    saves = read_table(spark, data_dir, "model_bundles")
    latest = F.max_by(F.struct(*saves.columns), F.struct("saved_at", "bundle_id"))
    return saves.groupBy(F.col("name").alias("_name")).agg(latest.alias("b")).select("b.*")


def list_model_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved bundles with model, configuration version, features and accuracies."""
    return current_bundles(spark, data_dir).select("name", "model", "version", "features", "validation_accuracy",
                                            "test_accuracy")


def load_model_report(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Features with kinds, classes and accuracy texts of each bundle, or what it lacks.

    With ``name`` only that bundle; an unknown or incomplete one is an error.
    """
    bundles = current_bundles(spark, data_dir)
    lacks = lambda column, text: F.when(F.col(column).isNull(), F.lit(text))
    missing = F.array_compact(F.array(lacks("features", "features"), lacks("model_file", "model"),
                                      lacks("classes", "target_enc")))
    known = lambda f: F.filter(F.coalesce("encoders", F.array().cast(bundles.schema["encoders"].dataType)),
                               lambda e: e["feature"] == f)
    accuracy = lambda c: F.coalesce(percent_text(F.nanvl(F.col(c), F.lit(None))), F.lit("N/A"))
    described = {
        "features": F.col("features"),
        "kinds": F.transform("features", lambda f: F.when(F.size(known(f)) > 0, "categorical").otherwise("numeric")),
        "categories": F.transform("features", lambda f: F.get(known(f), F.lit(0))["classes"]),
        "classes": F.col("classes"),
        "validation_text": accuracy("validation_accuracy"),
        "test_text": accuracy("test_accuracy"),
    }
    report = bundles.withColumn("missing", missing).select(
        "name", "missing", *[F.when(F.size("missing") == 0, c).alias(n) for n, c in described.items()])
    if name is not None:
        report = report.filter(F.col("name") == name)
        found = report.select("missing").first()
        if found is None:
            raise ValueError(f"no bundle is saved as {name!r}")
        if found.missing:
            raise ValueError(f"bundle {name!r} lacks {', '.join(found.missing)}")
    return report


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifiers that can be trained, and how many saved bundles each has."""
    models = spark.createDataFrame([(i, name, default) for i, name, _, default in CATALOG],
                                   "model string, name string, is_default boolean")
    saved = current_bundles(spark, data_dir).groupBy("model").agg(F.count(F.lit(1)).alias("saved_bundles"))
    return models.join(saved, "model", "left").na.fill(0, ["saved_bundles"])
