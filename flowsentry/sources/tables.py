"""Parquet table access and the flow-table column layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions.random import row_hash

ROW_KEY = "_row_key"
ROW_RANDOM = "_row_rand"

# First and last of the measurement columns of a flow table; the features
# are every column between them, in table order.
FIRST_FEATURE = "flow_duration"
LAST_FEATURE = "attempted_category"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_with_row_key(spark: SparkSession, data_dir: str, name: str, seed: int) -> DataFrame:
    """Read a table and add a stable row key and a seeded 64-bit row hash.

    The key is (file name, row position in the file): it tells repeated rows
    apart and does not depend on how the scan is split into partitions.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    cols = df.columns
    keyed = df.select(*[F.col(c) for c in cols],
                      F.struct(F.col("_metadata.file_name").alias("f"),
                               F.col("_metadata.row_index").alias("i")).alias(ROW_KEY))
    return keyed.withColumn(ROW_RANDOM, row_hash(seed, F.col(ROW_KEY)))


def feature_columns(df: DataFrame) -> list[str]:
    """The measurement columns of a flow table, in table order."""
    cols = df.columns
    return cols[cols.index(FIRST_FEATURE): cols.index(LAST_FEATURE) + 1]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def model_features(spark: SparkSession, data_dir: str, version: str = "4.0") -> list[str]:
    """The ordered feature list of one stored model configuration (one small row)."""
    rows = (read_table(spark, data_dir, "model_config")
            .filter(F.col("version") == version).select("features").collect())
    if not rows:
        raise ValueError(f"no model configuration with version {version!r}")
    return list(rows[0]["features"] or [])
