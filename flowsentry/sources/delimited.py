"""Delimited flow files read from storage as raw lines.

Files are read with Spark's text source, so a large file is split across
tasks.  Lines are numbered from the counts of a file's earlier blocks, never by
bringing a file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ingest import GOOD_EXTENSION


def has_good_extension(path: str) -> bool:
    import re
    return re.search(GOOD_EXTENSION, path) is not None


def read_lines(spark: SparkSession, paths: list[str], upload_id: int = 1) -> DataFrame:
    """(upload_id, file_name, line_no, line) with lines numbered from 1 in each file.

    Files of one name from different folders are told apart by their full path.
    """
    raw = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"))
    # one row per block of a file: where it begins, and how many lines the blocks before it have
    blocks = raw.groupBy("_path", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    base = F.element_at(F.split("_path", "/"), -1)
    names = blocks.select("_path").distinct().withColumn("_base", base)
    alike = names.groupBy("_base").agg(F.count(F.lit(1)).alias("_alike"))
    names = names.join(alike, "_base").select("_path", F.when(F.col("_alike") > 1, F.col("_path"))
                                              .otherwise(F.col("_base")).alias("file_name"))
    return (raw.join(blocks, ["_path", "_block"]).join(names, "_path")
            .select(F.lit(upload_id).cast("bigint").alias("upload_id"), "file_name",
                    (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"), "line"))
