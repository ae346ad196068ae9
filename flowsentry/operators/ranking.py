"""Distributed dense positions of sorted values, without a single-task window."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def dense_positions(values: DataFrame, group_col: str, value_col: str, out_col: str,
                    partitions: int | None = None) -> DataFrame:
    """0-based position of each distinct value among its group's values, ascending.

    ``values`` must hold distinct (group, value) pairs.  The pairs are range
    partitioned on (group, value) and sorted inside each partition; a pass over
    each partition numbers its rows per group, and a small table of per-partition
    counts gives each partition's offset.  No group has to fit in one task.
    """
    spark = values.sparkSession
    n_part = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (values.repartitionByRange(n_part, group_col, value_col)
              .sortWithinPartitions(group_col, value_col)
              .withColumn("_pid", F.spark_partition_id().cast("long")))
    schema = StructType(ranged.schema.fields + [StructField("_local", LongType())])

    def number(batches):
        seen: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[group_col].tolist()
            local = []
            for k in keys:
                c = seen.get(k, 0)
                local.append(c)
                seen[k] = c + 1
            pdf = pdf.copy()
            pdf["_local"] = pd.Series(local, dtype="int64", index=pdf.index)
            yield pdf

    # range bounds come from sampling; materialise once so that the numbering
    # and the per-partition counts below see the same partitions
    numbered = ranged.mapInPandas(number, schema).checkpoint(eager=True)
    counts = numbered.groupBy("_pid", group_col).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    # one offset row per (partition, group present in it): bounded by partitions + groups
    out = numbered.join(F.broadcast(offsets), ["_pid", group_col])
    return out.withColumn(out_col, (F.col("_off") + F.col("_local")).cast("int")).drop("_pid", "_local", "_off")
