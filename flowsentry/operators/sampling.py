"""Seeded random selection with exact sizes, per group, without a global sort.

Rows are ordered inside each group by a seeded 64-bit hash of a stable row
key.  Instead of numbering whole groups with a window (one task per group,
hopeless for a class holding most rows), the hash's top bits split each
group into up to 2^20 buckets; bucket counts and their running sums locate
the few buckets that straddle a cut, and only rows of those buckets are
numbered.  Every other row learns its segment from bucket comparisons alone.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_lookup

BUCKET_BITS = 20


def _bucket(rand_col: str) -> Column:
    return F.shiftrightunsigned(F.col(rand_col), 64 - BUCKET_BITS)


def assign_segments(df: DataFrame, group_cols: list[str], cuts: DataFrame, rand_col: str,
                    key_col: str, out_col: str = "_segment") -> DataFrame:
    """Add ``out_col``: the number of a group's cuts at or below each row's rank.

    ``cuts`` holds the group columns and ``cut`` (one row per cut, a row count).
    Rank = 0-based position of the row in its group ordered by (hash, key).
    With cuts t1 <= t2 <= ..., rows of rank < t1 get 0, ranks in [t1, t2) get 1, ...
    """
    if not group_cols:
        one = F.lit(0).alias("_all")
        seg = assign_segments(df.select("*", one), ["_all"], cuts.select("*", one),
                              rand_col, key_col, out_col)
        return seg.drop("_all")
    b = "_bucket"
    keyed = df.withColumn(b, _bucket(rand_col))
    stats = keyed.groupBy(*group_cols, b).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    c = cuts.withColumn("cut", F.greatest(F.col("cut").cast("long"), F.lit(0)))
    hit = stats.join(c, group_cols)
    hit = hit.filter((F.col("_before") <= F.col("cut")) & (F.col("cut") < F.col("_before") + F.col("_cnt")))
    bounds = hit.groupBy(*group_cols).agg(F.collect_list(
        F.struct(F.col(b).alias("bb"), (F.col("cut") - F.col("_before")).alias("off"))).alias("_bounds"))
    rows = join_lookup(keyed, bounds, group_cols, "left")
    rows = rows.withColumn("_bounds", F.coalesce("_bounds", F.array().cast("array<struct<bb:bigint,off:bigint>>")))
    straddles = F.exists("_bounds", lambda x: x["bb"] == F.col(b))
    inner = rows.filter(straddles).withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*group_cols, b).orderBy(rand_col, key_col)) - 1)
    outer = rows.filter(~straddles).withColumn("_rn", F.lit(None).cast("int"))
    both = inner.unionByName(outer)
    seg = F.size(F.filter("_bounds", lambda x: (F.col(b) > x["bb"]) |
                          ((F.col(b) == x["bb"]) & (F.col("_rn") >= x["off"]))))
    return both.withColumn(out_col, seg.cast("int")).drop(b, "_bounds", "_rn")


def take_per_group(df: DataFrame, group_cols: list[str], keep: DataFrame, rand_col: str,
                   key_col: str) -> DataFrame:
    """Keep exactly ``keep`` (column of ``keep``) randomly chosen rows of each group."""
    cuts = keep.select(*group_cols, F.col("keep").alias("cut"))
    seg = assign_segments(df, group_cols, cuts, rand_col, key_col)
    return seg.filter(F.col("_segment") == 0).drop("_segment")


def held_out_sizes(n: int, test_size) -> tuple[int, int, int]:
    """(train, validation, test) sizes: held = ceil(t*n), test = ceil(held/2)."""
    t = clamp_test_size(test_size)
    held = int((t * n).to_integral_value(rounding=ROUND_CEILING))
    test = (held + 1) // 2
    return n - held, held - test, test


def clamp_test_size(test_size) -> Decimal:
    """Held-out share clamped into [0.1, 0.5]; anything not a number means 0.3."""
    try:
        t = Decimal(str(float(test_size)))
    except (TypeError, ValueError):
        return Decimal("0.3")
    if t.is_nan():
        return Decimal("0.3")
    return min(max(t, Decimal("0.1")), Decimal("0.5"))
