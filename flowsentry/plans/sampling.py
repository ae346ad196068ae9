"""Splits, folds, class weights and per-class row caps over the whole flow table.

Random choices come from a seeded hash of each row's stable key (file and
position), so repeated rows are told apart and results repeat on any layout.
"""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.classes import training_class_of
from ..functions.random import DEFAULT_SEED
from ..operators.sampling import assign_segments, held_out_sizes, take_per_group
from ..sources.tables import ROW_KEY, ROW_RANDOM, read_table, read_with_row_key

log = logging.getLogger(__name__)

FLOWS = "flow_records"
SPLIT_NAMES = ["train", "validation", "test"]
# Held-out shares offered for a train/validation/test split.
TEST_SIZES = ["0.10", "0.15", "0.20", "0.25", "0.30", "0.35", "0.40", "0.45", "0.50"]


def _keyed_flows(spark: SparkSession, data_dir: str, seed: int) -> tuple[DataFrame, list[str]]:
    df = read_with_row_key(spark, data_dir, FLOWS, seed)
    cols = [c for c in df.columns if c not in (ROW_KEY, ROW_RANDOM)]
    return df, cols


def split_rows(df: DataFrame, n: int, test_size=0.3) -> DataFrame:
    """Add ``split``: exact train/validation/test sizes at random (not stratified)."""
    train, val, _ = held_out_sizes(n, test_size)
    cuts = df.sparkSession.createDataFrame([(train,), (train + val,)], "cut long")
    seg = assign_segments(df, [], cuts, ROW_RANDOM, ROW_KEY)
    names = F.array(*[F.lit(s) for s in SPLIT_NAMES])
    return seg.withColumn("split", F.element_at(names, F.col("_segment") + 1)).drop("_segment")


def train_val_test_split(spark: SparkSession, data_dir: str, test_size=0.3,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Every flow tagged train, validation or test with exact 70/15/15 sizes."""
    df, cols = _keyed_flows(spark, data_dir, seed)
    n = df.count()
    train, val, test = held_out_sizes(n, test_size)
    log.info("split sizes: train %d, validation %d, test %d (%s)", train, val, test,
             split_ratio_text(test_size))
    return split_rows(df, n, test_size).select(*cols, "split")


def split_ratio_text(test_size) -> str:
    """'70% / 15% / 15%' style text; the halves round to even like Python's format."""
    t = Decimal(str(test_size))
    train = (1 - t) * 100
    half = t * 50
    return f"{train:.0f}% / {half:.0f}% / {half:.0f}%"


def split_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes and ratio text for every allowed held-out share."""
    n = read_table(spark, data_dir, FLOWS).agg(F.count(F.lit(1)).alias("n"))
    sizes = F.array(*[F.struct(F.lit(Decimal(t)).cast("decimal(3,2)").alias("t"),
                               F.lit(split_ratio_text(t)).alias("txt")) for t in TEST_SIZES])
    rows = n.select("n", F.explode(sizes).alias("s"))
    held = F.ceil(F.col("s.t") * F.col("n")).cast("bigint")
    test = F.ceil(held / F.lit(2)).cast("bigint")
    return rows.select(
        F.col("s.t").cast("double").alias("test_size"),
        (F.col("n") - held).cast("bigint").alias("train_size"),
        (held - test).cast("bigint").alias("validation_size"),
        test.alias("test_rows"),
        F.col("s.txt").alias("split_ratio"))


def _class_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("class").agg(F.count(F.lit(1)).alias("n"))


def _with_class(spark, data_dir, seed):
    df, cols = _keyed_flows(spark, data_dir, seed)
    return df.withColumn("class", training_class_of("label")), cols


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights n / (k * n_class); a missing label is the class 'nan'."""
    flows = read_table(spark, data_dir, FLOWS)
    counts = _class_counts(flows.select(training_class_of("label").alias("class")))
    every = Window.partitionBy()
    return counts.select(
        "class", F.col("n").cast("bigint").alias("n_class"),
        (F.sum("n").over(every) / (F.count(F.lit(1)).over(every) * F.col("n"))).cast("double").alias("weight"))


def _sample(spark, data_dir, seed, keep_expr) -> DataFrame:
    df, cols = _with_class(spark, data_dir, seed)
    counts = _class_counts(df)
    keep = keep_expr(counts)
    return take_per_group(df, ["class"], keep, ROW_RANDOM, ROW_KEY).select(*cols, "class")


def _majority_keep(counts: DataFrame) -> DataFrame:
    """Majority class (ties to the smaller name) keeps the second-largest count."""
    ordered = Window.orderBy(F.desc("n"), F.asc("class"))
    ranked = counts.withColumn("_r", F.row_number().over(ordered))
    second = F.max(F.when(F.col("_r") == 2, F.col("n"))).over(Window.partitionBy())
    return ranked.withColumn("keep", F.when(F.col("_r") == 1, F.coalesce(second, F.col("n")))
                             .otherwise(F.col("n"))).drop("_r")


def downsample_majority(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The majority class cut at random to the size of the second-largest class."""
    return _sample(spark, data_dir, seed, lambda c: _majority_keep(c).select("class", "keep"))


def balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares before and after majority downsampling."""
    flows = read_table(spark, data_dir, FLOWS)
    counts = _class_counts(flows.select(training_class_of("label").alias("class")))
    kept = _majority_keep(counts)
    every = Window.partitionBy()
    return kept.select(
        "class", F.col("n").cast("bigint").alias("before"), F.col("keep").cast("bigint").alias("after"),
        (F.col("n") * F.lit(100.0) / F.sum("n").over(every)).alias("before_percent"),
        (F.col("keep") * F.lit(100.0) / F.sum("keep").over(every)).alias("after_percent"))


def cap_per_class(spark: SparkSession, data_dir: str, max_rows: int = 1000,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """At most ``max_rows`` random rows of every class."""
    return _sample(spark, data_dir, seed, lambda c: c.select(
        "class", F.least(F.col("n"), F.lit(int(max_rows))).alias("keep")))


def ratio_per_class(spark: SparkSession, data_dir: str, ratio: str = "0.1", floor_rows: int = 10,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """A fixed share of every class, at least ``floor_rows`` rows (exact decimal product)."""
    r = F.lit(Decimal(str(ratio))).cast("decimal(12,6)")
    return _sample(spark, data_dir, seed, lambda c: c.select(
        "class", F.least(F.col("n"), F.greatest(F.floor(F.col("n") * r).cast("bigint"),
                                                F.lit(int(floor_rows)))).alias("keep")))


def cap_at_twice_minority(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every class cut to at most twice the smallest class size."""
    return _sample(spark, data_dir, seed, lambda c: c.select(
        "class", F.least(F.col("n"), 2 * F.min("n").over(Window.partitionBy())).alias("keep")))


def random_undersample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every class cut to the size of the smallest class."""
    return _sample(spark, data_dir, seed, lambda c: c.select(
        "class", F.min("n").over(Window.partitionBy()).alias("keep")))


def fold_rows(df: DataFrame, folds: int = 5) -> DataFrame:
    """Add ``fold``: per class, fold sizes differ by at most one (cuts at j*n/folds)."""
    counts = _class_counts(df)
    cuts = counts.select("class", F.explode(F.sequence(F.lit(1), F.lit(folds - 1))).alias("j"), "n") \
        .select("class", F.floor(F.col("j") * F.col("n") / F.lit(folds)).cast("long").alias("cut"))
    return assign_segments(df, ["class"], cuts, ROW_RANDOM, ROW_KEY, "fold")


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 5,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Every flow assigned to one of five folds, stratified by class."""
    df, cols = _with_class(spark, data_dir, seed)
    return fold_rows(df, folds).select(*cols, "class", "fold")
