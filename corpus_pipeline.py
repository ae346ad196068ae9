"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, byte
strings that an earlier document has are cut, documents that contain benchmark
items go, and the rest is tokenised and packed.  ``STAGES`` lists the steps;
each takes (spark, docs, data folder) and all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm import decontamination, near_duplicates, packing, suffix_dedup, tokens, toxicity
from flowsentry.session import fresh_run_dir
from flowsentry.sources.tables import read_table

_ROW = "_row"


def _with_row(docs: DataFrame) -> DataFrame:
    """Name each row by its key and text, which also holds for null and repeated keys."""
    return docs.withColumn(_ROW, F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't call toxic."""
    model = toxicity.learn(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_texts(docs, model, into="_score").filter("_score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest key of each near-duplicate group; repeated rows count as duplicates."""
    rows = _with_row(docs)
    classes = near_duplicates.near_duplicate_classes(rows.select(_ROW, "text"), key=_ROW).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", _ROW))[_ROW]
    stays = rows.select(_ROW, "doc_id").join(classes, _ROW).groupBy("class_id").agg(first.alias(_ROW)).select(_ROW)
    return rows.join(stays, _ROW, "left_semi").dropDuplicates([_ROW]).select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the strings that an earlier one has; those with nothing left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = suffix_dedup.remove_repeats(docs.withColumn("_null", F.col("text").isNull()), carry=[*others, "_null"])
    whole = F.col("kept").cast("string")
    # a cut may split a character; its loose bytes go too
    tidy = F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit(""))
    cut = (kept.filter("n_removed < n_bytes OR n_bytes = 0")
           .withColumn("text", F.when(F.col("n_removed") > 0, tidy).when(~F.col("_null"), whole)))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = _with_row(docs)
    leaks = decontamination.find_leaks(rows.select(_ROW, "text"), read_table(spark, data_dir, "benchmark"), key=_ROW)
    return rows.join(leaks.select(_ROW).distinct(), _ROW, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return packing.pack_documents(docs, tokens.vocabulary_path(packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written and read again."""
    folder = fresh_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
