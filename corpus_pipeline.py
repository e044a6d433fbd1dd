"""Prepare a document corpus for training: leave out toxic documents, keep one
of each group of near-duplicates, cut repeated passages, leave out documents
that hold benchmark items, and repeat or drop documents so that the sources
reach their target sizes.

Each stage takes the session, the documents that the stage before kept, and
the tables folder (for labels and the benchmark), and returns documents with
the same columns. :func:`run` writes every stage's result to the cluster's
shared folder before the next one starts, so a failure costs one stage.

Documents without text pass every stage but the mix, which goes by size. Rows
that repeat both id and text are one document. Tables may be empty and may have
any further columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm import decontamination, mixing, near_duplicates, substring_dedup, toxicity
from mizan.session import shared_dir

ROW = "_row_key"
CUT = "_text_without_repeats"


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key that equal (id, text) pairs share."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold, learned from all labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = toxicity.learn_toxicity(toxicity.sample_labelled(documents, labels, F.lit(True)))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id
    (documents without one come last), then by a hash of its text if ids repeat."""
    classes = near_duplicates.near_duplicate_classes(docs)
    lone = F.when(F.col("class_key").isNull(), F.col("row_key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = classes.groupBy("class_key", lone.alias("lone")).agg(first.alias(ROW)).select(ROW).distinct()
    return _keyed(docs).join(kept, ROW).dropDuplicates([ROW]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur more than once; others keep their text as it is."""
    cut = substring_dedup.remove_repeats(docs).where("n_removed > 0")
    cut = cut.select(F.col("row_key").alias(ROW), F.col("kept_text").alias(CUT)).dropDuplicates([ROW])
    changed = _keyed(docs).join(cut, ROW, "left").withColumn("text", F.coalesce(CUT, "text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col(CUT).isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        changed = changed.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _keyed(docs).join(leaks.select(F.col("row_key").alias(ROW)).distinct(), ROW, "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it, with the number in
    ``copy``, which replaces a column of that name."""
    mixed = mixing.mix_sources(docs).groupBy(F.col("row_key").alias(ROW)).agg(F.max("copies").alias("_copies"))
    return (_keyed(docs).join(mixed, ROW).where("_copies > 0")
            .select(*[c for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("copy")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
