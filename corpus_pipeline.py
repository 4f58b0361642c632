"""The corpus from raw documents to packed training batches, in stages.

Every stage takes the documents its predecessor kept and returns those it keeps, with the
columns of the ``documents`` table; the last returns batches.  Stages are written as Parquet
in between, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import benchmark_overlap, jobs, length_buckets, near_copies, personal_data, quality_rules
from pitwall.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    rules = quality_rules.fit_rules(docs, jobs.read_table(spark, sf_dir, "labels"))
    return quality_rules.judged(docs, rules)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every class of near copies."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage."""
    return benchmark_overlap.without_benchmark(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    return personal_data.without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the tokens of the documents into padded batches."""
    return length_buckets.packed_batches(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_overlap", drop_benchmark_documents),
    ("personal_data", mask_personal_data),
    ("length_buckets", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed batches."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
