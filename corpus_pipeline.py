"""Documents made ready for training: five stages, each written as a table and read again by the next.

A stage is a function of (spark, docs, tables), where ``tables`` is the folder
of the other tables (``labels``, ``benchmark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import decontamination, mixing, sharding, similarity_join, toxicity
from tidepool.session import read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    model = toxicity.train(docs, read_table(spark, tables, "labels"))
    return docs.filter(toxicity.toxicity_score("text", model) < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return similarity_join.one_of_each(docs, run_dir(spark, "similar"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold benchmark questions."""
    return decontamination.without_leaks(docs, read_table(spark, tables, "benchmark"), run_dir(spark, "leaks"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat documents until languages have their target shares of tokens."""
    return mixing.mixed(docs, docs.select("text", F.col("lang").alias("domain")), mixing.TARGETS, run_dir(spark, "mixture"))


def shard_evenly(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Lay documents out in shards of equal bytes."""
    return sharding.reshard(docs, sharding.by_source(), run_dir(spark, "shards"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("sharding", shard_evenly),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``."""
    docs, folder = read_table(spark, tables, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
