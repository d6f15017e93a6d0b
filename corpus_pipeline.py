"""The corpus pipeline: from raw documents to shards of clean, mixed training text.

Each stage takes the documents that the one before it kept and returns those that it keeps. The last one
adds each document's shard and its slot there. Stages meet in Parquet tables, so a run survives
lost executors and each stage starts from what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkpi.llm import benchmark_leaks, form_outliers, mixture, shard_ring, shingle_join
from ledgerkpi.llm.tables import read, stored

SHARDS = 16
MIXTURE_SEED = 7


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the length and repetition limits or look unlike their peers."""
    return form_outliers.keep_usual(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    return shingle_join.keep_one_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return benchmark_leaks.drop_leaked(docs, read(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents so that domains and languages get their weights, each document once at most."""
    return mixture.take(docs, mixture.corpus_levels(), mixture.WEIGHTS, mixture.SHARE, MIXTURE_SEED)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the documents to shards of equal row counts."""
    return shard_ring.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark decontamination", decontaminate),
    ("source mixture", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``: the sharded corpus."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
