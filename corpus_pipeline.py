"""Turn raw documents into a training corpus: rate, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, data_dir), where data_dir holds the tables of
labels and benchmark items, and returns the documents it keeps; the last one
returns their shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm import leaks, mixing, near_copies, quality, sharding
from shelfwatch.llm.tables import documents, saved


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_copies.without_copies(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shard and slot of every document of the mix."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("near copies", one_of_each),
    ("benchmark leaks", free_of_benchmarks),
    ("source mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
