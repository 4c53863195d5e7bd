"""From raw documents to training shards, one stored stage after another.

Each stage takes ``(spark, docs, data_dir)``; its result is written as Parquet
and read back as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polarframe.llm.decontaminate import drop_leaking_documents
from polarframe.llm.mixing import keep_mixed_documents
from polarframe.llm.quality import keep_good_documents
from polarframe.llm.sharding import assign_shards
from polarframe.llm.simhash import keep_one_of_each_group
from polarframe.session import materialize, read_table, run_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the weighted quality rules."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_leaking_documents(docs, read_table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which no source, language or topic dominates."""
    return keep_mixed_documents(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the shard each belongs to."""
    return assign_shards(docs, capacity=SHARD_BYTES)


# Text bytes that a shard holds.
SHARD_BYTES = 64 << 20

STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
