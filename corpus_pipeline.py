"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the documents that the one before it kept, stored as Parquet, and
returns documents with the same columns; the last adds each document's shard and
slot. ``tables_dir`` holds the tables that stages look up: ``labels`` to fit the
quality classifier and ``benchmark`` with the passages to keep out.

Stages, and what they do with unusual rows:

* quality: documents that the classifier rejects go; a text that is NULL or empty
  is judged like any other.
* near_duplicates: of each group of near duplicates the smallest id stays; rows
  without an id all stay.
* decontamination: documents with too many words from benchmark items go.
* mixing: sources weigh 1, 2 and 3 in turn; documents come as often as the mix
  takes them, a part of a copy being rounded up or down by a seeded draw; one
  without words is left out.
* sharding: rows with equal ids share a shard.

An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from questline.llm import decontamination, mixing, quality, sharding, simhash
from questline.session import new_run_path
from questline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.good_documents(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs, shingle_words=simhash.SHINGLE_WORDS, max_bits=simhash.MAX_BITS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.clean_documents(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.take_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return sharding.assign_shards(docs, "doc_id", sharding.SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared documents with their shard and slot; every stage's result is stored on the way."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_run_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
