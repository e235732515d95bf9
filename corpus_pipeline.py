"""Turn a table of documents into training shards.

Each stage takes the session, the documents that the stage before kept, and the folder of
the other tables.  `run` writes a stage's result as Parquet before the next one reads it,
so an interrupted run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm import decontamination, mixing, near_duplicates, quality_classifier, sharding
from rivulet.llm.storage import Scratch

SHARDS = 16


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn what good texts are from the labelled documents, and keep those that look good."""
    model = quality_classifier.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_classifier.accepted(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold an item of the benchmark."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target number of words."""
    return mixing.mixed_documents(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a shard and a place in it."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark_texts),
    ("source mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
