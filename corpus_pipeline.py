"""From raw documents to the shards of a training corpus, one stored table after another.

Each stage takes (spark, docs, data_dir), works on all that the stage before kept and returns the
documents in their own columns; the last one adds each document's shard and its place there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import benchmark_items, mixing, near_duplicates, shards, toxicity
from kestrel.llm.storage import stored
from kestrel.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, toxicity.labelled_texts(spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by four fifths of their runs of words."""
    return near_duplicates.one_of_each_group(docs, min_percent=80)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return benchmark_items.without_items(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words."""
    return mixing.mixed_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document a shard of equal size and its place there."""
    return shards.balanced_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written to the shared folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
