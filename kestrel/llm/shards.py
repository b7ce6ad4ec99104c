"""Shards of equal size by histogram sort.

Documents are ordered by a hash of their text, so every shard is a fair mix and copies of a text
stay together. Exact byte counts between candidate boundaries are refined until no range of keys
is heavier than the tolerance; shards then begin where a range begins, and the rows are exchanged
once, each to its range. Nothing is sorted across shards, and no shard passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kestrel.llm.ranges import half, weigh_ranges
from kestrel.llm.storage import stored
from kestrel.session import table_path

SHARDS = 8
#: How far a shard may be from the mean size, as a share of it.
TOLERANCE = 0.005
#: Rows and bytes that one task numbers at most.
TASK_ROWS = 200_000
TASK_BYTES = 256 << 20


def balanced_shards(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` (doc_id, text and any others) with ``shard`` from 0 and ``slot`` from 0 in each shard.

    A document weighs the UTF-8 bytes of its text plus 1; a null text has none. Shards differ from
    the mean by ``tolerance`` of it, or by the size of one document where that is more. Copies of a
    text are neighbours, and are split over shards only where a shard ends among them. Columns
    already named shard or slot are replaced. Rows that are equal in all columns get slots of their
    own; a null doc_id sorts before all others.
    """
    others = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    major, minor = half(F.xxhash64(F.coalesce(F.col("text"), F.lit("")))), half(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    measured = stored(docs.select(major.alias("major"), minor.alias("minor"), size.alias("size")), "sizes")
    rows, total = measured.agg(F.count("*"), F.sum("size")).first()
    limit = max(1.0, (total or 0) * tolerance / shards)
    ranges = weigh_ranges(measured, min(TASK_ROWS, max(1.0, rows * tolerance / shards)), min(TASK_BYTES, limit))

    in_order = Window.orderBy("low_major", "low_minor")
    middle = F.sum("bytes").over(in_order) - F.col("bytes") / 2
    in_shard = Window.partitionBy("shard").orderBy("low_major", "low_minor")
    starts = stored(
        ranges.table.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(total or 1))).cast("int"))
        .select("range_id", "shard", (F.sum("rows").over(in_shard) - F.col("rows")).alias("start")),
        "starts",
    )
    row = F.struct(*(F.col(f"`{c}`") for c in others)).alias("row")
    in_range = Window.partitionBy("range_id").orderBy("major", "minor", "row.doc_id")
    return (
        ranges.place(docs.select(row, major.alias("major"), minor.alias("minor")))
        .join(starts, "range_id")
        .withColumn("slot", F.col("start") + F.row_number().over(in_range) - 1)
        .select("row.*", "shard", "slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size that is balanced."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return balanced_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
