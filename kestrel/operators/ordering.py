"""Positions in a sort order, computed without a single-task window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one task. Here rows
are cut into buckets by ranges of a numeric order key, using approximate quantiles of the
key, and the bucket sizes (one count per bucket) give each bucket its offset. The quantiles
only affect how evenly the buckets are filled, never a result.

Two uses build on that:

- :func:`with_positions` numbers every row: each bucket numbers its own rows and adds its
  offset.
- :func:`blocks_at` cuts the order at given positions (:func:`contiguous_blocks` into k
  blocks of near-equal size, :func:`first_rows` after a limit). Only the rows where a block
  starts are located exactly, inside their buckets; every other row gets its block by
  comparing its key with the keys found there, so the rows are not shuffled.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_folder

# Target bucket size for numbering by ranges of the order key.
ROWS_PER_BUCKET = 2_000_000
# Smallest bucket worth a task of its own, and the most buckets ever used.
MIN_ROWS_PER_BUCKET = 50_000
MAX_BUCKETS = 100_000
# Largest key set numbered in one task (dictionaries and other small sorted sets).
SINGLE_TASK_LIMIT = 100_000


def _n_buckets(df: DataFrame, n: int, rows_per_bucket: int) -> int:
    parallelism = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = max(math.ceil(n / rows_per_bucket), min(parallelism, math.ceil(n / MIN_ROWS_PER_BUCKET)))
    return max(1, min(MAX_BUCKETS, wanted))


def _bucketed(df: DataFrame, order_col: str, n_buckets: int) -> DataFrame:
    """Adds ``_bucket``: the rank of the row's key range; equal keys share a bucket."""
    if n_buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.approxQuantile(order_col, probs, max(1e-4, 0.25 / n_buckets))
    splits = [-math.inf] + sorted({float(b) for b in bounds}) + [math.inf]
    keyed = df.withColumn("_key", F.col(order_col).cast("double"))
    return (
        Bucketizer(splits=splits, inputCol="_key", outputCol="_b").transform(keyed)
        .withColumn("_bucket", F.col("_b").cast("int"))
        .drop("_key", "_b")
    )


def _offsets(bucketed: DataFrame, bucket_col: str = "_bucket") -> list[tuple[int, int, int]]:
    """(bucket, rows in earlier buckets, rows in the bucket), one entry per bucket."""
    counts = sorted((r[bucket_col], r["count"]) for r in bucketed.groupBy(bucket_col).count().collect())
    out, total = [], 0
    for bucket, cnt in counts:
        out.append((bucket, total, cnt))
        total += cnt
    return out


def with_positions(
    df: DataFrame,
    order_col: str = "seq",
    pos_col: str = "pos",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    n_rows: int | None = None,
) -> tuple[DataFrame, int]:
    """Adds ``pos_col``, the 1-based position of each row in ascending ``order_col``.

    ``order_col`` must be numeric and not null. Rows that share an order value get
    consecutive positions in an arbitrary order among themselves. Returns the numbered rows
    and the row count.
    """
    n = df.count() if n_rows is None else n_rows
    bucketed = _bucketed(df, order_col, _n_buckets(df, n, rows_per_bucket))
    offsets = df.sparkSession.createDataFrame(
        [(b, off) for b, off, _ in _offsets(bucketed)], "_bucket int, _offset bigint")
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))
    numbered = (
        bucketed.withColumn("_local", local)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(pos_col, F.col("_offset") + F.col("_local"))
        .drop("_bucket", "_local", "_offset")
    )
    return numbered, n


def blocks_at(
    df: DataFrame,
    starts: list[int],
    order_col: str = "seq",
    block_col: str = "block",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    n_rows: int | None = None,
) -> DataFrame:
    """Adds ``block_col``: 1 plus the number of ``starts`` at or before the row's position.

    ``starts`` are 1-based positions in ascending ``order_col`` where a new block begins; the
    rows are not numbered. Each start is located inside its bucket, and every other row gets
    its block by comparing its key with the keys found there. Rows sharing an order value
    that straddle a start are split between the blocks as their positions say.
    ``order_col`` must be numeric and not null.
    """
    n = df.count() if n_rows is None else n_rows
    starts = sorted(p for p in starts if 1 < p <= n)
    if not starts:
        return df.withColumn(block_col, F.lit(1))
    bucketed = _bucketed(df, order_col, _n_buckets(df, n, rows_per_bucket))
    offsets = _offsets(bucketed)
    # The bucket holding each start, and the start's rank inside it.
    targets = {}
    for p in starts:
        for b, off, cnt in offsets:
            if off < p <= off + cnt:
                targets.setdefault(b, []).append(p - off)
                break
    wanted = F.lit(False)
    for b, ranks in targets.items():
        for r in ranks:
            wanted = wanted | ((F.col("_bucket") == b) & (F.col("_lo") <= r) & (F.col("_hi") >= r))
    in_targets = bucketed.filter(F.col("_bucket").isin(list(targets))).select("_bucket", order_col)
    ranked = in_targets.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)))
    runs = (
        ranked.groupBy("_bucket", order_col).agg(F.min("_rn").alias("_lo"), F.max("_rn").alias("_hi"))
        .filter(wanted).collect()
    )
    offset_of = {b: off for b, off, _ in offsets}
    # Order values where a block starts, with the number of rows before them.
    edges = sorted({(r[order_col], offset_of[r["_bucket"]] + r["_lo"] - 1) for r in runs})
    edge_values = [v for v, _ in edges]
    # The value at each start, once per start: a run of equal values may hold several.
    run_spans = [(offset_of[r["_bucket"]] + r["_lo"], offset_of[r["_bucket"]] + r["_hi"], r[order_col]) for r in runs]
    start_values = [next(v for lo, hi, v in run_spans if lo <= p <= hi) for p in starts]
    key = F.col(order_col)
    later_starts = sum((F.when(key > v, 1).otherwise(0) for v in start_values), F.lit(0))
    plain = df.filter(~key.isin(edge_values)).withColumn(block_col, (F.lit(1) + later_starts).cast("int"))
    key_type = df.schema[order_col].dataType.simpleString()
    before = df.sparkSession.createDataFrame(edges, f"{order_col} {key_type}, _before bigint")
    pos = F.col("_before") + F.row_number().over(Window.partitionBy(order_col).orderBy(order_col))
    starts_passed = sum((F.when(pos >= p, 1).otherwise(0) for p in starts), F.lit(0))
    edge_rows = (
        df.filter(key.isin(edge_values)).join(F.broadcast(before), order_col)
        .withColumn(block_col, (F.lit(1) + starts_passed).cast("int"))
        .drop("_before")
    )
    return plain.unionByName(edge_rows)


def contiguous_blocks(
    df: DataFrame,
    k: int,
    order_col: str = "seq",
    block_col: str = "block",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> tuple[DataFrame, int]:
    """Adds ``block_col`` 1..k: block = floor((pos - 1) * k / n) + 1 for the row's position pos.

    Returns the rows and their count. See :func:`blocks_at`.
    """
    n = df.count()
    starts = [math.ceil(j * n / k) + 1 for j in range(1, k)]
    return blocks_at(df, starts, order_col, block_col, rows_per_bucket, n_rows=n), n


def first_rows(df: DataFrame, limit: int, order_col: str = "seq", flag_col: str = "first",
               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``flag_col``: true for the first ``limit`` rows in ascending ``order_col``."""
    blocked = blocks_at(df, [limit + 1], order_col, "_blk", rows_per_bucket)
    return blocked.withColumn(flag_col, F.col("_blk") == 1).drop("_blk")


def dense_index(df: DataFrame, key_col: str, index_col: str, single_task_limit: int = SINGLE_TASK_LIMIT) -> DataFrame:
    """Distinct values of ``key_col`` numbered 0, 1, ... in ascending order.

    Strings compare by code point. A key set of up to ``single_task_limit`` values is
    numbered in one task; a larger one is range-partitioned, counted per range and numbered
    per range with offsets.
    """
    keys = df.select(key_col).distinct()
    n = keys.count()
    if n <= single_task_limit:
        return keys.select(
            key_col, (F.row_number().over(Window.orderBy(key_col)) - 1).cast("int").alias(index_col)
        )
    n_ranges = max(2, math.ceil(n / ROWS_PER_BUCKET))
    # Written once to the shared checkpoint folder, so that the counts and the numbering see
    # the same range assignment even when a task is rerun.
    shared_folder(df.sparkSession)
    ranged = keys.repartitionByRange(n_ranges, key_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    offsets = df.sparkSession.createDataFrame(
        [(b, off) for b, off, _ in _offsets(ranged, "_range")], "_range int, _offset bigint")
    local = F.row_number().over(Window.partitionBy("_range").orderBy(key_col))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_range")
        .select(key_col, (F.col("_offset") + F.col("_local") - 1).cast("int").alias(index_col))
    )
