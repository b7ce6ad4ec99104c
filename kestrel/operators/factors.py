"""Scoring with factor tables: dot-product predictions and exact top-k lists.

A factor table has one row per id: ``id bigint, features array<float|double>``. The
prediction for a (user, film) pair is the dot product of their two vectors, unclipped.

Top-k lists are exact. Each side is cut into blocks of a bounded number of ids, and a vectorised
task multiplies two blocks tile by tile and keeps only the k best candidates per query (best score
first, lowest id on ties). A final per-query ``row_number`` merges the block winners. No step emits
all pairs or gathers more than one block per side in a task.

A dot product is at most the product of both lengths. Candidates are therefore blocked by length:
the longest come first, and what a query finds there tells how long a vector must be to enter its
list. Blocks of shorter ones are skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_folder

# Ids per block in the top-k search. Every block travels to all blocks it is multiplied with, so large
# ones keep the shuffle small; a task holds one of each side.
BLOCK_SIZE = 262_144
# Products held at once in a task.
TILE_QUERIES = 256
TILE_CANDIDATES = 2048
# Query blocks for each core, and the queries that are worth a block of their own.
BLOCKS_PER_CORE = 2
LEAST_QUERIES = 2048
# Lengths are told apart in steps of a twelfth power of two, down to 1/32 of the longest.
STEPS = 12
LAST_STEP = 60
# Share by which a bound is raised, so that rounding never hides a candidate.
SLACK = 1e-6


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays, as a double."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, v: s + v)


def predict_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                  how: str = "inner", prediction_col: str = "prediction") -> DataFrame:
    """Adds ``prediction_col`` to (user_id, item_id) rows from the two factor tables.

    With ``how='inner'`` pairs with a cold side are dropped; with ``how='left'`` they stay
    with a null prediction.
    """
    uf = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("_if"))
    joined = pairs.join(uf, "user_id", how).join(itf, "item_id", how)
    return joined.withColumn(prediction_col, dot(F.col("_uf"), F.col("_if"))).drop("_uf", "_if")


@dataclass
class Tiers:
    """Candidates in blocks, longest vectors first.

    ``table`` has id, features and block; tier t has the blocks from ``starts[t]`` to ``starts[t + 1] - 1``
    and no vector longer than ``longest[t]``.
    """

    table: DataFrame
    starts: list[int]
    longest: list[float]


def length(features: Column) -> Column:
    return F.sqrt(dot(features, features))


def by_length(candidates: DataFrame, block_size: int = BLOCK_SIZE) -> Tiers:
    """Cuts candidates into tiers of one block at least and blocks of about ``block_size`` ids."""
    measured = candidates.select("id", "features", length(F.col("features")).alias("_length"))
    longest = measured.agg(F.max("_length")).first()[0] or 0.0
    step = F.least(F.lit(LAST_STEP), F.floor(-STEPS * F.log2(F.col("_length") / F.lit(longest)) + SLACK)).cast("int") if longest else F.lit(0)
    stepped = measured.withColumn("_step", F.coalesce(step, F.lit(LAST_STEP)))
    counts = sorted((r["_step"], r["count"]) for r in stepped.groupBy("_step").count().collect())  # at most LAST_STEP + 1
    tiers: list[list[int]] = []  # first step, last step, ids
    for s, n in counts:
        if tiers and tiers[-1][2] < block_size:
            tiers[-1][1:] = [s, tiers[-1][2] + n]
        else:
            tiers.append([s, s, n])
    starts, block = [0], F.lit(None)
    for first, last, n in tiers:
        n_blocks = max(1, math.ceil(n / block_size))
        block = F.when(F.col("_step").between(first, last), starts[-1] + F.pmod(F.xxhash64(F.col("id").cast("bigint")), F.lit(n_blocks))).otherwise(block)
        starts.append(starts[-1] + n_blocks)
    return Tiers(stepped.select("id", "features", block.cast("int").alias("block")), starts,
                 [longest * 2.0 ** (-first / STEPS) * (1 + SLACK) for first, _, _ in tiers])


def still_open(queries: DataFrame, found: DataFrame, k: int, tiers: Tiers) -> DataFrame:
    """id, features, last: queries whose lists may change beyond the first tier, and the last tier that can.

    ``found`` are the winners of the first tier (query_id, score). A query without ``k`` of them, or with a
    negative one among them, has to see everything.
    """
    worst = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("_n"), F.min("score").alias("_worst"))
    needed = F.when((F.col("_n") >= k) & (F.col("_worst") > 0), F.col("_worst") / length(F.col("features"))).otherwise(0.0)
    last = F.size(F.filter(F.array(*map(F.lit, tiers.longest)), lambda most: most >= F.col("_needed"))) - 1
    return queries.join(worst, "id", "left").withColumn("_needed", needed).select("id", "features", last.alias("last")).filter("last > 0")


def _hashed(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.col("id").cast("bigint")), F.lit(n_blocks)).cast("int")


def _matrix(features: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column as rows of doubles."""
    vectors = features.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Vectors as floats and their lengths, both as a share of the longest, and its length."""
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    longest = float(lengths.max(initial=0.0)) or 1.0
    return (vectors / longest).astype(np.float32), lengths / longest, longest


def _k_first(row: np.ndarray, cand: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of each row, best first, lowest id on ties."""
    order = np.lexsort((ids[cand], -score, row))
    row, cand, score = row[order], cand[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], cand[kept], score[kept]


def best_of_blocks(q_ids: np.ndarray, queries: np.ndarray, c_ids: np.ndarray, candidates: np.ndarray, k: int,
                   excluded: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of the ``k`` best candidates for each query of two blocks.

    Products are formed a small tile at a time, as floats. Only those that may enter a list, allowing
    for rounding, are computed again as doubles. Candidates come longest first, so that a query is done
    when no later one is long enough.
    """
    by_length = np.argsort(-np.einsum("ij,ij->i", candidates, candidates), kind="stable")
    c_ids, candidates = c_ids[by_length], candidates[by_length]
    q32, q_len, q_most = _scaled(queries)
    c32, c_len, c_most = _scaled(candidates)
    rounding = (queries.shape[1] + 4) * 2.0**-23
    n_tiles = -(-len(c_ids) // TILE_CANDIDATES)
    if excluded is not None:
        q_order, c_order = np.argsort(q_ids), np.argsort(c_ids)
        x_q, x_c = (order[np.searchsorted(ids, wanted, sorter=order)]
                    for ids, order, wanted in ((q_ids, q_order, excluded[0]), (c_ids, c_order, excluded[1])))
        x_tile = x_q // TILE_QUERIES * n_tiles + x_c // TILE_CANDIDATES
        order = np.argsort(x_tile, kind="stable")
        x_q, x_c, x_tile = x_q[order], x_c[order], x_tile[order]
    products, enough = (np.empty(TILE_QUERIES * TILE_CANDIDATES, kind) for kind in (np.float32, bool))
    out = []
    for begin in range(0, len(q_ids), TILE_QUERIES):
        own32, own_len = q32[begin : begin + TILE_QUERIES], q_len[begin : begin + TILE_QUERIES]
        worst = np.full(len(own32), -np.inf)  # of each full list, as a share of the longest possible product
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        found, n_found = [best], 0
        for tile in range(n_tiles):
            first = tile * TILE_CANDIDATES
            most = own_len * c_len[first]
            live = np.flatnonzero(worst <= most * (1 + SLACK))
            if not len(live):
                break
            tile32 = c32[first : first + TILE_CANDIDATES]
            shape = len(live), len(tile32)
            scores = np.matmul(own32[live], tile32.T, out=products[: shape[0] * shape[1]].reshape(shape))
            if excluded is not None:
                number = begin // TILE_QUERIES * n_tiles + tile
                here = slice(*np.searchsorted(x_tile, [number, number + 1]))
                place = np.full(len(own32), -1)
                place[live] = np.arange(len(live))
                at = place[x_q[here] - begin]
                scores[at[at >= 0], x_c[here][at >= 0] - first] = -np.inf
            least = worst[live]
            unfilled = np.flatnonzero(least == -np.inf)
            if len(unfilled) and shape[1] > k:
                least[unfilled] = np.partition(scores[unfilled], -k, axis=1)[:, -k]
            least = np.maximum(least - rounding * most[live] - 1e-30, np.finfo(np.float32).min).astype(np.float32)
            hits = np.flatnonzero(np.greater_equal(scores, least[:, None], out=enough[: scores.size].reshape(shape)))
            row, cand = live[hits // shape[1]], hits % shape[1] + first
            found.append((row, cand, np.einsum("ij,ij->i", queries[begin + row], candidates[cand])))
            n_found += len(hits)
            if len(unfilled) or n_found >= k * len(own32):
                best = _k_first(*map(np.concatenate, zip(*found)), c_ids, k)
                found, n_found = [best], 0
                last = np.searchsorted(best[0], np.arange(len(own32))) + k - 1
                full = np.bincount(best[0], minlength=len(own32)) == k
                worst[full] = best[2][last[full]] / (q_most * c_most)
        row, cand, score = _k_first(*map(np.concatenate, zip(*found)), c_ids, k)
        out.append((q_ids[begin + row], c_ids[cand], score))
    return tuple(map(np.concatenate, zip(*out)))


def _pair_top_k(k: int):
    def run(queries: pa.Table, others: pa.Table) -> pa.Table:
        candidates = others.filter(pc.is_null(others["query_id"]))
        pairs = others.filter(pc.is_valid(others["query_id"]))
        excluded = (pairs["query_id"].to_numpy(), pairs["id"].to_numpy()) if len(pairs) else None
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(queries) and len(candidates):
            found = best_of_blocks(queries["id"].to_numpy(), _matrix(queries["features"]),
                                   candidates["id"].to_numpy(), _matrix(candidates["features"]), k, excluded)
        return pa.table(dict(zip(("query_id", "candidate_id", "score"), found)))
    return run


def _in_query_blocks(queries: DataFrame, n_blocks: int) -> DataFrame:
    return queries.withColumn("_qb", F.col("last") * n_blocks + _hashed(n_blocks))


def block_pairs(queries: DataFrame, tiers: Tiers, first: int, n_blocks: int) -> DataFrame:
    """_qb, _cb: the pairs of blocks to multiply.

    ``queries`` (id, features, last) meet the tiers from ``first`` to their own last one, in ``n_blocks``
    blocks for each last tier.
    """
    end = F.element_at(F.array(*map(F.lit, tiers.starts[1:])), F.col("last") + 1) - 1
    return _in_query_blocks(queries, n_blocks).select("_qb", "last").distinct().select(
        "_qb", F.explode(F.sequence(F.lit(tiers.starts[first]), end)).alias("_cb"))


def with_excluded(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of candidates, followed by the excluded pairs, which have a ``query_id``.

    Pairs have an empty vector instead of none: handing rows to Python takes a time that grows with the
    square of the number of missing arrays in a row.
    """
    return candidates.unionByName(known.select(
        "_qb", "_cb", F.col("candidate_id").alias("id"), F.array().cast(candidates.schema["features"].dataType).alias("features"),
        F.col("query_id").cast("bigint")))


def _pair_winners(queries: DataFrame, tiers: Tiers, first: int, n_blocks: int, k: int, excluded: DataFrame | None) -> DataFrame:
    """query_id, candidate_id, score: the ``k`` best of every pair of blocks for each of its queries.

    Both blocks of a pair meet in one task; so do the excluded pairs of ids between them.
    """
    # New names for the same columns, as queries and candidates may be one table.
    spread = _in_query_blocks(queries, n_blocks).select(F.col("id").cast("bigint").alias("id"), F.col("features").alias("features"), "_qb")
    own = tiers.table.select(F.col("id").cast("bigint").alias("id"), F.col("features").alias("features"), F.col("block").alias("_cb"))
    pairs = F.broadcast(block_pairs(queries, tiers, first, n_blocks))  # a few numbers for each pair of large blocks
    right = own.join(pairs, "_cb").select("_qb", "_cb", "id", "features", F.lit(None).cast("bigint").alias("query_id"))
    if excluded is not None:
        known = excluded.join(spread.select(F.col("id").alias("query_id"), "_qb"), "query_id").join(
            own.select(F.col("id").alias("candidate_id"), "_cb"), "candidate_id").join(pairs, ["_qb", "_cb"], "left_semi")
        right = with_excluded(right, known)
    return spread.join(pairs, "_qb").groupBy("_qb", "_cb").cogroup(right.groupBy("_qb", "_cb")).applyInArrow(
        _pair_top_k(k), "query_id bigint, candidate_id bigint, score double")


def top_k_by_dot(queries: DataFrame, candidates: DataFrame, k: int, block_size: int = BLOCK_SIZE,
                 n_queries: int | None = None, excluded: DataFrame | None = None) -> DataFrame:
    """For every query id, the ``k`` candidates with the highest dot product.

    Both inputs are factor tables (id, features). Output: query_id, rank (1-based),
    candidate_id, score, ordered by score descending then candidate id ascending. Pairs in
    ``excluded`` (query_id, candidate_id; distinct) are left out.
    """
    spark = queries.sparkSession
    n = queries.count() if n_queries is None else n_queries
    # Enough blocks for all cores, as long as each has work for a while.
    n_blocks = max(math.ceil(n / block_size), min(BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism, math.ceil(n / LEAST_QUERIES)))
    tiers = by_length(candidates, block_size)
    if n_blocks == 0 or not tiers.longest:
        return spark.createDataFrame([], "query_id bigint, rank int, candidate_id bigint, score double")
    queries = queries.select("id", "features")
    winners = _pair_winners(queries.withColumn("last", F.lit(0)), tiers, 0, n_blocks, k, excluded)
    if len(tiers.longest) > 1:
        shared_folder(spark)
        winners = _best(winners, k).select("query_id", "candidate_id", "score").checkpoint()
        winners = winners.unionByName(_pair_winners(still_open(queries, winners, k, tiers), tiers, 1, n_blocks, k, excluded))
    return _best(winners, k)


def _best(winners: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("candidate_id").asc())
    return (
        winners.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int"), "candidate_id", "score")
    )
