import numpy as np
from pyspark.sql import functions as F

from kestrel.operators.factors import best_of_blocks, block_pairs, by_length, predict_pairs, still_open, top_k_by_dot, with_excluded


def _factors(spark, n, seed, quantised=True):
    rng = np.random.default_rng(seed)
    vals = rng.integers(-4, 5, size=(n, 3)) / 4 if quantised else rng.normal(size=(n, 3))
    return spark.createDataFrame([(i * 3 + 1, [float(x) for x in v]) for i, v in enumerate(vals)],
                                 "id long, features array<double>"), {i * 3 + 1: v for i, v in enumerate(vals)}


def test_top_k_equals_brute_force_across_blocks(spark):
    q, qv = _factors(spark, 37, 1)
    c, cv = _factors(spark, 101, 2)
    got = {}
    for r in top_k_by_dot(q, c, 5, block_size=16).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["candidate_id"], r["score"]))
    assert set(got) == set(qv)
    for qid, v in qv.items():
        scored = sorted(((-float(np.dot(v, w)), cid) for cid, w in cv.items()))[:5]
        assert [(cid, -s) for s, cid in scored] == [(cid, s) for _, cid, s in sorted(got[qid])]


def test_top_k_with_fewer_candidates_than_k(spark):
    q, _ = _factors(spark, 3, 3)
    c, _ = _factors(spark, 2, 4)
    out = top_k_by_dot(q, c, 10, block_size=1)
    assert out.groupBy("query_id").count().filter("count != 2").count() == 0


def test_predict_pairs_drops_cold_sides(spark):
    uf = spark.createDataFrame([(1, [1.0, 2.0])], "id long, features array<double>")
    itf = spark.createDataFrame([(5, [0.5, 0.25])], "id long, features array<double>")
    pairs = spark.createDataFrame([(1, 5), (1, 6), (2, 5)], "user_id long, item_id long")
    assert [tuple(r) for r in predict_pairs(pairs, uf, itf).collect()] == [(5, 1, 1.0)]
    assert predict_pairs(pairs, uf, itf, "left").filter("prediction is null").count() == 2


def _plain_top(queries, candidates, k, without=()):
    return {q: [c for _, c in sorted((-float(np.dot(v, w)), c) for c, w in candidates.items() if (q, c) not in without)[:k]]
            for q, v in queries.items()}


def _lists(found):
    lists = {}
    for r in found.collect():
        lists.setdefault(r["query_id"], {})[r["rank"]] = r["candidate_id"]
    return {q: [own[i] for i in sorted(own)] for q, own in lists.items()}


def test_blocks_of_short_vectors_are_skipped_and_lists_stay_exact(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=4) * 2.0 ** (-(i % 80) / 10) for i in range(800)}
    vectors[3] = np.zeros(4)
    candidates = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "id long, features array<double>")
    # One query without direction, and one that all candidates but a few point away from.
    wanted = {i: rng.normal(size=4) for i in range(60)} | {60: np.zeros(4)}
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in wanted.items()], "id long, features array<double>")
    tiers = by_length(candidates, 32)
    everything = block_pairs(queries.withColumn("last", F.lit(len(tiers.longest) - 1)), tiers, 0, 2).count()
    first = block_pairs(queries.withColumn("last", F.lit(0)), tiers, 0, 2).count()
    best = top_k_by_dot(queries, candidates, 5, 32)
    top = by_length(candidates, 32).table.filter(f"block < {tiers.starts[1]}")
    winners = top_k_by_dot(queries, top.select("id", "features"), 5, 1000)
    rest = block_pairs(still_open(queries.filter("id < 60"), winners, 5, tiers), tiers, 1, 2).count()
    assert first + rest < 0.8 * everything
    assert _lists(best) == _plain_top(wanted, vectors, 5)


def test_excluded_pairs_are_left_out_in_every_tier(spark):
    rng = np.random.default_rng(6)
    vectors = {i: rng.normal(size=3) / (1 + i % 9) for i in range(300)}
    wanted = {i: rng.normal(size=3) for i in range(40)}
    without = {(int(q), int(c)) for q, c in zip(rng.integers(0, 40, 4000), rng.integers(0, 300, 4000))}
    frame = lambda rows: spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "id long, features array<double>")
    excluded = spark.createDataFrame(sorted(without), "query_id long, candidate_id long")
    found = top_k_by_dot(frame(wanted), frame(vectors), 7, 16, excluded=excluded)
    assert _lists(found) == _plain_top(wanted, vectors, 7, without)


def test_excluded_pairs_have_no_missing_vectors(spark):
    candidates = spark.createDataFrame([(0, 0, 5, [1.0], None)], "_qb int, _cb int, id long, features array<double>, query_id long")
    known = spark.createDataFrame([(0, 0, 7, 5)], "_qb int, _cb int, query_id long, candidate_id long")
    rows = {r["query_id"]: (r["id"], r["features"]) for r in with_excluded(candidates, known).collect()}
    assert rows == {None: (5, [1.0]), 7: (5, [])}


def test_large_tables_are_cut_into_few_blocks(spark):
    # Every block travels to all blocks it is multiplied with.
    ids = spark.range(100_000).select("id", F.array(F.rand(1), F.rand(2)).alias("features"))
    tiers = by_length(ids)
    assert tiers.starts == [0, 1]
    assert block_pairs(ids.withColumn("last", F.lit(0)), tiers, 0, 4).count() == 4


def test_tiles_of_two_blocks_give_exact_lists():
    rng = np.random.default_rng(8)
    # Small integers, so that scores tie, over several tiles in both directions.
    q, c = rng.integers(-3, 4, (600, 4)).astype(float), rng.integers(-3, 4, (5000, 4)).astype(float)
    q_ids, c_ids = rng.permutation(600) + 7, rng.permutation(5000) + 11
    x = rng.integers(0, 600, 40_000), rng.integers(0, 5000, 40_000)
    found = best_of_blocks(q_ids, q, c_ids, c, 6, (q_ids[x[0]], c_ids[x[1]]))
    scores = q @ c.T
    scores[x] = -np.inf
    want = [(q_ids[i], c_ids[j], scores[i, j]) for i in range(600) for j in np.lexsort((c_ids, -scores[i]))[:6]]
    assert sorted(zip(*(v.tolist() for v in found))) == sorted(want)
