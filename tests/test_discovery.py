"""Current ratings, the audience report, unseen and similar films, and their evaluation."""

import numpy as np

from kestrel.operators.factors import top_k_by_dot
from kestrel.plans import  page_jobs


def test_top_k_leaves_out_excluded_pairs(spark):
    rng = np.random.default_rng(4)
    # Made-up vectors of small integers, so that scores tie.
    q, c = rng.integers(-2, 3, (30, 3)), rng.integers(-2, 3, (25, 3))
    seen = {(int(a), int(b)) for a, b in zip(rng.integers(0, 32, 400), rng.integers(0, 27, 400))} | {(3, b) for b in range(25)}
    tables = [spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(m)], "id long, features array<double>") for m in (q, c)]
    got = top_k_by_dot(*tables, 4, block_size=8, excluded=spark.createDataFrame(list(seen), "query_id long, candidate_id long"))
    want = {(i, rank + 1, j) for i in range(30) for rank, j in enumerate(
        sorted((j for j in range(25) if (i, j) not in seen), key=lambda j: (-int(q[i] @ c[j]), j))[:4])}
    assert {(r.query_id, r.rank, r.candidate_id) for r in got.collect()} == want


def test_tree_importance_covers_every_split(spark, sf001, scratch):
    rows = page_jobs.tree_feature_importance(spark, sf001).collect()
    tree = page_jobs.tree_fit(spark, sf001, scratch).first()
    assert len(rows) == 23 and sum(r.n_splits for r in rows) == (tree.num_nodes - 1) // 2
    assert abs(sum(r.importance for r in rows) - 1) < 1e-9 and all(r.importance == 0 for r in rows if not r.n_splits)
