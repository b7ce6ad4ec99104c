"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

import pytest

from kestrel.llm.components import connected_components
from kestrel.llm.near_duplicates import _likely_among, near_duplicates, one_of_each_group
from tests.llm.plain import shingles


def brute_force(rows, percent=85):
    """doc_id -> (set size, smallest reachable doc_id), by comparing every pair."""
    sets = {d: shingles(t) for d, t in rows}
    root = {d: d for d in sets}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {d: (len(sets[d]), top(d)) for d in ids}


def edited(rng, words, share):
    return [w if rng.random() > share else f"w{rng.randrange(9999)}" for w in words]


def test_groups_equal_brute_force(spark):
    # Made-up texts: random words, near copies at several distances, exact copies, odd rows.
    rng, rows = random.Random(5), []
    for base in range(40):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 30, 200]))]
        for share in (0, 0, 0.005, 0.01, 0.02, 0.05):
            rows.append((len(rows), " ".join(edited(rng, words, share))))
    n = len(rows)
    rows += [(n, None), (n + 1, ""), (n + 2, " \t\n"), (n + 3, "One two"), (n + 4, "one\ttwo "), (n + 5, "x " * 5000)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(d, t, "extra", 1) for d, t in rows], "doc_id long, text string, node string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_crowded_nodes_are_branched_and_blocked(spark, monkeypatch):
    from kestrel.llm import near_duplicates as module

    monkeypatch.setattr(module, "NODE_LIMIT", 6)
    rng = random.Random(6)
    words = [f"w{rng.randrange(3000)}" for _ in range(300)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(60)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_thousands_of_edited_copies_join_their_original(spark):
    # Made-up copies with five other words each: 0.853 like the original, but only 0.74 like each other.
    rng = random.Random(8)
    words, rows = [f"w{i}" for i in range(320)], [(0, " ".join(f"w{i}" for i in range(320)))]
    for copy in range(1, 3001):
        own = list(words)
        for k, at in enumerate(rng.sample(range(5, 315, 5), 5)):
            own[at] = f"c{copy}-{k}"
        rows.append((copy, " ".join(own)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in got if r.component_id != 0] == []


def test_one_document_of_each_group_stays_with_its_columns(spark):
    rows = [(3, "a b c d e f", "s"), (1, "A b c d e f", "t"), (2, None, None), (4, "other words in this text here", "u")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (None, "alone in this text of words")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id or -1, r.kept) for r in got) == [
        ("5", 5, True), ("5", 5, True), ("None", -1, True), ("None", 5, False)
    ]


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("n", [2, 17, 64])
def test_components_of_a_path(spark, n):
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(100, 100 + n)], "a long, b long")
    got = {r.id: r.root for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(n + 1)}, 100: 100, 100 + n: 100}


def test_masks_keep_every_near_text_and_few_others(spark):
    texts = spark.range(4000).selectExpr("id AS point", "'text ' || id AS text")
    near = spark.range(0, 4000, 10).selectExpr("id % 7 AS node", "id AS point")
    kept = _likely_among(texts, near).collect()
    assert {r["point"] for r in kept} >= set(range(0, 4000, 10)) and len(kept) < 800
    assert all(r["text"] == f"text {r['point']}" for r in kept) and len({r["point"] for r in kept}) == len(kept)
