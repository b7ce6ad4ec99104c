"""Removal of repeated passages against a plain version."""

import random

from kestrel.llm import passages
from tests.llm.plain import words


def plain(rows, k=13):
    """doc_id -> (words, words left), by a dictionary of all windows."""
    texts, least = {d: words(t, lower=False) for d, t in rows}, {}
    for d, w in texts.items():
        for i in range(len(w) - k + 1):
            key = tuple(w[i : i + k])
            least[key] = min(d, least.get(key, d))
    out = {}
    for d, w in texts.items():
        gone = {j for i in range(len(w) - k + 1) if least[tuple(w[i : i + k])] < d for j in range(i, i + k)}
        out[d] = (len(w), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def made_up_rows(rng):
    # Random words with shared passages, copies, doubled and odd white space, and odd rows.
    shared, rows = [[f"p{rng.randrange(500)}" for _ in range(rng.choice([12, 13, 14, 40]))] for _ in range(12)], []
    for d in range(150):
        w = [f"ü{rng.randrange(2000)}" for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            i = rng.randrange(len(w) + 1)
            w[i:i] = rng.choice(shared)
        rows.append((d * 7 - 100, rng.choice([" ", "  ", "\n"]).join(w)))
    rows += [(5000 + i, rows[i][1]) for i in range(20)]
    return [*rows, (9000, None), (9001, ""), (9002, " \t "), (9003, "same " * 3000), (9004, "same " * 14)]


def test_left_over_words_equal_a_plain_version(spark, monkeypatch):
    rows = made_up_rows(random.Random(8))
    random.Random(9).shuffle(rows)
    docs = spark.createDataFrame([(t, d, 1) for d, t in rows], "text string, doc_id long, bucket int").repartition(5)
    got = {r.doc_id: (r.n_words, r.text) for r in passages.without_repeats(docs).collect()}
    want = plain(rows)
    assert got == want
    assert all(r.n_removed >= 0 for r in passages.without_repeats(docs).collect())


def test_no_documents_and_null_ids(spark):
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = " ".join(map(str, range(20)))
    got = passages.without_repeats(spark.createDataFrame([(None, text), (1, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 20), (1, 0)]
