"""Reports over a stored table of documents against plain versions."""

import hashlib
import random

from kestrel.llm import benchmark_items, passages
from tests.llm.plain import words


def test_report_of_repeated_passages_equals_plain_version(spark, scratch):
    # Made-up texts that share a passage of 20 words, with odd rows.
    rng = random.Random(4)
    shared = [f"S{i}" for i in range(20)]
    rows = [(0, None), (1, ""), (2, "few words")]
    for d in range(3, 30):
        own = [f"w{rng.randrange(500)}" for _ in range(40)]
        own[d:d] = shared[: rng.choice([0, 12, 13, 20])]
        rows.append((d, "  ".join(own)))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")

    seen, want = set(), {}
    for d, text in rows:
        w = words(text, lower=False)
        windows = [tuple(w[i : i + 13]) for i in range(len(w) - 12)]
        gone = {i + k for i, window in enumerate(windows) if window in seen for k in range(13)}
        seen.update(windows)
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        want[d] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = passages.document_passages(spark, scratch).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
    assert sum(removed > 0 for _, removed, _ in want.values()) > 5


def test_no_documents_hold_no_items(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b"), (2, "a b c d e f")], "item_id long, text string")
    assert benchmark_items.contained_items(docs, items).count() == 0
    assert benchmark_items.without_items(docs, items).count() == 0
