"""Source mixing and shards against their definitions, on made-up rows."""

import random
from collections import defaultdict

from kestrel.llm import mixing, shards
from tests.llm.plain import words

SCHEMA = "doc_id long, text string, source string, slot string"


def rows(rng, n=600):
    texts = ["word " * rng.choice([0, 1, 5, 40, 300]) for _ in range(n)]
    sources = [rng.choice(["a", "a", "a", "a", "b", "ü", None, "empty"]) for _ in range(n)]
    return [(i, None if i % 50 == 0 or s == "empty" else t, s, "x") for i, (t, s) in enumerate(zip(texts, sources, strict=True))]


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight; cut what is above its end and share the excess again."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_, out = sum(sizes.values()), set(sizes), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        if not full:
            return out | share
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def test_mix_meets_its_targets(spark):
    data = rows(random.Random(3))
    got = mixing.copies_to_take(spark.createDataFrame(data, SCHEMA)).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    want = plain_targets(sizes)
    assert len(got) == len(data) and {r.doc_id: r.size for r in got} == {d: len(words(t)) for d, t, _, _ in data}
    for source, target in want.items():
        assert abs(targets[source] - target) < 1e-6 * max(1, target)
        assert abs(taken[source] - target) <= 0.01 * target + 5
    again = mixing.copies_to_take(spark.createDataFrame(data[::-1], SCHEMA).repartition(5)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in got)


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", None, "x"), (1, "a b c", None, "x"), (None, None, "s", None)], SCHEMA)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and all(r.text in ("a b c", None) for r in mixed.collect())
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(4)
    data = [*rows(rng, 3000), *((10_000 + i, "the same text", "a", "x") for i in range(2500)), (None, None, None, None), (1, "x", "a", "x"), (1, "x", "a", "x")]
    got = shards.balanced_shards(spark.createDataFrame(data, SCHEMA), tolerance=0.05).collect()
    size, slots, of_text = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        of_text[r.text].add(r.shard)
    mean = sum(size.values()) / 8
    assert len(got) == len(data) and set(size) == set(range(8))
    assert all(abs(s - mean) <= 0.05 * mean + 1600 for s in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_no_documents(spark):
    assert shards.balanced_shards(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_documents_are_returned_each(spark, tmp_path):
    data = rows(random.Random(5), 50)
    spark.createDataFrame(data + data[:7] * 2, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = [r.doc_id for r in mixing.document_mix(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted([r[0] for r in data + data[:7] * 2])
