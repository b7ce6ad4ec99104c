"""The draw towards a target against a plain version, text by text."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from kestrel.llm.resampling import BUCKETS, drawn_documents, word_runs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest=1):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def plain_draw(docs, target, percent, longest):
    crc = lambda f: zlib.crc32(f.encode()) % BUCKETS
    s, t = (Counter(crc(f) for x in texts for f in features(x, longest)[0]) for texts in ([x for _, x in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS))))
    rows = {}
    for doc_id, text in docs:
        own, words = features(text, longest)
        weight = sum(gain(crc(f)) for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words]
    able = sorted((-r[2], i) for i, r in rows.items() if r[3] >= 20)
    place = {i: k + 1 for k, (_, i) in enumerate(able[: percent * len(able) // 100])}
    return {i: (*r[:3], place.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_the_draw_equals_the_plain_one(spark, longest):
    names = "river Mountain élan 日本 seven MOON x1 of the sun".split()
    text = lambda i: " -".join(names[(i * j + j * j) % len(names)] for j in range(10 + i % 37))
    docs = [(i, text(i)) for i in range(300)] + [(900, None), (901, ""), (902, "..."), (903, "Café x"), (904, "word one İ " * 30)]
    target = ["river moon of the sun " * 3, None, "the élan"]
    found = drawn_documents(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"), 30, longest,
    )
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_draw(docs, target, 30, longest)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b " * 20)] * 4 + [(None, "a b " * 20)] * 6, "doc_id long, text string")
    target = docs.select("text").limit(0)
    ranks = sorted(r["rank"] or 0 for r in drawn_documents(docs, target, 50).collect())
    assert ranks == [0] * 5 + [1, 2, 3, 4, 5]
    assert drawn_documents(docs.limit(0), target).count() == 0


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_runs_are_the_same_in_pieces(longest):
    text = " one two,three  four. five six " * 20 + "x" * 50 + " end"
    whole = Counter(features(text, longest)[0])
    for size in (1, 7, 40, 10_000):
        assert Counter(run for runs in word_runs(text, longest, size) for run in runs) == whole
