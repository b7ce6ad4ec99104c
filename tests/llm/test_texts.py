"""Chat format, test items, personal data, language model and toxicity on small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.llm import benchmark_items, chat, language_model, private_data, toxicity
from tests.llm.plain import shingles, words


def test_chat_round_trip(spark):
    # Made-up turns full of control strings, odd roles and code points.
    odd = ["", None, "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", "<\\|x <\\\\|y [\\INST]", "é\U0001F600\r\n", "<", "<|"]
    turns = [(c, t, role, odd[(c * 3 + t) % len(odd)]) for c in range(20) for t, role in enumerate(["system", "user", "assistant", "a\\n\nb", None, "assistant"])]
    random.Random(2).shuffle(turns)
    got = {r.conv_id: r for r in chat.formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert len(got) == 20
    for conv, row in got.items():
        want = [(r or "", x or "") for c, _, r, x in sorted(turns, key=lambda t: t[:2]) if c == conv]
        assert chat.parse(row.text) == want
        assert [chat.unescape(row.text[s.start : s.end]) for s in row.loss] == [x for r, x in want if r == "assistant"]
    assert chat.formatted_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_items_inside_long_documents_equal_brute_force(spark):
    rng = random.Random(7)
    items = [(i, " ".join(f"i{rng.randrange(400)}" for _ in range(rng.choice([3, 9, 40, 120])))) for i in range(40)]
    docs = []
    for d in range(120):
        w = [f"w{rng.randrange(999)}" for _ in range(rng.choice([0, 20, 3000]))]
        part = items[rng.randrange(40)][1].split()
        w[len(w) // 2 : len(w) // 2] = part[: int(len(part) * rng.choice([0.5, 0.9, 1]))]
        docs.append((d, " ".join(w).upper()))
    docs += [(900, None), (901, ""), (902, items[0][1])]
    size = {i: min(5, len(words(x))) for i, x in items}
    want = {(d, i) for d, t in docs for i, x in items if len(shingles(x, size[i]) & shingles(t, size[i])) >= 0.8 * len(shingles(x, size[i]))}
    frame = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([*items, (99, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_items.contained_items(*frame).collect()} == want and len(want) > 40
    assert benchmark_items.without_items(frame[0], frame[1].limit(0)).count() == len(docs)


def test_short_items_inside_long_documents_equal_brute_force(spark):
    # Made-up items of one to eight words, some of them in the middle of long texts.
    rng = random.Random(9)
    items = [(i, " ".join(f"i{rng.randrange(60)}" for _ in range(1 + i % 8))) for i in range(64)]
    docs = []
    for d in range(150):
        w = [f"w{rng.randrange(999)}" for _ in range(rng.choice([0, 2, 3000]))]
        w[len(w) // 2 : len(w) // 2] = items[rng.randrange(64)][1].split()
        docs.append((d, " ".join(w), "other"))
    docs.append((900, None, None))

    def holds(text, item):
        k = min(5, len(words(item)))
        own = shingles(item, k)
        return len(own & shingles(text, k)) >= 0.8 * len(own)

    want = {(d, i) for d, t, _ in docs for i, x in items if holds(t, x)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.item_id) for r in benchmark_items.contained_items(*frame).collect()]
    assert set(got) == want and len(got) == len(want) > 150
    # Short phrases alone don't condemn a longer text.
    by_id = dict(items)
    gone = {d for d, t, _ in docs for i, x in items if (d, i) in want and (len(words(x)) >= 5 or words(t) == words(x))}
    left = benchmark_items.without_items(*frame)
    assert left.columns == frame[0].columns and {r.doc_id for r in left.collect()} == {d for d, _, _ in docs} - gone
    assert any(len(words(by_id[i])) < 5 and d not in gone for d, i in want)


def plain_spans(text):
    def luhn(d):
        return sum((int(c) * (1 + i % 2)) - 9 * (int(c) * (1 + i % 2) > 9) for i, c in enumerate(reversed(d))) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(1)  # made-up strings of characters that matter to the patterns
    parts = ["1", "2", "9", "0", ".", " ", "-", "+", "(", "@", "a", "b.", "é", "\U0001F600", "5555", "4111111111111111", "_"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(60)))) for i in range(3000)] + [(9000, "1" * 50_000), (9001, "a" * 50_000)]
    found = spark.createDataFrame(rows, "doc_id long, text string").select("text", private_data.personal_data(F.col("text")).alias("spans"))
    for r in found.collect():
        assert [(s.start, s.kind, s.end) for s in r.spans] == plain_spans(r.text), r.text


def test_terms_that_give_data_away(spark):
    # Made-up people: one name stands beside the same made-up number in different sentences.
    rows = [(i, f"{chr(97 + i) * 4} Zorbax can be called at +1 (555) 010-4477 about it") for i in range(5)]
    rows += [(100 + i, f"plain text {i} called about it") for i in range(60)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: r for r in private_data.sensitive_spans(docs).collect()}
    text = dict(rows)
    assert len(spans) == len(rows) and not spans[200].spans and not spans[100].spans
    assert "Zorbax" in [text[0][s.start : s.end] for s in spans[0].spans if s.kind == 4]
    clean = docs.join(private_data.sensitive_spans(docs), "doc_id").select("doc_id", private_data.sanitised(F.col("text"), F.col("spans")).alias("t"))
    clean = {r.doc_id: r.t for r in clean.collect()}
    assert "Zorbax" not in clean[0] and "[phone]" in clean[0] and clean[100] == text[100]
    # The same id once more, with a text that has nothing to hide.
    twice = private_data.sensitive_spans(docs.union(spark.createDataFrame([(0, "nothing here")], docs.schema))).where("doc_id = 0")
    assert sorted(len(r.spans) for r in twice.collect()) == [0, len(spans[0].spans)]


def test_terms_far_from_the_data_and_in_other_texts(spark):
    # Made-up people: the name stands far from a made-up number in two texts, and in one without it.
    rows = [(i, f"Zorbax {' '.join('pq'[i] * 3 + chr(97 + k) for k in range(26))} calls from {'ab'[i] * 4} +1 (555) 010-4477") for i in range(2)]
    rows += [(2, "Greetings, Zorbax wrote")] + [(100 + i, "plain text calls from greetings wrote") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    text = dict(rows)
    terms = {r.doc_id: [text[r.doc_id][s.start : s.end] for s in r.spans if s.kind == 4] for r in private_data.sensitive_spans(docs).collect()}
    assert {d: t for d, t in terms.items() if t} == {0: ["Zorbax"], 1: ["Zorbax"], 2: ["Zorbax"]}


def test_scores_equal_a_plain_backoff_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 700)
    monkeypatch.setattr(language_model, "STRETCH_WORDS", 7)
    monkeypatch.setattr(language_model, "RANGE_KEYS", 20)
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("The the a b c d e f".split()) for _ in range(rng.randrange(30)))) for i in range(90)]
    rows += [(90, None), (91, "new words"), (92, ""), (None, "a b"), (93, "a b c " * 4000), (94, "a b c " * 4000)]
    texts = [(d, [*words(t), None]) for d, t in rows]
    one, two, three = Counter(), Counter(), Counter()
    for d, t in texts:
        if d is not None and d % 3 != 1:
            one.update(["start", *t])
            two.update(zip(["start", *t], t, strict=False))
            three.update(zip(["start", *t], t, t[1:], strict=False))
    total = sum(n for w, n in one.items() if w != "start")
    kinds = len(one) - 1
    want = []
    for d, t in texts:
        p = {w: (one[w] + 0.5) / (total + 0.5 * (kinds + 1)) for w in t}
        score, told = 0.0, ["start", *t]
        for i, w in enumerate(t):
            likely = (two[told[i], w] + 1000 * p[w]) / (one[told[i]] + 1000)
            if i:
                likely = (three[told[i - 1], told[i], w] + 10 * likely) / (two[told[i - 1], told[i]] + 10)
            score += math.log10(likely)
        want.append((-1 if d is None else d, len(t), sum(one[w] > 0 for w in t), total, pytest.approx(sum(math.log10(p[w]) for w in t)), pytest.approx(score)))
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, block string")
    got = [(-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in language_model.scored_texts(frame, F.col("doc_id") % 3 != 1).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])
    assert language_model.scored_texts(frame.limit(0), F.lit(True)).count() == 0


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)  # made-up words stand for insults

    def text(toxic):
        w = [f"word{rng.randrange(300)}" for _ in range(rng.choice([30, 200]))]
        for _ in range(len(w) // 15 if toxic else 0):
            w[rng.randrange(len(w))] = rng.choice(["grumblefink", "Snarkwort!", "blastogre"])
        return " ".join(w)

    labelled = spark.createDataFrame([(text(i % 3 == 0), int(i % 3 == 0)) for i in range(240)] + [(None, 1), ("x", None)], "text string, toxic int")
    docs = [(i, text(i % 2)) for i in range(200)] + [(1000, None), (1002, "")]
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(spark.createDataFrame(docs, "doc_id long, text string"), labelled).collect()}
    assert len(scores) == len(docs) and all(0 <= s <= 1 for s in scores.values()) and scores[1000] < 0.5
    assert sum((s >= 0.5) == bool(d % 2) for d, s in scores.items()) >= 0.95 * len(docs)


def test_network_gradients():
    import numpy as np

    rng, net = np.random.default_rng(1), toxicity.Network()
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    inputs, at, keep = rng.normal(size=(9, toxicity.INPUTS)), rng.integers(0, 9, (5, 3)), {}
    inputs[-1] = 0
    at[0] = 1
    net.scores(inputs, at, keep)
    found = net.gradients(inputs, at, keep, np.ones(3))
    for name, weights in net.weights.items():
        i = tuple(0 for _ in weights.shape)
        kept, sums = weights[i], []
        for step in (1e-2, -1e-2):
            weights[i] = kept + step
            sums.append(net.scores(inputs, at).sum())
        weights[i] = kept
        assert (sums[0] - sums[1]) / 2e-2 == pytest.approx(found[name][i], rel=0.02, abs=2e-3)


def test_terms_are_removed_from_very_long_texts(spark):
    # Made up: a name that stands with one telephone number, and once far down a text without it.
    filler = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(50_000))
    rows = [(i, f"Zorblatt call +31 20 555 01 99 {chr(97 + i) * 5} {chr(98 + i) * 6} today") for i in range(12)]
    rows += [(99, f"{filler} Zorblatt")] + [(100 + i, f"other calm text {i}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = private_data.sensitive_spans(docs).where("doc_id = 99").first().spans
    assert [(s.start, s.end) for s in spans] == [(len(filler) + 1, len(filler) + 9)]


def test_toxic_rows_are_dropped_with_their_own_columns_kept(spark):
    # Made-up texts: "bad" stands for insults.
    good, bad = "calm words of a kind text here " * 5, "bad awful nasty vile words here " * 5
    labelled = spark.createDataFrame([(f"{t} {i}", int(t == bad)) for t in (good, bad) for i in range(40)], "text string, toxic int")
    docs = spark.createDataFrame([(1, good, 0.5), (1, bad, 0.1), (None, None, None)], "doc_id long, text string, score double")
    left = toxicity.without_toxic(docs, labelled)
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, docs.where("text is null or score = 0.5").collect()))
    assert toxicity.without_toxic(docs.limit(0), labelled).count() == 0
