"""Log-probabilities of texts under a word model, by a weighted backoff automaton.

States are the histories of one or two words that have been read in training; arcs are the pairs
and triples of words seen there, with smoothed probabilities. Where a state has no arc for the next
word, its failure arc leads, at a cost, to the state with a word less; the state without a history
knows every word. Counts cover all training texts. No task holds the whole automaton: each block of
texts asks for the counts of its own words, pairs and triples, and builds the part of the automaton
that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kestrel.llm.storage import each_group
from kestrel.llm.words import mix, slices, split_words
from kestrel.session import table_path

#: Text in a block, at most, unless a single text is longer. Every block sends one row to each bucket
#: of counts, and there is a bucket for every four blocks, so larger blocks suit very large inputs.
BLOCK_BYTES = 4 << 20
#: Keys of a bucket that are added up at once, about.
RANGE_KEYS = 1 << 19
#: How many times a history of one and of two words must have been read to weigh as much as what is
#: known with a word less.
PRIORS = 1000.0, 10.0
#: Words that are read one after another; longer texts are resumed in the state they have reached.
STRETCH_WORDS = 256

_START, _END = np.uint64(1), np.uint64(2)
_NAMES = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]


def scored_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Scores of ``docs`` (doc_id, text; others ignored) by a model of the rows that are ``learned``.

    Tokens are words with A-Z read as a-z, then one end. Returns doc_id, n_tokens, n_known (tokens
    that occur in training), train_tokens, base_score (log10 probability by single tokens, each
    count raised by a half) and score (the same by the automaton). Null and empty texts have the end
    alone. Rows are scored each, also if ids are null or repeat; ``learned`` may not be null for a
    row to count. ``docs`` must give the same rows in the same order when read again, as files do.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learned, F.lit(False)).alias("learned")
    )
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // (4 * BLOCK_BYTES) + 1
    blocks = docs.mapInArrow(_blocks, "block long, texts binary").repartition(size // (8 * BLOCK_BYTES) + 1, "block")
    answers = (
        blocks.mapInArrow(_ask(buckets), "bucket int, block long, grams binary, counts binary")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_answer, "bucket int, block long, counts binary, tokens long, kinds long")
    )
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, a fifth of which the model has not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return scored_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a partition as one compressed value each, numbered across partitions."""
    number = TaskContext.get().partitionId() << 32
    for part in (p for b in batches for p in slices(b, limit=BLOCK_BYTES)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(part)
        yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()])], ["block", "texts"])
        number += 1


class _Grams:
    """Words, pairs and triples of a block of texts, and how often they occur in its training texts."""

    def __init__(self, packed: bytes):
        self.texts = pa.ipc.open_stream(packed).read_all().combine_chunks()
        words = split_words(self.texts["text"].chunk(0))
        # Each text is a start, its words and an end.
        self.first = words.first + 2 * np.arange(len(words.first))
        tokens = np.full(self.first[-1], _START)
        tokens[np.arange(len(words)) + 1 + 2 * words.text_of_word()] = words.hashes()
        tokens[self.first[1:] - 1] = _END
        self.kinds, self.word = np.unique(tokens, return_inverse=True)
        n = len(self.kinds)
        learned = np.repeat(self.texts["learned"].to_numpy().astype(bool), np.diff(self.first))

        second = np.ones(len(tokens), bool)
        second[self.first[:-1]] = False
        third = second.copy()
        third[self.first[:-1] + 1] = False
        second, third = np.flatnonzero(second), np.flatnonzero(third)
        self.pairs, pair = np.unique(self.word[second - 1] * n + self.word[second], return_inverse=True)
        self.pair = np.full(len(tokens), -1)  # that ends at each token
        self.pair[second] = pair
        self.triples, triple = np.unique(self.pair[third - 1] * n + self.word[third], return_inverse=True)
        self.last_pair = np.empty(len(self.triples), np.int64)  # of each triple
        self.last_pair[triple] = self.pair[third]

        before, then = np.divmod(self.pairs, n)
        pair_keys = mix(self.kinds[before] * np.uint64(3) + mix(self.kinds[then]))
        before, then = np.divmod(self.triples, n)
        triple_keys = mix(pair_keys[before] * np.uint64(5) + mix(self.kinds[then]))
        # 55 bits tell grams apart; the last bit marks single tokens, of which the start is none.
        self.keys = np.concatenate([self.kinds, pair_keys, triple_keys]) >> np.uint64(9) << np.uint64(1)
        self.keys[:n] |= (self.kinds != _START).astype(np.uint64)
        self.own = np.concatenate([
            np.bincount(self.word[learned], minlength=n),
            np.bincount(pair[learned[second]], minlength=len(self.pairs)),
            np.bincount(triple[learned[third]], minlength=len(self.triples)),
        ])
        self.order = np.argsort(self.keys)


def _ask(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What each block must know, by bucket: its grams with its own counts. A bucket is a range of keys."""
    bounds = np.array([-(-(b << 56) // buckets) for b in range(buckets + 1)], np.uint64)

    def request(block: int, texts: bytes) -> pa.RecordBatch:
        grams = _Grams(texts)
        keys, own = grams.keys[grams.order], grams.own[grams.order]
        edges = np.searchsorted(keys, bounds)
        parts = list(zip(edges[:-1], edges[1:], strict=True))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(buckets, dtype=np.int32)), pa.array(np.full(buckets, block)),
                pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
                pa.array([_packed(own[a:b]) for a, b in parts], pa.binary()),
            ],
            ["bucket", "block", "grams", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch["block"], batch["texts"], strict=True):
                yield request(block.as_py(), texts.as_py())

    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each request, the counts over all blocks in the order of the request, and how many tokens
    and distinct tokens of the training texts the bucket has."""
    for requests in each_group(batches, "bucket"):
        yield from _answered(requests).to_batches()


def _answered(requests: pa.Table) -> pa.Table:
    asked = [np.cumsum(_unpacked(x.as_py())) for x in requests["grams"]]
    counts = [_unpacked(x.as_py()) for x in requests["counts"]]
    tokens, kinds = _add_up(asked, counts)
    return pa.table({
        "bucket": requests["bucket"], "block": requests["block"], "counts": pa.array(map(_packed, counts), pa.binary()),
        "tokens": np.full(len(asked), tokens), "kinds": np.full(len(asked), kinds),
    }).combine_chunks()


def _add_up(asked: list[np.ndarray], counts: list[np.ndarray]) -> tuple[int, int]:
    """Replace each count by the sum over all requests for its key, one range of keys after another.
    Returns the number of tokens and of distinct tokens."""
    ends = [(int(x[0]), int(x[-1])) for x in asked if len(x)] or [(0, 0)]
    low, high = min(a for a, _ in ends), max(b for _, b in ends)
    steps = sum(map(len, asked)) // RANGE_KEYS + 1
    bounds = np.array([low + (high + 1 - low) * i // steps for i in range(steps + 1)], np.uint64)
    cuts = [np.searchsorted(x, bounds) for x in asked]
    tokens = kinds = 0
    for i in range(steps):
        parts = [slice(c[i], c[i + 1]) for c in cuts]
        keys, place = np.unique(np.concatenate([x[p] for x, p in zip(asked, parts, strict=True)]), return_inverse=True)
        own = np.concatenate([x[p] for x, p in zip(counts, parts, strict=True)])
        total = np.bincount(place, own, minlength=len(keys)).astype(np.uint64)
        single = total[keys % np.uint64(2) == 1]
        tokens, kinds, sums = tokens + int(single.sum()), kinds + np.count_nonzero(single), total[place]
        ends = np.cumsum([p.stop - p.start for p in parts])
        for x, p, end in zip(counts, parts, ends, strict=True):
            x[p] = sums[end - (p.stop - p.start) : end]
    return tokens, kinds


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, all their lowest bytes first, so that the many zeros above them compress."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * int.from_bytes(packed[:8], "little"), "zstd"), np.uint8)
    return np.array(planes.reshape(8, -1).T, order="C").view("<u8").ravel()


def _score(block: pa.Table, answers: pa.Table) -> pa.Table:
    grams = _Grams(block["texts"][0].as_py())
    answers = answers.sort_by("bucket")
    counts = np.empty(len(grams.keys), np.int64)
    counts[grams.order] = np.concatenate([_unpacked(x) for x in answers["counts"].to_pylist()])
    train_tokens, kinds = (int(answers[x].to_numpy().sum()) for x in ("tokens", "kinds"))
    seen, pairs, triples = np.split(counts, np.cumsum([len(grams.kinds), len(grams.pairs)]))
    single = (seen + 0.5) / (train_tokens + 0.5 * (kinds + 1))
    base, known = np.log10(single)[grams.word], (seen > 0)[grams.word]
    start = grams.first[:-1]
    base[start], known[start] = 0, False
    columns = [
        grams.texts["doc_id"], np.diff(grams.first) - 1, np.add.reduceat(known.astype(np.int64), start),
        np.full(len(start), train_tokens), np.add.reduceat(base, start), _traverse(grams, seen, pairs, triples, single),
    ]
    return pa.table(columns, names=_NAMES).cast(pa.schema(list(zip(_NAMES, _TYPES, strict=True))))


def _traverse(grams: _Grams, seen: np.ndarray, pairs: np.ndarray, triples: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Read all texts of a block from left to right, each carrying its state and its score."""
    n, (prior, long_prior) = len(grams.kinds), PRIORS
    before, then = np.divmod(grams.pairs, n)
    by_pair = (pairs + prior * single[then]) / (seen[before] + prior)
    by_triple = (triples + long_prior * by_pair[grams.last_pair]) / (pairs[grams.triples // n] + long_prior)

    # States: the words, the pairs, and last the one without a history. An arc is state * n + word.
    bare = n + len(pairs)
    after_word = np.where(seen > 0, np.arange(n), bare)
    fails_to = np.concatenate([np.full(n, bare), after_word[then], [bare]])
    fail_score = np.log10(np.concatenate([prior / (seen + prior), long_prior / (pairs + long_prior), [1.0]]))
    two, three = np.flatnonzero(pairs), np.flatnonzero(triples)
    arcs = np.concatenate([grams.pairs[two], n * n + grams.triples[three], [np.iinfo(np.int64).max]])
    leads_to = n + np.concatenate([two, grams.last_pair[three], [0]])
    arc_score, alone = np.log10(np.concatenate([by_pair[two], by_triple[three], [1.0]])), np.log10(single)

    # Stretches of all texts, the longest first, each in the state that the words before it lead to.
    reads = np.diff(grams.first) - 1
    stretches = -(-reads // STRETCH_WORDS)
    text = np.repeat(np.arange(len(reads)), stretches)
    offset = STRETCH_WORDS * (np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    sizes = np.minimum(STRETCH_WORDS, reads[text] - offset)
    order = np.argsort(-sizes, kind="stable")
    text, sizes, begin = text[order], sizes[order], (grams.first[text] + 1 + offset)[order]
    pair = grams.pair[begin - 1]
    state = np.where((pair >= 0) & (np.append(pairs, 0)[pair] > 0), n + pair, after_word[grams.word[begin - 1]])
    score = np.zeros(len(text))
    for step in range(int(sizes[0]) if len(sizes) else 0):
        active = int(np.searchsorted(-sizes, -step, "left"))
        word, at = grams.word[begin[:active] + step], state[:active]
        arc = np.searchsorted(arcs, at * n + word)
        for _ in PRIORS:
            lost = np.flatnonzero((arcs[arc] != at * n + word) & (at != bare))
            score[lost] += fail_score[at[lost]]
            at[lost] = fails_to[at[lost]]
            arc[lost] = np.searchsorted(arcs, at[lost] * n + word[lost])
        found = at != bare
        score[:active] += np.where(found, arc_score[arc], alone[word])
        state[:active] = np.where(found, leads_to[arc], after_word[word])
    return np.bincount(text, score, minlength=len(reads))
