"""Short test items inside long documents, by size-partitioned MinHash containment search.

An item is a few dozen words and a document thousands, so whole sets would hardly agree on any
minwise token. Items are therefore partitioned by size, and for each size class documents are cut
into overlapping stretches of at most four times an item of that class. A stretch that holds an
item agrees with it on a fourth or more of its tokens; one shared token makes a candidate, and
the exact share of the item's runs of five words that the document contains decides. An item of
fewer words is a single run of its own length, and looked up among the document's runs of that length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from kestrel.llm.words import SHINGLE_WORDS, Words, shingle_hashes, slices, split_words
from kestrel.session import table_path

TOKENS = 48
CONTAINED = 0.8
#: Items, and bytes of them, that are searched for in one pass over the documents; more take more passes.
ITEMS_AT_ONCE = 20_000
BYTES_AT_ONCE = 32 << 20

_RNG = np.random.Generator(np.random.PCG64(1))
_FLIPS = _RNG.integers(0, 2**63, TOKENS, dtype=np.uint64)
_FACTORS = _RNG.integers(0, 2**63, TOKENS, dtype=np.uint64) | np.uint64(1)


def contained_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared, containment) for items that documents contain.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. An item is
    the set of its runs of five words with A-Z read as a-z, ``n_shingles`` in number, and is
    contained if ``contained`` of them occur in the document. An item of fewer words is one run and
    contained where its words stand together; null and empty texts are never found and contain
    nothing. Rows that repeat an id are searched and reported each.
    """
    docs, found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), None
    for some in _passes(items):
        own = docs.mapInArrow(
            _reported(some, contained), "doc_id long, item_id long, n_shingles long, n_shared long, containment double"
        )
        found = own if found is None else found.union(own)
    return found


def without_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """``docs`` without those that contain an item, all columns as they were.

    Rows are judged where they lie, each by its own text, whatever its id. Items under five words are
    everyday phrases, so only documents that are nothing else are left out for them.
    """
    for some in _passes(items):
        docs = docs.mapInArrow(_clean(some, contained), docs.schema)
    return docs


def _passes(items: DataFrame) -> Iterator[_Items]:
    """The items in portions of bounded size."""
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    n, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-n // ITEMS_AT_ONCE), -(-size // BYTES_AT_ONCE))
    for i in range(passes):
        yield _Items(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow().combine_chunks())


def documents_with_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contained_items(
        spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark"))
    )


class _Items:
    """The sets of the items, and for each size class the tokens that lead to them."""

    def __init__(self, rows: pa.Table):
        text = rows["text"].combine_chunks()
        words = split_words(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text)
        shingles, first = shingle_hashes(words.hashes(), words.first)
        self.ids, self.n_words = rows["item_id"].to_pylist(), words.counts
        self.sets = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        by_class: dict[int, list[int]] = {}
        #: number of words under five -> run of so many words -> the items that are this run
        self.phrases: dict[int, dict[int, list[int]]] = {}
        for i, (own, n_words) in enumerate(zip(self.sets, words.counts.tolist(), strict=True)):
            if n_words >= SHINGLE_WORDS:
                by_class.setdefault(1 << (len(own) - 1).bit_length(), []).append(i)
            elif n_words:
                self.phrases.setdefault(n_words, {}).setdefault(int(own[0]), []).append(i)
        #: size class -> for each token function, sorted tokens and the items that have them
        self.tokens = {
            width: [self._lookup(members, j) for j in range(TOKENS)] for width, members in sorted(by_class.items())
        }

    def _lookup(self, members: list[int], j: int) -> tuple[np.ndarray, np.ndarray]:
        least = np.array([_token(self.sets[i], j).min() for i in members], np.uint64)
        order = np.argsort(least, kind="stable")
        return least[order], np.array(members)[order]


def _token(shingles: np.ndarray, j: int) -> np.ndarray:
    return (shingles ^ _FLIPS[j]) * _FACTORS[j]


def _reported(items: _Items, contained: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            words, ids = split_words(part.column("text")), part.column("doc_id")
            hits = sorted([*_contained(items, words, contained), *((doc, item, 1) for doc, item in _phrases(items, words))])
            found = [(ids[doc].as_py(), items.ids[i], len(items.sets[i]), n, n / len(items.sets[i])) for doc, i, n in hits]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*found, strict=True) if found else [[]] * 5, _TYPES, strict=True)],
                ["doc_id", "item_id", "n_shingles", "n_shared", "containment"],
            )

    return run


def _clean(items: _Items, contained: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            words, keep = split_words(part.column("text")), np.ones(part.num_rows, bool)
            keep[[doc for doc, _, _ in _contained(items, words, contained)]] = False
            keep[[doc for doc, item in _phrases(items, words) if words.counts[doc] == items.n_words[item]]] = False
            yield part.filter(pa.array(keep))

    return run


def _contained(items: _Items, words: Words, contained: float) -> Iterator[tuple[int, int, int]]:
    """(document, item, shared runs) for items of five words or more."""
    shingles, first = shingle_hashes(words.hashes(), words.first)
    for doc, item in _candidates(items, shingles, first):
        own = items.sets[item]
        shared = int(np.isin(own, shingles[first[doc] : first[doc + 1]]).sum())
        if shared >= contained * len(own):
            yield doc, item, shared


def _phrases(items: _Items, words: Words) -> set[tuple[int, int]]:
    """(document, item) for items of fewer words that stand in a document."""
    pairs: set[tuple[int, int]] = set()
    for n_words, known in items.phrases.items():
        runs, first = shingle_hashes(words.hashes(), words.first, n_words)
        at = np.flatnonzero(np.isin(runs, np.array(list(known), np.uint64)))
        docs = np.searchsorted(first, at, "right") - 1
        pairs.update((doc, item) for doc, run in set(zip(docs.tolist(), runs[at].tolist(), strict=True)) for item in known[run])
    return pairs


_TYPES = [pa.int64()] * 4 + [pa.float64()]


def _candidates(items: _Items, shingles: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
    """(document, item) pairs of which a stretch of the document shares a token with the item."""
    pairs: set[tuple[int, int]] = set()
    starts = {}
    for width in items.tokens:
        # Blocks of ``width`` runs from the start of each document; a stretch is a block and the next.
        blocks = -(-np.diff(first) // width)
        doc = np.repeat(np.arange(len(blocks)), blocks)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts[width] = (first[doc] + place * width, doc, np.append(doc[1:] == doc[:-1], False) if len(doc) else np.zeros(0, bool))
    for j in range(TOKENS if len(shingles) else 0):
        tokens = _token(shingles, j)
        for width, lookups in items.tokens.items():
            at, doc, goes_on = starts[width]
            least = np.minimum.reduceat(tokens, at)
            least[:-1] = np.where(goes_on[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
            known, members = lookups[j]
            low, high = np.searchsorted(known, least, "left"), np.searchsorted(known, least, "right")
            for k in np.flatnonzero(high > low):
                pairs.update((int(doc[k]), int(i)) for i in members[low[k] : high[k]])
    return pairs
