"""Removing passages that repeat across documents, by super-k-mer partitioning.

A window is a run of 13 words. Its minimiser is the smallest hash of three neighbouring words in
it. Consecutive windows mostly share their minimiser, so they travel together, as one packed
string, to the bucket of that minimiser. Equal windows meet in one bucket, where sorting finds for
each the smallest document in which it starts, and equality is confirmed on the words themselves.

A window that repeats within one batch of texts is settled there and sent once, so that a passage
shared by a large part of the corpus reaches its bucket once for each batch, not each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from kestrel.llm.storage import each_group
from kestrel.llm.words import Words, gather, join_words, mix, shingle_hashes, slices, split_bytes, split_words, texts_of
from kestrel.session import table_path

WINDOW_WORDS = 13
MINIMISER_WORDS = 3
#: Text that is expected to meet in one bucket, before packing.
BUCKET_BYTES = 2 << 20
BATCH_BYTES = 2 << 20
NO_ID = 2**63 - 1


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for ``docs`` (doc_id, text; others ignored).

    A word is removed if it lies in a window of 13 words that also starts in a document with a
    smaller doc_id. Windows are judged on the texts as they come in. ``text`` has the words left,
    unchanged, with one space between them. Null texts have no words. Rows that repeat a doc_id
    must repeat its text and don't count against each other; a null doc_id counts as the largest.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    repeats = (
        docs.mapInArrow(_pack(size // BUCKET_BYTES + 1), "bucket int, settled boolean, pack binary")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_count, "of long, begin int, end int")
        .groupBy("of").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    )
    return docs.join(repeats, docs.doc_id == repeats.of, "left").select("doc_id", "text", "begins", "ends").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, text string"
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return without_repeats(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def _repeated(words: Words, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of joined words: first words, whether a smaller document has the window, and whether
    this is the smallest document that has it."""
    at = np.flatnonzero(np.repeat(words.first[1:], words.counts) - np.arange(len(words)) >= WINDOW_WORDS)
    if not len(at):
        return at, np.zeros(0, bool), np.zeros(0, bool)
    full = np.repeat(words.counts >= WINDOW_WORDS, np.maximum(words.counts - WINDOW_WORDS + 1, np.minimum(words.counts, 1)))
    hashes = shingle_hashes(words.hashes(lower=False), words.first, WINDOW_WORDS)[0][full]
    doc = docs[np.searchsorted(words.first, at, "right") - 1]
    order = np.lexsort((at, doc, hashes))
    lead = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
    leader = np.empty(len(at), np.int64)
    leader[order] = np.repeat(order[lead], np.diff(np.append(lead, len(at))))
    others = np.flatnonzero(leader != np.arange(len(at)))
    differ = others[~_equal(words, at[others], at[leader[others]])]
    for i in differ:  # equal hashes of different words
        leader[i] = i
    return at, doc > doc[leader], doc == doc[leader]


def _equal(words: Words, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the windows that begin at words ``a`` and ``b`` have the same words."""
    starts_a, starts_b = words.starts[a], words.starts[b]
    sizes = words.ends[a + WINDOW_WORDS - 1] - starts_a
    equal = sizes == words.ends[b + WINDOW_WORDS - 1] - starts_b
    same = np.flatnonzero(equal)
    for part in np.array_split(same, len(same) // 20_000 + 1):
        if len(part):
            other = gather(words.data, starts_a[part], sizes[part]) != gather(words.data, starts_b[part], sizes[part])
            equal[part] = ~np.logical_or.reduceat(other, np.cumsum(sizes[part]) - sizes[part])
    return equal


def _runs(marked: np.ndarray, at: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of marked windows that follow word by word with equal keys."""
    i = np.flatnonzero(marked)
    if not len(i):
        return i, i
    cut = at[i][1:] != at[i][:-1] + 1
    for key in keys:
        cut |= key[i][1:] != key[i][:-1]
    return i[np.append(True, cut)], i[np.append(cut, True)]


def _minimisers(words: Words, at: np.ndarray) -> np.ndarray:
    hashes = np.concatenate([words.hashes(lower=False), np.zeros(WINDOW_WORDS, np.uint64)])
    n = len(words)
    least = mix(hashes[:n] + hashes[1 : n + 1] * np.uint64(3) + hashes[2 : n + 2] * np.uint64(5))
    least, width, wanted = np.append(least, np.full(WINDOW_WORDS, 2**64 - 1, np.uint64)), 1, WINDOW_WORDS - MINIMISER_WORDS + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least[at]


def _pack(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Settle what repeats within a batch and send each other run of windows to its bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, limit=BATCH_BYTES)):
            words, docs = join_words(split_words(part.column("text"))), part.column("doc_id").to_numpy()
            at, smaller, leads = _repeated(words, docs)
            text = np.searchsorted(words.first, at, "right") - 1
            rows = [(int(part.num_rows + len(at)) % buckets, True, _spans(words, docs, text, at, *_runs(smaller, at, text)).tobytes())]
            key = _minimisers(words, at)
            first, last = _runs(leads, at, text, key)
            bucket = (key[first] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            first, last, bucket = first[order], last[order], bucket[order]
            begin = words.starts[at[first]]
            size = words.ends[at[last] + WINDOW_WORDS - 1] - begin
            head = np.stack([docs[text[first]], at[first] - words.first[text[first]], size], 1).astype(np.int64)
            strings, ends = gather(words.data, begin, size), np.concatenate([[0], np.cumsum(size)])
            edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets)) if len(bucket) else np.zeros(0, int)
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                raw = np.array([b - a], np.int64).tobytes() + head[a:b].tobytes() + strings[ends[a] : ends[b]].tobytes()
                packed = pa.compress(raw, "zstd", asbytes=True)
                rows.append((int(bucket[a]), False, len(raw).to_bytes(8, "little") + packed))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.bool_(), pa.binary()], strict=True)], ["bucket", "settled", "pack"]
            )

    return run


def _spans(words: Words, docs: np.ndarray, text: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """(doc, begin, end) of the words that runs of windows cover, counted from the text's first."""
    start = words.first[text[first]]
    return np.stack([docs[text[first]], at[first] - start, at[last] + WINDOW_WORDS - start], 1).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words to remove, from all runs of windows that met in a bucket."""
    for table in each_group(batches, "bucket"):
        heads, texts, found = [], [], []
        for settled, pack in zip(table["settled"].to_pylist(), table["pack"], strict=True):
            pack = pack.as_buffer()
            if settled:
                found.append(np.frombuffer(pack, np.int64).reshape(-1, 3))
                continue
            raw = pa.decompress(pack[8:], int.from_bytes(pack[:8].to_pybytes(), "little"), "zstd")
            n = int(np.frombuffer(raw, np.int64, 1)[0])
            heads.append(np.frombuffer(raw, np.int64, 3 * n, 8).reshape(-1, 3))
            texts.append(np.frombuffer(raw, np.uint8, offset=8 + 24 * n))
        if heads:
            head = np.concatenate(heads)
            words = split_bytes(np.concatenate(texts), np.concatenate([[0], np.cumsum(head[:, 2])]))
            at, smaller, _ = _repeated(words, head[:, 0])
            text = np.searchsorted(words.first, at, "right") - 1
            spans = _spans(words, head[:, 0], text, at, *_runs(smaller, at, text))
            first, _ = _runs(smaller, at, text)
            spans[:, 1:] += head[text[first], 1][:, None]
            found.append(spans)
        spans = np.concatenate(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(spans[:, 0]), pa.array(spans[:, 1].astype(np.int32)), pa.array(spans[:, 2].astype(np.int32))], ["of", "begin", "end"]
        )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b)):
        words = split_words(part.column("text"))
        depth = np.zeros(len(words) + 1, np.int64)
        for column, change in (("begins", 1), ("ends", -1)):
            lists = part.column(column)
            counts = lists.value_lengths().fill_null(0).to_numpy()
            np.add.at(depth, lists.flatten().to_numpy() + np.repeat(words.first[:-1], counts), change)
        keep = np.cumsum(depth)[:-1] == 0
        left = join_words(words, keep)
        ids = part.column("doc_id").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=ids == NO_ID), pa.array(words.counts), pa.array(words.counts - left.counts), texts_of(left)],
            ["doc_id", "n_words", "n_removed", "text"],
        )
