"""Drawing documents that resemble a target, by importance resampling over hashed words.

Texts are split by an untrained regular expression of the ``tokenizers`` library, which returns each
word with its offsets. A feature is a run of words, from the start of its first to the end of its last
one, and its CRC deals it to a bucket. How much more often the target uses a bucket than the documents
do is that bucket's gain, and a document weighs the mean gain of its features. Gumbel noise, fixed by a
document's id, turns the highest weights into a random draw without replacement.

Texts are split once; the buckets of their features are stored, and all counts and sums come from these.
"""

from __future__ import annotations

import gc
import math
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from kestrel.llm.storage import stored
from kestrel.session import table_path

BUCKETS = 10_000
#: Documents with fewer words are not drawn.
LEAST_WORDS = 20
#: Percentage of the documents with enough words that is drawn.
DRAWN = 10
SEED = 2024
#: Long texts are split in pieces of about this many characters.
PIECE = 1 << 19
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_GAPS = re.compile(_BETWEEN + "+")
_SPLIT = Split(Regex(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), behavior="removed", invert=True)


@lru_cache(1 << 17)
def bucket(run: str) -> int:
    return zlib.crc32(run.encode()) % BUCKETS


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """A text in pieces of about ``size`` characters, never cut inside a word."""
    begin = 0
    while begin < len(text):
        gap = _GAPS.search(text, begin + size)
        end = gap.end() if gap else len(text)
        yield text[begin:end]
        begin = end


def word_runs(text: str, longest: int = 1, size: int = PIECE) -> Iterator[list[str]]:
    """Runs of one to ``longest`` words of a text in lower case, joined by one space, piece by piece."""
    before, seen = "", 0  # the last words of the piece before, which runs may begin with
    for piece in pieces(text, size):
        piece = before + _GAPS.sub(" ", piece)
        spans = [span for _, span in _SPLIT.pre_tokenize_str(piece)]
        for words in range(1, longest + 1):
            firsts = spans[max(0, seen - words + 1) :]
            yield [piece[first[0] : last[1]] for first, last in zip(firsts, firsts[words - 1 :], strict=False)]
        seen = min(longest - 1, len(spans))
        before = piece[spans[-seen][0] :].rstrip(" ") + " " if seen else ""


@contextmanager
def collector_paused() -> Iterator[None]:
    """Stops Python's search for reference cycles for a while.

    Splitting makes millions of small tuples without any, which are freed as soon as they are no longer
    used. Looking through them for cycles takes as long as all the rest.
    """
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


def hashed_features(docs: DataFrame, id_column: str, longest: int = 1) -> DataFrame:
    """(id, n_words, n_features, features): the buckets of each text's runs, as 16-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part, counts, found = batch.slice(i, 64), [], []
                with collector_paused():
                    for text in part.column("text"):
                        # Bytes are lowered in ASCII only.
                        lowered = (text.as_buffer().to_pybytes() if text.is_valid else b"").lower().decode()
                        n, own = 0, []
                        for k, runs in enumerate(word_runs(lowered, longest)):
                            n += len(runs) if k % longest == 0 else 0
                            own.append(np.fromiter(map(bucket, runs), np.uint16, len(runs)))
                        counts.append(n)
                        found.append(np.concatenate(own).tobytes() if own else b"")
                sizes = [len(x) // 2 for x in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())],
                    ["id", "n_words", "n_features", "features"],
                )

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "id long, n_words long, n_features long, features binary"
    )


def _histogram(hashed: DataFrame) -> list[int]:
    """How many features each bucket has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for features in batch.column("features"):
                total += np.bincount(np.frombuffer(features.as_buffer(), np.uint16), minlength=BUCKETS)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])

    counts = hashed.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = {r.bucket: r.n for r in counts.collect()}  # one row for each bucket at most
    return [found.get(b, 0) for b in range(BUCKETS)]


def gains(documents: list[int], target: list[int]) -> np.ndarray:
    """For each bucket, 1000 times the log of how much more the target uses it, rounded down."""
    all_documents, all_target = sum(documents) + BUCKETS, sum(target) + BUCKETS
    return np.array([
        math.floor(1000 * math.log(((t + 1) * all_documents) / ((s + 1) * all_target))) for s, t in zip(documents, target, strict=True)
    ], np.int64)


def drawn_documents(docs: DataFrame, target: DataFrame, percent: int = DRAWN, longest: int = 1, seed: int = SEED) -> DataFrame:
    """The draw over ``docs`` (doc_id, text) towards ``target`` (text): one row for each document.

    Returns doc_id, n_features, weight (mean gain of its features, rounded down; 0 without any), score
    (weight plus noise) and rank: 1, 2, 3... for the ``percent`` percent of the documents with at least
    20 words that score highest, ties to the smaller doc_id; null for all others. Null and empty texts have
    no features. Rows that repeat a doc_id are each scored and may each be drawn; a null doc_id comes last
    among ties. Other columns are ignored.
    """
    hashed = stored(hashed_features(docs, "doc_id", longest), "features")
    wanted = hashed_features(target.withColumn("__id", F.lit(0)), "__id", longest)
    gain = gains(_histogram(hashed), _histogram(wanted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x.as_buffer(), np.uint16) for x in batch.column("features")]
            weights = [int(gain[x].sum()) // len(x) if len(x) else 0 for x in own]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "n_words", "n_features")), pa.array(weights, pa.int64())],
                                             ["doc_id", "n_words", "n_features", "weight"])

    told = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(told, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = stored(
        hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
        .withColumn("may_draw", F.col("n_words") >= LEAST_WORDS),
        "scores",
    )
    # Scores are whole numbers within some tens of thousands, so there are few to number, and the noise
    # spreads documents over them: none has more than about 1 in 2500 of all.
    counts = scored.where("may_draw").groupBy("score").agg(F.count("*").alias("n"))
    every = F.sum("n").over(Window.partitionBy())
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = counts.select("score", above.alias("above"), F.expr("true").alias("may_draw"), F.floor(every * percent / 100).alias("draw")).where("above < draw")
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score", "may_draw").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = scored.join(F.broadcast(places), ["score", "may_draw"]).select("doc_id", "n_features", "weight", "score", rank.alias("rank"), "draw")
    others = scored.join(F.broadcast(places), ["score", "may_draw"], "left_anti")
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= F.col("draw"), F.col("rank")).cast("long").alias("rank")
    ).union(others.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long")))


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draw over all documents, towards the texts of the benchmark."""
    docs, target = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return drawn_documents(docs, target)
