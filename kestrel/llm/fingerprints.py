"""Document fingerprints by order MinHash.

A text's runs of five words are numbered by occurrence, so a repeated run counts again. One hash
deals them to 64 bins; each bin keeps its two smallest, puts them back into text order and hashes
the pair. Two fingerprints agree in a bin only if the texts share both runs in the same order,
so that moved text lowers the likeness, as it raises the edit distance.

Everything is a column expression. Arrays of longs are sorted with the position in the low bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from kestrel.llm.ranges import half, weigh_ranges
from kestrel.llm.storage import stored
from kestrel.session import table_path

SPACES = r"[\x20\x09-\x0D]+"
RUN_WORDS = 5
BIN_BITS = 6
POSITION_BITS = 24
#: Rows and bytes of neighbouring documents that one task sorts together.
TASK_ROWS = 2_000
TASK_BYTES = 16 << 20


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array of longs, one for each bin with a run in it.

    Runs are taken from whole texts and with case. A text of fewer words has one run, its whole
    sequence; a null or empty text has none and an empty array.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")
    hashes = let(words, lambda ws: F.transform(ws, lambda w: F.xxhash64(w)))
    return let(let(hashes, _runs), lambda runs: let(F.array_sort(_numbered(runs)), _pairs))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins used by either fingerprint in which both agree; 1 for two empty ones."""
    bins = F.size(F.array_distinct(F.transform(F.concat(a, b), lambda v: F.shiftright(v, 32))))
    return F.when(bins == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / bins)


def as_text(prints: Column) -> Column:
    """A fingerprint as a string of hexadecimal numbers."""
    return F.array_join(F.transform(prints, lambda v: F.lower(F.hex(v))), ".")


def _low(position_of: Column) -> Column:
    return position_of.bitwiseAND((1 << POSITION_BITS) - 1)


def _with_position(value: Column, position: Column) -> Column:
    return value.bitwiseAND(-(1 << POSITION_BITS)).bitwiseOR(position)


def _runs(hashes: Column) -> Column:
    """Sorted hashes of the runs, each with its position in the low bits."""
    last = F.greatest(F.size(hashes) - RUN_WORDS, F.lit(0))

    def run(i: Column) -> Column:
        return _with_position(F.xxhash64(*(F.get(hashes, i + j) for j in range(RUN_WORDS))), _low(i.cast("long")))

    runs = F.transform(F.sequence(F.lit(0), last), run)
    return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(F.array_sort(runs))


def _numbered(runs: Column) -> Column:
    """A new hash of each run with its occurrence number, the position still in the low bits."""

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS), F.lit(False))

    def repeats(v: Column, i: Column) -> Column:
        return same(v, F.get(runs, i - 1)) | same(v, F.get(runs, i + 1))

    def number(v: Column, n: Column) -> Column:
        return _with_position(F.xxhash64(F.shiftright(v, POSITION_BITS), n), _low(v))

    def count(again: Column) -> Column:
        # Where each group of equal runs begins: a running maximum, by steps of 1, 2, 4 and so on.
        begins = F.transform(again, lambda v, i: F.when(same(v, F.get(again, i - 1)), F.lit(0)).otherwise(i))
        steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(again) + F.lit(1))).cast("int"))
        begins = F.aggregate(
            steps, begins,
            lambda seen, s: F.transform(seen, lambda b, i: F.greatest(b, F.get(seen, i - F.call_function("shiftleft", F.lit(1), s)))),
        )
        return let(begins, lambda first: F.transform(again, lambda v, i: number(v, i - F.get(first, i))))

    single = F.transform(F.filter(runs, lambda v, i: ~repeats(v, i)), lambda v: number(v, F.lit(0)))
    return F.concat(single, let(F.filter(runs, repeats), lambda again: F.when(F.size(again) == 0, again).otherwise(count(again))))


def _pairs(ranked: Column) -> Column:
    """The two smallest of each bin, hashed in text order; the bin stays in the high bits."""

    def bin_of(v: Column) -> Column:
        return F.shiftright(v, 64 - BIN_BITS)

    def first(v: Column, i: Column) -> Column:
        return F.coalesce(bin_of(v) != bin_of(F.get(ranked, i - 1)), F.lit(True))

    def pair(v: Column, i: Column) -> Column:
        second = F.get(ranked, i + 1)
        a, b = F.shiftright(v, POSITION_BITS), F.when(bin_of(second) == bin_of(v), F.shiftright(second, POSITION_BITS))
        hashed = F.when(b.isNull(), F.xxhash64(a)).when(_low(v) < _low(second), F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
        return F.shiftleft(bin_of(v), 32).bitwiseOR(hashed.bitwiseAND(0xFFFFFFFF))

    return F.filter(F.transform(ranked, lambda v, i: F.when(first(v, i), pair(v, i))), lambda p: p.isNotNull())


def with_next_document(docs: DataFrame, prints: Callable[[Column], Column]) -> DataFrame:
    """``docs`` (doc_id, text) with ``print`` = prints(text), and ``next_text`` and ``next_print``.

    The next document has the next smaller doc_id; after the smallest comes the largest. Documents
    are sorted within ranges of ids; the last of each range finds its successor in a copy that the
    range below sends up, so that texts are exchanged once and no task sees all of them.
    """
    keyed = docs.select("doc_id", "text", half(F.coalesce("doc_id", F.lit(-(2**63)))).alias("major"), F.lit(0).cast("long").alias("minor"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    measured = stored(keyed.select("major", "minor", size.alias("size")), "ids")
    ranges = weigh_ranges(measured, TASK_ROWS, TASK_BYTES)
    up, everything = Window.orderBy("low_major"), Window.partitionBy()
    ends = stored(
        ranges.table.select(
            "range_id", F.col("high_major").alias("top"),
            F.coalesce(F.lead("range_id").over(up), F.min_by("range_id", "low_major").over(everything)).alias("above"),
        ),
        "ends",
    )
    here = F.struct("range_id", F.lit(0).alias("guest"))
    there = F.struct(F.col("above").alias("range_id"), F.lit(1).alias("guest"))
    placed = (
        ranges.place(keyed).join(ends, "range_id")
        .withColumn("at", F.explode(F.when(F.col("major") == F.col("top"), F.array(here, there)).otherwise(F.array(here))))
        .select("doc_id", "text", "at.range_id", "at.guest")
    )
    in_range = Window.partitionBy("range_id").orderBy("guest", F.col("doc_id").desc_nulls_last(), "text")
    return (
        placed.repartition("range_id")
        .withColumn("print", prints(F.col("text")))
        .withColumn("next_text", F.lead("text").over(in_range))
        .withColumn("next_print", F.lead("print").over(in_range))
        .where("guest = 0").drop("range_id", "guest")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are.

    The edited text has its last third replaced by the beginning of the next document.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    chars = F.length("text")
    third = F.floor(chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), chars - third), F.substring("next_text", F.lit(1), third))
    return (
        with_next_document(docs, fingerprint)
        .select("doc_id", chars.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
        .withColumn("edited_print", fingerprint(F.col("edited")))
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
            as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
            likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
            likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        )
    )
