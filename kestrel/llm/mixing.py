"""Mixing sources to target weights by entropy balancing.

Among all ways to weigh documents so that every source supplies its target number of words,
entropy balancing takes the one closest to the corpus as it is. Its weights are exponentials of
the document's words, one factor for each source, found by Newton's method on the convex dual.
Sources that must shrink thus keep as many documents as they can, and sources that must grow
repeat their longer ones first. The rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kestrel.llm.storage import stored
from kestrel.session import table_path

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
PRECISION = 1e-6
MAX_ROUNDS = 60
#: Documents that are rounded together; their errors cancel out.
ROUNDED_TOGETHER = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, docs, target) from ``sizes`` (source, size, docs).

    Sources in code point order, null last, take ``weights`` in turn and share all words by them.
    A target ends at ``max_copies`` times its source's size; the excess is shared out again by
    weight until no target is above its end.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # Filled up in this order, sources that reach their end come before those that don't.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "place")
    return (
        sizes.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"), F.sum("docs").alias("docs"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.array(*map(F.lit, weights))[F.col("place") % len(weights)].cast("double"))
        .withColumn("most", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("left", F.col("total") - F.sum("most").over(filling) + F.col("most"))
        .withColumn("weight_left", F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(filling) + F.col("weight"))
        .withColumn("level", F.max(F.col("left") / F.col("weight_left")).over(Window.partitionBy()))
        .select("source", "source_size", "docs", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def tilted_rates(sizes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``targets`` with ``tilt``: a document of ``size`` words is taken exp(tilt * size) times, at most ``max_copies``.

    Newton's method on the logarithm of the words taken, for all sources at once. Each round sums
    over the distinct sizes of each source; steps that leave the interval known to hold the
    solution are replaced by its middle.
    """
    end = F.lit(math.log(max_copies))
    share = F.col("target") / F.expr("nullif(source_size, 0)")
    grows, full = share > 1, share > max_copies * (1 - 1e-12)
    # No text has less than one word, so the tilt lies between log(share) and 0 or 0 and log(max_copies).
    state = stored(
        targets.withColumn("low", F.when(grows, 0.0).otherwise(F.coalesce(F.log(share), F.lit(0.0))))
        .withColumn("high", F.when(grows, end).otherwise(0.0))
        .withColumn("tilt", F.when(full, end).otherwise(0.0))
        .withColumn("off", F.coalesce((share > 0) & ~full, F.lit(False))),
        "tilts",
    )
    for _ in range(MAX_ROUNDS):
        if state.where("off").isEmpty():
            break
        power = F.col("tilt") * F.col("size")
        words = F.col("size") * F.col("docs") * F.exp(F.least(power, end))
        sums = (
            sizes.join(state.where("off").select(F.col("source").alias("of"), "tilt"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of")
            .agg(F.sum(words).alias("taken"), F.sum(F.when(power < end, words * F.col("size")).otherwise(0.0)).alias("slope"))
        )
        error = F.log(F.col("taken") / F.col("target"))
        step = F.col("tilt") - error * F.col("taken") / F.expr("nullif(slope, 0)")
        state = stored(
            state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("off", F.col("off") & (F.abs(error) > PRECISION))
            .withColumn("low", F.when(F.col("off") & (error < 0), F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("off") & (error > 0), F.col("tilt")).otherwise(F.col("high")))
            .withColumn("step", step)
            .withColumn("tilt", F.when(~F.col("off"), F.col("tilt")).when(F.expr("step > low and step < high"), F.col("step")).otherwise(F.expr("(low + high) / 2")))
            .select(*state.columns),
            "tilts",
        )
    return state.drop("low", "high", "off")


def copies_to_take(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source; others ignored).

    Returns doc_id, source, size (words; a null text has none), source_size, target (of its source)
    copies, from 0 to ``max_copies``, and same. Rows equal in doc_id, source and size are one document
    here and get one row, with their number in ``same``; each of them is taken ``copies`` times. Documents without words are taken once. The outcome depends on the rows alone, not on their order.
    """
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")
    items = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"))
        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("same")),
        "items",
    )
    sizes = stored(items.groupBy("source", "size").agg(F.sum("same").alias("docs")), "histogram")
    rates = tilted_rates(sizes, source_targets(sizes, weights, max_copies), max_copies)
    end = F.lit(math.log(max_copies))
    # From the longest document on, each takes what brings the words taken closest to the words due.
    turn = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("docs") / ROUNDED_TOGETHER))
    item = F.struct(
        (-F.col("size")).alias("minus_size"), F.xxhash64("doc_id", F.lit(1)).alias("shuffled"), "doc_id", "size", "same",
        (F.col("size") * F.col("same")).cast("double").alias("words"),
        F.exp(F.least(F.col("tilt") * F.col("size"), end)).alias("rate"),
    )
    copies = f"cast(least({max_copies}, greatest(0, coalesce(round(x.rate + seen.owed / nullif(x.words, 0)), 1))) as int)"
    return (
        items.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .groupBy("of", "source_size", "target", turn.alias("turn"))
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
        .withColumn("taken", F.expr(
            "aggregate(items, named_struct('owed', 0D, 'copies', cast(array() as array<int>)), (seen, x) -> named_struct("
            f"'owed', seen.owed + x.words * (x.rate - {copies}), 'copies', concat(seen.copies, array({copies}))), seen -> seen.copies)"
        ))
        .select("of", "source_size", "target", F.inline(F.arrays_zip("items", "taken")))
        .select("items.doc_id", F.col("of").alias("source"), "items.size", "source_size", "target", F.col("taken").alias("copies"), "items.same")
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` as the mix takes them: some left out, some repeated, all columns as they were."""
    taken = copies_to_take(docs, weights, max_copies).where("copies > 0").select(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("size").alias("__size"), F.col("copies").alias("__copies")
    )
    size = F.regexp_count(F.coalesce(docs["text"], F.lit("")), F.lit(WORD)).cast("long")
    same = (
        docs["doc_id"].cast("long").eqNullSafe(taken["__id"])
        & docs["source"].cast("string").eqNullSafe(taken["__source"]) & (size == taken["__size"])
    )
    return docs.join(taken, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(
        *(docs[f"`{c}`"] for c in docs.columns)
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every document, repeats counted; repeated rows are returned each."""
    taken = copies_to_take(spark.read.parquet(table_path(data_dir, "documents")))
    return taken.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("same")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
