"""Cutting a table into key ranges of bounded weight by counting, never by sorting it whole.

Rows have a major key, a minor key and a size. Ranges start as even slices of the major key.
Each round counts rows and bytes per range exactly and slices only those that are still too
heavy, along the minor key once a single major key is left. Hot keys are thus split as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from kestrel.llm.storage import stored

FIRST_RANGES = 1024
MAX_SLICES = 4096


@dataclass
class Ranges:
    """``table`` has a row for each range (range_id, rows, bytes, low_major, low_minor,
    high_major, high_minor); ``cuts`` has what leads a row to its range, one table a round."""

    low: int
    step: int
    cuts: list[DataFrame]
    table: DataFrame | None = None

    def place(self, rows: DataFrame) -> DataFrame:
        """Add ``range_id`` to rows that have the columns ``major`` and ``minor``."""
        rows = rows.withColumn("range_id", F.expr(f"(major - {self.low}L) div {self.step}L"))
        for cut in self.cuts:
            value = F.when(F.col("cut_minor"), F.col("minor")).otherwise(F.col("major"))
            slice_ = F.floor((value - F.col("cut_low")) / F.col("cut_step")).cast("long")
            inner = F.when(F.col("cut_low").isNull(), F.col("range_id")).otherwise(F.xxhash64("range_id", slice_))
            rows = rows.join(cut, "range_id", "left").withColumn("range_id", inner).drop("cut_minor", "cut_low", "cut_step")
        return rows


def half(key: Column) -> Column:
    """A 64-bit key at half its width, in the same order, so that differences fit in 64 bits."""
    return F.shiftright(key, 1)


def weigh_ranges(measured: DataFrame, max_rows: float, max_bytes: float) -> Ranges:
    """Ranges of ``measured`` (major, minor, size) with at most ``max_rows`` rows and ``max_bytes`` bytes.

    Only a range of rows that agree in both keys can be heavier. Keys are those of :func:`half`.
    """
    low, high = measured.agg(F.min("major"), F.max("major")).first()
    ranges = Ranges(low or 0, ((high or 0) - (low or 0)) // FIRST_RANGES + 1, [])
    while True:
        ranges.table = stored(
            ranges.place(measured).groupBy("range_id").agg(
                F.count("*").alias("rows"), F.sum("size").alias("bytes"),
                F.min("major").alias("low_major"), F.min("minor").alias("low_minor"),
                F.max("major").alias("high_major"), F.max("minor").alias("high_minor"),
            ),
            "ranges",
        )
        weight = F.greatest(F.col("rows") / max_rows, F.col("bytes") / max_bytes)
        one_major = F.col("low_major") == F.col("high_major")
        low_key = F.when(one_major, F.col("low_minor")).otherwise(F.col("low_major"))
        width = F.when(one_major, F.col("high_minor")).otherwise(F.col("high_major")) - low_key
        slices = F.least(F.lit(MAX_SLICES), F.ceil(weight * 2) + 1)
        heavy = ranges.table.where((weight > 1) & (width > 0)).select(
            "range_id", one_major.alias("cut_minor"), low_key.alias("cut_low"),
            (F.floor(width / slices) + 1).cast("long").alias("cut_step"),
        )
        cut = stored(heavy, "cuts")
        if cut.isEmpty():
            return ranges
        ranges.cuts.append(cut)
