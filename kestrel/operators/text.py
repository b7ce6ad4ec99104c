"""Tokenising text lines and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import line_tokens

# Relative standard deviation asked of the approximate distinct counts (HyperLogLog++). It
# gives 2^12 registers, a standard error of about 1.7 %, so an estimate lands within 5 % of
# the exact count in over 99 % of runs; finer settings cost several times more to merge.
APPROX_RSD = 0.02


def tokenize(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per token with its 1-based ``token_no`` in the line; other columns are kept."""
    others = [c for c in lines.columns if c != line_col]
    return lines.select(*others, F.posexplode(line_tokens(F.col(line_col))).alias("_p", "token")).select(
        *others, (F.col("_p") + 1).cast("int").alias("token_no"), "token"
    )


def tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Just the tokens (column ``word``), one row per occurrence."""
    return lines.select(F.explode(line_tokens(F.col(line_col))).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """word, cnt: occurrences per distinct token; partial counts are combined per task first."""
    return tokens(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def approx_vocabulary(lines: DataFrame, line_col: str = "line", rsd: float = APPROX_RSD) -> DataFrame:
    """One row: the exact token count and an estimate of the number of distinct tokens."""
    return tokens(lines, line_col).agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words_approx"),
    )
