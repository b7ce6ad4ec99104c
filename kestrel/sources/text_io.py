"""Plain-text lines in and ``(word,count)`` lines out."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, blank lines included.

    Columns: file (the source file), line (without its newline). Only a line feed ends a line.
    """
    return _lines(spark, path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """file, line_no, line: the same with each line's 1-based number in its file.

    Large files are read in pieces. One count per piece tells where its numbers start, so the
    lines themselves are not shuffled.
    """
    placed = _lines(spark, path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed.groupBy("file", "piece").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "file", "piece", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return placed.join(pieces, ["file", "piece"]).select(
        "file", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever storage it names."""
    try:
        spark.read.text(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def write_word_counts(counts: DataFrame, out_dir: str) -> None:
    """Writes one ``(word,count)`` line per word, unescaped, to a new folder.

    Fails before writing anything when ``out_dir`` already exists, so earlier output is
    never overwritten.
    """
    (
        counts.select(F.format_string("(%s,%d)", "word", "cnt").alias("value"))
        .write.mode("errorifexists")
        .text(out_dir)
    )


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Reads ``(word,count)`` lines back; the count follows the last comma.

    Words are written unescaped and may hold commas, so the line is cut at its last comma.
    """
    body = "substring(value, 2, length(value) - 2)"
    return spark.read.text(path).select(
        F.expr(f"substring({body}, 1, length({body}) - locate(',', reverse({body})))").alias("word"),
        F.expr(f"cast(substring_index({body}, ',', -1) as bigint)").alias("cnt"),
    )
