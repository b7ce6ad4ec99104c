"""Word counting over the text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.text import approx_vocabulary, tokenize, word_count
from kestrel.session import new_job_folder
from kestrel.sources.tables import read_table
from kestrel.sources.text_io import folder_exists, read_text_lines, write_word_counts


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """file, line_no, token_no, token: every token of every stored text line."""
    lines = read_table(spark, data_dir, "text_lines").select("file", "line_no", "line")
    return tokenize(lines)


def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts every token of the text lines and saves ``(word,count)`` lines to a new folder.

    Returns word, cnt. Counts are computed once, into a table of their own, since words may hold
    characters that end a line. Writing fails when ``out_dir`` already exists.
    """
    return _saved_counts(read_table(spark, data_dir, "text_lines").select("line"), out_dir)


def word_count_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The same for the text files under ``path``."""
    return _saved_counts(read_text_lines(spark, path), out_dir)


def _saved_counts(lines: DataFrame, out_dir: str | None) -> DataFrame:
    spark = lines.sparkSession
    if out_dir is not None and folder_exists(spark, out_dir):
        raise FileExistsError(f"{out_dir} exists already; nothing was counted or written")
    table = new_job_folder(spark, "word-count-table")
    word_count(lines).write.parquet(table)
    counts = spark.read.schema("word string, cnt bigint").parquet(table)
    write_word_counts(counts, out_dir or new_job_folder(spark, "word-count"))
    return counts


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_tokens (exact), n_words_approx: the vocabulary size estimated in one pass."""
    return approx_vocabulary(read_table(spark, data_dir, "text_lines").select("line"))


# Reference SQL (DuckDB) over the table text_lines, for checking the queries above.
_LINE_TOKENS_CTE = """
WITH cleaned AS (
    SELECT file, line_no, regexp_replace(line, chr(13) || '$', '') AS l FROM text_lines
), toks AS (
    SELECT file, line_no,
           CASE WHEN l = '' THEN ['']
                WHEN rtrim(l, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(l, ' '), ' ') END AS t
    FROM cleaned
)"""

TOKENS_SQL = _LINE_TOKENS_CTE + """
SELECT file, line_no, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS token_no, unnest(t) AS token
FROM toks
"""

WORD_COUNTS_SQL = _LINE_TOKENS_CTE + """
SELECT word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(t) AS word FROM toks)
GROUP BY word
"""
