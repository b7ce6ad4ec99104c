import os

import pytest

from kestrel.operators.text import approx_vocabulary, tokenize, word_count
from kestrel.plans import text_jobs
from kestrel.sources.text_io import read_word_counts, write_word_counts
from tests.sqlcheck import assert_matches_sql

# Made-up lines covering the tokenising rules.
CASES = [
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    (" a  b", ["", "a", "", "b"]),
    ("a\tb", ["a\tb"]),
    ("x\r", ["x"]),
    ("\r", [""]),
    ("y\r\r", ["y\r"]),
    ("The the end ", ["The", "the end"]),
]


def test_tokens_follow_single_space_split(spark):
    lines = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CASES)], "line_no long, line string")
    got = {}
    for r in tokenize(lines).collect():
        got.setdefault(r["line_no"], []).append((r["token_no"], r["token"]))
    for i, (_, want) in enumerate(CASES):
        assert [t for _, t in sorted(got.get(i, []))] == want


def test_word_count_of_hand_lines(spark):
    lines = spark.createDataFrame([(s,) for s, _ in CASES[:5]], "line string")
    got = {r["word"]: r["cnt"] for r in word_count(lines).collect()}
    assert got == {"a": 2, "b": 2, "": 3, "a\tb": 1}


def test_word_counts_round_trip_and_never_overwrite(spark, scratch):
    counts = spark.createDataFrame([("x,", 1), ("", 3), ("(a)", 2)], "word string, cnt long")
    out = os.path.join(scratch, "counts")
    write_word_counts(counts, out)
    lines = sorted(r["value"] for r in spark.read.text(out).collect())
    assert lines == ["((a),2)", "(,3)", "(x,,1)"]
    assert sorted(map(tuple, read_word_counts(spark, out).collect())) == [("", 3), ("(a)", 2), ("x,", 1)]
    with pytest.raises(Exception):
        write_word_counts(counts, out)


def test_tokenize_matches_sql(spark, sf001):
    assert_matches_sql(text_jobs.tokenize_lines(spark, sf001), sf001, text_jobs.TOKENS_SQL)


def test_word_count_job_matches_sql(spark, sf001, scratch):
    df = text_jobs.word_count_job(spark, sf001, os.path.join(scratch, "wc"))
    assert_matches_sql(df, sf001, text_jobs.WORD_COUNTS_SQL)


def test_approx_vocabulary_is_close(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    exact = word_count(lines).count()
    row = approx_vocabulary(lines).first()
    assert abs(row["n_words_approx"] - exact) <= 0.05 * exact
    assert row["n_tokens"] == word_count(lines).agg({"cnt": "sum"}).first()[0]


def test_read_text_lines_keeps_blank_lines(spark, scratch):
    from kestrel.sources.text_io import read_text_lines

    path = os.path.join(scratch, "notice.txt")
    with open(path, "w") as fh:  # a made-up text file
        fh.write("one two\n\n   \nThe end\n")
    rows = read_text_lines(spark, path).collect()
    assert [r["line"] for r in rows] == ["one two", "", "   ", "The end"]
    assert all(r["file"].endswith("notice.txt") for r in rows)
    counts = {r["word"]: r["cnt"] for r in word_count(read_text_lines(spark, path)).collect()}
    assert counts == {"one": 1, "two": 1, "": 1, "The": 1, "end": 1}
