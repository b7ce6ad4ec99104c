"""Parsing of raw tab-separated rating lines into typed ratings and a quarantine.

A line is checked after dropping one trailing carriage return and splitting at every tab.
It is good when it has at least three fields, the first two are base-10 integers within
32-bit range and the third is a plain decimal number. The fourth field, when it is a base-10
integer, is the Unix-seconds timestamp; fields after it do not matter. Checks run in a fixed
order and the first failure names the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.fields import int32_or_null, int64_or_null, plain_decimal_or_null
from kestrel.functions.text import drop_trailing_cr

# Reasons a line is set aside, in the order they are checked.
REJECT_REASONS = ["too_few_fields", "bad_user", "bad_item", "bad_rating"]

GOOD_COLUMNS = ["file", "line_no", "user_id", "item_id", "rating", "ts"]
QUARANTINE_COLUMNS = ["file", "line_no", "line", "reason"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its parsed fields and ``reason`` (null for good lines).

    Output: file, line_no, line, user_id int, item_id int, rating double, ts bigint, reason.
    """
    fields = F.split(drop_trailing_cr(F.col("line")), "\t", -1)
    parsed = lines.select(
        "file", "line_no", "line",
        F.size(fields).alias("_n"),
        int32_or_null(F.get(fields, 0)).alias("user_id"),
        int32_or_null(F.get(fields, 1)).alias("item_id"),
        plain_decimal_or_null(F.get(fields, 2)).alias("rating"),
        int64_or_null(F.get(fields, 3)).alias("ts"),
    )
    reason = (
        F.when(F.col("_n") < 3, F.lit("too_few_fields"))
        .when(F.col("user_id").isNull(), F.lit("bad_user"))
        .when(F.col("item_id").isNull(), F.lit("bad_item"))
        .when(F.col("rating").isNull(), F.lit("bad_rating"))
    )
    return parsed.withColumn("reason", reason).drop("_n")


def good_ratings(parsed: DataFrame) -> DataFrame:
    """Typed rows of the good lines: file, line_no, user_id, item_id, rating, ts."""
    return parsed.filter(F.col("reason").isNull()).select(*GOOD_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The bad lines as stored, with the first reason each fails: file, line_no, line, reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def routed(parsed: DataFrame) -> DataFrame:
    """Parsed lines with a ``table`` column, 'ratings' or 'quarantine', for one partitioned write.

    Writing this once with ``partitionBy('table')`` lands every line in exactly one of the two
    tables in a single pass over the input.
    """
    return parsed.select(
        *GOOD_COLUMNS, "line", "reason",
        F.when(F.col("reason").isNull(), F.lit("ratings")).otherwise(F.lit("quarantine")).alias("table"),
    )
