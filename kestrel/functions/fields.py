"""Checks and conversions of delimited text fields.

Patterns end in ``\\z`` (the very end of the text) rather than ``$``, which in Java regular
expressions also matches before a final line terminator such as a stray carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer: optional leading minus, ASCII digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Plain decimal rating: optional minus, digits, optionally a point and more digits.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Number forms accepted in page fields, e.g. 0.5, -1, 12, 1.0E-4.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The missing-value mark of page fields.
MISSING_MARK = "?"


def int32_or_null(field: Column) -> Column:
    """The field as a 32-bit integer when it is a base-10 integer in range, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("int"))


def int64_or_null(field: Column) -> Column:
    """The field as a 64-bit integer when it is a base-10 integer in range, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def plain_decimal_or_null(field: Column) -> Column:
    """The field as a double when it is a plain decimal number, else null."""
    return F.when(field.rlike(PLAIN_DECIMAL_PATTERN), field.try_cast("double"))


def strip_quotes(field: Column) -> Column:
    """The field with every double-quote character removed."""
    return F.translate(field, '"', "")


def imputed_number(field: Column, name: str) -> Column:
    """A quoted numeric field as a double: the missing mark becomes 0.0.

    A null or any text that is neither the mark nor a number stops the job with an error
    naming the field, rather than skipping the row.
    """
    v = strip_quotes(field)
    return (
        F.when(v == MISSING_MARK, F.lit(0.0))
        .when(v.rlike(NUMBER_PATTERN), v.cast("double"))
        .otherwise(
            F.raise_error(
                F.concat(F.lit(f"field {name} is not a number: "), F.coalesce(v, F.lit("null")))
            ).cast("double")
        )
    )
