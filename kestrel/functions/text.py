"""Line and token expressions.

Tokens follow Java's ``String.split(" ")``: split at every single space (U+0020), keep
leading and inner empty tokens, drop trailing ones. So an empty line gives one empty token
and a line of only spaces gives none. Tabs, non-breaking spaces and every other character
belong to tokens; nothing is case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.regexp_replace(line, "\r\\z", "")


def space_tokens(line: Column) -> Column:
    """``array<string>`` of the tokens of a line, as described in the module docstring."""
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def line_tokens(line: Column) -> Column:
    """Tokens of a raw stored line: one trailing carriage return is dropped first."""
    return space_tokens(drop_trailing_cr(line))
