"""Reproducible split uniforms from MD5, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split cut points: train below the first, validation below the second, test above.
TRAIN_CUT = 0.8
VALIDATION_CUT = 0.9
DEFAULT_SEED = 42


def split_uniform(*keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """u in [0, 1): the first 8 hex digits of MD5('<seed>:<key1>:<key2>...') over 2^32.

    Keys are written in decimal. The same key always gets the same u, so every row of one
    key lands in the same split whatever the partitioning.
    """
    parts = [F.lit(str(seed))] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    head = F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_name(u: Column, train_cut: float = TRAIN_CUT, validation_cut: float = VALIDATION_CUT) -> Column:
    """'train', 'validation' or 'test' for a split uniform."""
    return (
        F.when(u < train_cut, F.lit("train"))
        .when(u < validation_cut, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
