"""Intermediate tables in the shared folder, and whole groups of rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kestrel.session import new_job_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    What follows no longer depends on the steps before, so a lost executor costs only the
    tasks that it was running.
    """
    path = new_job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut between two tables."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if rest and rest[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        other = np.flatnonzero(keys != keys[-1])
        if len(other):
            cut = int(other[-1]) + 1
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = [batch.slice(cut)]
        else:
            rest.append(batch)
    if rest:
        yield pa.Table.from_batches(rest)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and the number of keys at the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)


def each_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each group of batches sorted by ``key``."""
    for table in whole_groups(batches, key):
        bounds = group_bounds(table[key].to_numpy())
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield table.slice(begin, end - begin)
