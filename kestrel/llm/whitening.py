"""Whitening of embeddings by their leading principal components, found by Jacobi-Davidson.

The covariance is never built. The cluster only multiplies it with a few vectors at once: every task
centres its rows, multiplies, and sends back sums. From such products the solver keeps a subspace,
takes the best eigenvectors in it (Rayleigh-Ritz) and widens it by corrections, which a few MINRES steps
find among the directions that the eigenvectors don't cover yet. Pairs whose residual has reached double
precision are locked: they get no more corrections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.storagelevel import StorageLevel

from kestrel.llm.storage import stored
from kestrel.session import table_path

COMPONENTS = 16
#: Entries are rounded down to this part of 1, so that sums are exact and equal vectors are equal.
GRID = 64
#: Added to each entry on the grid.
OFFSET = 1_000_000
#: Larger entries don't fit the grid.
LARGEST = float(1 << 44)
#: Steps of the inner solver for each correction.
INNER_STEPS = 3
#: A residual is as small as doubles allow below this share of the largest eigenvalue.
PRECISION = 1e-13
#: Directions with less variance than this share of the largest one have none but rounding errors.
FLAT = 1e-12


@dataclass
class Whitening:
    """``n`` distinct vectors with ``sums`` for each dimension, unit eigenvectors as columns, by falling value."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float = 0.0
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less their mean; the difference is taken in integers while it fits."""
        mean = self.sums // self.n
        return (rows - mean) - (self.sums - mean * self.n) / self.n

    def project(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.vectors / np.sqrt(self.values)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Exact sums of (n * x - sum)**2; None where 64 bits don't hold one."""
        apart = self.centred(rows) * self.n
        if (apart**2).sum(1).max(initial=0) < 2.0**62:
            return ((rows * self.n - self.sums) ** 2).sum(1).tolist()
        exact = [sum((int(x) * self.n - int(s)) ** 2 for x, s in zip(row, self.sums, strict=True)) for row in rows]
        return [value if value < 1 << 63 else None for value in exact]


def on_grid(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): vectors on the grid, without those that are null or hold null or non-finite entries.

    Entries beyond 2**44 count as infinite. If lengths differ, those of the most frequent length stay,
    the shorter one if two are as frequent.
    """
    fits = F.forall("embedding", lambda c: F.coalesce((F.abs(c) < LARGEST) & ~F.isnan(c), F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID).cast("long") + OFFSET)
    rows = vectors.where(F.col("embedding").isNotNull() & fits & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), x.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    return rows.where(F.size("x") == (lengths[0].length if lengths else 0))


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The leading components of ``distinct`` (x), fewer if the vectors vary in fewer directions."""
    first = distinct.first()
    if first is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    d = len(first.x)
    sums = _summed(distinct, lambda rows: np.append(rows.sum(0), len(rows)), "long")
    fit = Whitening(int(sums[-1]), sums[:-1], np.zeros((d, 0)), np.zeros(0))
    fit.trace = float(_summed(distinct, lambda rows: np.array([(fit.centred(rows) ** 2).sum()]))[0]) / fit.n

    def times(u: np.ndarray) -> np.ndarray:
        """The covariance times some vectors, as one job."""
        def work(rows: np.ndarray) -> np.ndarray:
            centred = fit.centred(rows)
            return centred.T @ (centred @ u)

        return _summed(distinct, work).reshape(u.shape) / fit.n

    fit.values, fit.vectors = largest_eigenpairs(times, d, components)

    def covariance(rows: np.ndarray) -> np.ndarray:
        white = fit.project(rows)
        return white.T @ white

    if len(fit.values):
        found = _summed(distinct, covariance).reshape(len(fit.values), -1) / fit.n
        fit.identity_error = float(np.abs(found - np.eye(len(found))).max())
    return fit


def largest_eigenpairs(times: Callable[[np.ndarray], np.ndarray], d: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix known by its products."""
    count, width = min(count, d), min(d, count + 4)
    basis = np.linalg.qr(np.random.Generator(np.random.PCG64(12)).normal(size=(d, width)))[0]
    images = times(basis)
    while True:
        inside = basis.T @ images
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz = basis @ turn[:, :count]
        residual = images @ turn[:, :count] - ritz * values[:count]
        scale = max(values[0], 0.0)
        there = values[:count] > FLAT * scale
        wrong = there & (np.linalg.norm(residual, axis=0) > PRECISION * scale)
        if scale == 0 or basis.shape[1] == d or not wrong.any():
            return values[:count][there], ritz[:, there]
        if basis.shape[1] + wrong.sum() > 8 * width:  # start anew from the best directions
            basis, images = basis @ turn[:, : 2 * width], images @ turn[:, : 2 * width]
        new = _corrections(times, ritz, values[:count][wrong], residual[:, wrong])
        for _ in range(2):
            new = new - basis @ (basis.T @ new)
            new, size = np.linalg.qr(new)
            new = new[:, np.abs(np.diag(size)) > 1e-10]
        new = new[:, : d - basis.shape[1]]
        if not new.shape[1]:  # nothing is left outside: the subspace is closed under the matrix
            return values[:count][there], ritz[:, there]
        basis, images = np.hstack([basis, new]), np.hstack([images, times(new)])


def _corrections(times: Callable, ritz: np.ndarray, values: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Solves the projected correction equation of every pair by MINRES, all columns side by side."""
    def outside(v: np.ndarray) -> np.ndarray:
        return v - ritz @ (ritz.T @ v)

    b = outside(-residual)
    beta = np.linalg.norm(b, axis=0)
    b, values, beta = b[:, beta > 0], values[beta > 0], beta[beta > 0]
    v, v_old = b / beta, np.zeros_like(b)
    x, w, w_old = np.zeros_like(b), np.zeros_like(b), np.zeros_like(b)
    eta, c, c_old = beta.copy(), np.ones_like(beta), np.ones_like(beta)
    s, s_old = np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        p = outside(times(v) - v * values)
        alpha = (v * p).sum(0)
        p -= v * alpha + v_old * beta
        after = np.linalg.norm(p, axis=0)
        diagonal, above, far = c * alpha - c_old * s * beta, s * alpha + c_old * c * beta, s_old * beta
        length = np.maximum(np.hypot(diagonal, after), np.finfo(float).tiny)
        c_old, s_old, c, s = c, s, diagonal / length, after / length
        w, w_old = (v - w * above - w_old * far) / length, w
        x += w * (c * eta)
        eta = -s * eta
        v, v_old, beta = p / np.maximum(after, np.finfo(float).tiny), v, after
    size = np.linalg.norm(x, axis=0)
    return x[:, size > 0] / size[size > 0]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(table: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of what ``work`` makes of all rows; each task sends one array of that size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (work(_matrix(b.column("x"))).ravel() for b in batches if b.num_rows)
        total = next(parts, None)
        if total is not None:
            total = sum(parts, total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total)], ["place", "value"])

    parts = table.select("x").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = parts.toArrow().sort_by("place")
    return found["value"].to_numpy()


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector of ``vectors`` (vec_id, embedding; others ignored) and component, from 1.

    Returns vec_id, component, n (distinct vectors that the components were fitted on), deviation (exact
    squared distance from the mean, times n squared; null beyond 64 bits), whitened, explained (share of
    the variance) and identity_error (how far the covariance of the whitened vectors is from the identity).

    Rows that :func:`on_grid` drops are left out. Repeated vectors are fitted once and each returned.
    There are fewer components if the vectors vary in fewer directions, and no rows if they are all equal.
    """
    rows = on_grid(vectors)
    distinct = stored(rows.select("x").distinct(), "vectors").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = fit_whitening(distinct, components)
    finally:
        distinct.unpersist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.values)
        for batch in batches:
            if batch.num_rows and k:
                x, m = _matrix(batch.column("x")), batch.num_rows
                of_row = pa.array(np.repeat(np.arange(m), k))
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(of_row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * k, fit.n)), pa.array(fit.deviations(x), pa.int64()).take(of_row), pa.array(fit.project(x).ravel()),
                    pa.array(np.tile(fit.values / fit.trace, m)), pa.array(np.full(m * k, fit.identity_error)),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(
        run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, whitened by their 16 leading components."""
    return whitened_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
