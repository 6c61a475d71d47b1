"""Whitening of embeddings by spectral divide and conquer.

The covariance of all vectors is summed up exactly in whole numbers.  The polar
factor of the covariance, shifted by its mean eigenvalue, gives the projectors on
the spaces of its larger and smaller eigenvalues; each space is split again until
single components are left.  The polar factor comes from the QR-based, dynamically
weighted Halley iteration (QDWH).  The components are then sent to all tasks, which
project their rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partcatalog.llm.texts import ddl, record_batch

# Components whose share of the variance is below this carry no direction.
LEAST_SHARE = 1e-12
EXACT = 2**53  # whole numbers up to here are exact as doubles
LONGEST = 2**63 - 1
SUM = {"i": "int", "j": "int", "total": "double"}
WHOLE_SUM = {**SUM, "total": "long"}
WHITENED = {"vec_id": "long", "deviation": "long", "whitened": "array<double>"}


def polar_factor(matrix: np.ndarray, smallest: float) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix whose singular values lie
    between ``smallest`` (above 0) and 1."""
    n = len(matrix)
    x, low = matrix, smallest
    while True:
        squared = low * low
        d = np.cbrt(4 * (1 - squared) / squared**2)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(8 - 4 * d + 8 * (2 - squared) / (squared * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.concatenate((np.sqrt(c) * x, np.eye(n))))
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        after = (after + after.T) / 2
        low = min(1.0, low * (a + b * squared) / (1 + c * squared))
        if np.linalg.norm(after - x) < 1e-10 * np.sqrt(n):
            return after
        x = after


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the spaces that belong to the eigenvalues above and
    below a shift near the mean eigenvalue."""
    n = len(matrix)
    spread = np.linalg.norm(matrix - np.trace(matrix) / n * np.eye(n))
    shift = np.trace(matrix) / n
    while True:
        moved = matrix - shift * np.eye(n)
        scale = np.linalg.norm(moved)
        try:
            smallest = 1 / np.linalg.norm(np.linalg.inv(moved / scale))
        except np.linalg.LinAlgError:
            smallest = 0.0
        if smallest > 1e-9:
            break
        shift += 1e-3 * spread / n  # an eigenvalue lies on the shift
    projector = (polar_factor(moved / scale, smallest) + np.eye(n)) / 2
    above = min(n - 1, max(1, round(float(np.trace(projector)))))
    basis = np.random.default_rng(0).normal(size=(n, above))
    for _ in range(2):
        q, _ = np.linalg.qr(projector @ basis, mode="complete")
        basis = q[:, :above]
    return basis, q[:, above:]


def components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    floor = 4 * np.finfo(float).eps * np.linalg.norm(matrix)

    def divide(part: np.ndarray) -> np.ndarray:
        n = len(part)
        if n < 2 or np.linalg.norm(part - np.diag(np.diag(part))) <= floor:
            return np.eye(n)
        bases = _split(part)
        return np.concatenate([b @ divide((b.T @ part @ b + (b.T @ part @ b).T) / 2) for b in bases], axis=1)

    vectors = divide(matrix)
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ik,kj->j", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter rows are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _product(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows``, exactly."""
    most = int(np.abs(rows).max(initial=0))
    if most * most * len(rows) < EXACT:
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64)
    return rows.T @ rows


def _summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, int], columns: dict[str, str]) -> np.ndarray:
    """Sum of the matrices that ``measure`` gives for all batches.  Each task
    sends one matrix, and tasks are added up entry by entry."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape)
            yield record_batch(columns, [i.ravel(), j.ravel(), total.ravel()])

    total = np.zeros(shape, np.int64 if columns["total"] == "long" else float)
    for row in rows.mapInArrow(work, ddl(columns)).groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        total[row.i, row.j] = row.total
    return total


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector, and how well it works."""

    n: int
    sums: np.ndarray  # of every dimension over all vectors
    directions: np.ndarray  # one column per component, divided by its deviation
    explained: np.ndarray  # share of the variance of each component
    identity_error: float = 0.0

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened rows.  The mean is taken off in two steps, whole numbers first."""
        whole = self.sums // max(1, self.n)
        rest = (self.sums - whole * self.n) / max(1, self.n)
        return ((rows - whole) - rest) @ self.directions

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Squared distance of every row from the mean, times ``n`` squared; None
        beyond 64 bits."""
        apart = self.n * rows - self.sums
        most = int(np.abs(apart).max(initial=0))
        if most * most * rows.shape[1] <= LONGEST:
            return (apart * apart).sum(axis=1).tolist()
        exact = [sum(x * x for x in row) for row in apart.tolist()]
        return [x if x <= LONGEST else None for x in exact]


def _usable(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).where("vector is not null")


def fit_whitening(vectors: DataFrame, k: int) -> Whitening:
    """Learn the ``k`` strongest components of ``vectors`` (vec_id, vector: array
    of whole numbers).

    All vectors that are not null count; shorter ones are filled up with zeros.
    Directions without variance are left out, so copies of one vector, or an empty
    table, give no components.
    """
    usable = _usable(vectors)
    n, width = usable.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sums = _summed(usable, lambda b: _matrix(b.column(1), width).sum(axis=0)[None], (1, width), WHOLE_SUM)[0]
    # Centred on the nearest whole number, products stay exact; what is left of
    # the mean is below 1 and taken off afterwards.
    whole = sums // max(1, n)
    rest = (sums - whole * n) / max(1, n)
    products = _summed(usable, lambda b: _product(_matrix(b.column(1), width) - whole), (width, width), WHOLE_SUM)
    covariance = products / max(1, n) - np.outer(rest, rest)
    variance = float(np.trace(covariance))
    if not variance > 0:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0))
    values, directions = components(covariance)
    kept = np.flatnonzero(values > LEAST_SHARE * variance)[:k]
    fitted = Whitening(n, sums, directions[:, kept] / np.sqrt(values[kept]), values[kept] / variance)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        rows = fitted.project(_matrix(batch.column(1), width))
        return np.concatenate((rows.T @ rows, rows.sum(axis=0)[None]))

    found = _summed(usable, moments, (len(kept) + 1, len(kept)), SUM) / n
    error = found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(kept))
    return replace(fitted, identity_error=float(np.abs(error).max()))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` of every vector that is not null: its
    squared distance from the mean times the squared number of vectors, and one
    value per component.  Rows that share a vec_id each have their own result."""
    width = len(fitted.sums)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(1), width)
                yield record_batch(WHITENED, [batch.column(0), fitted.deviations(rows), list(fitted.project(rows))])

    return _usable(vectors).mapInArrow(work, ddl(WHITENED))
