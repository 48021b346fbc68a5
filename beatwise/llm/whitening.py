"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are whole numbers (fixed point), so sums and deviations are exact and
don't depend on how rows lie in partitions.  Each partition adds up its rows'
centred products; only the sums, whose size the vectors' length bounds, reach the
driver.  There a pivoted Cholesky factor of the scatter matrix is made and its
columns are rotated until they are orthogonal (one-sided Jacobi): their squared
norms give the variances, their directions the components.  Working on the
factor instead of the matrix keeps small variances accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRIES_AT_ONCE = 1 << 20


def usable_vectors(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose vector isn't null or empty and has no null, NaN or infinite entry."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return df.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


@dataclass
class Whitening:
    """Fitted on ``n`` vectors with the exact sums ``sums``: unit ``components`` in columns, by falling ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the difference of each vector from the mean, exact."""
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n @ (self.components / np.sqrt(self.variances))


def _matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of a batch as matrices of bounded size, each with its first row's place."""
    vectors = batch.column(column)
    if not len(vectors):
        return
    lengths = np.diff(vectors.offsets.to_numpy())
    if (lengths != lengths[0]).any():
        raise ValueError("vectors must all have the same length")
    entries = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    step = max(1, ENTRIES_AT_ONCE // max(1, int(lengths[0])))
    for at in range(0, len(entries), step):
        yield at, entries[at : at + step]


def _total(vectors: DataFrame, column: str, kind: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of``, which gives a flat array of one length, over all vectors; empty if there are none."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in _matrices(batch, column):
                total = of(x) if total is None else total + of(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "total"])

    sums = vectors.select(column).mapInArrow(partial, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([r.total for r in sorted(sums.collect(), key=lambda r: r.place)])


def cholesky_factor(scatter: np.ndarray) -> np.ndarray:
    """L with L Lᵀ equal to a symmetric matrix without negative eigenvalues, by always taking the largest remaining pivot.

    It has one column for each dimension in which the data vary.
    """
    rest, columns = scatter.astype(float), []
    limit = rest.diagonal().max(initial=0) * len(rest) * np.finfo(float).eps
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= limit:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.reshape(columns, (len(columns), len(rest))).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal, longest first.

    In each step of a sweep every column belongs to one pair, so all pairs turn at once.
    """
    a = factor.copy()
    if a.shape[1] % 2:
        a = np.hstack([a, np.zeros((len(a), 1))])
    order = np.arange(a.shape[1])
    half, tolerance = len(order) // 2, 4 * np.finfo(float).eps * np.sqrt(len(a))
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(max(1, len(order) - 1)):
            p, q = order[:half], order[half:][::-1]
            left, right = a[:, p], a[:, q]
            pp, qq, pq = (left**2).sum(0), (right**2).sum(0), (left * right).sum(0)
            size = np.sqrt(pp * qq)
            turn = np.abs(pq) > tolerance * size
            worst = max(worst, np.max(np.abs(pq[turn]) / size[turn], initial=0))
            slope = np.where(turn, (qq - pp) / np.where(turn, 2 * pq, 1), 0)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            a[:, p], a[:, q] = cosine * (left - tangent * right), cosine * (right + tangent * left)
            order[1:] = np.roll(order[1:], 1)
        if not worst:
            break
    else:
        raise RuntimeError(f"columns aren't orthogonal after {sweeps} sweeps")
    return a[:, np.argsort(-(a**2).sum(0), kind="stable")][:, : factor.shape[1]]


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """The first ``components`` components of the vectors in ``column`` (whole numbers, of one length, without nulls).

    There are fewer if the vectors vary in fewer dimensions, and none if there
    are no vectors or all are equal.  Variances have the divisor n.
    """
    counted = _total(vectors, column, "long", lambda x: np.concatenate([[len(x)], x.sum(0)]))
    n, sums = (int(counted[0]), counted[1:].astype(np.int64)) if len(counted) else (0, np.empty(0, np.int64))

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return (centred.T @ centred).ravel()

    scatter = _total(vectors, column, "double", products).reshape(len(sums), len(sums))
    found = orthogonal_columns(cholesky_factor(scatter))[:, :components]
    norms = np.sqrt((found**2).sum(0))
    return Whitening(n, sums, found / norms, norms**2 / max(n, 1), float(scatter.trace()) / max(n, 1))


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, one number per component, and ``deviation``, the exact squared length of n x - sums.

    Columns of these names are replaced.
    """
    rows = vectors.drop("whitened", "deviation")
    schema = T.StructType([*rows.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _matrices(batch, column):
                found = model.whitened(x)
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1])
                new = [pa.ListArray.from_arrays(ends, pa.array(found.ravel())), pa.array((model.deviations(x) ** 2).sum(1))]
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(x)).columns, *new], schema.names)

    return rows.mapInArrow(convert, schema)


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest difference, measured on all rows."""
    k = len(model.variances)

    def products(x: np.ndarray) -> np.ndarray:
        found = model.whitened(x)
        return np.concatenate([found.sum(0), (found.T @ found).ravel()])

    if not k:
        return 0.0
    total = _total(vectors, column, "double", products) / model.n
    covariance = total[k:].reshape(k, k) - np.outer(total[:k], total[:k])
    return float(np.abs(covariance - np.eye(k)).max())
