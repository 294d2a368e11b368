"""Whitening of embeddings: rotated to their main directions and scaled to unit variance.

Counts and sums of whole numbers are exact, and the covariance comes from centred vectors, added
up task by task; only one matrix, as wide as a vector, reaches the driver. Its eigenvectors are found
in single precision and then refined with matrix products in higher precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.llm.totals import PARTS, added, parts
from millwatch.llm.vectors import finite_rows

#: Entries are counted in steps of 1/1024 above this offset.
STEPS, OFFSET = 1024, 100_000
#: Larger entries would take exact sums beyond 64 bits; their vectors don't take part.
LARGEST = float(1 << 33)


def whole_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and whole-number values of the usable vectors of a column."""
    rows, values = finite_rows(column, width)
    small = (np.abs(values) < LARGEST).all(axis=1)
    return rows[small], np.floor(STEPS * values[small]).astype(np.int64) + OFFSET


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, most_steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric matrix from approximate vectors.

    Each step of Ogita and Aishima's method corrects all vectors at once from how far they are
    from orthogonal and from diagonalising the matrix, and about doubles the right digits. Vectors
    whose eigenvalues are too close for that correction are only made orthogonal by it; each such
    cluster is then told apart by solving the small problem within its own subspace. All products
    are in double precision, whatever the precision of the vectors given.
    """
    a, x = matrix.astype(float), vectors.astype(float)
    one = np.eye(len(a))
    norm = float(np.abs(a).sum(axis=1).max())
    for _ in range(most_steps):
        apart = one - x.T @ x
        turned = x.T @ (a @ x)
        value = np.diag(turned) / (1 - np.diag(apart))
        error = turned - np.diag(value)
        gap = value[None, :] - value[:, None]
        limit = 2 * (np.linalg.norm(error) + norm * np.linalg.norm(apart))
        clear = np.abs(gap) > limit
        step = np.where(clear, (turned + value[None, :] * apart) / np.where(clear, gap, 1), apart / 2)
        x = x + x @ step
        order = np.argsort(-value)
        x, value = x[:, order], value[order]
        cluster = np.r_[0, np.cumsum(-np.diff(value) > limit)]
        for c in np.flatnonzero(np.bincount(cluster) > 1):
            x[:, cluster == c] = _solve_within(a, x[:, cluster == c])
        if np.abs(step).max() < 1e-9:  # what is still wrong is about the square of this
            break
    x = x + x @ (one - x.T @ x) / 2
    value = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-value, kind="stable")
    return value[order], x[:, order]


def _solve_within(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Vectors that span the same space as the nearly orthonormal `x` and diagonalise `a` in it.
    The mean eigenvalue is taken off first, so that small differences keep their digits."""
    x = x + x @ (np.eye(x.shape[1]) - x.T @ x) / 2
    inner = x.T @ (a @ x)
    inner = inner - np.eye(len(inner)) * (np.trace(inner) / len(inner))
    scale = np.abs(inner).max()
    if scale == 0:
        return x
    return x @ np.linalg.eigh(inner / scale)[1][:, ::-1]


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors of one length: number and sums of the whole-number vectors it was
    fitted to, one column per component that turns a centred vector into its whitened value, each
    component's share of all variance, and the largest entry by which the covariance of the
    whitened vectors differs from the identity."""

    count: int
    sums: np.ndarray
    turn: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def centred(values: np.ndarray, count: int, sums: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Whole-number vectors less their mean, and the exact sum of squares of `count` times that,
    null where it does not fit into 64 bits."""
    largest = float(count) * np.abs(values).max(initial=0) + float(np.abs(sums).max(initial=0))
    if largest * largest * max(1, len(sums)) >= float(1 << 62):
        values, sums = values.astype(object), sums.astype(object)
    away = values * count - sums
    squares = [x if x < 1 << 63 else None for x in (away * away).sum(axis=1).tolist()]
    return (away / count).astype(float), pa.array(squares, pa.int64())


def _sums(embeddings: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sums of the usable whole-number vectors of the most common length, the greater
    one of two equally common ones."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = pc.list_value_length(batch.column(0)).drop_null()
            for width in lengths.unique().to_pylist():
                _, values = whole_vectors(batch.column(0), width)
                if width and len(values):
                    sums[width] = sums.get(width, 0) + np.r_[len(values), values.sum(axis=0)]
        yield parts(sums)

    found = added(embeddings.select("embedding").mapInArrow(add, PARTS), np.int64)
    total = max(found.values(), key=lambda x: (x[0], len(x)), default=np.zeros(1, np.int64))
    return int(total[0]), total[1:]


def _covariance(embeddings: DataFrame, width: int, read: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean outer product of what `read` makes of each whole-number vector; its mean must be zero."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, count = 0, 0
        for batch in batches:
            values = read(whole_vectors(batch.column(0), width)[1])
            product, count = product + values.T @ values, count + len(values)
        yield parts({i: np.r_[count, row] for i, row in enumerate(product)} if count else {})

    rows = added(embeddings.select("embedding").mapInArrow(multiply, PARTS), np.float64)
    total = np.array([rows[i] for i in range(len(rows))])
    return total[:, 1:] / total[:, :1]


def fit_whitening(embeddings: DataFrame, components: int | None = None) -> Whitening:
    """Fit a whitening to the column `embedding` with up to `components` components, by default all.

    An entry c counts as the whole number floor(1024 c) + 100000. Vectors that are null or hold a null
    or non-finite entry, or one of 2^33 or more, take no part, and neither do vectors of another
    length than the most common one. Repeated rows count each. Directions without variance make
    no component, so a table with fewer than two different vectors gives none.
    """
    count, sums = _sums(embeddings)
    width = len(sums)
    if not count:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0))
    matrix = _covariance(embeddings, width, lambda x: centred(x, count, sums)[0])
    scale = np.abs(matrix).max() or 1.0
    rough = np.linalg.eigh((matrix / scale).astype(np.float32))[1][:, ::-1]
    value, vectors = refine_eigenvectors(matrix, rough)
    used = np.flatnonzero(value > value[0] * width * np.finfo(float).eps)[:components]
    turn = vectors[:, used] / np.sqrt(value[used])
    fitted = Whitening(count, sums, turn, value[used] / np.trace(matrix) if len(used) else value[used])
    if not len(used):
        return fitted
    spread = _covariance(embeddings, width, lambda x: centred(x, count, sums)[0] @ turn)
    return replace(fitted, identity_error=float(np.abs(spread - np.eye(len(used))).max()))


def whiten(embeddings: DataFrame, fitted: Whitening) -> DataFrame:
    """`vec_id`, the whitened vector (`whitened`, one number per component) and `deviation`, the exact
    sum of squares of n x - S over its entries, for each row of `embeddings` that
    `fit_whitening` would use; n and S are the number and sums it was fitted to. A deviation that
    does not fit into 64 bits is null. Rows without an id are kept."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = whole_vectors(batch.column(1), len(fitted.sums))
            away, squares = centred(values, fitted.count, fitted.sums)
            whitened = away @ fitted.turn
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), squares, lists], ["vec_id", "deviation", "whitened"])

    if not fitted.turn.size:
        return embeddings.sparkSession.createDataFrame([], "vec_id long, deviation long, whitened array<double>")
    return embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(turn, "vec_id long, deviation long, whitened array<double>")
