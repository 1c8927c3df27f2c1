"""Whitening of embeddings: uncorrelated components of unit variance along the principal axes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Correction steps at most; each doubles the number of right digits, so two or three do for float32 vectors.
MAX_STEPS = 20


@dataclass(frozen=True)
class Whitening:
    """`axes` holds one unit eigenvector per column, by falling eigenvalue; `trace` is the total variance."""

    n: int
    mean: np.ndarray
    axes: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def is_usable(vector: Column | str) -> Column:
    """True for a vector with at least one entry, all of them finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix; null entries become NaN."""
    return np.asarray(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)).reshape(len(vectors), -1)


def column_means(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and mean of the vectors of the commonest length (of equally common ones, the greatest).

    `vectors` has one column of usable vectors.  An empty table gives 0 and an empty mean.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            lengths = batch.column(0).value_lengths()
            for d in pc.unique(lengths).to_pylist():
                rows = _matrix(batch.column(0).filter(pc.equal(lengths, d)))
                total = totals.setdefault(d, [0, np.zeros(d)])
                total[0] += len(rows)
                total[1] += rows.sum(axis=0)
        for d, (n, total) in totals.items():
            yield pa.RecordBatch.from_pydict(
                {"d": pa.array([d] * d, pa.int32()), "i": pa.array(range(d), pa.int32()), "n": [n] * d, "total": total}
            )

    found = vectors.mapInArrow(sums, "d int, i int, n long, total double").groupBy("d", "i")
    found = found.agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    by_length = found.groupBy("d").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("i", "total"))).alias("totals"))
    row = by_length.orderBy(F.desc("n"), F.desc("d")).first()
    return (row.n, np.array([t.total for t in row.totals]) / row.n) if row else (0, np.zeros(0))


def covariance(vectors: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance, with divisor n, of a column of vectors; entries are centred before they are multiplied.

    A task sends one sum per pair of dimensions, however many vectors it reads.
    """
    upper = np.triu_indices(len(mean))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            rows = _matrix(batch.column(0)) - mean
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": upper[0].astype("int32"), "j": upper[1].astype("int32"), "total": total[upper]})

    sums = vectors.mapInArrow(products, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    out = np.zeros((len(mean), len(mean)))
    for row in sums.collect():  # one row per pair of dimensions
        out[row.i, row.j] = out[row.j, row.i] = row.total / n
    return out


def _clusters(values: np.ndarray, width: float) -> list[np.ndarray]:
    """Places of the falling `values` that lie within `width` of a neighbour, group by group."""
    groups = np.split(np.arange(len(values)), np.flatnonzero(values[:-1] - values[1:] > width) + 1)
    return [g for g in groups if len(g) > 1]


def refined_eigenvectors(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and unit eigenvectors of the symmetric `a`, corrected from the approximate vectors `x`.

    The iteration of Ogita and Aishima: X'X should be the identity and X'AX
    diagonal, and what they lack, in double precision, gives the correction of X.
    Eigenvalues nearer to each other than the present error cannot be told
    apart that way.  The vectors of such a cluster span the right space, though, so
    the small eigenproblem within that space turns them into place.
    """
    x, scale, best = x.astype(np.float64), np.linalg.norm(a, 2), np.inf
    for _ in range(MAX_STEPS):
        r = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        error = 2 * (np.linalg.norm(s - np.diag(values), 2) + scale * np.linalg.norm(r, 2))
        if best / 2 <= error <= 1e-12 * len(a) * scale:  # rounding is all that is left
            break
        best = error
        near = max(error, scale * np.sqrt(np.finfo(float).eps))  # nearer values would blow up the rounding of s
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        x = x + x @ np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1.0), r / 2)
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        for members in _clusters(values, near):
            part, middle = x[:, members], values[members].mean()
            # Without their common value, the small differences within a cluster keep their digits.
            inner = part.T @ (a @ part - middle * part)
            x[:, members] = part @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def fit_whitening(rows: DataFrame, column: str, components: int = 32) -> Whitening:
    """Mean and up to `components` principal axes of all usable vectors in `column`.

    Null vectors and those with null, NaN or infinite entries are left out, and
    so are vectors of another length than most.  Axes along which nothing
    varies are left out, since they cannot be scaled; without vectors there are
    none.  Only the sums per dimension and per pair of dimensions reach the
    driver, where single precision gives the first eigenvectors and double
    precision corrects them.
    """
    vectors = rows.where(is_usable(column)).select(F.col(column).alias("v"))
    n, mean = column_means(vectors)
    if not n:
        return Whitening(0, mean, np.zeros((0, 0)), np.zeros(0), 0.0)
    a = covariance(vectors.where(F.size("v") == len(mean)), n, mean)
    values, axes = refined_eigenvectors(a, np.linalg.eigh(a.astype(np.float32))[1])
    kept = int(np.sum(values[:components] > len(a) * np.finfo(float).eps * values[0]))
    return Whitening(n, mean, axes[:, :kept], values[:kept], float(np.trace(a)))


def whitened(vector: Column | str, model: Whitening) -> Column:
    """The vector's place along each axis, in standard deviations; null for vectors that the model leaves out."""
    weights, mean = model.axes / np.sqrt(model.eigenvalues), model.mean

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        fits = pc.fill_null(pc.equal(vectors.value_lengths(), len(mean)), False).to_numpy(zero_copy_only=False)
        places = (_matrix(vectors.filter(pa.array(fits))) - mean if fits.any() else np.zeros((0, len(mean)))) @ weights
        finite = np.isfinite(places).all(axis=1)
        fits[fits] = finite
        ends = np.concatenate([[0], np.cumsum(fits * weights.shape[1])]).astype("int32")
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(places[finite].ravel()), mask=pa.array(~fits))

    return project(vector)


def identity_error(rows: DataFrame, column: str) -> float:
    """Greatest difference between the covariance of whitened vectors and the identity; 0 without vectors."""
    vectors = rows.where(F.size(column) > 0).select(column)
    n, mean = column_means(vectors)
    return float(np.abs(covariance(vectors, n, mean) - np.eye(len(mean))).max(initial=0.0)) if n else 0.0
