"""Whiten vectors: turn them into components of variance one that do not correlate.

The covariance matrix is factored by pivoted Cholesky, and one-sided Jacobi rotations
are applied directly to the triangular factor until its columns are orthogonal. The
squares of their norms are then the eigenvalues and the normalised columns the
components. This keeps small eigenvalues accurate, too.

Spark adds up the sums and the centred products of all vectors; only a matrix of the
vectors' width reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
_EPSILON = np.finfo(float).eps


# --- the factorisation -------------------------------------------------------------


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor`` and ``order`` with matrix[order][:, order] = factor @ factor.T.

    The factor has a column for each dimension that the matrix really has; it stops
    where only rounding errors are left.
    """
    size = len(matrix)
    factor, order, rest = np.zeros((size, size)), np.arange(size), matrix.diagonal().copy()
    least = size * _EPSILON * max(rest, default=0.0)
    for k in range(size):
        pivot = k + int(np.argmax(rest[k:]))
        if rest[pivot] <= least:
            return factor[:, :k], order
        for values in (factor, order, rest):
            values[[k, pivot]] = values[[pivot, k]]
        factor[k, k] = np.sqrt(rest[k])
        below = matrix[order[k + 1 :], order[k]] - factor[k + 1 :, :k] @ factor[k, :k]
        factor[k + 1 :, k] = below / factor[k, k]
        rest[k + 1 :] -= factor[k + 1 :, k] ** 2
    return factor, order


def rotate_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Make the columns orthogonal by Jacobi rotations from the right.

    Each round rotates pairs that share no column, so all at once; a sweep meets every pair.
    """
    factor = factor.copy()
    width = factor.shape[1]
    ring = np.arange(width + width % 2)
    half = len(ring) // 2
    for _ in range(sweeps):
        still = True
        for _ in range(len(ring) - 1):
            a, b = ring[:half], ring[half:][::-1]
            paired = (a < width) & (b < width)
            a, b = a[paired], b[paired]
            left, right = factor[:, a], factor[:, b]
            own, other, both = (left**2).sum(0), (right**2).sum(0), (left * right).sum(0)
            turn = np.abs(both) > 4 * _EPSILON * np.sqrt(own * other)
            if turn.any():
                still = False
                slope = (other - own) / np.where(turn, 2 * both, 1)
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                tangent = np.where(turn, tangent, 0)
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                factor[:, a], factor[:, b] = cosine * left - sine * right, sine * left + cosine * right
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if still:
            break
    return factor


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors as columns. Of both
    signs, the one that makes the greatest entry positive is chosen."""
    factor, order = pivoted_cholesky(covariance)
    factor = rotate_columns(factor)
    norms = np.sqrt((factor**2).sum(0))
    falling = np.argsort(-norms, kind="stable")
    vectors = np.zeros_like(factor)
    vectors[order] = (factor / norms)[:, falling]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])]) if len(norms) else 1
    return norms[falling] ** 2, vectors * signs


# --- sums over all vectors -----------------------------------------------------------


def finite_vectors(df: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null or empty, has finite entries only, and has the length
    that most such vectors have (the greater of equally common ones)."""
    fine = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    df = df.where(F.coalesce(fine, F.lit(False)) & (F.size(column) > 0))
    size = F.size(column).alias("size")
    most = df.groupBy(size).count().orderBy(F.desc("count"), F.desc("size")).first()
    return df.where(F.size(column) == (most["size"] if most else 0))


def _added_up(df: DataFrame, column: str, measure, kind: str) -> np.ndarray:
    """Sum of ``measure(vectors)`` over all rows, as a flat array; the vectors of a batch
    come as the rows of a matrix."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            if len(frame):
                total = total + measure(np.stack(frame["vector"])).ravel()
        if np.ndim(total):
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    found = df.select(F.col(column).alias("vector")).mapInPandas(add, f"at long, value {kind}")
    found = found.groupBy("at").agg(F.sum("value").alias("value")).toArrow().sort_by("at")
    return found["value"].to_numpy()


@dataclass
class Centre:
    """The mean of all vectors, as whole numbers and the rest, so that integers far from zero
    lose no digits when they are centred."""

    rows: int
    sums: np.ndarray
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest


def centre_of(df: DataFrame, column: str) -> Centre:
    kind = df.schema[column].dataType.elementType.simpleString()
    kind = "long" if kind in ("tinyint", "smallint", "int", "bigint") else "double"
    number = np.int64 if kind == "long" else float
    measure = lambda vectors: np.append(vectors.astype(number).sum(0), number(len(vectors)))
    found = _added_up(df, column, measure, kind)
    if not len(found):
        return Centre(0, *[np.zeros(0)] * 3)
    sums, rows = found[:-1], int(found[-1])
    if kind == "long":
        return Centre(rows, sums, sums // rows, sums % rows / rows)
    return Centre(rows, sums, sums / rows, np.zeros(len(sums)))


def covariance_of(df: DataFrame, column: str, centre: Centre) -> np.ndarray:
    """Covariance with the row count as divisor; vectors are centred before multiplying."""

    def products(vectors: np.ndarray) -> np.ndarray:
        centred = centre.centred(vectors)
        return centred.T @ centred

    width = len(centre.sums)
    return _added_up(df, column, products, "double").reshape(width, width) / max(centre.rows, 1)


# --- the operator ------------------------------------------------------------------


@dataclass
class Whitening:
    """The centre, the eigenvalues and components that are kept, and all variance."""

    centre: Centre
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """Learn from all rows; ``finite_vectors`` gives rows that can be used.

    Components without variance can't be scaled to one and are left out, so there are
    fewer than ``components`` where the vectors span fewer dimensions, and none for an
    empty table or equal vectors. Repeated rows all count.
    """
    centre = centre_of(vectors, column)
    covariance = covariance_of(vectors, column, centre)
    values, found = principal_components(covariance)
    return Whitening(centre, values[:components], found[:, :components], float(np.trace(covariance)))


def whiten(vectors: DataFrame, fitted: Whitening, column: str, to: str = "whitened") -> DataFrame:
    """``vectors`` with their whitened components, an array, in the column ``to``."""
    scaled = fitted.vectors / np.sqrt(fitted.values)

    @F.pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype=object)
        return pd.Series(list(fitted.centre.centred(np.stack(rows)) @ scaled))

    return vectors.withColumn(to, project(F.col(column)))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """The greatest difference between the covariance of whitened vectors, measured over all
    of them, and the identity matrix."""
    found = covariance_of(whitened, column, centre_of(whitened, column))
    return float(np.abs(found - np.eye(len(found))).max(initial=0.0))
