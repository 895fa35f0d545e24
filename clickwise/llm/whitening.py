"""Whitening of embeddings onto their leading principal components.

Spark reduces the vectors to a covariance matrix: the distinct vectors are
summed, centred by the exact sums, multiplied in blocks within the tasks, and
only one small matrix per task is added up. Its leading eigenvalues are then
isolated by spectrum slicing: by Sylvester's law, the signs in an LDL^T
factorisation of ``V - s I`` count the eigenvalues above ``s``, so bisection
brackets each one. Rayleigh quotient iteration converges cubically from there,
and two more counts certify which number the eigenvalue has.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.workspace import cut_lineage

_ADDERS = 8  # tasks that add up the sums of all others


class Whitening(NamedTuple):
    """Fitted whitening: ``n`` distinct vectors, their ``sums``, and unit ``axes`` (columns) by falling eigenvalue."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive part of its LDL^T inertia.

    A pivot is the largest remaining diagonal entry, or the 2 x 2 block around
    the largest remaining entry where the diagonal is small against that.
    """
    rest = np.array(matrix, dtype=float) - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        size = len(rest)
        i = int(np.argmax(np.abs(np.diag(rest))))
        row, column = divmod(int(np.argmax(np.abs(rest))), size)
        if rest[row, column] == 0:
            break
        if abs(rest[i, i]) >= 0.64 * abs(rest[row, column]):
            pivots = [i]
            positive += int(rest[i, i] > 0)
        else:
            pivots = sorted((row, column), reverse=True)
            positive += 1  # such a block has one positive and one negative eigenvalue
        for last, pivot in zip((size - 1, size - 2), pivots):
            rest[[pivot, last]] = rest[[last, pivot]]
            rest[:, [pivot, last]] = rest[:, [last, pivot]]
        left = size - len(pivots)
        beside = rest[:left, left:]
        update = beside @ np.linalg.solve(rest[left:, left:], beside.T)
        rest = rest[:left, :left]
        rest -= (update + update.T) / 2
    return positive


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration next to ``shift``, orthogonal to the vectors already ``found``."""
    size = len(matrix)
    scale = np.abs(matrix).max()
    vector = np.random.default_rng(size).normal(size=size)
    best, value = np.inf, shift
    for step in range(50):
        vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:  # a few steps at the fixed shift first turn the start towards the bracketed eigenvalue
            value = float(vector @ matrix @ vector)
            miss = np.linalg.norm(matrix @ vector - value * vector)
            if miss >= best or miss == 0:
                break
            best = miss
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * np.eye(size), vector)
    vector = vector - found @ (found.T @ vector)
    vector /= np.linalg.norm(vector)
    return float(vector @ matrix @ vector), vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric positive semi-definite matrix and their unit vectors (columns).

    Eigenvalues of zero, up to rounding, are left out. Equal ones get any
    orthonormal vectors of their space.
    """
    size, trace = len(matrix), float(np.trace(matrix))
    tolerance = 1e-13 * trace
    values, vectors = [], np.zeros((size, 0))
    for number in range(1, min(count, size, eigenvalues_above(matrix, 100 * tolerance)) + 1):
        low, high = 0.0, trace + 4 * tolerance  # at least `number` eigenvalues exceed low, fewer exceed high
        above_low, above_high = size, 0
        while True:
            narrow = high - low <= tolerance
            if narrow or above_low - above_high == 1:
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors)
                certified = eigenvalues_above(matrix, value - 4 * tolerance) >= number > eigenvalues_above(matrix, value + 4 * tolerance)
                if narrow or certified:
                    break
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, padded with zeros to ``width``; a null becomes zeros."""
    lengths = pc.fill_null(column.value_lengths(), 0).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width)[None, :] < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _total(vectors: DataFrame, column: str, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | int:
    """The sum of ``part(rows)``, an array, over all rows; 0 for no rows.

    Each task adds up its own rows, and a few tasks add up those sums, so the
    driver receives a fixed number of small arrays.
    """

    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(arrays, 0)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary())], names=["total"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(part(_matrix(b.column(0), width)) for b in batches if b.num_rows)

    def of_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(pickle.loads(total.as_py()) for b in batches for total in b.column(0))

    sums = vectors.select(column).mapInArrow(of_rows, "total binary").repartition(_ADDERS).mapInArrow(of_sums, "total binary")
    return sum((pickle.loads(r.total) for r in sums.collect()), 0)


def integer_vector(column: str, scale: int) -> Column:
    """Every entry, as a double, times ``scale`` and rounded down (``array<long>``).

    Null if the vector is null or holds a null, NaN or infinite entry.
    """
    entries = F.col(column).cast("array<double>")
    whole = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(entries, lambda x: F.floor(x * scale)))


def fit_whitening(vectors: DataFrame, column: str, components: int = 4) -> Whitening:
    """Fit on the distinct integer vectors of ``column`` (``array<long>``); nulls are ignored.

    Every vector counts once, however often it occurs, so large groups of copies
    don't bend the axes. Shorter vectors count as padded with zeros. An empty
    table, or one without any variance, gives a whitening without components.
    """
    distinct = cut_lineage(vectors.select(column).where(F.col(column).isNotNull()).distinct())
    n, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size(column)), F.lit(0))).first()
    sums = np.zeros(width, np.int64) + _total(distinct, column, width, lambda rows: rows.sum(axis=0))
    mean = sums / max(n, 1)

    def centred_square(rows: np.ndarray) -> np.ndarray:
        apart = rows - mean
        return apart.T @ apart

    covariance = np.zeros((width, width)) + _total(distinct, column, width, centred_square) / max(n, 1)
    trace = float(np.trace(covariance))
    values, axes = leading_eigenpairs(covariance, components) if trace > 0 else (np.zeros(0), np.zeros((width, 0)))
    if not len(values):
        return Whitening(n, sums, np.zeros((width, 0)), values, values, 0.0)
    scaled = axes / np.sqrt(values)

    def white_square(rows: np.ndarray) -> np.ndarray:
        white = (rows - mean) @ scaled
        return white.T @ white

    square = _total(distinct, column, width, white_square) / n
    return Whitening(n, sums, axes, values, values / trace, float(np.abs(square - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, fitted: Whitening, column: str, output: str = "whitened") -> DataFrame:
    """``vectors`` with their whitened coordinates (``array<double>``) in ``output``; null where the vector is null."""
    width, mean = len(fitted.sums), fitted.sums / max(fitted.n, 1)
    scaled = fitted.axes / np.sqrt(fitted.eigenvalues)

    @F.arrow_udf("array<double>")
    def project(rows: pa.Array) -> pa.Array:
        white = (_matrix(rows, width) - mean) @ scaled
        ends = np.arange(len(rows) + 1, dtype=np.int32) * scaled.shape[1]
        return pa.ListArray.from_arrays(ends, white.ravel())

    return vectors.withColumn(output, F.when(F.col(column).isNotNull(), project(column)))
