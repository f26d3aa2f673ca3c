"""Whitening of vectors of whole numbers by eigenvectors at full double precision.

Tasks sum products of centred entries in exact whole numbers, so the covariance does not depend on how rows are
spread. Its eigenvectors are first found in single precision and then corrected by the matrix multiplications of
Ogita and Aishima in higher precision. Components whose eigenvalues lie too close for that correction are told apart
by solving the small problem that they span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.session import ship_by_value

LIMB_BITS = 20
ROWS_AT_ONCE = 1 << 14  # products of two 20-bit limbs, summed over so many rows, are exact in a double

WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")


# -- eigenvectors --------------------------------------------------------------------------------------------

def _size(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix.astype(np.float64), 2))


def _separated(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, gap: float) -> np.ndarray:
    """Turn the vectors of each cluster of eigenvalues, at most ``gap`` apart, to the eigenvectors within its span."""
    order = np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1):
        if len(cluster) > 1:
            span = vectors[:, cluster]
            # Without the cluster's centre, its small differences have all of a double's digits.
            inner = span.T @ (matrix @ span) - values[cluster].mean() * (span.T @ span)
            inner = (inner / (np.abs(inner).max() or 1)).astype(np.float64)
            turn = np.linalg.eigh((inner + inner.T) / 2)[1].astype(matrix.dtype)
            vectors[:, cluster] = span @ (turn @ (3 * np.eye(len(cluster), dtype=matrix.dtype) - turn.T @ turn)) / 2
    return vectors


def _corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction: better vectors, their eigenvalues, and the error that ``vectors`` had."""
    lack = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    product = vectors.T @ (matrix @ vectors)
    values = np.diag(product) / (1 - np.diag(lack))
    error = 2 * (_size(product - np.diag(values)) + _size(matrix) * _size(lack))
    # A correction leaves an error of (error / gap) squared, so it helps only across gaps well above the root.
    least = 3 * np.sqrt(error * _size(matrix))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > least
    change = np.where(apart, (product + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
    return _separated(matrix, vectors + vectors @ change, values, least), values, error


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix and their unit eigenvectors as columns, each to double precision.

    Corrections run in double precision until they no longer help, then in the machine's extended precision. Equal
    eigenvalues get some orthonormal basis of their span. The largest entry of each vector is positive.
    """
    scale = np.abs(matrix).max() or matrix.dtype.type(1)
    vectors = np.linalg.eigh((matrix / scale).astype(np.float32))[1]
    for precision in (np.float64, np.longdouble):
        scaled, best = (matrix / scale).astype(precision), np.inf
        candidate = vectors.astype(precision)
        while True:
            better, found, error = _corrected(scaled, candidate)
            if error >= best:
                break
            vectors, values, best, candidate = candidate, found, error, better
    order = np.argsort(-values)
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(axis=0))
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(vectors))])
    return (values[order] * scale).astype(np.float64), (vectors * signs).astype(np.float64)


# -- exact sums over all rows ----------------------------------------------------------------------------------

def _limbs(entries: np.ndarray) -> list[np.ndarray]:
    """Doubles of at most 20 bits whose sum, each times its power of 2**20, is ``entries``; usually just one."""
    limbs, half = [], 1 << (LIMB_BITS - 1)
    while not limbs or entries.any():
        low = ((entries + half) & ((1 << LIMB_BITS) - 1)) - half
        limbs.append(low.astype(np.float64))
        entries = (entries - low) >> LIMB_BITS
    return limbs


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right`` of whole numbers as exact Python integers."""
    total = np.zeros((left.shape[1], right.shape[1]), dtype=object)
    for start in range(0, len(left), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        for i, a in enumerate(_limbs(left[rows])):
            for j, b in enumerate(_limbs(right[rows])):
                total += (a.T @ b).astype(np.int64).astype(object) << (LIMB_BITS * (i + j))
    return total


def _entries(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column(batch.schema.get_field_index("vector")).flatten().to_numpy().reshape(-1, dimensions)


def _matrix_sum(vectors: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray], kind: str, arrow_type) -> dict:
    """Sum a matrix over all batches of all tasks: {(row, column): total}. Only this matrix reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = of_batch(batch) if total is None else total + of_batch(batch)
        if total is not None:
            i, j = np.indices(total.shape, dtype=np.int32).reshape(2, -1)
            flat = total.ravel().tolist()
            values = pa.array(map(Decimal, flat) if total.dtype == object else flat, arrow_type)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), values], ["i", "j", "value"])

    parts = vectors.select("vector").mapInArrow(run, f"i int, j int, value {kind}")
    return {(r.i, r.j): r.total for r in parts.groupBy("i", "j").agg(F.sum("value").alias("total")).collect()}


def _exact_sum(vectors: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray]) -> dict:
    return {at: int(x) for at, x in _matrix_sum(vectors, of_batch, "decimal(38,0)", pa.decimal128(38, 0)).items()}


# -- whitening -------------------------------------------------------------------------------------------------

class Whitener:
    """The components of a table of vectors and what centres and scales them."""

    def __init__(self, n: int, sums: list[int], products: dict, components: int):
        self.n, dimensions = n, len(sums)
        self.centre = np.array([round(Fraction(s, n)) for s in sums], dtype=np.int64)
        self.rest = [s - n * int(c) for s, c in zip(sums, self.centre, strict=True)]  # of the sums, beside the centre
        covariance = np.array([[np.longdouble(n * products[i, j] - self.rest[i] * self.rest[j]) / np.longdouble(n * n)
                                for j in range(dimensions)] for i in range(dimensions)])
        values, vectors = eigenvectors(covariance)
        # A component without variance has nothing to scale.
        kept = int((values[:components] > values[0] * dimensions * np.finfo(np.float64).eps).sum())
        self.explained = values[:kept] / float(np.trace(covariance)) if kept else values[:0]
        self.projection = vectors[:, :kept] / np.sqrt(values[:kept])

    def whitened(self, entries: np.ndarray) -> np.ndarray:
        return (entries - self.centre - np.array(self.rest, dtype=np.float64) / self.n) @ self.projection

    def deviations(self, entries: np.ndarray) -> list[Decimal]:
        """For each row, the sum over dimensions of (n * entry - sum) squared, in exact whole numbers."""
        off = entries - self.centre
        rest = np.array(self.rest, dtype=np.int64 if max(map(abs, self.rest)) < 1 << 40 else object)
        if np.abs(off).max() >= 1 << LIMB_BITS - 1 or rest.dtype == object:
            off = off.astype(object)
        squares, crossed, n, left = (off * off).sum(axis=1).tolist(), (off @ rest).tolist(), self.n, sum(x * x for x in self.rest)
        return [Decimal(n * n * a - 2 * n * b + left) for a, b in zip(squares, crossed, strict=True)]


def fit(vectors: DataFrame, dimensions: int, components: int = 32) -> Whitener:
    """Fit the components to all rows of ``vectors``, whose ``vector`` has ``dimensions`` whole numbers each."""
    def counted_sums(batch: pa.RecordBatch) -> np.ndarray:
        ones = np.ones((batch.num_rows, 1), dtype=np.int64)
        return _products(ones, np.hstack([ones, _entries(batch, dimensions)]))

    totals = _exact_sum(vectors, counted_sums)
    n, sums = totals[0, 0], [totals[0, j + 1] for j in range(dimensions)]
    centre = np.array([round(Fraction(s, n)) for s in sums], dtype=np.int64)

    def centred_products(batch: pa.RecordBatch) -> np.ndarray:
        entries = _entries(batch, dimensions) - centre
        return _products(entries, entries)

    return Whitener(n, sums, _exact_sum(vectors, centred_products), components)


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whiten ``vector`` (array of long) of every row: one row for each vector and component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors that take part), ``deviation`` (sum
    over dimensions of (n * entry - sum of entries) squared), ``whitened`` (the centred vector's share of the
    component, scaled to unit variance), ``explained`` (the component's part of all variance) and ``identity_error``
    (how far the covariance of ``whitened``, measured over all rows, is from the identity at most).

    Vectors that are null, empty or hold a null take no part, nor do those of another length than the most common one
    (of equally common ones, the longest). Repeated rows count each time. Components without variance are left out,
    so a table of equal vectors, like an empty one, gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = (vectors.selectExpr("cast(vec_id as long) vec_id", "cast(vector as array<long>) vector")
              .where("size(vector) > 0 and not exists(vector, x -> x is null)"))
    common = usable.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return spark.createDataFrame([], WHITENED)
    dimensions = common.d
    usable = usable.where(F.size("vector") == dimensions)
    model = fit(usable, dimensions, components)
    kept = len(model.explained)
    if not kept:
        return spark.createDataFrame([], WHITENED)

    def squared(batch: pa.RecordBatch) -> np.ndarray:
        values = model.whitened(_entries(batch, dimensions))
        return values.T @ values

    spread = _matrix_sum(usable, squared, "double", pa.float64())
    identity_error = max(abs(total / model.n - (i == j)) for (i, j), total in spread.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, entries = batch.num_rows, _entries(batch, dimensions)
            if rows:
                each = pa.array(np.repeat(np.arange(rows), kept))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * kept, model.n)),
                    pa.array(model.deviations(entries), pa.decimal128(38, 0)).take(each),
                    pa.array(model.whitened(entries).ravel()), pa.array(np.tile(model.explained, rows)),
                    pa.array(np.full(rows * kept, identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(run, WHITENED)


ship_by_value(__name__)
