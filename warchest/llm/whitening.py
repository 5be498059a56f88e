"""Whiten embeddings: their leading principal components, each scaled to unit variance.

Components are those of the covariance of the distinct vectors. Each eigenvalue is isolated by
spectrum slicing: the LDL' factors of the covariance less a shift have as many positive pivots as there
are eigenvalues above the shift, so halving an interval by these counts finds one that holds the k-th
eigenvalue alone. Rayleigh quotient iteration then converges to it cubically, and the counts on both
sides certify that it is the k-th. Sums over vectors run on the executors; the driver sees one matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warchest.llm.frames import stored
from warchest.llm.sums import array_sums

#: Vector entries are counted in steps of one part in so many.
STEPS = 256
_LONG = 1 << 63


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its LDL' factors."""
    rest = matrix - shift * np.eye(len(matrix))
    least = np.finfo(float).eps * max(np.abs(matrix).max(), abs(shift), np.finfo(float).tiny)
    positive = 0
    while len(rest):
        pivot = rest[0, 0]
        if abs(pivot) < least:  # the shift meets an eigenvalue of a leading block: step aside by a rounding error
            pivot = -least
        positive += pivot > 0
        rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[1:, 0] / pivot)
    return positive


def _nearest(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift`` by Rayleigh quotient iteration, at right angles to the rows of ``found``."""
    size = len(matrix)
    vector = np.random.default_rng(1).normal(size=size)
    value, noise = shift, np.finfo(float).eps * max(np.abs(matrix).max(), np.finfo(float).tiny)
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:  # an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + 4 * noise) * np.eye(size), vector)
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector = vector / np.linalg.norm(vector)
        if step < 2:  # settle on the eigenvalue next to the shift before following the quotient
            continue
        last, value = value, float(vector @ matrix @ vector)
        if step > 3 and abs(value - last) <= 4 * noise:
            break
    return value, vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Of equal eigenvalues, any vectors at right angles are returned. The largest entry of each is positive.
    """
    bound = float(np.abs(matrix).sum(axis=1).max())  # no eigenvalue is larger (Gershgorin)
    if not bound:
        return np.zeros(count), np.eye(count, len(matrix))
    values, vectors = np.empty(0), np.empty((0, len(matrix)))
    for k in range(1, count + 1):
        low, high = -bound * 1e-9, bound * (1 + 1e-9)
        above_low, above_high = len(matrix), 0
        while True:
            middle = (low + high) / 2
            narrow = high - low <= 1e-13 * bound or not low < middle < high
            if narrow or (above_low == k and above_high == k - 1):
                value, vector = _nearest(matrix, middle, vectors)
                if narrow or low < value <= high:
                    break
            above = count_above(matrix, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values = np.r_[values, value]
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return values, vectors


@dataclass
class Whitening:
    """A fitted whitening of vectors of one length."""

    n: int
    sums: list[int]
    variance: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = float("nan")

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([total / self.n for total in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``; those of a component without variance are NaN."""
        scale = np.where(self.variance > 1e-12 * self.trace, self.variance, np.nan)
        return self.centred(x) @ (self.vectors / np.sqrt(scale)[:, None]).T

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Per row the sum of (n * x - S) squared, exactly; null where it does not fit a long."""
        most = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        if len(self.sums) * most**2 < _LONG:
            return ((self.n * x - np.array(self.sums, np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * x.astype(object) - np.array(self.sums, object)) ** 2).sum(axis=1)
        return [total if total < _LONG else None for total in exact]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _exact_sums(vectors: DataFrame, size: int) -> list[int]:
    """The sum of each dimension over all rows, exact at any number of rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            high += (x >> 31).sum(axis=0)
            low += (x & ((1 << 31) - 1)).sum(axis=0)
        total = [Decimal((a << 31) + b) for a, b in zip(high.tolist(), low.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total, pa.decimal128(38, 0))],
                                         ["place", "total"])

    rows = vectors.mapInArrow(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return [int(row["total"]) for row in rows.orderBy("place").collect()]


def fit_whitening(vectors: DataFrame, size: int, components: int = 4) -> Whitening:
    """Whitening of the distinct vectors ``x`` (array<long>, all of ``size`` entries, at least one row)."""
    n, sums = vectors.count(), _exact_sums(vectors, size)
    model = Whitening(n, sums, np.empty(0), np.empty((0, size)), 0.0)

    def products(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        x = model.centred(_matrix(batch.column("x"), size))
        yield 0, (x.T @ x).ravel()

    covariance = array_sums(vectors, products)[0].reshape(size, size) / n
    model.trace = float(np.trace(covariance))
    model.variance, model.vectors = leading_components(covariance, min(components, size))

    def whitened_products(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        y = np.nan_to_num(model.apply(_matrix(batch.column("x"), size)))
        yield 0, np.r_[y.sum(axis=0), (y.T @ y).ravel()]

    total = array_sums(vectors, whitened_products)[0] / n
    mean, spread = total[: len(model.variance)], total[len(model.variance) :].reshape(len(model.variance), -1)
    real = model.variance > 1e-12 * model.trace
    error = np.abs(spread - np.outer(mean, mean) - np.eye(len(mean)))[np.ix_(real, real)]
    model.identity_error = float(error.max()) if real.any() else float("nan")
    return model


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = 4) -> DataFrame:
    """One row per vector and component: id, component, n, deviation, whitened, explained, identity_error.

    Entries are counted in steps of 1/256, rounded down. Rows whose vector is null or holds null or
    non-finite entries (or one too large for a long) are left out; so are empty vectors, which have no
    components. Equal vectors are fitted once but all returned, and so are rows that share an id or have none.
    Vectors of different lengths are fitted apart, one fit per length. A component without variance, as
    when all vectors are equal, has a null ``whitened`` and counts 0 in ``explained``; ``identity_error``
    is taken over the others, null if there are none. ``deviation`` is null where it does not fit a long.
    """
    value = F.col(f"`{vector_column}`").cast("array<double>")
    most = _LONG / STEPS
    good = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(most)))
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.when(good, value).alias("v")).where("size(v) > 0")
    rows = rows.select("id", F.transform("v", lambda v: F.floor(v * STEPS).cast("long")).alias("x"))
    distinct = stored(rows.select("x").distinct())
    kind = rows.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    parts = [rows.sparkSession.createDataFrame([], schema)]
    for row in distinct.groupBy(F.size("x").alias("size")).count().orderBy("size").collect():
        size = row["size"]
        model = fit_whitening(distinct.where(F.size("x") == size), size, components)
        parts.append(rows.where(F.size("x") == size).mapInArrow(_applier(model, size), schema))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.withColumnRenamed("id", id_column)


def _applier(model: Whitening, size: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.variance)
        share = model.variance / model.trace if model.trace else np.zeros(count)
        share = np.where(model.variance > 1e-12 * model.trace, share, 0.0)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"), size)
            rows = batch.num_rows
            each = np.repeat(np.arange(rows), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1), rows), pa.int32()),
                pa.array(np.full(len(each), model.n), pa.int64()),
                pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                pa.array(model.apply(x).ravel(), pa.float64(), from_pandas=True),
                pa.array(np.tile(share, rows), pa.float64()),
                pa.array(np.full(len(each), model.identity_error), pa.float64(), from_pandas=True),
            ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return apply
