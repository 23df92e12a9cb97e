"""Embeddings on uncorrelated axes of equal variance.

Vectors are kept as whole numbers of small steps, so sums and distances from
the mean are exact on any partitioning. The covariance is factored by Cholesky
with pivoting; rotating pairs of columns of the factor until all are at right
angles leaves the components (their directions) and eigenvalues (their squared
lengths), without ever squaring the factor again.

The driver holds matrices of dimensions by dimensions only, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entries beyond this many steps are held at it, so that they stay exact in double precision.
MOST_STEPS = 1 << 52
_WHITENED = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def in_steps(vector: Column, per_unit: int = 64, offset: int = 1_000_000) -> Column:
    """A vector's entries as whole numbers of steps; null if an entry is null or not finite."""
    steps = F.transform(
        vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * per_unit, F.lit(float(MOST_STEPS))), F.lit(-float(MOST_STEPS)))) + offset
    )
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~broken, steps)


def factor(covariance: np.ndarray) -> np.ndarray:
    """Cholesky factor of a covariance, with a column for each dimension that the data really have.

    The largest remaining variance is taken out first. What is left after the
    last column is rounding error.
    """
    left, columns = covariance.copy(), []
    least = np.finfo(float).eps * len(left) * max(left.diagonal().max(initial=0.0), 0.0)
    for _ in range(len(left)):
        at = int(left.diagonal().argmax())
        if left[at, at] <= least:
            break
        column = left[:, at] / np.sqrt(left[at, at])
        column[[i for i, _ in columns]] = 0.0  # rows taken out before: the factor is triangular in pivot order
        columns.append((at, column))
        left -= np.outer(column, column)
    return np.stack([c for _, c in columns], axis=1) if columns else np.zeros((len(left), 0))


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    g = factor(covariance)
    size = g.shape[1]
    if size % 2:
        g = np.pad(g, ((0, 0), (0, 1)))
    order = np.arange(g.shape[1])
    for _ in range(60):
        turned = 0.0
        for _ in range(len(order) - 1):  # each round pairs all columns, and all rounds make every pair once
            a, b = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            x, y = g[:, a], g[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            scale = np.sqrt(xx * yy)
            skew = np.divide(np.abs(xy), scale, out=np.zeros_like(xy), where=scale > 0)
            turned = max(turned, skew.max(initial=0.0))
            turn = skew > 1e-16
            ratio = np.divide(yy - xx, 2 * xy, out=np.zeros_like(xy), where=turn)
            tangent = np.where(turn, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            sine = cosine * tangent
            g[:, a], g[:, b] = cosine * x - sine * y, sine * x + cosine * y
            order[1:] = np.roll(order[1:], 1)
        if turned < 1e-14:
            break
    values = (g * g).sum(0)
    best = np.argsort(-values, kind="stable")[:size]
    return values[best], g[:, best] / np.sqrt(values[best])


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("steps").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _scatter(vectors: DataFrame, width: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the outer product of `centred` with itself: a row per task and dimension is shuffled."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | None = None
        for batch in batches:
            y = centred(_matrix(batch, width))
            total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        sums = np.stack(rows.column("sums").to_numpy()).sum(0)
        return pa.table({"row": rows.column("row")[:1], "sums": pa.array([sums], pa.list_(pa.float64()))})

    schema = "row int, sums array<double>"
    rows = vectors.select("steps").mapInArrow(partial, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([r.sums for r in sorted(rows, key=lambda r: r.row)])


def _sums(vectors: DataFrame, width: int) -> list[int]:
    """Exact sum of each dimension; high and low digits are added apart, so that 64 bits suffice."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros(width, np.int64), np.zeros(width, np.int64)
        for batch in batches:
            x = _matrix(batch, width)
            high += (x >> 26).sum(0)
            low += (x & (1 << 26) - 1).sum(0)
        yield pa.record_batch([pa.array(np.arange(width)), pa.array(high), pa.array(low)], names=["dimension", "high", "low"])

    parts = vectors.select("steps").mapInArrow(partial, "dimension long, high long, low long")
    rows = parts.groupBy("dimension").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("dimension").collect()
    return [(r.high << 26) + r.low for r in rows]


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Exact sum over dimensions of (n * x - sum)^2, in Python's whole numbers where 64 bits are too few."""
    most = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if most * most * len(sums) < 1 << 63:
        return ((n * x - np.array(sums)) ** 2).sum(1).tolist()
    return ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(1).tolist()


def whiten(embeddings: DataFrame, most: int = 32) -> DataFrame:
    """vec_id with a row for each of the first `most` components.

    `embeddings` has vec_id and `steps`, the vector as whole numbers (see
    `in_steps`). Rows without a vector are left out, and so are those whose
    length is not the commonest one (the longer of equally common ones), as they
    have no place on its axes. Components of no variance have no rows: equal
    vectors, or a single one, give an empty result. Repeated rows count and are
    returned as often as they stand there. Other columns are not read.

    Returned besides: n, the number of vectors; deviation, the exact sum over
    dimensions of (n * x - sum of x)^2; whitened, the place on the component's
    axis; explained, the component's share of the variance; identity_error, how
    far the covariance of all whitened vectors is from the identity.
    """
    spark = embeddings.sparkSession
    vec_id = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {vec_id}, {_WHITENED}"
    vectors = embeddings.select("vec_id", "steps").where(F.size("steps") > 0)
    common = vectors.groupBy(F.size("steps").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    width, n = common
    vectors = vectors.where(F.size("steps") == width)
    sums = _sums(vectors, width)
    # the mean as a whole number and a rest: the first is taken off exactly
    whole, rest = np.array([s // n for s in sums]), np.array([s % n / n for s in sums])
    covariance = _scatter(vectors, width, lambda x: (x - whole) - rest) / n
    values, axes = components(covariance)
    if not len(values):
        return spark.createDataFrame([], schema)
    explained, axes = values[:most] / covariance.trace(), axes[:, :most] / np.sqrt(values[:most])
    error = float(np.abs(_scatter(vectors, width, lambda x: ((x - whole) - rest) @ axes) / n - np.eye(len(explained))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            x = _matrix(batch, width)
            rows = np.repeat(np.arange(len(x)), k)
            deviation = pa.array(map(Decimal, _deviations(x, n, sums)), pa.decimal128(38, 0))
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(pa.array(rows)),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(rows), n)),
                "deviation": deviation.take(pa.array(rows)),
                "whitened": pa.array((((x - whole) - rest) @ axes).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(len(rows), error)),
            })

    return vectors.mapInArrow(project, schema)
