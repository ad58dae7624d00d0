"""Whitening of embeddings by their leading principal components.

The components are found by subspace iteration with a Chebyshev filter. Each
pass over the vectors multiplies their covariance with a block of directions:
a task centres its vectors, multiplies them and adds up, so the covariance
itself is never formed and what reaches the driver is one block. A three-term
recurrence of such passes damps all directions whose variance lies in the
unwanted part of the spectrum. The block is then made orthogonal and rotated to
its principal axes, until the remaining error is below a bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.session import checkpoint

#: Size of the vectors that are packed and multiplied together.
_BLOCK_BYTES = 1 << 22

#: Sums that the driver, or one task before it, adds up.
_FAN_IN = 256

#: Directions with less than this share of the largest variance cannot be told from rounding.
_LEAST_VARIANCE = 1e-8

#: A filter may favour the strongest direction over the weakest by this factor at most, or the weak ones drown in rounding.
_MOST_GAIN = 1e9

_MOST_DEGREE = 16

_BOUND_STEPS = 10


@dataclass(frozen=True)
class Whitening:
    """``mean`` of the vectors, ``axes`` in columns by falling ``variances``, and the ``total`` variance of all dimensions.

    ``identity_error`` is the largest entry by which the covariance of the
    whitened vectors differs from the identity, measured over all of them.
    """

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of many vectors as bytes; those of another size than ``size`` are left out."""
    step = max(1, _BLOCK_BYTES // (8 * size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            column = column.filter(pa.compute.equal(pa.compute.list_value_length(column), size))
            rows = column.flatten().to_numpy(zero_copy_only=False).astype("<f8").reshape(-1, size)
            for start in range(0, len(rows), step):
                yield pa.RecordBatch.from_arrays([pa.array([rows[start : start + step].tobytes()], pa.binary())], ["block"])

    return vectors.mapInArrow(run, "block binary")


def _summed(blocks: DataFrame, work: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``work`` over all blocks of vectors, added up within tasks first and then, if there are many, by groups of tasks."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(work(np.frombuffer(block.as_buffer(), "<f8").reshape(-1, size)) for batch in batches for block in batch.column(0))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["block"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(block.as_buffer(), "<f8") for batch in batches for block in batch.column(0))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["block"])

    sums, count = blocks.mapInArrow(partial, "block binary"), blocks.rdd.getNumPartitions()
    while count > _FAN_IN:
        count = -(-count // _FAN_IN)
        sums = sums.repartition(count).mapInArrow(add, "block binary")
    return sum(np.frombuffer(row[0], "<f8") for row in sums.collect())


def _lower_bound(multiply: Callable[[np.ndarray], np.ndarray], size: int, steps: int) -> float:
    """An estimate from below of the covariance's smallest eigenvalue, from a short Lanczos run."""
    basis = [np.random.default_rng(0).standard_normal(size)]
    basis[0] /= np.linalg.norm(basis[0])
    diagonal, beside = [], []
    for _ in range(min(steps, size)):
        product = multiply(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ product)
        known = np.array(basis)
        for _ in range(2):
            product = product - known.T @ (known @ product)
        beside.append(np.linalg.norm(product))
        if beside[-1] <= 1e-10 * max(map(abs, diagonal)):
            break
        basis.append(product / beside[-1])
    values, axes = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(axes[-1, 0]))


def _filtered(
    multiply: Callable[[np.ndarray], np.ndarray], fixed: np.ndarray, block: np.ndarray, product: np.ndarray, values: np.ndarray, wanted: int, low: float
) -> np.ndarray:
    """``block`` under a Chebyshev polynomial of the covariance that is small from ``low`` to its own smallest variance.

    ``product`` is the covariance times ``block`` and ``values`` are its
    variances, of which the first ``wanted`` matter. Directions in ``fixed`` are
    kept out, as the polynomial would blow up what rounding leaves of them.
    """
    high = max(float(values[-1]), low + 1e-6 * float(values[0]))
    centre, half = (high + low) / 2, (high - low) / 2
    gain = np.arccosh(max(1.0, (values[0] - centre) / half)) - np.arccosh(max(1.0, (values[wanted - 1] - centre) / half))
    degree = int(np.clip(np.log(_MOST_GAIN) / max(gain, 1e-3), 2, _MOST_DEGREE))
    before, current = block, (product - centre * block) / half
    for _ in range(degree - 1):
        current = current - fixed @ (fixed.T @ current)
        before, current = current, 2 * (multiply(current) - centre * current) / half - before
    return current


def fit(vectors: DataFrame, column: str, components: int = 32, tolerance: float = 1e-12) -> Whitening | None:
    """The ``components`` axes of most variance of the array column ``column``; None without vectors.

    Vectors must not hold nulls or values that are not finite. Where sizes
    differ, those of the most common size count (of several, the largest).
    There are fewer axes where fewer directions have at least ``_LEAST_VARIANCE``
    of the largest variance.

    The axes are certified: for each, the covariance times the axis differs
    from the variance times the axis by ``tolerance`` of the largest variance at
    most. A block that stops improving is widened, in the end to all dimensions.
    """
    vectors = vectors.select(F.col(column).cast("array<double>").alias("vector"))
    sizes = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return None
    size, n = most
    blocks = checkpoint(_packed(vectors, size))
    mean = _summed(blocks, lambda x: x.sum(0), size) / n
    # The first mean is off by its own rounding; what is left after taking it away is small and adds up well.
    rest = _summed(blocks, lambda x: np.append((x - mean).sum(0), ((x - mean) ** 2).sum()), size) / n
    mean, total = mean + rest[:-1], float(rest[-1] - rest[:-1] @ rest[:-1])

    def multiply(block: np.ndarray) -> np.ndarray:
        def work(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _summed(blocks, work, size).reshape(block.shape) / n

    random = np.random.default_rng(1)
    width = min(size, components + components // 2)
    low = _lower_bound(multiply, size, _BOUND_STEPS)
    block = np.linalg.qr(random.standard_normal((size, width)))[0]
    product, error = multiply(block), np.inf
    while True:
        # Rayleigh-Ritz: the block in its own principal axes.
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        count = min(components, int((values > _LEAST_VARIANCE * max(values[0], total / size)).sum()))
        errors = np.linalg.norm(product - block * values, axis=0)[:count] / max(values[0], np.finfo(float).tiny)
        latest = errors.max(initial=0)
        if latest <= tolerance or width == size:
            # A block of all dimensions holds every axis; only rounding is left.
            break
        done = int(np.argmax(errors > tolerance))
        fixed, open_ = block[:, :done], block[:, done:]
        if latest > error / 4:
            width = min(size, 2 * width)
            new = np.hstack([open_, random.standard_normal((size, width - block.shape[1]))])
        else:
            new = _filtered(multiply, fixed, open_, product[:, done:], values[done:], count - done, low)
        error = latest
        for _ in range(2):
            new = np.linalg.qr(new - fixed @ (fixed.T @ new))[0]
        block, product = np.hstack([fixed, new]), np.hstack([product[:, :done], multiply(new)])
    axes, values = block[:, :count], values[:count]
    scale = np.sqrt(values)
    identity = axes.T @ multiply(axes) / np.outer(scale, scale)
    return Whitening(mean, axes, values, total, float(np.abs(identity - np.eye(count)).max(initial=0)))


def whiten(vector: Column, model: Whitening) -> Column:
    """Projections of an array column on the model's axes, each of variance one; null for vectors of another size."""
    matrix = model.axes / np.sqrt(model.variances)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            fits = pa.compute.fill_null(pa.compute.equal(pa.compute.list_value_length(batch), len(model.mean)), False)
            rows = batch.filter(fits).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(model.mean))
            found = pa.FixedSizeListArray.from_arrays(pa.array(((rows - model.mean) @ matrix).ravel()), matrix.shape[1]).cast(pa.list_(pa.float64()))
            places = np.full(len(batch), -1)
            places[fits.to_numpy(zero_copy_only=False)] = np.arange(len(found))
            yield found.take(pa.array(places, mask=places < 0))

    return F.arrow_udf(run, "array<double>")(vector.cast("array<double>"))
