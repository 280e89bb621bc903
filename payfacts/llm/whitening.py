"""Whitened embeddings: uncorrelated components of equal variance.

The covariances come from variances alone, by polarisation:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. Every task squares the centred
values of each dimension and of each sum of two dimensions; their totals are
whole numbers, so the order in which tasks finish does not change the result.
What reaches Spark's driver is one number for each pair of dimensions.

Entries are rounded down to 1/64 and moved to the whole numbers
``floor(64 * entry) + 1000000``. Before squaring, a whole number near the mean
is taken off, and the rest of the mean is taken off the totals, exactly.

Defined results for odd input: vectors that are null or hold a null or
non-finite entry are left out, and so are vectors of another length than the
commonest (of equally common lengths, the longest counts). Ids may be null or
repeated, and repeated vectors count each time. Directions in which the vectors
do not vary cannot be whitened and have no component, so equal vectors, a single
one or an empty table give no rows. ``deviation`` is null beyond 64 bits. Entries
must stay below 2^40 in size; the job stops at larger ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE = 64
SHIFT = 1_000_000
LARGEST_ENTRY = 2.0**40
COMPONENTS = 32


@dataclass(frozen=True)
class Centre:
    """The mean of each dimension as ``near + rest / n``, in whole numbers."""

    n: int
    near: np.ndarray
    rest: list[int]


@dataclass(frozen=True)
class Axes:
    """Whitening directions as columns, and the share of the variance that each explains."""

    directions: np.ndarray
    explained: np.ndarray


def _whole_numbers(vectors: pa.Array, dims: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    if len(entries) and np.abs(entries).max() >= LARGEST_ENTRY:
        raise ValueError(f"an embedding has an entry of {LARGEST_ENTRY:.0f} or more")
    return np.floor(SCALE * entries).astype(np.int64) + SHIFT


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """``values`` in a type that holds a sum of ``terms`` squares of them."""
    largest = int(np.abs(values).max()) if values.size else 0
    return values if largest**2 * terms < 2**63 else values.astype(object)


def _totals(vectors: DataFrame, of_batch, size: int, kind: str) -> list:
    """Sums over all vectors of the ``size`` numbers that ``of_batch`` gives for some of them."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                values = of_batch(batch.column(1))
                total = values if total is None else [a + b for a, b in zip(total, values, strict=True)]
        if total is not None:
            numbers = [Decimal(v) for v in total] if kind.startswith("decimal") else total
            value_type = pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64()
            columns = [pa.array(range(size), pa.int32()), pa.array(numbers, value_type)]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "total"])

    rows = vectors.mapInArrow(partial, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    found = {row["place"]: row["total"] for row in rows.collect()}
    return [found[i] for i in range(size)]


def centre(vectors: DataFrame, dims: int, n: int) -> Centre:
    def sums(column: pa.Array) -> list[int]:
        return [int(v) for v in _whole_numbers(column, dims).sum(axis=0)]

    totals = [int(t) for t in _totals(vectors, sums, dims, "decimal(38,0)")]
    near = [(2 * t + n) // (2 * n) for t in totals]
    return Centre(n, np.array(near, np.int64), [t - n * c for t, c in zip(totals, near, strict=True)])


def covariance(vectors: DataFrame, dims: int, mean: Centre) -> np.ndarray:
    """Covariances of all dimensions, from variances of dimensions and of their sums."""
    first, second = np.triu_indices(dims, 1)

    def squares(column: pa.Array) -> list[int]:
        centred = _whole_numbers(column, dims) - mean.near
        own = _exact(2 * centred, len(centred)) // 2
        totals = [int(v) for v in (own * own).sum(axis=0)]
        for i in range(dims - 1):
            both = own[:, i + 1 :] + own[:, i : i + 1]
            totals.extend(int(v) for v in (both * both).sum(axis=0))
        return totals

    n, rest = mean.n, mean.rest
    totals = [int(t) for t in _totals(vectors, squares, dims + len(first), "decimal(38,0)")]
    variance = [n * q - r * r for q, r in zip(totals[:dims], rest, strict=True)]  # times n * n
    result = np.diag([v / n**2 for v in variance])
    for i, j, q in zip(first.tolist(), second.tolist(), totals[dims:], strict=True):
        of_sum = n * q - (rest[i] + rest[j]) ** 2
        result[i, j] = result[j, i] = (of_sum - variance[i] - variance[j]) / (2 * n**2)
    return result


def whitening_axes(cov: np.ndarray, components: int) -> Axes:
    """Unit eigenvectors by falling eigenvalue, divided by its root; the largest entry of each is positive."""
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1], vectors[:, ::-1]
    varied = values > max(values[0], 0) * len(values) * np.finfo(float).eps
    values, vectors = values[varied][:components], vectors[:, varied][:, :components]
    largest = np.abs(vectors).argmax(axis=0)
    signs = np.sign(vectors[largest, np.arange(vectors.shape[1])])
    return Axes(vectors * signs / np.sqrt(values), values / np.trace(cov))


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """A row for each vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``deviation`` is the squared distance from the mean in units of ``1 / n``;
    ``identity_error`` is how far the covariance of the whitened vectors is from
    the identity matrix, measured over all of them.
    """
    id_type = vectors.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField("vec_id", id_type),
            T.StructField("component", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("deviation", T.LongType()),
            T.StructField("whitened", T.DoubleType()),
            T.StructField("explained", T.DoubleType()),
            T.StructField("identity_error", T.DoubleType()),
        ]
    )
    finite = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    usable = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector")).where(
        F.col("vector").isNotNull() & (F.size("vector") > 0) & finite
    )
    lengths = usable.groupBy(F.size("vector").alias("dims")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dims, n = common["dims"], common["count"]
    usable = usable.where(F.size("vector") == dims)
    mean = centre(usable, dims, n)
    axes = whitening_axes(covariance(usable, dims, mean), components)
    count = len(axes.explained)
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    rest = np.array([r / n for r in mean.rest])

    def project(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        centred = _whole_numbers(column, dims) - mean.near
        return centred, (centred - rest) @ axes.directions

    def products(column: pa.Array) -> list[float]:
        whitened = project(column)[1]
        return [*whitened.sum(axis=0).tolist(), *(whitened.T @ whitened).ravel().tolist()]

    totals = np.array(_totals(usable, products, count + count**2, "double")) / n
    found = totals[count:].reshape(count, count) - np.outer(totals[:count], totals[:count])
    error = float(np.abs(found - np.eye(count)).max())

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred, whitened = project(batch.column(1))
            wide = int(np.abs(centred).max(initial=0)) * n + max(map(abs, mean.rest))
            scaled = centred if wide**2 * dims < 2**63 else centred.astype(object)
            squares = ((scaled * n - np.array(mean.rest, scaled.dtype)) ** 2).sum(axis=1)
            deviation = pa.array([v if v < 2**63 else None for v in squares.tolist()], pa.int64())
            at = np.repeat(np.arange(len(batch)), count)
            columns = [
                batch.column(0).take(pa.array(at)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(at), n, np.int64)),
                deviation.take(pa.array(at)),
                pa.array(whitened.ravel()),
                pa.array(np.tile(axes.explained, len(batch))),
                pa.array(np.full(len(at), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return usable.mapInArrow(rows, schema)
