"""Whiten embeddings: uncorrelated components of unit variance, from exact sums over all vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.spectra import principal_axes

SCALE = 64
LIMB = 32  # bits of the parts that exact sums travel in


def _integers(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of a batch, and floor(64 * entry) of each as integers.

    Usable are vectors of ``dims`` finite entries. Products beyond the range of a long
    become its nearest values, as in Spark's own floor.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    values = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(lengths == dims)
    entries = values[starts[at, None] + np.arange(dims)]
    fine = np.isfinite(entries).all(axis=1)
    with np.errstate(over="ignore"):
        scaled = np.floor(entries[fine] * SCALE)
    return at[fine], np.clip(scaled, -2.0**62, 2.0**62).astype(np.int64)


def _products(y: np.ndarray) -> np.ndarray:
    """The exact product of ``y`` transposed and ``y``, as Python integers."""
    if not len(y) or np.abs(y).max() < 1 << 20:
        # Below 2**53 floating-point products and sums of integers are exact.
        parts = (y[i:i + 8192].astype(float) for i in range(0, len(y), 8192))
        return sum(((p.T @ p).astype(np.int64).astype(object) for p in parts), np.zeros((y.shape[1],) * 2, object))
    return y.astype(object).T @ y.astype(object)


def scatter(vectors: DataFrame, column: str, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of usable vectors, their sums by dimension and the sums of all products of two dimensions.

    All are exact: tasks add up integers and Spark adds up their parts of 32 bits.
    """
    rows, columns = np.tril_indices(dims + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            y = _integers(batch.column(0), dims)[1]
            total += _products(np.concatenate([np.ones((len(y), 1), np.int64), y], axis=1))
        flat = total[rows, columns]
        limbs = [pa.array((flat >> LIMB * k & (1 << LIMB) - 1).astype(np.int64)) for k in range(4)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(flat)), pa.int32()), *limbs, pa.array((flat >> LIMB * 4).astype(np.int64))],
            ["place", "p0", "p1", "p2", "p3", "p4"])

    parts = vectors.select(column).mapInArrow(run, "place int, p0 long, p1 long, p2 long, p3 long, p4 long")
    total = np.zeros((dims + 1, dims + 1), object)
    for place, *limbs in parts.groupBy("place").agg(*[F.sum(f"p{k}") for k in range(5)]).collect():
        total[rows[place], columns[place]] = total[columns[place], rows[place]] = sum(v << LIMB * k for k, v in enumerate(limbs))
    return total[0, 0], total[0, 1:], total[1:, 1:]


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 32) -> DataFrame:
    """``vectors`` with their whitened components, without the rows that can't be used.

    An entry c counts as floor(64 * c). The components are the eigenvectors of the
    covariance of all usable vectors with the ``components`` largest eigenvalues, found
    from its exact characteristic polynomial. Components without variance are left out.

    Added: ``n`` (usable vectors), ``deviation`` (squared distance from the mean times
    n * n, exact; null where a long can't hold it), ``whitened`` (one entry per component), ``explained``
    (each component's share of the variance) and ``identity_error`` (the largest
    difference of the measured covariance of ``whitened`` from the identity).
    Columns of these names are replaced. Rows with a null vector, with a null or
    non-finite entry, or with another number of entries than most vectors have (of
    equally frequent ones the largest) are left out. Repeated rows count each time.
    """
    size = F.size(column)
    usual = vectors.where(size > 0).groupBy(size.alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = usual.dims if usual else 1
    n, sums, products = scatter(vectors, column, dims)
    matrix = n * products - np.outer(sums, sums)
    values, axes = principal_axes(vectors.sparkSession, matrix, components) if n else ([], np.zeros((dims, 0)))
    trace = sum(matrix.diagonal())
    explained = [v / float(trace) for v in values]
    # An eigenvalue of the matrix is that of the covariance times n * n, and rows are n times as far from the mean.
    turn = axes / np.sqrt(np.array(values))

    def from_mean(y: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, as exact integers."""
        if len(y) and (int(np.abs(y).max()) + 1) * int(n) + max(map(abs, sums)) >= 1 << 62:
            return y.astype(object) * n - sums
        return y * int(n) - sums.astype(np.int64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        total = np.zeros((k, k))
        for batch in batches:
            w = from_mean(_integers(batch.column(0), dims)[1]).astype(float) @ turn
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(k * k), pa.int32()), pa.array(total.ravel())], ["place", "v"])

    found = vectors.select(column).mapInArrow(measure, "place int, v double").groupBy("place").agg(F.sum("v")).collect()
    off = max((abs(v / n - (place % (len(values) + 1) == 0)) for place, v in found), default=0.0)

    added = T.StructType([T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType()),
                          T.StructField("whitened", T.ArrayType(T.DoubleType())),
                          T.StructField("explained", T.ArrayType(T.DoubleType())), T.StructField("identity_error", T.DoubleType())])
    names = {f.name for f in added}
    keep = [f for f in vectors.schema if f.name.lower() not in names]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, y = _integers(batch.column(column), dims)
            d = from_mean(y)
            if len(d) and dims * int(np.abs(d).max())**2 >= 1 << 63:
                squares = [v if v < 1 << 63 else None for v in (d.astype(object)**2).sum(axis=1)]
            else:
                squares = (d * d).sum(axis=1)
            w = d.astype(float) @ turn
            step = len(values)
            ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * step)
            own = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [own.column(f.name) for f in keep] + [
                    pa.repeat(pa.scalar(int(n), pa.int64()), len(at)), pa.array(squares, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(w.ravel())),
                    pa.ListArray.from_arrays(ends, pa.array(np.tile(explained, len(at)))),
                    pa.repeat(float(off), len(at))],
                [f.name for f in [*keep, *added]])

    return vectors.mapInArrow(apply, T.StructType([*keep, *added]))
