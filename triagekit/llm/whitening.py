"""Whitening of embeddings by an exact covariance from bit planes.

Entries become whole numbers, shifted so that the smallest of each dimension is 0.
Each task writes every bit of every dimension as a plane: one bit for each row, packed in
64-bit words.  The product sum of two dimensions is then a sum of powers of two, each
times the number of bits set in both of two planes.  Spark adds these counts; weights and
centring are applied to whole numbers of any size, so the covariance is exact before its
one division.  What leaves a task depends on the number of dimensions, not of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1024
SHIFT = 100_000
LARGEST = 2.0**40


@dataclass(frozen=True)
class Whitening:
    """Means as whole parts and remainders over ``n``, and the directions with their scales."""

    n: int
    whole: np.ndarray
    remainder: np.ndarray
    exact_in_long: bool
    directions: np.ndarray
    explained: np.ndarray


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN, infinite or absurdly large (2**40 and more) entries."""
    fine = F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < LARGEST))
    return F.coalesce(vector.isNotNull() & fine, F.lit(False))


def _whole_number(entry: Column) -> Column:
    return F.floor(entry.cast("double") * STEPS) + SHIFT


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """The whole numbers of all vectors, a row for each."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(entries * STEPS).astype(np.int64).reshape(-1, dimensions) + SHIFT


def plane_counts(rows: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many bits are set in each plane, and in both of each two planes (dimension of the first up to that of the second)."""
    dimension = np.repeat(np.arange(len(bits)), bits)
    level = np.concatenate([np.arange(b) for b in bits]).astype(np.int64) if bits.sum() else np.zeros(0, np.int64)
    padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), np.int64)
    padded[: len(rows)] = rows
    planes = np.empty((len(dimension), len(padded) // 64), np.uint64)
    for k, (d, b) in enumerate(zip(dimension, level)):
        planes[k] = np.packbits(((padded[:, d] >> b) & 1).astype(bool)).view(np.uint64)
    both = np.zeros((len(planes), len(planes)), np.int64)
    begins = np.searchsorted(dimension, dimension)
    for k, first in enumerate(begins):
        both[k, first:] = np.bitwise_count(planes[first:] & planes[k]).sum(axis=1, dtype=np.int64)
    return np.bitwise_count(planes).sum(axis=1, dtype=np.int64), both


def _product_counts(vectors: DataFrame, low: list[int], bits: np.ndarray) -> DataFrame:
    """``(a, b, power, count)``: the product sum of dimensions a and b is the sum of count * 2**power; b is -1 for plain sums."""
    dimension = np.repeat(np.arange(len(bits)), bits)
    level = np.arange(len(dimension)) - np.searchsorted(dimension, dimension)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, both = np.zeros(len(dimension), np.int64), np.zeros((len(dimension),) * 2, np.int64)
        for batch in batches:
            if batch.num_rows:
                ones, pairs = plane_counts(_matrix(batch.column(0), len(bits)) - np.array(low), bits)
                single += ones
                both += pairs
        p, q = np.nonzero(both)
        powers = 2 * int(bits.max(initial=0)) + 1
        keys, place = np.unique((dimension[p] * len(bits) + dimension[q]) * powers + level[p] + level[q], return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, place, both[p, q])
        pair = keys // powers
        columns = [
            np.concatenate([dimension, pair // len(bits)]), np.concatenate([np.full(len(dimension), -1), pair % len(bits)]),
            np.concatenate([level, keys % powers]), np.concatenate([single, counts]),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["a", "b", "power", "count"])

    return vectors.mapInArrow(scatter, "a long, b long, power long, count long").groupBy("a", "b", "power").agg(F.sum("count").alias("count"))


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening | None:
    """Means and main directions of all usable vectors, repeated ones included; None if there are none.

    All vectors must have one length; if not, the job fails.  What reaches the driver are
    counts for each pair of dimensions, whatever the number of rows.  Directions
    in which the vectors don't vary get the scale 0.
    """
    kept = vectors.where(usable(F.col(vector))).select(vector)
    entries = kept.select(F.posexplode(vector).alias("at", "entry")).groupBy("at")
    ranges = entries.agg(F.min(_whole_number(F.col("entry"))), F.max(_whole_number(F.col("entry"))), F.count("*")).orderBy("at").collect()
    if not ranges:
        return None
    n, size = ranges[0][3], len(ranges)
    if any(r[3] != n for r in ranges):
        raise ValueError("vectors differ in length")
    low = [r[1] for r in ranges]
    bits = np.array([(r[2] - r[1]).bit_length() for r in ranges], np.int64)
    sums, products = [0] * size, [[0] * size for _ in range(size)]
    for a, b, power, count in _product_counts(kept, low, bits).collect():
        if b < 0:
            sums[a] += count << power
        else:
            products[a][b] += count << power
    # A pair of different levels within one dimension is counted from both sides, like any other product.
    variance = np.zeros((size, size))
    for a in range(size):
        for b in range(a, size):
            variance[a, b] = variance[b, a] = (n * products[a][b] - sums[a] * sums[b]) / (n * n)
    values, axes = np.linalg.eigh(variance)
    values, axes = values[::-1][:components], axes.T[::-1][:components]
    axes = axes * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    total = float(np.trace(variance))
    real = values > total * size * np.finfo(float).eps
    scales = np.where(real, 1 / np.sqrt(np.where(real, values, 1.0)), 0.0)
    totals = [s + n * start for s, start in zip(sums, low)]
    whole, rest = np.array([t // n for t in totals], np.int64), np.array([t % n for t in totals], np.int64)
    largest = max(int(2 ** bits.max()), 1)
    return Whitening(n, whole, rest, (largest * largest + largest * n) * size < 2**62, axes * scales[:, None], np.where(real, values, 0.0) / (total or 1.0))


def whitened(vectors: DataFrame, fit: Whitening, vector: str = "embedding", into: str = "whitened") -> DataFrame:
    """The usable rows with their whitened components, and how far each lies from the mean.

    ``deviation`` is the sum over dimensions of ``(n * x - sum of x)**2``, exact; null where a long can't hold it.
    Existing columns with these two names are replaced.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            apart = _matrix(column, len(fit.whole)) - fit.whole
            found = (apart - fit.remainder / fit.n) @ fit.directions.T
            exact = apart if fit.exact_in_long else apart.astype(object)
            squares, crossed = (exact * exact).sum(axis=1).tolist(), (exact * fit.remainder).sum(axis=1).tolist()
            rest = sum(r * r for r in fit.remainder.tolist())
            far = [fit.n * (fit.n * s - 2 * c) + rest for s, c in zip(squares, crossed)]
            begins = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(begins, pa.array(found.ravel()))
            yield pa.StructArray.from_arrays([lists, pa.array([x if x < 2**63 else None for x in far], pa.int64())], ["w", "d"])

    both = F.arrow_udf(apply, "struct<w: array<double>, d: bigint>")(F.col(vector))
    rows = vectors.where(usable(F.col(vector))).withColumn("__both", both)
    return rows.withColumns({into: F.col("__both.w"), "deviation": F.col("__both.d")}).drop("__both")


def identity_error(rows: DataFrame, components: int, column: str = "whitened") -> float:
    """How far the covariance of whitened rows is from the identity, at its worst entry."""
    pairs = [(a, b) for a in range(components) for b in range(a, components)]
    found = rows.agg(*[F.covar_pop(F.col(column)[a], F.col(column)[b]).alias(f"c{a}_{b}") for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))
