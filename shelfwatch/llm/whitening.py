"""Embedding whitening from a covariance matrix that is exact regardless of partitioning or the size of the mean.

Vectors are fixed-point. Spark computes integer sums of squares for each centred dimension and for the sum of each pair
of dimensions. The polarisation identity, 2 cov(a, b) = var(a + b) - var(a) - var(b), then gives each covariance with a
single rounding. Only that matrix is collected; its size depends on the dimension count, not the row count.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    floor,
    forall,
    struct,
    transform,
    when,
)

from shelfwatch.functions.columns import ColumnOrName, as_column, let
from shelfwatch.llm.arrays import to_list_array, to_struct_array
from shelfwatch.llm.frames import ScratchSpace, temp_column_name

COMPONENTS = 16

# Exclusive bound on the magnitude of fixed-point entries, so the difference of any two fits in a 64-bit integer.
ENTRY_BOUND = 1 << 62

# Arbitrary-precision totals are split into digits of this many bits for the shuffle.
DIGIT_BITS = 62

# Eigenvalues below this fraction of the largest are indistinguishable from rounding noise.
RANK_TOLERANCE = 1e-11

# Number of entries a task processes at once. This keeps its arrays small enough for the CPU cache.
CHUNK_ENTRIES = 1 << 17


class WhiteningModel(NamedTuple):
    """The `count` of fitted vectors, their `sums` per dimension, and the leading eigenpairs of their covariance."""

    count: int
    sums: list[int]
    eigenvalues: np.ndarray
    axes: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(value) / self.total_variance for value in self.eigenvalues]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates. The integer part of the mean is subtracted before any rounding."""
        mean_floor, remainders = _mean_divmod(self.sums, self.count)
        return np.einsum(
            "rd,cd->rc", vectors - mean_floor - remainders / self.count, self.axes
        ) / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's squared distance from the mean, scaled by the squared count to make it an integer."""
        mean_floor, remainders = _mean_divmod(self.sums, self.count)
        centred = _widen_on_overflow(
            vectors - mean_floor,
            lambda max_abs: len(mean_floor) * (self.count * (max_abs + 1)) ** 2,
        )
        return ((self.count * centred - remainders) ** 2).sum(axis=1)


def to_fixed_point(vector: ColumnOrName, scale: float) -> Column:
    """Multiply entries by `scale` and floor them. Return null if any is null, non-finite or outside `ENTRY_BOUND`."""
    in_range = forall(
        vector, lambda entry: F.abs(entry.cast("double") * scale) < ENTRY_BOUND
    )
    return when(
        in_range, transform(vector, lambda entry: floor(entry.cast("double") * scale))
    )


def distinct_vectors(df: DataFrame, vector: ColumnOrName = "vector") -> DataFrame:
    """Deduplicate fixed-point vectors into a scratch table, so duplicates cannot bias the fit."""
    vectors = df.select(as_column(vector).alias("vector")).distinct()
    return (
        ScratchSpace(df.sparkSession, "whitening")
        .save(vectors)
        .filter("vector IS NOT NULL")
    )


def fit_whitening(
    df: DataFrame, vector: ColumnOrName = "vector", components: int = COMPONENTS
) -> WhiteningModel:
    """Fit the leading principal `components` from the population covariance of the fixed-point vectors.

    Duplicate rows are all counted. A vector is excluded if it is null or empty, contains a null or an entry outside
    `ENTRY_BOUND`, or does not have the most common length (the longest on a tie). Zero-variance directions cannot be
    whitened, so fewer components may be returned: none if there are no vectors or all are identical. Repeated
    eigenvalues get arbitrary orthogonal axes. The largest-magnitude entry of each axis is positive.
    """
    vectors = df.select(_valid_vector_or_null(vector).alias("vector"))
    length_counts = vectors.groupBy(array_size("vector").alias("length")).agg(
        F.count("vector").alias("count")
    )
    most_common = length_counts.agg(
        F.max(when(col("length") > 0, struct("count", "length")))
    ).first()[0]
    if most_common is None:
        return WhiteningModel(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    count, dimensions = most_common

    sums = _aggregate_exact_sums(vectors, dimensions, _column_sums).tolist()
    mean_floor, remainders = _mean_divmod(sums, count)
    square_sums = _aggregate_exact_sums(
        vectors, dimensions, partial(_pair_square_sums, centre=mean_floor)
    )
    covariance = covariance_from_pair_squares(square_sums, remainders, count)

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(eigenvalues > RANK_TOLERANCE * eigenvalues[-1])[::-1][
        :components
    ]
    axes = eigenvectors.T[top_indices]
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    return WhiteningModel(
        count, sums, eigenvalues[top_indices], axes * signs, float(np.trace(covariance))
    )


def covariance_from_pair_squares(
    square_sums: np.ndarray, remainders: np.ndarray, count: int
) -> np.ndarray:
    """Build the covariance matrix from the sums of (a + b) squared for each dimension pair in its upper triangle.

    The values were centred on the integer part of their mean, so they sum to `remainders`. Pairing a dimension with
    itself gives four times its variance.
    """
    rows, cols = np.triu_indices(len(remainders))
    pair_variances = (
        count * square_sums - (remainders[rows] + remainders[cols]).astype(object) ** 2
    )
    variances = pair_variances[rows == cols] // 4
    entries = (pair_variances - variances[rows] - variances[cols]) / (2 * count**2)
    covariance = np.empty((len(remainders), len(remainders)))
    covariance[rows, cols] = covariance[cols, rows] = entries
    return covariance


def whiten(
    df: DataFrame, model: WhiteningModel, vector: ColumnOrName = "vector"
) -> DataFrame:
    """Add the `whitened` coordinates and exact `deviation` of each fixed-point vector.

    `deviation` is the sum of (count * entry - sum) squared over all dimensions, or null if it exceeds 38 digits. Both
    columns are null for vectors that the fit would exclude. No rows are dropped or shuffled.
    """

    def whiten_batch(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = _as_matrix(vectors, len(model.sums))
        deviations = [
            value if value < 10**38 else None
            for value in model.deviations(matrix).tolist()
        ]
        results = to_struct_array(
            whitened=to_list_array(
                model.project(matrix).ravel(), np.full(len(matrix), len(model.axes))
            ),
            deviation=pa.array(deviations, pa.decimal128(38)),
        )
        return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    result_column = temp_column_name()
    whiten_udf = arrow_udf(
        whiten_batch, "whitened array<double>, deviation decimal(38, 0)"
    ).asNondeterministic()
    result_df = df.withColumn(result_column, whiten_udf(_valid_vector_or_null(vector)))
    return result_df.withColumns(
        {name: col(result_column)[name] for name in ("whitened", "deviation")}
    ).drop(result_column)


def identity_error(
    df: DataFrame, model: WhiteningModel, vector: ColumnOrName = "vector"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix, or 0 if empty.

    On the training data this validates the fit. On other data it measures drift from the training data.
    """
    size = len(model.axes) + 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for matrix in _iter_matrix_chunks(batches, len(model.sums)):
            augmented = np.insert(model.project(matrix), 0, 1, axis=1)
            products += np.einsum("ri,rj->ij", augmented, augmented)
        yield pa.record_batch(
            [np.arange(products.size), products.ravel()], names=["cell", "product"]
        )

    partial_sums = df.select(_valid_vector_or_null(vector).alias("vector")).mapInArrow(
        accumulate_moments, "cell long, product double"
    )
    totals = np.zeros((size, size))
    for cell, total in partial_sums.groupBy("cell").sum("product").collect():
        totals.flat[cell] = total
    if not totals[0, 0]:
        return 0.0
    means = totals[0, 1:] / totals[0, 0]
    second_moments = totals[1:, 1:] / totals[0, 0]
    return float(
        np.abs(second_moments - np.outer(means, means) - np.eye(size - 1)).max(
            initial=0
        )
    )


def _valid_vector_or_null(vector: ColumnOrName) -> Column:
    """Return the vector, or null if it contains a null or an entry outside `ENTRY_BOUND`."""

    def null_if_out_of_range(entries: Column) -> Column:
        return when(
            forall(
                entries, lambda entry: entry.between(1 - ENTRY_BOUND, ENTRY_BOUND - 1)
            ),
            entries,
        )

    return let(as_column(vector).cast("array<long>"), null_if_out_of_range)


def _as_matrix(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors of length `dimensions`, and a matrix with those vectors as rows."""
    is_valid = vectors.value_lengths().fill_null(0).to_numpy() == (dimensions or -1)
    return is_valid, vectors.filter(is_valid).flatten().to_numpy().reshape(
        is_valid.sum(), dimensions
    )


def _iter_matrix_chunks(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[np.ndarray]:
    chunk_rows = CHUNK_ENTRIES // (dimensions + 1) + 1
    for batch in batches:
        _, matrix = _as_matrix(batch["vector"], dimensions)
        yield from (
            matrix[start : start + chunk_rows]
            for start in range(0, len(matrix), chunk_rows)
        )


def _mean_divmod(sums: list[int], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the quotients and remainders of dividing `sums` by `count`."""
    return tuple(
        np.array([divmod(total, count) for total in sums], np.int64).reshape(-1, 2).T
    )


def _widen_on_overflow(
    values: np.ndarray, result_bound: Callable[[int], int]
) -> np.ndarray:
    """Cast to arbitrary-precision integers if `result_bound` of the largest magnitude would overflow int64."""
    return (
        values
        if result_bound(int(np.abs(values).max(initial=0))) < 1 << 63
        else values.astype(object)
    )


def _column_sums(vectors: np.ndarray) -> np.ndarray:
    return _widen_on_overflow(vectors, lambda max_abs: len(vectors) * max_abs).sum(
        axis=0
    )


def _pair_square_sums(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    columns = _widen_on_overflow(
        np.ascontiguousarray((vectors - centre).T),
        lambda max_abs: len(vectors) * (2 * max_abs) ** 2,
    )
    pair_sums = (columns[i] + columns[i:] for i in range(len(columns)))
    return np.concatenate([np.einsum("pr,pr->p", sums, sums) for sums in pair_sums])


def _aggregate_exact_sums(
    vectors: DataFrame, dimensions: int, sum_chunk: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `sum_chunk` to each matrix chunk of the vectors and return the exact integer totals."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            sum_chunk(matrix).astype(object)
            for matrix in _iter_matrix_chunks(batches, dimensions)
        )
        signs = np.sign(np.atleast_1d(totals))
        magnitudes = np.abs(np.atleast_1d(totals))
        for shift in range(0, int(magnitudes.max()).bit_length() + 1, DIGIT_BITS):
            digits = (signs * ((magnitudes >> shift) & ((1 << DIGIT_BITS) - 1))).astype(
                np.int64
            )
            columns = [np.arange(len(digits)), np.full(len(digits), shift), digits]
            yield pa.record_batch(columns, names=["cell", "shift", "digit"])

    digits = vectors.mapInArrow(sum_partition, "cell long, shift long, digit long")
    digit_sums = (
        digits.groupBy("cell", "shift")
        .agg(F.sum(col("digit").cast("decimal(38, 0)")).alias("total"))
        .toArrow()
    )
    cells = digit_sums["cell"].to_numpy()
    shifted_sums = (
        np.array([int(total) for total in digit_sums["total"].to_pylist()], object)
        << digit_sums["shift"].to_numpy()
    )
    totals = np.zeros(cells.max() + 1, object)
    np.add.at(totals, cells, shifted_sums)
    return totals
