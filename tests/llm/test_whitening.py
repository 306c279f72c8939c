"""Tests for whitening against exact rational arithmetic and a direct eigendecomposition."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, nullif

from shelfwatch.llm import queries
from shelfwatch.llm.whitening import (
    distinct_vectors,
    fit_whitening,
    to_fixed_point,
    identity_error,
    whiten,
)
from tests.llm.corpora import preserves_clashing_columns, with_clashing_columns


def table(spark, vectors, element_type=pa.int64(), partitions=2):
    columns = {
        "vec_id": pa.array(range(len(vectors)), pa.int64()),
        "vector": pa.array(vectors, pa.list_(element_type)),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def make_correlated_vectors(n_rows, n_dims, scale, offset):
    rng = np.random.default_rng(n_rows)
    correlated = rng.normal(size=(n_rows, n_dims)) @ rng.normal(size=(n_dims, n_dims))
    return [[int(value * scale) + offset for value in vector] for vector in correlated]


def reference_fit(vectors):
    """Return the centred vectors and their covariance matrix, computed with exact fractions."""
    centred = np.array(vectors, object) - np.array(
        [Fraction(sum(column), len(vectors)) for column in zip(*vectors)]
    )
    return centred, (centred.T @ centred / len(vectors)).astype(float)


@pytest.mark.parametrize(
    ("spread", "offset"), [(20, 0), (20, -(10**17)), (10**15, 10**18)]
)
def test_fit_is_exact_for_large_scales_and_offsets(spark, spread, offset):
    vectors = make_correlated_vectors(101, 6, spread, offset)
    centred, covariance = reference_fit(vectors)
    model = fit_whitening(table(spark, vectors), components=4)
    eigenvalues, eigenvectors = (
        part[..., :1:-1] for part in np.linalg.eigh(covariance)
    )
    assert model.eigenvalues.tolist() == eigenvalues.tolist()
    assert model.explained == pytest.approx(eigenvalues / np.trace(covariance))

    rows = sorted(whiten(table(spark, vectors), model).collect())
    expected = (
        centred.astype(float)
        @ (eigenvectors * np.sign(np.diag(model.axes @ eigenvectors)))
        / np.sqrt(eigenvalues)
    )
    assert np.array([row.whitened for row in rows]) == pytest.approx(
        expected, abs=1e-10
    )
    assert [row.deviation for row in rows] == ((101 * centred) ** 2).sum(
        axis=1
    ).tolist()
    assert identity_error(table(spark, vectors), model) < 1e-12


def test_fit_is_partition_invariant_and_supports_deduplication(spark):
    vectors = make_correlated_vectors(60, 5, 30, 1000)
    duplicated_df = table(spark, vectors + [vectors[0]] * 30_000, partitions=5)
    baseline_model = fit_whitening(table(spark, vectors, partitions=1))
    dedup_model = fit_whitening(distinct_vectors(duplicated_df))
    assert (
        baseline_model.count,
        baseline_model.sums,
        baseline_model.axes.tolist(),
    ) == (dedup_model.count, dedup_model.sums, dedup_model.axes.tolist())
    assert fit_whitening(duplicated_df).count == 30_060
    assert identity_error(duplicated_df, baseline_model) > 0.9


def test_invalid_vectors_are_excluded_from_fit_but_rows_are_preserved(spark):
    valid_vectors = [
        [0.0, 1.0, 5.0],
        [1.0, 3.0, 5.0],
        [1.0, 3.0, 5.0],
        [-0.3, 2.0, 5.0],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        *([1.0, value, 5.0] for value in (None, math.nan, math.inf, -math.inf, 1e300)),
    ]
    df = with_clashing_columns(
        table(spark, valid_vectors + invalid_vectors, pa.float64()),
        "Whitened",
        "deviation",
        "length",
    )
    df = df.withColumn("vec_id", nullif("vec_id", lit(0)))
    model = fit_whitening(df, to_fixed_point("vector", 2))
    assert (model.count, model.sums, len(model.axes)) == (4, [3, 18, 40], 2)
    results = sorted(
        whiten(df, model, to_fixed_point("vector", 2)).collect(),
        key=lambda row: row.vec_id or 0,
    )
    assert [row.whitened is None and row.deviation is None for row in results] == [
        False
    ] * 4 + [True] * len(invalid_vectors)
    assert results[1].whitened == results[2].whitened and preserves_clashing_columns(
        results
    )


def test_handles_equal_eigenvalues_and_decimal_overflow_in_deviation(spark):
    max_value = (1 << 62) - 1
    df = table(
        spark,
        [
            [max_value, 0],
            [-max_value, 0],
            [0, max_value],
            [0, -max_value],
            [max_value + 1, 0],
            [0, None],
        ],
    )
    model = fit_whitening(df)
    assert model.explained == [0.5, 0.5] and identity_error(df, model) < 1e-12
    assert {row.deviation for row in whiten(df, model).collect()} == {None}


@pytest.mark.parametrize(
    ("vectors", "whitened"),
    [([], []), ([None, []], [None, None]), ([[4, 5]] * 2, [[], []])],
)
def test_zero_variance_yields_no_components(spark, vectors, whitened):
    model = fit_whitening(table(spark, vectors))
    assert model.explained == [] and identity_error(table(spark, vectors), model) == 0
    assert [
        row.whitened for row in whiten(table(spark, vectors), model).collect()
    ] == whitened


def test_whitened_embeddings_have_zero_mean_and_identity_covariance(spark, samples):
    embeddings_df = queries.read_table(spark, samples, "embeddings")
    vector_col = to_fixed_point("embedding", 1 << 16)
    whitened = np.array(
        [
            row.whitened
            for row in whiten(
                embeddings_df, fit_whitening(embeddings_df, vector_col), vector_col
            ).collect()
        ]
    )
    assert whitened.mean(axis=0) == pytest.approx(0, abs=1e-12)
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(16), abs=1e-12)
