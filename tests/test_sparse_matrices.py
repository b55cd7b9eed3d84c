"""Tests for sparse matrix factorization. With the ``cramped`` fixture, most columns fall outside the broadcast head."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from termspace.linalg.layouts import to_sparse
from termspace.linalg.sparse import SparseMatrix
from termspace.linalg.svd import SvdSettings, randomized_svd
from termspace.runtime.limits import BROADCAST_SETTING
from tests.support import (
    assert_approximates_singular_values,
    assert_close,
    assert_valid_svd,
    assert_orthonormal,
    make_cells_df,
    make_dense_rows_df,
    with_positive_diagonal,
    settings,
    collect_matrix,
)

RANK_TWO_MATRIX = [[3, 4, 2], [3, 4, -2], [3, 4, 2], [3, 4, -2]]


def counts(n_rows=70, n_cols=90):
    """Return a sparse count matrix with a dense row, a dense column, an all-zero row and an all-zero column."""
    matrix = (
        np.random.default_rng(0)
        .poisson(3 / np.sqrt(np.arange(1, n_cols + 1)), (n_rows, n_cols))
        .astype(float)
    )
    matrix[0] += 1
    matrix[:, 0] += 1
    matrix[5], matrix[:, -2] = 0, 0
    return matrix


def exact_singular_values(matrix):
    return np.linalg.svd(matrix, compute_uv=False)


def compute_svd_factors(spark, matrix, **options):
    svd_settings = SvdSettings(**options)
    svd = randomized_svd(
        SparseMatrix.from_cells(make_cells_df(spark, matrix), svd_settings.width),
        svd_settings,
    )
    return (
        collect_matrix(svd.left_vectors(), "row_id"),
        svd.sigma,
        collect_matrix(svd.right_vectors(), "col_id"),
    )


@pytest.mark.parametrize("oversampling", [0, 1, 20])
def test_svd_matches_hand_computed_factors(spark, oversampling):
    u, sigma, v = compute_svd_factors(
        spark, RANK_TWO_MATRIX, rank=2, oversampling=oversampling, power_iterations=0
    )
    assert_close(sigma, [10, 4])
    assert_close(u, [[0.5, 0.5], [0.5, -0.5]] * 2)
    assert_close(v, [[0.6, 0], [0.8, 0], [0, 1]])


def test_low_rank_matrix_yields_fewer_components(spark, any_room):
    assert_close(
        compute_svd_factors(
            spark, np.tile(RANK_TWO_MATRIX, 25), rank=5, oversampling=3
        )[1],
        [50, 20],
    )
    assert (
        compute_svd_factors(spark, np.zeros((3, 75)), rank=5, oversampling=3)[1].size
        == 0
    )


def test_broadcast_limit_does_not_change_result(spark):
    default_factors = compute_svd_factors(spark, counts(), rank=6, oversampling=4)
    with settings(spark, {BROADCAST_SETTING: "500"}):
        low_limit_factors = compute_svd_factors(spark, counts(), rank=6, oversampling=4)
    assert_valid_svd(counts(), *default_factors)
    for default_factor, low_limit_factor in zip(default_factors, low_limit_factors):
        assert_close(default_factor, low_limit_factor)


@pytest.mark.parametrize("power_iterations", [0, 1])
def test_large_outlier_does_not_degrade_small_components(spark, power_iterations):
    matrix = counts()
    matrix[3, 3] = 1e8
    u, sigma, v = compute_svd_factors(
        spark, matrix, rank=6, oversampling=10, power_iterations=power_iterations
    )
    assert_orthonormal(u)
    assert_orthonormal(v)
    assert_approximates_singular_values(
        sigma, exact_singular_values(matrix), each=0.6, first=0.999999
    )


def test_rows_with_duplicate_ids_are_not_merged(spark, any_room):
    rows = to_sparse(make_dense_rows_df(spark, counts())).withColumns(
        {"line": col("row_id"), "row_id": lit(7)}
    )
    svd = randomized_svd(
        SparseMatrix.from_rows(rows, 90, width=10), SvdSettings(rank=6, oversampling=4)
    )
    assert svd.matrix.squared_norm == np.sum(counts() ** 2)
    assert_valid_svd(
        counts(),
        collect_matrix(svd.left_vectors(), "line"),
        svd.sigma,
        collect_matrix(svd.right_vectors(), "col_id"),
    )


@pytest.mark.parametrize("longest", [35, 4096])
@pytest.mark.parametrize("layout", ["rows", "cells"])
def test_products_match_numpy_with_and_without_long_rows(
    spark, cramped, monkeypatch, layout, longest
):
    monkeypatch.setattr("termspace.runtime.skew.BLOCK_FACTS", longest)
    values = counts()
    x = np.random.default_rng(1).standard_normal((90, 10))
    if layout == "rows":
        matrix = SparseMatrix.from_rows(
            to_sparse(make_dense_rows_df(spark, values)),
            90,
            width=10,
            busiest_first=True,
        )
    else:
        matrix = SparseMatrix.from_cells(
            make_cells_df(spark, values).filter("value != 0 OR row_id = 5"), width=10
        )
    x[::7] = 0
    factor = matrix.factor_of(
        make_dense_rows_df(spark, x).toDF("col_id", "vec").filter("col_id % 7 > 0"), 10
    )
    r, gram_product = matrix.sweep(factor)
    assert matrix.squared_norm == np.sum(values**2)
    assert_close(r, with_positive_diagonal(values @ x))
    assert_close(
        collect_matrix(matrix.vectors_of(gram_product), "col_id"), values.T @ values @ x
    )
    assert_close(collect_matrix(matrix.times(factor), "row_id"), values @ x)


def test_stacked_partial_sketches_equal_full_sketch(spark, any_room):
    def compute_sketch(cells):
        matrix = SparseMatrix.from_cells(cells.filter("value != 0"), width=5)
        return collect_matrix(matrix.times(matrix.gaussian(5, seed=3)), "row_id")

    cells = make_cells_df(spark, counts())
    assert_close(
        np.vstack(
            [
                compute_sketch(cells.filter("row_id < 30")),
                compute_sketch(cells.filter("row_id >= 30")),
            ]
        ),
        compute_sketch(cells),
    )


@pytest.mark.parametrize("busiest_first", [False, True])
def test_rejects_out_of_range_column_index(spark, any_room, busiest_first):
    with pytest.raises(ValueError, match="beyond the matrix's 80 columns"):
        SparseMatrix.from_rows(
            to_sparse(make_dense_rows_df(spark, counts())), 80, 10, busiest_first
        )


def test_rejects_factor_too_wide_to_broadcast(spark, cramped):
    matrix = SparseMatrix.from_cells(make_cells_df(spark, counts()), width=4)
    with pytest.raises(ValueError, match="width 40"):
        matrix.times(matrix.gaussian(40, seed=0))
