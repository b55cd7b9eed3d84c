"""Tests for QR factorization, row blocks and products of dense matrices."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termspace.linalg import blocks, layouts, products, qr
from termspace.linalg.exact import (
    PrincipalComponents,
    Spectrum,
    fit_least_squares,
    sparse_r_factor,
)
from tests.support import (
    assert_close,
    assert_orthonormal,
    make_cells_df,
    make_dense_rows_df,
    with_positive_diagonal,
    collect_sorted_rows,
    collect_matrix,
)

Y = [[1, 3], [1, 1], [1, 3], [1, 1]]


def random_matrix(*shape):
    return np.random.default_rng(0).standard_normal(shape)


def test_qr_matches_hand_computed_factors(spark):
    rows_df = make_dense_rows_df(spark, Y)
    factors = qr.tall_skinny_qr(rows_df, 2)
    assert_close(factors.r, [[2, 4], [0, 2]])
    assert_close(collect_matrix(factors.q(), "row_id"), [[0.5, 0.5], [0.5, -0.5]] * 2)
    assert_close(
        collect_matrix(qr.reconstruct(factors.q(), factors.r, rows_df), "row_id"), Y
    )
    assert qr.reconstruct(factors.q(), 2 * factors.r, rows_df).agg(
        F.max("residual")
    ).first()[0] == pytest.approx(3)


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_r_does_not_depend_on_partitioning(spark, partitions):
    matrix = random_matrix(14, 3)
    factor = qr.r_factor(make_dense_rows_df(spark, matrix, partitions), 3)
    assert factor.n_rows == 14
    assert_close(factor.r, with_positive_diagonal(matrix))


@pytest.mark.parametrize("size", [1, 5, 500])
def test_merged_block_factors_match_full_r_factor(spark, any_room, size):
    matrix = random_matrix(114, 3)
    block_factors_df = qr.compute_block_r_factors(
        blocks.block_rows(make_dense_rows_df(spark, matrix), size), 3
    )
    assert_close(qr.r_factor(block_factors_df, 3).r, with_positive_diagonal(matrix))


def test_merges_r_factors_of_empty_and_short_blocks(spark):
    matrix = random_matrix(9, 4)
    empty, short, rest = (
        qr.r_factor(make_dense_rows_df(spark, block), 4)
        for block in np.split(matrix, [0, 2])
    )
    merged = empty.merge(short).merge(rest)
    assert merged.n_rows == 9
    assert_close(merged.r, with_positive_diagonal(matrix))


def test_q_stays_orthonormal_for_nearly_dependent_columns(spark):
    matrix = random_matrix(200, 4)
    matrix[:, 3] = matrix[:, 0] + 1e-10 * matrix[:, 3]
    factors = qr.tall_skinny_qr(make_dense_rows_df(spark, matrix), 4)
    q = collect_matrix(factors.q(), "row_id")
    assert_orthonormal(q)
    assert_close(q @ factors.r, matrix)


def test_badly_scaled_columns_are_not_treated_as_dependent(spark):
    matrix = random_matrix(50, 3) * [1e-12, 1, 1e12]
    assert_orthonormal(
        collect_matrix(
            qr.tall_skinny_qr(make_dense_rows_df(spark, matrix), 3).q(), "row_id"
        )
    )


@pytest.mark.parametrize(
    "matrix",
    [random_matrix(40, 2)[:, [0, 1, 0]], random_matrix(2, 3), np.zeros((0, 3))],
)
def test_qr_rejects_dependent_columns(spark, matrix):
    with pytest.raises(qr.DependentColumnsError):
        qr.tall_skinny_qr(make_dense_rows_df(spark, matrix), 3)


def test_least_squares_rejects_constant_column(spark):
    rows_df = make_dense_rows_df(
        spark, np.column_stack([random_matrix(30), np.full(30, 2.5)])
    ).withColumn("outcome", lit(1.0))
    with pytest.raises(qr.DependentColumnsError):
        fit_least_squares(rows_df, 2)


def test_exact_decompositions_truncate_at_matrix_rank(spark):
    rows_df = make_dense_rows_df(
        spark, random_matrix(30, 2) @ random_matrix(2, 5) + 100
    )
    assert len(Spectrum.from_r(qr.r_factor(rows_df, 5)).sigma) == 3
    assert (
        len(Spectrum.from_r(sparse_r_factor(layouts.to_sparse(rows_df), 5)).sigma) == 3
    )
    assert PrincipalComponents.fit(rows_df, 5, rank=4).variance_shares.shape == (2,)


@pytest.mark.parametrize(
    "height, columns", [(300, range(60)), (300, [0, 1, 0, 2]), (5, range(60))]
)
def test_sparse_r_factor_handles_rank_deficient_matrices(
    spark, any_room, height, columns
):
    matrix = np.random.default_rng(0).poisson(0.03, (height, 60))[:, columns] * (
        np.arange(len(columns)) != 1
    )
    factor = sparse_r_factor(
        layouts.to_sparse(make_dense_rows_df(spark, matrix)), len(columns)
    )
    assert (
        factor.n_rows == height
        and (np.diag(factor.r) >= 0).all()
        and not np.tril(factor.r, -1).any()
    )
    assert_close(factor.r.T @ factor.r, matrix.T @ matrix)


def test_rejects_r_factor_too_large_to_collect(spark):
    with pytest.raises(ValueError, match="too large"):
        qr.r_factor(make_dense_rows_df(spark, Y), 100_000)


@pytest.mark.parametrize(
    "height, width, n_blocks", [(14, 3, 3), (10, 20, 1), (1000, 20, 33)]
)
def test_random_blocks_depend_on_seed_not_partitioning(spark, height, width, n_blocks):
    def assign_blocks(partitions, seed):
        return collect_sorted_rows(
            blocks.assign_random_blocks(
                spark.range(height).toDF("row_id").repartition(partitions), width, seed
            )
        )

    assignments = assign_blocks(1, seed=0)
    assert {row[1] for row in assignments} == set(range(n_blocks))
    assert assign_blocks(5, seed=0) == assignments
    assert n_blocks == 1 or assign_blocks(1, seed=1) != assignments


def test_blocks_are_stacked_in_order(spark):
    stacked_df = blocks.stack_blocks(
        blocks.block_rows(make_dense_rows_df(spark, Y), size=3)
    )
    assert collect_sorted_rows(stacked_df) == [(0, [0, 1, 2], Y[:3]), (1, [3], Y[3:])]


def test_layouts_round_trip(spark):
    matrix = [[0, 2, 0, -1], [0, 0, 0, 0]]
    sparse_df = layouts.to_sparse(make_dense_rows_df(spark, matrix))
    assert collect_sorted_rows(sparse_df) == [(0, [1, 3], [2, -1]), (1, [], [])]
    assert dict(layouts.to_maps(sparse_df).collect()) == {0: {1: 2, 3: -1}, 1: {}}
    assert_close(
        layouts.collect_matrix(layouts.to_dense(sparse_df, 4), "row_id", (2, 4)), matrix
    )


def test_outer_products_join_rows_by_id(spark):
    products_df = products.outer_products(
        make_cells_df(spark, [[1, 0], [2, 3], [9, 9]]),
        make_dense_rows_df(spark, [[0, 5], [7, 0]]),
    )
    assert collect_sorted_rows(products_df) == [
        (0, 0, 1, 5),
        (1, 0, 0, 14),
        (1, 1, 0, 21),
    ]


def test_sum_vectors_is_correct_when_task_buffer_limit_is_exceeded(
    spark, cramped, monkeypatch
):
    monkeypatch.setattr(products, "_HELD_VALUES", 100)
    matrix = random_matrix(900, 3)
    terms_df = make_dense_rows_df(spark, matrix).select(
        (col("row_id") % 90).alias("key"), lit(2).alias("value"), "vec"
    )
    assert_close(
        collect_matrix(products.sum_vectors(terms_df, "key", 3), "key"),
        2 * matrix.reshape(10, 90, 3).sum(axis=0),
    )
