"""Exact decompositions of tall-and-skinny matrices with any number of rows and up to a few thousand columns.

The first pass reduces the matrix to a square factor with the same singular values and right singular vectors. A
second pass computes any per-row output without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_prepend, col, concat, lit, posexplode

from termspace.functions.arrays import is_finite
from termspace.functions.scores import SCORE_SCALE
from termspace.linalg.kernels import (
    top_k_mask,
    try_cholesky,
    find_top_k_candidates,
    leading_signs,
    iter_segment_pairs,
    triangular,
    weighted_segment_sums,
)
from termspace.linalg.layouts import dense_batch_size, densify
from termspace.linalg.products import multiply
from termspace.linalg.qr import RFactor, r_factor
from termspace.linalg.summaries import tree_summarize
from termspace.linalg.svd import build_spectrum_table
from termspace.runtime.batches import list_bounds, map_batches, to_matrix, to_vectors

# Approximate cost of one multiplication of sparse entries relative to one within a dense block.
_DENSE_SPEEDUP = 300
# Merging many batch factors accumulates error of up to roughly this many machine epsilons, even in a narrow matrix.
_ROUNDING_ERROR_FACTOR = 100
_SMALL_VALUE_RATIO = 1e-4


@dataclass(frozen=True)
class Spectrum:
    """Singular values (descending) and right singular vectors, with the full matrix's row count and squared norm.

    The vectors are the columns of ``v``, with signs normalized so that each one's largest-magnitude entry is positive.
    """

    sigma: np.ndarray
    v: np.ndarray
    n_rows: int
    squared_norm: float

    @classmethod
    def from_r(cls, factor: RFactor, floor: float | None = None) -> "Spectrum":
        """Compute the spectrum of an R factor, dropping singular values at or below ``floor`` times the largest.

        By default, only values that are numerically zero in double precision are dropped. Components far below the
        largest are refined with a separate SVD, so that one dominant value does not degrade their accuracy.
        """
        _, sigma, vt = np.linalg.svd(factor.r)
        is_small = sigma < _SMALL_VALUE_RATIO * sigma.max(initial=0)
        _, sigma[is_small], rotation = np.linalg.svd(
            factor.r @ vt[is_small].T, full_matrices=False
        )
        vt[is_small] = rotation @ vt[is_small]
        spectrum = cls(
            sigma, vt.T * leading_signs(vt.T), factor.n_rows, float(np.sum(sigma**2))
        )
        return spectrum.above(
            max(len(sigma), _ROUNDING_ERROR_FACTOR) * np.finfo(float).eps
            if floor is None
            else floor
        )

    def above(self, floor: float) -> "Spectrum":
        return self.truncated(
            np.count_nonzero(self.sigma > floor * self.sigma.max(initial=0))
        )

    def truncated(self, rank: int) -> "Spectrum":
        return replace(
            self, sigma=self.sigma[:rank], v=np.ascontiguousarray(self.v[:, :rank])
        )

    def singular_values(self, spark: SparkSession) -> DataFrame:
        """Return the singular values as a DataFrame with columns ``component``, ``sigma`` and ``energy``."""
        return build_spectrum_table(spark, self.sigma, self.squared_norm)

    def left_vectors(self, rows: DataFrame) -> DataFrame:
        """Replace the ``vec`` of each dense row of the matrix with the corresponding row of U."""
        return multiply(rows, self.v / self.sigma)


def _gram_matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Compute the Gram matrix ``A.T @ A`` of a batch of sparse rows."""
    offsets = list_bounds(batch["indices"])
    if _DENSE_SPEEDUP * np.mean(np.diff(offsets) ** 2) > width**2:
        return sum(block.T @ block for block in _iter_dense_blocks(batch, width))
    col_ids = batch["indices"].flatten().to_numpy()
    values = batch["values"].flatten().to_numpy().astype(float)
    half_gram = np.zeros((width, width))
    for left, right in iter_segment_pairs(offsets):
        np.add.at(
            half_gram.ravel(),
            col_ids[left] * width + col_ids[right],
            values[left] * values[right],
        )
    return half_gram + half_gram.T - np.diag(np.diag(half_gram))


def _iter_dense_blocks(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    block_size = max(width, dense_batch_size(width))
    return (
        densify(batch.slice(start, block_size), width)
        for start in range(0, len(batch), block_size)
    )


def sparse_r_factor(rows: DataFrame, width: int) -> RFactor:
    """Compute the R factor of sparse rows in one pass.

    Columns may be linearly dependent or empty, and there may be fewer rows than columns. A batch falls back to dense
    QR only if the cheaper Cholesky factorization of its Gram matrix would not give R to full precision.
    """
    if not width:
        return RFactor(np.zeros((0, 0)), rows.count())

    def factorize_batch(batch: pa.RecordBatch) -> np.ndarray:
        active_cols = np.unique(batch["indices"].flatten().to_numpy())
        compact_r = try_cholesky(
            _gram_matrix(batch, width)[np.ix_(active_cols, active_cols)]
        )
        if compact_r is None:
            blocks = (
                block[:, active_cols] for block in _iter_dense_blocks(batch, width)
            )
            compact_r = reduce(triangular, blocks, np.zeros((0, len(active_cols))))
        r = np.zeros((width, width))
        r[np.ix_(active_cols[: len(compact_r)], active_cols)] = compact_r
        return r

    return RFactor(
        *tree_summarize(
            rows.select("indices", "values"),
            (width, width),
            factorize_batch,
            triangular,
        )
    )


def predict_top_entries(
    rows: DataFrame, v: np.ndarray, k: int, above: float
) -> DataFrame:
    """Return the top ``k`` zero entries of each sparse row ``a``, ranked by the score ``a @ v @ v.T / norm(a)``.

    Only scores greater than ``above`` qualify. Each prediction is one output row, with ``place`` (its 1-based rank),
    ``col_id`` and ``score`` replacing ``indices`` and ``values``. Scores are compared to nine decimal places, and ties
    are broken by the lower ``col_id``.
    """
    min_score = above + 0.5 / SCORE_SCALE

    def predict_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        dense = densify(batch, len(v))
        norms = np.linalg.norm(dense, axis=1, keepdims=True)
        scores = np.where(
            dense == 0, dense @ v @ v.T / np.where(norms > 0, norms, 1), -np.inf
        )
        row_idx, col_idx = find_top_k_candidates(scores, k, 2 / SCORE_SCALE, min_score)
        mask = top_k_mask(row_idx, scores[row_idx, col_idx], k)
        entries = pa.StructArray.from_arrays(
            [col_idx[mask], scores[row_idx[mask], col_idx[mask]]], ["col_id", "score"]
        )
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(row_idx[mask], np.arange(len(batch) + 1)), entries
            )
        ]

    added_schema = "best array<struct<col_id:bigint,score:double>>"
    top_df = map_batches(
        rows,
        predict_batch,
        added_schema,
        ["indices", "values"],
        dense_batch_size(len(v)),
    )
    ranked_df = top_df.select(
        "*", posexplode("best").alias("place", "entry")
    ).withColumn("place", col("place") + 1)
    return ranked_df.select("*", "entry.*").drop("best", "entry")


def compute_row_residuals(rows: DataFrame, v: np.ndarray) -> DataFrame:
    """Replace each sparse vector with its L2 ``norm`` and its ``residual``, the distance from the span of ``v``."""

    def compute_batch_residuals(batch: pa.RecordBatch) -> list[np.ndarray]:
        offsets = list_bounds(batch["indices"])
        values = batch["values"].flatten().to_numpy().astype(float)
        squared_norms = np.bincount(
            np.repeat(np.arange(len(batch)), np.diff(offsets)), values**2, len(batch)
        )
        explained = np.sum(
            weighted_segment_sums(
                v, batch["indices"].flatten().to_numpy(), values, offsets
            )
            ** 2,
            axis=1,
        )
        return [np.sqrt(squared_norms), np.sqrt((squared_norms - explained).clip(0))]

    return map_batches(
        rows,
        compute_batch_residuals,
        "norm double, residual double",
        drops=["indices", "values"],
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """A PCA model holding the column means and the spectrum of the mean-centred matrix."""

    mean: np.ndarray
    spectrum: Spectrum

    @classmethod
    def fit(cls, rows: DataFrame, width: int, rank: int) -> "PrincipalComponents":
        """Fit PCA in one pass. With a column of ones prepended, R yields both the means and the centred matrix's R."""
        factor = r_factor(
            rows.select(array_prepend("vec", 1.0).alias("vec")), width + 1
        )
        centred = Spectrum.from_r(RFactor(factor.r[1:, 1:], factor.n_rows), floor=0)
        numerical_rank = np.count_nonzero(
            centred.sigma > 1e-12 * np.linalg.norm(factor.r[:, 1:])
        )
        return cls(
            factor.r[0, 1:] / (factor.r[0, 0] or 1),
            centred.truncated(min(rank, numerical_rank)),
        )

    @property
    def variance_shares(self) -> np.ndarray:
        return self.spectrum.sigma**2 / self.spectrum.squared_norm

    def scores(self, rows: DataFrame) -> DataFrame:
        """Centre each ``vec`` and project it onto the principal components."""
        mean, v = self.mean, self.spectrum.v
        return map_batches(
            rows,
            lambda batch: [to_vectors((to_matrix(batch["vec"], len(v)) - mean) @ v)],
            "vec array<double>",
        )


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    coefficients: np.ndarray
    n_rows: int
    rmse: float


def fit_least_squares(
    rows: DataFrame, width: int, label_col: str = "outcome"
) -> LinearFit:
    """Fit ordinary least squares on the rows with a finite label.

    The R factor of ``[1, vec, label]`` contains both the triangular system and the residual norm, and unlike the normal
    equations it does not square the condition number. Raises ``DependentColumnsError`` if the solution is not unique.
    """
    augmented = concat(array(lit(1.0)), "vec", array(label_col))
    factor = r_factor(
        rows.filter(is_finite(col(label_col))).select(augmented.alias("vec")), width + 2
    )
    solution = RFactor(factor.r[:-1, :-1], factor.n_rows).inverse() @ factor.r[:-1, -1]
    return LinearFit(
        float(solution[0]),
        solution[1:],
        factor.n_rows,
        float(factor.r[-1, -1] / np.sqrt(factor.n_rows)),
    )
