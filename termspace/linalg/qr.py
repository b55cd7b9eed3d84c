"""Tall-and-skinny QR factorization, or TSQR (Demmel, Grigori, Hoemmen and Langou, 2012).

The R factors of disjoint sets of rows can be stacked and factored again to give the R factor of their union. Each
task therefore factors its own partition, and only the small factors are sent over the network.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, zip_with

from termspace.linalg.kernels import triangular
from termspace.linalg.layouts import create_small_df
from termspace.linalg.products import join_dense_rows, multiply
from termspace.linalg.summaries import tree_summarize
from termspace.runtime.batches import map_batches, map_groups, to_matrix, to_vectors

# Above this condition number, multiplying by the inverse of R loses enough orthogonality to justify a second pass.
ILL_CONDITIONED_THRESHOLD = 1e5
# Above this condition number, the columns are linearly dependent to within double precision.
RANK_DEFICIENT_THRESHOLD = 1e13


class DependentColumnsError(ValueError):
    """Raised when the result is not unique because the matrix has linearly dependent columns."""


@dataclass(frozen=True)
class RFactor:
    """The R factor and row count of a matrix Y.

    ``r`` is square and upper triangular with a non-negative diagonal, and satisfies ``R.T @ R = Y.T @ Y``.
    """

    r: np.ndarray
    n_rows: int

    def merge(self, other: "RFactor") -> "RFactor":
        """Return the R factor of the union of both sets of rows."""
        return RFactor(triangular(self.r, other.r), self.n_rows + other.n_rows)

    def condition(self) -> float:
        """Return the condition number of Y with normalized columns, so that column scale does not affect it."""
        norms = np.linalg.norm(self.r, axis=0)
        return np.linalg.cond(self.r / norms) if norms.all() else np.inf

    def inverse(self) -> np.ndarray:
        if self.condition() > RANK_DEFICIENT_THRESHOLD:
            raise DependentColumnsError(
                f"the {self.n_rows} x {len(self.r)} matrix has linearly dependent columns"
            )
        return np.linalg.inv(self.r)

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return the upper triangle as a DataFrame of ``i, j, value, n_rows``."""
        i, j = np.array(np.triu_indices(len(self.r)), dtype=np.int32)
        return create_small_df(
            spark, i=i, j=j, value=self.r[i, j], n_rows=np.full(len(i), self.n_rows)
        )


def r_factor(rows: DataFrame, width: int) -> RFactor:
    """Compute the R factor of dense rows in one pass. The output of ``compute_block_r_factors`` gives the same R."""
    if not width:
        return RFactor(np.zeros((0, 0)), rows.count())

    def compute_batch_r(batch: pa.RecordBatch) -> np.ndarray:
        return triangular(to_matrix(batch["vec"], width))

    r, n_rows = tree_summarize(
        rows.select("vec"), (width, width), compute_batch_r, triangular
    )
    return RFactor(np.pad(r, [(0, width - len(r)), (0, 0)]), n_rows)


def compute_block_r_factors(blocked_df: DataFrame, width: int) -> DataFrame:
    """Compute the R factor of each block, as ``block_id``, row index ``i`` and ``vec``.

    A block with fewer than ``width`` rows produces only as many rows as it contains.
    """

    def factorize_blocks(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        matrix = to_matrix(batch["vec"], width)
        factors = [triangular(matrix[start:end]) for start, end in pairwise(bounds)]
        block_ids = batch["block_id"].take(
            np.repeat(bounds[:-1], [len(r) for r in factors])
        )
        row_indices = np.concatenate(
            [np.arange(len(r), dtype=np.int32) for r in factors]
        )
        yield pa.record_batch(
            {
                "block_id": block_ids,
                "i": row_indices,
                "vec": to_vectors(np.vstack(factors)),
            }
        )

    rows = blocked_df.select("block_id", "row_id", "vec")
    return map_groups(
        rows,
        ["block_id"],
        ["row_id"],
        factorize_blocks,
        "block_id bigint, i int, vec array<double>",
    )


def recover_q(rows: DataFrame, factor: RFactor) -> DataFrame:
    """Compute ``Q = Y @ inv(R)`` from a known R factor."""
    return multiply(rows, factor.inverse())


@dataclass(frozen=True)
class QR:
    """The factorization ``rows = Q @ r``. Q is computed on demand by multiplying ``rows`` by each of ``inverses``."""

    rows: DataFrame
    r: np.ndarray
    inverses: tuple[np.ndarray, ...]

    def q(self) -> DataFrame:
        """Return the input with ``vec`` replaced by the rows of Q."""
        return reduce(multiply, self.inverses, self.rows)

    def checked_q(self) -> DataFrame:
        """Like ``q``, but add the element-wise absolute difference between ``QR`` and the input as ``residual``."""
        r, inverses = self.r, self.inverses

        def compute_q_and_residual(batch: pa.RecordBatch) -> list[pa.Array]:
            y = to_matrix(batch["vec"], len(r))
            q = reduce(np.matmul, inverses, y)
            return [to_vectors(q), to_vectors(np.abs(q @ r - y))]

        return map_batches(
            self.rows,
            compute_q_and_residual,
            "vec array<double>, residual array<double>",
        )


def tall_skinny_qr(rows: DataFrame, width: int) -> QR:
    """Compute the thin QR factorization with a positive diagonal. Raises ``DependentColumnsError`` if none exists."""
    first_pass = r_factor(rows, width)
    if first_pass.condition() <= ILL_CONDITIONED_THRESHOLD:
        return QR(rows, first_pass.r, (first_pass.inverse(),))
    second_pass = r_factor(recover_q(rows, first_pass), width)
    return QR(
        rows,
        second_pass.r @ first_pass.r,
        (first_pass.inverse(), second_pass.inverse()),
    )


def reconstruct(q: DataFrame, r: np.ndarray, rows: DataFrame) -> DataFrame:
    """Validate stored factors: per ``row_id``, return ``QR`` as ``vec`` and its max absolute error as ``residual``."""
    abs_errors = zip_with(
        "left_vec",
        "right_vec",
        lambda reconstructed, original: F.abs(reconstructed - original),
    )
    joined_df = join_dense_rows(multiply(q, r), rows)
    return joined_df.select(
        "row_id", col("left_vec").alias("vec"), array_max(abs_errors).alias("residual")
    )
