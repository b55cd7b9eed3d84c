"""Randomized truncated SVD of a sparse matrix (Halko, Martinsson and Tropp, 2011).

The method sketches ``Y = AX`` with a test matrix X, takes an orthonormal basis Q of Y, and factors the short matrix
``QᵀA``. Here ``Q = YR⁻¹`` is never formed: ``AᵀQ = (AᵀY)R⁻¹``, and one pass over A gives both R and ``AᵀY``. Sigma
and V therefore cost a single pass. Each power iteration adds one pass, and U adds another only if it is requested.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from termspace.linalg.factors import ColumnFactor
from termspace.linalg.kernels import triangular
from termspace.linalg.layouts import create_small_df
from termspace.linalg.qr import ILL_CONDITIONED_THRESHOLD
from termspace.linalg.sparse import SparseMatrix, SweepResult

# Singular values of a sketch below this fraction of the largest are treated as floating-point noise.
RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class SvdSettings:
    """Randomized SVD settings: target rank, number of extra sketch columns, power iteration count and seed."""

    rank: int = 100
    oversampling: int = 20
    power_iterations: int = 1
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.oversampling < 0 or self.power_iterations < 0:
            raise ValueError(
                f"rank must be positive, and oversampling and power iterations not negative: {self}"
            )

    @property
    def width(self) -> int:
        return self.rank + self.oversampling


def build_spectrum_table(
    spark: SparkSession, sigma: np.ndarray, squared_norm: float
) -> DataFrame:
    """Return each ``component`` with its ``sigma`` and ``energy``, the cumulative fraction of the squared norm."""
    components = np.arange(len(sigma), dtype=np.int32)
    return create_small_df(
        spark,
        component=components,
        sigma=sigma,
        energy=np.cumsum(sigma**2) / (squared_norm or 1),
    )


@dataclass(frozen=True)
class Decomposition:
    """``A ≈ UΣVᵀ`` with orthonormal columns in U and V, and ``UᵀA = ΣVᵀ``. U is ``A · basis · rotation``."""

    matrix: SparseMatrix
    sigma: np.ndarray
    v: ColumnFactor
    basis: ColumnFactor
    rotation: np.ndarray

    @property
    def rank(self) -> int:
        return len(self.sigma)

    def truncated(self, rank: int) -> "Decomposition":
        """Return the leading ``rank`` components, or all of them if there are fewer."""
        return replace(
            self,
            sigma=self.sigma[:rank],
            v=self.v.columns(0, rank),
            rotation=self.rotation[:, :rank],
        )

    def singular_values(self) -> DataFrame:
        """Return the spectrum as a DataFrame of ``component``, ``sigma`` and ``energy``."""
        return build_spectrum_table(
            self.matrix.spark, self.sigma, self.matrix.squared_norm
        )

    def left_vectors(self, scaled: bool = False) -> DataFrame:
        """Return the rows of U, or of UΣ if ``scaled``, as ``vec`` along with the matrix's identifying columns."""
        return self.matrix.times(
            self.basis.times(self.rotation * self.sigma if scaled else self.rotation)
        )

    def right_vectors(self) -> DataFrame:
        """Return the rows of V as ``col_id`` and ``vec``."""
        return self.matrix.vectors_of(self.v)


def _sweep_stacked(
    matrix: SparseMatrix, basis: ColumnFactor, earlier: ColumnFactor | None
) -> SweepResult:
    """Run ``sweep`` as if the rows of ``earlierᵀ`` were stacked on top of the matrix."""
    r, at_y = matrix.sweep(basis)
    if earlier is None:
        return SweepResult(r, at_y)
    y = earlier.inner(basis)
    return SweepResult(triangular(r, y), at_y.plus(earlier.times(y)))


def _is_ill_conditioned(singular_values: np.ndarray) -> bool:
    return (
        len(singular_values) > 0
        and singular_values[0] > ILL_CONDITIONED_THRESHOLD * singular_values[-1]
    )


def projected_svd(
    matrix: SparseMatrix,
    basis: ColumnFactor,
    tolerance: float = RANK_TOLERANCE,
    earlier: ColumnFactor | None = None,
) -> Decomposition:
    """Compute the exact SVD of the matrix projected onto the column space of ``A · basis``.

    Sketch directions with a singular value below ``tolerance`` times the largest are dropped, so a low-rank matrix
    yields fewer components. The largest loading in each column of V is positive. See ``randomized_svd`` for ``earlier``.
    """
    r, at_y = _sweep_stacked(matrix, basis, earlier)
    _, sketch_sigma, sketch_vt = np.linalg.svd(r)
    sketch_sigma = sketch_sigma[sketch_sigma > tolerance * sketch_sigma.max(initial=0)]
    q_transform = sketch_vt[: len(sketch_sigma)].T / sketch_sigma
    if _is_ill_conditioned(sketch_sigma):
        return projected_svd(
            matrix, basis.times(q_transform), 1 / ILL_CONDITIONED_THRESHOLD, earlier
        )
    _, sigma, small_u = np.linalg.svd(at_y.r() @ q_transform, full_matrices=False)
    rotation = q_transform @ small_u.T
    v = at_y.times(rotation / sigma)
    signs = v.leading_signs()
    rotation, v = rotation * signs, v.scaled(signs)
    if _is_ill_conditioned(sigma**2):
        v = v.times(np.linalg.inv(v.r()))
    return Decomposition(matrix, sigma, v, basis, rotation)


def power_iterations(
    matrix: SparseMatrix, basis: ColumnFactor, earlier: ColumnFactor | None = None
) -> Iterator[Decomposition]:
    """Yield the decomposition after 0, 1, 2, ... power iterations, using each V as the next test matrix."""
    while True:
        decomposition = projected_svd(matrix, basis, earlier=earlier)
        yield decomposition
        basis = decomposition.v


def randomized_svd(
    matrix: SparseMatrix,
    settings: SvdSettings = SvdSettings(),
    earlier: ColumnFactor | None = None,
) -> Decomposition:
    """Compute the leading components of the uncentred matrix.

    To update a model incrementally, pass its ``VΣ`` as ``earlier`` and only the new rows as ``matrix``. ``ΣVᵀ`` then
    represents the old rows: sigma and V describe the old and new rows together, and the left vectors cover only the
    new rows.
    """
    iterations = power_iterations(
        matrix, matrix.gaussian(settings.width, settings.seed), earlier
    )
    return next(islice(iterations, settings.power_iterations, None)).truncated(
        settings.rank
    )


def converged_svd(
    matrix: SparseMatrix, settings: SvdSettings = SvdSettings(), gain: float = 0.02
) -> Decomposition:
    """Run ``randomized_svd`` to convergence, for spectra that decay too slowly for a fixed number of power iterations.

    Runs at least the configured number of iterations, then stops once no singular value increases by more than the
    fraction ``gain`` and the first increases by no more than ``gain / 20``. The estimates increase monotonically
    towards the true singular values, so the loop terminates.
    """
    iterations = power_iterations(
        matrix, matrix.gaussian(settings.width, settings.seed)
    )
    for previous, current in islice(
        pairwise(iterations), max(settings.power_iterations - 1, 0), None
    ):
        result = current.truncated(settings.rank)
        gains = result.sigma / previous.sigma[: result.rank] - 1
        if (gains <= gain).all() and (gains[:1] <= gain / 20).all():
            return result
