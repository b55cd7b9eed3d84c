"""Jobs that split a matrix into blocks or factorize it. Each writes under one directory, overwriting prior output."""

from functools import reduce
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from termspace.linalg.blocks import BLOCK_ROWS, block_rows, stack_blocks
from termspace.linalg.iterative import Factorization, gradient_descent
from termspace.linalg.layouts import create_small_df
from termspace.linalg.qr import tall_skinny_qr
from termspace.linalg.sparse import SparseMatrix
from termspace.linalg.svd import (
    Decomposition,
    SvdSettings,
    power_iterations,
    projected_svd,
)
from termspace.runtime.batches import to_vectors
from termspace.sources.parquet import save_table, save_tables


def store_blocks(
    rows: DataFrame, output: str, block_size: int = BLOCK_ROWS
) -> DataFrame:
    """Save each block of ``block_size`` rows as one ``matrix``, and return the rows with their number and block."""
    blocked_rows = block_rows(rows, block_size)
    save_table(stack_blocks(blocked_rows), output)
    return blocked_rows


def store_qr(rows: DataFrame, width: int, output: str) -> DataFrame:
    """Save the ``q`` and ``r`` tables and return ``q``, whose ``residual`` is the per-entry reconstruction error."""
    factors = tall_skinny_qr(rows, width)
    r = create_small_df(
        rows.sparkSession, i=np.arange(width), vec=to_vectors(factors.r)
    )
    return save_tables(output, q=factors.checked_q(), r=r.coalesce(1))["q"]


def save_decomposition(svd: Decomposition, output: str) -> DataFrame:
    """Save the ``u``, ``v`` and ``sigma`` tables and return ``sigma``."""
    sigma = svd.singular_values().coalesce(1)
    return save_tables(
        output, u=svd.left_vectors(), sigma=sigma, v=svd.right_vectors()
    )["sigma"]


def refine_decomposition(
    matrix: SparseMatrix, settings: SvdSettings, output: str
) -> DataFrame:
    """Save the SVD from the last power iteration, and return the singular values for each ``iterations`` count."""
    steps = power_iterations(matrix, matrix.gaussian(settings.width, settings.seed))
    spectra = []
    for iteration, step in enumerate(islice(steps, settings.power_iterations + 1)):
        svd = step.truncated(settings.rank)
        spectra.append(svd.singular_values().withColumn("iterations", lit(iteration)))
    save_decomposition(svd, output)
    return reduce(DataFrame.unionByName, spectra)


def refresh_term_vectors(
    matrix: SparseMatrix, term_vectors: DataFrame, width: int, output: str
) -> DataFrame:
    """Save V computed from existing term vectors instead of a random test matrix, and return the singular values."""
    svd = projected_svd(matrix, matrix.factor_of(term_vectors, width), tolerance=1e-6)
    save_table(svd.right_vectors(), output)
    return svd.singular_values()


def train_factorization(cells: DataFrame, rank: int, output: str) -> Factorization:
    """Fit factors by gradient descent and save them as ``p`` and ``q``, with per-epoch squared error in ``errors``."""
    model = gradient_descent(cells, rank)
    errors = np.array(model.squared_errors)
    errors_by_epoch = create_small_df(
        cells.sparkSession, n_passes=np.arange(len(errors)) + 1, squared_error=errors
    )
    tables = save_tables(
        output, p=model.p, q=model.q, errors=errors_by_epoch.coalesce(1)
    )
    return Factorization(tables["p"], tables["q"], model.squared_errors)
