"""Products and factorizations of the tall dense matrices in ``tall_rows`` and ``embeddings``."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from termspace.linalg import blocks, qr
from termspace.linalg.exact import PrincipalComponents, Spectrum, fit_least_squares
from termspace.linalg.layouts import (
    collect_matrix,
    explode_dense_rows,
    distribute_matrix,
    create_small_df,
)
from termspace.linalg.products import multiply
from termspace.plans.factor_jobs import store_blocks, store_qr
from termspace.queries.shapes import bigint, by_component, factor_entries, single_row
from termspace.runtime.workspace import new_scratch_path
from termspace.sources.tables import EMBEDDING_WIDTH, TALL_WIDTH, TableReader


def number_and_block_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Index the rows consecutively, write them in blocks of 500, and return each row's index and block."""
    return store_blocks(
        TableReader(spark, folder).tall_rows(), new_scratch_path(spark, "blocks")
    ).drop("vec")


def random_row_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each row to a random group, with a group size of about 1.5 times the matrix width."""
    assignments = blocks.assign_random_blocks(
        TableReader(spark, folder).tall_rows().select("row_id"), TALL_WIDTH, seed=0
    )
    return assignments.toDF("row_id", "group_id", "group_rows", "n_groups")


def multiply_tall_by_small(spark: SparkSession, folder: str) -> DataFrame:
    """Multiply the tall matrix by the square matrix in ``small_factor``."""
    tables = TableReader(spark, folder)
    small_matrix = collect_matrix(
        tables.read("small_factor"), "row_no", (TALL_WIDTH, TALL_WIDTH)
    )
    return explode_dense_rows(multiply(tables.tall_rows(), small_matrix), "j")


def block_r_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the upper triangle of the R factor for each block of 500 consecutive rows."""
    r_factors = qr.compute_block_r_factors(
        blocks.block_rows(TableReader(spark, folder).tall_rows()), TALL_WIDTH
    )
    return explode_dense_rows(r_factors, "j").filter(col("j") >= col("i"))


def merged_r_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the upper triangle of the full matrix's R factor."""
    return qr.r_factor(TableReader(spark, folder).tall_rows(), TALL_WIDTH).entries(
        spark
    )


def tall_skinny_qr(spark: SparkSession, folder: str) -> DataFrame:
    """Write Q and R, and return each entry of Q with the reconstruction residual at that position."""
    q_with_residuals = store_qr(
        TableReader(spark, folder).tall_rows(),
        TALL_WIDTH,
        new_scratch_path(spark, "qr"),
    )
    return explode_dense_rows(q_with_residuals, "j", "q").select(
        "row_id", "j", "q", get("residual", col("j")).alias("residual")
    )


def tall_matrix_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact thin SVD factors ``u``, ``s`` and ``v``, truncated at 1e-9 of the largest singular value."""
    rows = TableReader(spark, folder).tall_rows()
    spectrum = Spectrum.from_r(qr.r_factor(rows, TALL_WIDTH), floor=1e-9)
    v = distribute_matrix(spark, spectrum.v, "col_id")
    return factor_entries(
        "component",
        u=spectrum.left_vectors(rows),
        s=single_row(spark, spectrum.sigma),
        v=v,
    )


def least_squares_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Regress ``outcome`` on the matrix columns and return the coefficients, with the intercept at ``j = -1``."""
    fit = fit_least_squares(TableReader(spark, folder).tall_rows("outcome"), TALL_WIDTH)
    j = np.arange(-1, TALL_WIDTH, dtype=np.int32)
    coefficients = create_small_df(
        spark, j=j, coefficient=np.append(fit.intercept, fit.coefficients)
    )
    return coefficients.withColumns(
        {"n_rows": bigint(fit.n_rows), "rmse": lit(fit.rmse)}
    )


def embedding_principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's scores on the top ten principal components, with their explained variance ratios."""
    rows = TableReader(spark, folder).embeddings()
    components = PrincipalComponents.fit(rows, EMBEDDING_WIDTH, rank=10)
    scores = explode_dense_rows(components.scores(rows), "component", "score")
    return scores.withColumn("variance_share", by_component(components.variance_shares))
