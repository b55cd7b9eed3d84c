"""Test helpers for comparing Spark results against DuckDB and NumPy references."""

from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import assert_true, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termspace.queries import latent_sql
from termspace.queries.common_sql import COUNT_ROWS, SPARSE, TALL
from termspace.sources.text_files import INGESTED_LINES_SCHEMA


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def covers_queries(*queries):
    """Parametrize a test to check the ``outcome`` fixture for each of the given queries."""
    return pytest.mark.parametrize("query", queries)


on_empty_tables = pytest.mark.parametrize("folder", ["empty"], indirect=True)
with_outlier_tables = pytest.mark.parametrize(
    "folder", ["sample", "awkward", "lopsided"], indirect=True
)


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(df, expected):
    """Assert that column names, types and rows match, ignoring row order. Doubles use a 1e-9 tolerance."""
    actual = df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    tables = [table.sort_by(sort_keys).to_pandas() for table in (actual, expected)]
    pd.testing.assert_frame_equal(
        *(table.select_dtypes(exclude=float) for table in tables), check_exact=True
    )
    pd.testing.assert_frame_equal(
        *(table.select_dtypes(float) for table in tables), rtol=1e-9, atol=1e-9
    )


def collect_sorted_rows(df):
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def pivot(entries, row_key, column_key, value_column="value"):
    """Pivot a pandas DataFrame into a matrix with ascending row and column keys, filling missing entries with zero."""
    return (
        entries.pivot(index=row_key, columns=column_key, values=value_column)
        .fillna(0)
        .astype(float)
    )


def collect_matrix(df, sort_key):
    """Collect dense row vectors into a NumPy matrix, ordered by ``sort_key``."""
    return np.array([row.vec for row in df.orderBy(sort_key).collect()])


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples. Uses Arrow so downstream jobs don't need Python tasks to read a local list."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_dense_rows_df(spark, matrix, n_partitions=3):
    rows = [
        (row_id, row)
        for row_id, row in enumerate(np.asarray(matrix, dtype=float).tolist())
    ]
    return create_df(spark, rows, "row_id bigint, vec array<double>").repartition(
        n_partitions
    )


def make_cells_df(spark, matrix):
    """Convert a matrix to a coordinate-format DataFrame, keeping explicit zeros so no row or column is dropped."""
    row_ids, col_ids = np.indices(np.shape(matrix)).reshape(2, -1)
    return spark.createDataFrame(
        pa.table(
            {"row_id": row_ids, "col_id": col_ids, "value": np.ravel(matrix) * 1.0}
        )
    )


def documents(spark, token_lists):
    return create_df(
        spark, list(enumerate(token_lists, 1)), "doc_id bigint, tokens array<string>"
    )


def make_ingested_lines_df(spark, lines, file_name="live", day=1):
    """Create a DataFrame of one file's lines, ingested on the given day of January 2024."""
    arrived_at = datetime(2024, 1, day, tzinfo=UTC)
    return create_df(
        spark,
        [(file_name, line_no, arrived_at, line) for line_no, line in enumerate(lines)],
        INGESTED_LINES_SCHEMA,
    )


def fail_on_read(df):
    """Wrap a DataFrame so that any job reading its rows fails."""
    return df.where(
        assert_true(col(df.columns[0]).isNull(), "stopped for the test").isNull()
    )


def fail_first_attempt(df):
    """Wrap a DataFrame so that each task's first attempt fails after emitting its rows, forcing a retry."""

    def emit_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    return df.mapInArrow(emit_then_fail_once, df.schema)


def load_tall_matrix(folder):
    return pivot(
        run_sql(folder, f"WITH {TALL} FROM tall_cells").to_pandas(), "row_id", "j", "y"
    )


def load_wide_matrix(folder):
    return pivot(
        run_sql(folder, f"WITH {SPARSE} FROM sparse").to_pandas(),
        "row_id",
        "col_id",
        "a",
    )


def count_matrix(folder):
    rows = run_sql(
        folder, f"WITH {COUNT_ROWS} FROM count_rows ORDER BY line_id"
    ).to_pandas()
    return pd.DataFrame(np.stack(rows.counts).astype(float), index=rows.line_id)


def load_unit_vectors(folder):
    """Return each document's L2-normalized vector in the stored LSA space. Zero vectors become NaN."""
    vectors = pivot(
        run_sql(folder, latent_sql.LSA_FOLD_IN).to_pandas(), "doc_id", "component"
    )
    return vectors.div(np.linalg.norm(vectors, axis=1), axis=0)


def singular_values(matrix):
    """Return the singular values in descending order, computed from the smaller Gram matrix."""
    matrix = np.asarray(matrix)
    gram = matrix @ matrix.T if len(matrix) < matrix.shape[1] else matrix.T @ matrix
    return np.sqrt(np.linalg.eigvalsh(gram)[::-1].clip(0))


def with_positive_diagonal(matrix):
    r = np.linalg.qr(np.asarray(matrix), mode="r")
    return r * np.where(np.diag(r) < 0, -1, 1)[:, None]


def assert_close(actual, expected, tolerance=1e-9):
    assert np.shape(actual) == np.shape(expected)
    np.testing.assert_allclose(actual, expected, rtol=tolerance, atol=tolerance)


def assert_orthonormal(columns):
    columns = np.asarray(columns)
    assert_close(columns.T @ columns, np.eye(columns.shape[1]), 1e-8)


def assert_valid_svd(matrix, u, sigma, v):
    assert_orthonormal(u)
    assert_orthonormal(v)
    assert_close(np.asarray(matrix).T @ np.asarray(u), np.asarray(v) * sigma, 1e-8)


def assert_approximates_singular_values(sigma, exact, each, first=0.0):
    """Assert that ``sigma`` is in descending order and never exceeds the exact singular values.

    ``each`` is the minimum ratio to the exact value for every entry; ``first`` is the minimum for the leading one.
    """
    ratios = np.asarray(sigma) / exact[: len(sigma)]
    assert (np.diff(sigma) <= 0).all()
    assert ratios.max() <= 1 + 1e-9
    assert ratios.min() >= each
    assert ratios[0] >= first
