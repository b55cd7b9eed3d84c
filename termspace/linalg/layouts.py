"""Conversions between dense rows, sparse rows, cells (COO format) and small local matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    col,
    inline,
    map_from_arrays,
    posexplode,
    transform,
    when,
)

from termspace.runtime.batches import (
    list_bounds,
    map_batches,
    map_groups,
    to_matrix,
    to_vectors,
)

_VALUES_PER_TASK = 1 << 17
_DENSE_VALUES_PER_BATCH = 1 << 21


def dense_batch_size(width: int) -> int:
    """Return the number of sparse rows to densify per batch."""
    return max(1, _DENSE_VALUES_PER_BATCH // max(1, width))


def densify(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Convert a batch of sparse rows to a dense matrix."""
    matrix = np.zeros((len(batch), width))
    row_indices = np.repeat(
        np.arange(len(batch)), np.diff(list_bounds(batch["indices"]))
    )
    matrix[row_indices, batch["indices"].flatten().to_numpy()] = (
        batch["values"].flatten().to_numpy()
    )
    return matrix


def slice_leading_columns(
    batch: pa.RecordBatch, n_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the column indices, values and row bounds for the first ``n_columns`` columns of a sparse batch."""
    columns = batch["indices"].flatten().to_numpy()
    values = batch["values"].flatten().to_numpy()
    leading = np.flatnonzero(columns < n_columns)
    return (
        columns[leading],
        values[leading],
        np.searchsorted(leading, list_bounds(batch["indices"])),
    )


def to_dense(rows: DataFrame, width: int) -> DataFrame:
    """Replace ``indices`` and ``values`` with a dense ``vec`` of length ``width``."""

    def densify_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [to_vectors(densify(batch, width))]

    return map_batches(
        rows,
        densify_batch,
        "vec array<double>",
        ["indices", "values"],
        dense_batch_size(width),
    )


def to_sparse(rows: DataFrame) -> DataFrame:
    """Replace ``vec`` with the ``indices`` and ``values`` of its non-zero entries."""
    indices = array_compact(
        transform("vec", lambda value, index: when(value != 0, index.cast("bigint")))
    )
    return rows.withColumns(
        {"indices": indices, "values": F.filter("vec", lambda value: value != 0)}
    ).drop("vec")


def to_maps(rows: DataFrame) -> DataFrame:
    """Replace ``indices`` and ``values`` with ``bag``, a map from index to value."""
    return rows.withColumn("bag", map_from_arrays("indices", "values")).drop(
        "indices", "values"
    )


def cells_to_sparse_rows(
    cells: DataFrame, row_key: str = "row_id", col_key: str = "col_id"
) -> DataFrame:
    """Group deduplicated cells into sparse rows. Each row goes to one task, so the column count must be bounded."""

    def build_rows(batch: pa.RecordBatch, bounds: np.ndarray) -> list[pa.RecordBatch]:
        indices, values = (
            pa.ListArray.from_arrays(bounds, batch[name]) for name in (col_key, "value")
        )
        return [
            pa.record_batch(
                {
                    row_key: batch[row_key].take(bounds[:-1]),
                    "indices": indices,
                    "values": values,
                }
            )
        ]

    typed_df = cells.select(
        col(row_key).cast("bigint"),
        col(col_key).cast("bigint"),
        col("value").cast("double"),
    )
    return map_groups(
        typed_df,
        [row_key],
        [col_key],
        build_rows,
        f"{row_key} bigint, indices array<bigint>, values array<double>",
    )


def explode_sparse_rows(
    rows: DataFrame, index_col: str = "col_id", value_col: str = "value"
) -> DataFrame:
    """Explode sparse rows into one row per stored entry."""
    return rows.select(
        "*", inline(arrays_zip("indices", "values")).alias(index_col, value_col)
    ).drop("indices", "values")


def explode_dense_rows(
    rows: DataFrame, index_col: str = "col_id", value_col: str = "value"
) -> DataFrame:
    """Explode dense rows into one row per entry, including zeros."""
    return rows.select("*", posexplode("vec").alias(index_col, value_col)).drop("vec")


def create_small_df(spark: SparkSession, **columns: np.ndarray) -> DataFrame:
    """Create a DataFrame from small local arrays, such as singular values."""
    return spark.createDataFrame(pa.table(columns))


def distribute_matrix(spark: SparkSession, matrix: np.ndarray, key: str) -> DataFrame:
    """Convert a local matrix to a DataFrame of dense rows, with the zero-based row index in ``key``."""
    matrix_bc = spark.sparkContext.broadcast(matrix)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(matrix.size / _VALUES_PER_TASK)
    )
    ids_df = spark.range(len(matrix), numPartitions=max(1, n_partitions)).toDF(key)
    return map_batches(
        ids_df,
        lambda batch: [to_vectors(matrix_bc.value[batch[key].to_numpy()])],
        "vec array<double>",
    )


def collect_matrix(rows: DataFrame, key: str, shape: tuple[int, int]) -> np.ndarray:
    """Collect dense rows into a local matrix, the inverse of ``distribute_matrix``.

    Only rows within ``shape`` are collected, and missing rows are filled with zeros.
    """
    table = rows.filter(col(key).between(0, shape[0] - 1)).select(key, "vec").toArrow()
    matrix = np.zeros(shape)
    matrix[table[key].to_numpy()] = to_matrix(table["vec"].combine_chunks(), shape[1])
    return matrix
