"""Term co-occurrence, computed as the upper triangle of the Gram matrix ``A.T @ A`` for a count matrix A."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    get,
    greatest,
    inline,
    least,
    posexplode,
)

from termspace.linalg.kernels import iter_segment_pairs
from termspace.linalg.layouts import slice_leading_columns
from termspace.operators.dictionary import count_matrix, get_next_term_id
from termspace.runtime.batches import run_bounds
from termspace.runtime.lookup import Lookup
from termspace.runtime.workspace import materialize_for_aggregation

# Dense partial sums are shuffled in chunks of this many cells.
_CELLS_PER_CHUNK = 1 << 12
_PARTIAL_SCHEMA = "piece bigint, cells binary"


def _compute_dense_products(rows: DataFrame, n_columns: int) -> DataFrame:
    """Compute the pairwise products of the first ``n_columns`` columns.

    Each task pre-aggregates its rows into a fixed-size triangular matrix and emits only the totals, so the shuffle
    size scales with the number of tasks rather than the number of rows.
    """
    column_starts = np.cumsum(np.arange(n_columns + 1))

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((column_starts[-1], 2), np.int64)
        for batch in batches:
            columns, counts, bounds = slice_leading_columns(batch, n_columns)
            starts = column_starts[columns]
            for left, right in iter_segment_pairs(bounds):
                flat_indices = 2 * (starts[right] + columns[left])
                np.add.at(totals.ravel(), flat_indices, 1)
                np.add.at(
                    totals.ravel(), flat_indices + 1, counts[left] * counts[right]
                )
        nonzero = np.flatnonzero(totals[:, 0])
        cells = np.column_stack([nonzero, totals[nonzero]])
        bounds = run_bounds(nonzero // _CELLS_PER_CHUNK)
        for start, end in pairwise(bounds):
            yield pa.record_batch(
                {
                    "piece": [nonzero[start] // _CELLS_PER_CHUNK],
                    "cells": [cells[start:end].tobytes()],
                }
            )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_totals = defaultdict(lambda: np.zeros((_CELLS_PER_CHUNK, 2), np.int64))
        for batch in batches:
            for chunk_id, packed in zip(batch["piece"].to_pylist(), batch["cells"]):
                cells = np.frombuffer(packed.as_buffer(), np.int64).reshape(-1, 3)
                chunk_totals[chunk_id][cells[:, 0] % _CELLS_PER_CHUNK] += cells[:, 1:]
        for chunk_id, totals in chunk_totals.items():
            nonzero = np.flatnonzero(totals[:, 0])
            cell_ids = chunk_id * _CELLS_PER_CHUNK + nonzero
            j = np.searchsorted(column_starts, cell_ids, side="right") - 1
            yield pa.record_batch(
                [cell_ids - column_starts[j], j, *totals[nonzero].T],
                ["i", "j", "n_docs", "product"],
            )

    partial_sums = rows.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA).repartition(
        "piece"
    )
    return partial_sums.mapInArrow(
        merge_partials, "i bigint, j bigint, n_docs bigint, product bigint"
    )


def _compute_sparse_products(rows: DataFrame, n_leading: int) -> DataFrame:
    """Compute the products with ``j >= n_leading``. They are too sparse for a dense matrix, so use a ``groupBy``."""
    tail_entries = rows.select("*", posexplode("indices").alias("end", "j")).filter(
        col("j") >= n_leading
    )
    left_entries = inline(
        F.slice(arrays_zip("indices", "values"), 1, col("end") + 1)
    ).alias("i", "of_i")
    pairs = tail_entries.select(
        "j", get("values", col("end")).alias("of_j"), left_entries
    )
    dot_product = F.sum(col("of_i") * col("of_j"))
    return pairs.groupBy("i", "j").agg(
        count("*").alias("n_docs"), dot_product.alias("product")
    )


def compute_column_products(
    rows: DataFrame, width: int, dense_columns: int = 4096
) -> DataFrame:
    """Compute the co-occurrence count ``n_docs`` and dot ``product`` for columns ``i <= j`` of sparse count rows."""
    rows, _ = materialize_for_aggregation(rows.select("indices", "values"))
    if width <= dense_columns:
        return _compute_dense_products(rows, width)
    return _compute_dense_products(rows, dense_columns).unionByName(
        _compute_sparse_products(rows, dense_columns)
    )


def term_cooccurrence(docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute ``n_docs`` and ``product`` for dictionary terms ``term_a <= term_b`` that co-occur in a document."""
    lookup = Lookup(dictionary.select("term_id", "term"), "term_id")
    pairs = compute_column_products(
        count_matrix(docs.select("tokens"), lookup.table),
        get_next_term_id(lookup.table),
    )
    for side in ("i", "j"):
        pairs = (
            lookup.join(pairs.withColumnRenamed(side, "term_id"))
            .drop("term_id")
            .withColumnRenamed("term", side)
        )
    return pairs.select(
        least("i", "j").alias("term_a"),
        greatest("i", "j").alias("term_b"),
        "n_docs",
        "product",
    )
