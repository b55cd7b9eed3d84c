"""A single pass over sparse rows that computes the R factor of ``Y = AX``, and ``AᵀY`` for the broadcast columns.

Y is never materialized or shuffled. Each task accumulates its rows into fixed-size totals and emits them in chunks,
so that the final aggregation is distributed across many tasks.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from termspace.linalg.kernels import (
    add_transpose_product,
    triangular,
    weighted_segment_sums,
)
from termspace.linalg.layouts import slice_leading_columns
from termspace.runtime.batches import run_bounds

_COLUMNS_PER_CHUNK = 128
# Chunks with a negative id hold R factors, which are merged in this many groups.
_R_MERGE_GROUPS = 64
_CHUNK_SCHEMA = "piece bigint, columns binary, values binary"


def multiply_head(batch: pa.RecordBatch, head: np.ndarray) -> np.ndarray:
    """Compute the batch's rows of ``AX`` using only the head columns."""
    return weighted_segment_sums(head, *slice_leading_columns(batch, len(head)))


class Totals:
    """Accumulates the R factor of the rows of Y seen so far, and their contribution to ``AᵀY``."""

    def __init__(self, shape: tuple[int, int]):
        self.r = np.zeros((shape[1], shape[1]))
        self.back = np.zeros(shape)
        self.touched = np.zeros(shape[0], dtype=bool)

    def add_rows(self, batch: pa.RecordBatch, y: np.ndarray) -> None:
        self.r = triangular(self.r, triangular(y))
        columns, values, offsets = slice_leading_columns(batch, len(self.back))
        add_transpose_product(self.back, y, columns, values, offsets)
        self.touched[columns] = True

    def add_pieces(self, batches: Iterable[pa.RecordBatch]) -> "Totals":
        for batch in batches:
            for chunk_id, columns, values in zip(*batch.columns):
                matrix = np.frombuffer(values.as_buffer()).reshape(-1, len(self.r))
                if chunk_id.as_py() < 0:
                    self.r = triangular(self.r, matrix)
                else:
                    self._add(np.frombuffer(columns.as_buffer(), np.int64), matrix)
        return self

    def pieces(self) -> Iterator[pa.RecordBatch]:
        if self.r.any():
            group_id = -1 - TaskContext.get().partitionId() % _R_MERGE_GROUPS
            yield pa.record_batch(
                {"piece": [group_id], "columns": [b""], "values": [self.r.tobytes()]}
            )
        updated_columns = np.flatnonzero(self.touched)
        chunk_ids = updated_columns // _COLUMNS_PER_CHUNK
        for start, end in pairwise(run_bounds(chunk_ids)):
            columns = updated_columns[start:end]
            yield pa.record_batch(
                {
                    "piece": [chunk_ids[start]],
                    "columns": [columns.tobytes()],
                    "values": [self.back[columns].tobytes()],
                }
            )

    def _add(self, columns: np.ndarray, sums: np.ndarray) -> None:
        self.back[columns] += sums
        self.touched[columns] = True


def sweep_head(
    rows: DataFrame, head: Broadcast, shape: tuple[int, int], merge_on_cluster: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the R factor of ``Y = AX`` and the head of ``AᵀY``.

    Unless ``merge_on_cluster`` is set, every task's totals are collected and merged on the driver.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = Totals(shape)
        for batch in batches:
            totals.add_rows(batch, multiply_head(batch, head.value))
        return totals.pieces()

    def merge_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return Totals(shape).add_pieces(batches).pieces()

    chunks = rows.select("indices", "values").mapInArrow(
        aggregate_partition, _CHUNK_SCHEMA
    )
    if merge_on_cluster:
        chunks = chunks.repartition("piece").mapInArrow(merge_chunks, _CHUNK_SCHEMA)
    totals = Totals(shape).add_pieces(chunks.toArrow().to_batches())
    return totals.r, totals.back
