"""Vectorized conversions between DataFrames, Arrow batches and NumPy arrays, with no per-row Python code."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def to_matrix(
    vectors: pa.ListArray | pa.BinaryArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """View a column of equal-length vectors, stored as lists or packed binary, as a matrix."""
    if pa.types.is_list(vectors.type):
        return vectors.flatten().to_numpy().reshape(len(vectors), width)
    _, offsets, data = vectors.cast(pa.binary()).buffers()
    start = np.frombuffer(offsets, np.int32)[vectors.offset]
    return np.frombuffer(data, dtype, len(vectors) * width, start).reshape(
        len(vectors), width
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """View the rows of a matrix as a column of vectors."""
    height, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(height + 1) * width, matrix.ravel())


def pack_rows(matrix: np.ndarray, dtype: type = np.float64) -> pa.BinaryArray:
    """Pack each row into a binary value. Spark copies binary in bulk but converts arrays element by element."""
    matrix = np.ascontiguousarray(matrix, dtype=dtype)
    offsets = pa.array(
        np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize, pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, offsets.buffers()[1], pa.py_buffer(matrix.ravel())],
    )


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, then the final end offset. Null lists count as empty."""
    return np.concatenate(
        [
            [0],
            np.cumsum(
                pc.list_value_length(lists).fill_null(0).to_numpy(), dtype=np.int64
            ),
        ]
    )


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, then the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min_bytes:
            yield pa.concat_batches(buffered) if len(buffered) > 1 else batch
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def map_batches(
    frame: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    added_schema: str | StructType,
    drops: Sequence[str] = (),
    max_rows: int = sys.maxsize,
    min_bytes: int = 0,
) -> DataFrame:
    """Apply ``func`` to each batch, add the columns it returns (declared by ``added_schema``), and remove ``drops``.

    ``max_rows`` splits large batches, for functions whose output is much larger than their input.
    ``min_bytes`` coalesces small batches, for functions with high per-call overhead.
    """
    added_struct = (
        StructType.fromDDL(added_schema)
        if isinstance(added_schema, str)
        else added_schema
    )
    passthrough_cols = [
        name for name in frame.columns if name not in {*drops, *added_struct.names}
    ]
    schema = StructType(
        [frame.schema[name] for name in passthrough_cols] + added_struct.fields
    )
    output_cols = schema.names

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, min_bytes):
            for start in range(0, len(batch), max_rows):
                chunk = batch[start : start + max_rows]
                yield pa.record_batch(
                    [*chunk.select(passthrough_cols).columns, *func(chunk)], output_cols
                )

    return frame.mapInArrow(process_partition, schema)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func(batch, offsets)`` on batches of complete, sorted groups, where ``offsets`` marks group boundaries.

    Unlike ``applyInArrow``, this has no per-group overhead, which matters when most groups have only a few rows.
    The keys must be integers, and the caller must ensure that group sizes are bounded.
    """
    return map_contiguous_groups(
        frame.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        keys,
        func,
        schema,
    )


def map_contiguous_groups(
    frame: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but without a shuffle. Each group's rows must already be contiguous in one partition."""

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_bounds(*(batch[key].to_numpy() for key in keys))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_group = None
        for input_batch in batches:
            batch = (
                input_batch
                if last_group is None
                else pa.concat_batches([last_group, input_batch])
            )
            complete_offsets = get_group_offsets(batch)[:-1]
            last_group = batch.slice(complete_offsets[-1])
            if len(complete_offsets) > 1:
                yield from func(batch.slice(0, complete_offsets[-1]), complete_offsets)
        if last_group is not None:
            yield from func(last_group, get_group_offsets(last_group))

    return frame.mapInArrow(process_partition, schema)
