"""Tree aggregation of any number of rows into one small matrix, such as an R factor or a Gram matrix."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from termspace.runtime.limits import DOUBLE_BYTES, SUMMARY_SETTING, get_summary_limit

_MAX_MERGE_GROUPS = 256
_SUMMARY_SCHEMA = "n_rows bigint, matrix binary"


class MatrixSummary(NamedTuple):
    matrix: np.ndarray
    n_rows: int


def tree_summarize(
    df: DataFrame,
    shape: tuple[int, int],
    summarize_batch: Callable[[pa.RecordBatch], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> MatrixSummary:
    """Summarize each batch as a matrix no larger than ``shape``, and merge the summaries with a tree reduction.

    Input rows are never shuffled. Each task reduces its batches to one summary, task summaries are merged in groups,
    and only the group summaries are collected to the driver. Empty input produces a zero matrix.
    """
    n_groups = min(
        _MAX_MERGE_GROUPS,
        get_summary_limit(df.sparkSession)
        // max(1, shape[0] * shape[1] * DOUBLE_BYTES),
    )
    if not n_groups:
        raise ValueError(
            f"a {shape[0]} x {shape[1]} matrix is too large to collect under {SUMMARY_SETTING}"
        )

    def merge_all(summaries: Iterator[MatrixSummary]) -> MatrixSummary | None:
        first = next(summaries, None)
        return reduce(
            lambda a, b: MatrixSummary(merge(a.matrix, b.matrix), a.n_rows + b.n_rows),
            summaries,
            first,
        )

    def encode(summary: MatrixSummary | None) -> Iterator[pa.RecordBatch]:
        if summary is not None:
            yield pa.record_batch(
                {"n_rows": [summary.n_rows], "matrix": [summary.matrix.tobytes()]}
            )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[MatrixSummary]:
        for batch in batches:
            for n_rows, matrix in zip(batch["n_rows"], batch["matrix"]):
                yield MatrixSummary(
                    np.frombuffer(matrix.as_buffer()).reshape(-1, shape[1]),
                    n_rows.as_py(),
                )

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return encode(
            merge_all(
                MatrixSummary(summarize_batch(batch), len(batch)) for batch in batches
            )
        )

    by_task = df.mapInArrow(summarize_partition, _SUMMARY_SCHEMA).withColumn(
        "group", spark_partition_id() % n_groups
    )
    by_group = by_task.repartition("group").mapInArrow(
        lambda batches: encode(merge_all(decode(batches))), _SUMMARY_SCHEMA
    )
    return merge_all(decode(by_group.toArrow().to_batches())) or MatrixSummary(
        np.zeros(shape), 0
    )
