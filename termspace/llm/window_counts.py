"""Find the byte windows that occur exactly once in a corpus, without skew from frequently repeated windows.

Counts are pre-aggregated by 128-bit hash within each chunk of text, then shuffled as packed blocks instead of rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    flatten,
    monotonically_increasing_id,
)

from termspace.llm.buffers import split_bytes, enumerate_runs, flat_bytes, slice_by_size
from termspace.runtime.batches import map_groups, run_bounds
from termspace.runtime.workspace import ROW_KEY, materialize_and_measure

# A window's hash, its occurrence count, and the row key and offset of one occurrence.
_WINDOW_COUNT_DTYPE = np.dtype(
    [("hash", "<u8", 2), ("n", "<i8"), ("row", "<i8"), ("offset", "<i4")]
)
_CHUNK_BYTES = 1 << 20
_WINDOWS_PER_PARTITION = 1 << 20


def _sum_counts_by_hash(counts: np.ndarray) -> np.ndarray:
    """Aggregate the counts into one entry per hash, sorted by the hash's second 64-bit word."""
    sorted_counts = counts.take(np.lexsort(counts["hash"].T))
    run_starts = run_bounds(*sorted_counts["hash"].T)[:-1]
    aggregated = sorted_counts.take(run_starts)
    aggregated["n"] = np.add.reduceat(sorted_counts["n"], run_starts)
    return aggregated


def _count_windows(
    length: int, n_parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in slice_by_size(sizes, _CHUNK_BYTES):
            chunk, (row_indices, offsets) = batch[row_slice], enumerate_runs(
                sizes[row_slice] - length + 1
            )
            texts = chunk["text"].to_pylist()
            windows = (
                text[start : start + length]
                for text in texts
                for start in range(len(text) - length + 1)
            )
            counts = np.empty(len(row_indices), _WINDOW_COUNT_DTYPE)
            counts["hash"] = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, windows)), "<u8"
            ).reshape(-1, 2)
            counts["n"], counts["row"] = (
                chunk[name].to_numpy()[row_indices] for name in ("n_copies", ROW_KEY)
            )
            counts["offset"] = offsets
            counts = _sum_counts_by_hash(counts)
            partition_ids = ((counts["hash"][:, 1] >> 32) * n_parts >> 32).astype(
                np.int64
            )
            bounds = run_bounds(partition_ids)
            blocks = split_bytes(
                counts.view(np.uint8), bounds * _WINDOW_COUNT_DTYPE.itemsize
            )
            yield pa.record_batch(
                {"part": partition_ids[bounds[:-1]], "tallies": blocks}
            )


def _find_unique_windows(
    blocks: pa.RecordBatch, parts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(parts):
        counts = _sum_counts_by_hash(
            flat_bytes(blocks["tallies"][start:end])[0].view(_WINDOW_COUNT_DTYPE)
        )
        row_keys, offsets = (
            counts[name][counts["n"] == 1] for name in ("row", "offset")
        )
        order = np.argsort(row_keys)
        bounds = run_bounds(row_keys[order])
        offset_lists = pa.ListArray.from_arrays(bounds, offsets[order])
        yield pa.record_batch(
            {ROW_KEY: row_keys[order[bounds[:-1]]], "unique": offset_lists}
        )


def with_unique_windows(texts: DataFrame, length: int) -> DataFrame:
    """Add a ``unique`` column with the unordered offsets of the ``length``-byte windows that occur only once overall.

    Each row must have a binary ``text`` of at least ``length`` bytes. Its windows are counted ``n_copies`` times.
    """
    keyed = texts.withColumn(ROW_KEY, monotonically_increasing_id())
    materialized, metrics = materialize_and_measure(
        keyed, n_windows=F.sum(F.length("text") - length + 1)
    )
    n_parts = (metrics["n_windows"] or 0) // _WINDOWS_PER_PARTITION + 1
    blocks = materialized.mapInArrow(
        partial(_count_windows, length, n_parts), "part bigint, tallies binary"
    )
    unique_windows = map_groups(
        blocks,
        ["part"],
        [],
        _find_unique_windows,
        f"{ROW_KEY} bigint, unique array<int>",
    )
    by_row = (
        unique_windows.groupBy(ROW_KEY)
        .agg(flatten(collect_list("unique")).alias("unique"))
        .hint("merge")
    )
    return (
        materialized.join(by_row, ROW_KEY, "left")
        .withColumn("unique", coalesce("unique", array()))
        .drop(ROW_KEY)
    )
