"""Pairwise comparison within hash buckets, with bounded task size regardless of skew.

A skewed bucket is split into blocks, and each pair of blocks forms a tile. Candidate pairs are generated in bounded
chunks inside the task that processes their tile. They are never materialized as DataFrame rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from termspace.functions.scores import deterministic_uniform
from termspace.llm.buffers import enumerate_runs, slice_by_size
from termspace.runtime.batches import map_contiguous_groups, run_bounds
from termspace.runtime.lookup import Lookup

TILE_KEYS = ("bucket", "low_block", "high_block")
TARGET_BLOCK_LOAD = 256

_SAMPLES_PER_BLOCK = 32
_PAIRS_PER_CHUNK = 1 << 15
_STRIP_ROWS = 128
_STRIP_COLUMNS = 2048


def _is_probe_only(entries: DataFrame) -> Column:
    return col("is_guest") if "is_guest" in entries.columns else lit(False)


def find_skewed_buckets(
    entries: DataFrame, block_load: int = TARGET_BLOCK_LOAD
) -> Lookup:
    """Return each ``bucket`` that needs multiple blocks, with its total ``n_blocks`` and build-side ``n_host_blocks``.

    These counts affect only tile size, never which pairs are compared. They are therefore estimated from a few entries
    per block, sampled in proportion to load, so the many single-entry buckets add almost no shuffle.
    """
    load = least("load", lit(block_load))
    min_weight = block_load / _SAMPLES_PER_BLOCK
    sampled_df = entries.filter(
        deterministic_uniform(struct("node", "bucket"), 0) * min_weight < load
    )
    block_fraction = greatest(load, lit(min_weight)) / block_load
    block_counts = sampled_df.groupBy("bucket").agg(
        ceil(F.sum(block_fraction)).cast("int").alias("n_blocks"),
        ceil(F.sum(when(~_is_probe_only(entries), block_fraction)))
        .cast("int")
        .alias("n_host_blocks"),
    )
    return Lookup(block_counts.filter(col("n_blocks") > 1), "bucket")


def assign_tiles(
    entries: DataFrame,
    block_load: int = TARGET_BLOCK_LOAD,
    skewed_buckets: Lookup | None = None,
) -> DataFrame:
    """Assign ``bucket, node, load`` entries to tiles so that any two nodes in a bucket are paired in exactly one tile.

    Each block has a total ``load`` of about ``block_load``. An optional ``is_guest`` column marks probe-only entries,
    which need not be paired with each other; the rest are build-side entries. The result has the ``TILE_KEYS``
    columns, the node's own ``block``, and ``node``. Single-node tiles, the common case, are dropped. Pass the result
    of ``find_skewed_buckets`` as ``skewed_buckets`` if it has already been computed.
    """
    skewed_buckets = skewed_buckets or find_skewed_buckets(entries, block_load)
    sized_df = skewed_buckets.join(entries.drop("load"), "left", reread=True).fillna(
        {"n_blocks": 1, "n_host_blocks": 1}
    )
    n_blocks = col("n_blocks")
    n_build_blocks = col("n_host_blocks")
    entry_hash = xxhash64("node", "bucket")
    probe_block = (
        n_blocks - 1 - pmod(entry_hash, greatest(n_blocks - n_build_blocks, lit(1)))
    )
    block = (
        when(_is_probe_only(entries), probe_block)
        .otherwise(pmod(entry_hash, n_build_blocks))
        .cast("int")
    )
    other_block = explode(
        sequence(
            lit(0), when(block < n_build_blocks, n_blocks).otherwise(n_build_blocks) - 1
        )
    )
    tiled_df = sized_df.select(
        "*", block.alias("block"), other_block.alias("other")
    ).withColumns(
        {"low_block": least("block", "other"), "high_block": greatest("block", "other")}
    )
    tile_window = Window.partitionBy(*TILE_KEYS)
    has_pairs = (count("*").over(tile_window) > 1) & bool_or(
        ~_is_probe_only(entries)
    ).over(tile_window)
    return (
        tiled_df.select(*TILE_KEYS, "block", "node", has_pairs.alias("has_pairs"))
        .filter("has_pairs")
        .drop("has_pairs")
    )


def map_tiles(
    tiled_df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles.

    Range partitioning balances row counts across tasks. Hash partitioning would send several full tiles to one task.
    """
    partitioned_df = tiled_df.repartitionByRange(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "block", "node"
    )
    return map_contiguous_groups(
        partitioned_df, TILE_KEYS, lambda batch, _: func(batch), schema
    )


def get_tile_bounds(batch: pa.RecordBatch, *extra_keys: str) -> np.ndarray:
    """Return the start offset of each tile in a batch, followed by the end offset of the last tile."""
    return run_bounds(*(batch[name].to_numpy() for name in (*TILE_KEYS, *extra_keys)))


def get_partner_ranges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """For each row in a batch of tiles, return the ``[start, end)`` range of later rows that it is paired with."""
    tile_bounds = get_tile_bounds(batch)
    block_bounds = get_tile_bounds(batch, "block")
    tile_end = tile_bounds[1:].repeat(np.diff(tile_bounds))
    block_end = block_bounds[1:].repeat(np.diff(block_bounds))
    is_diagonal_tile = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    return np.where(is_diagonal_tile, np.arange(len(batch)) + 1, block_end), tile_end


def iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all candidate pairs in a batch of tiles, in chunks and in ascending order."""
    partner_starts, partner_ends = get_partner_ranges(batch)
    n_partners = partner_ends - partner_starts
    for span in slice_by_size(n_partners, _PAIRS_PER_CHUNK):
        rows, partner_offsets = enumerate_runs(n_partners[span])
        if len(rows):
            yield span.start + rows, partner_starts[span][rows] + partner_offsets


def iter_filtered_pairs(
    partner_starts: np.ndarray,
    partner_ends: np.ndarray,
    predicate: Callable[[slice, slice], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of the (row, partner) index pairs that satisfy ``predicate``.

    ``predicate`` evaluates one range of rows against another in a single vectorized call, such as a matrix product.
    A call may span many small groups; pairs that cross groups are discarded afterwards.
    """
    buffered, n_buffered = [], 0
    for row_start in range(0, len(partner_ends), _STRIP_ROWS):
        rows = slice(row_start, row_start + _STRIP_ROWS)
        col_stop = partner_ends[rows].max()
        for col_start in range(partner_starts[rows].min(), col_stop, _STRIP_COLUMNS):
            mask = predicate(
                rows, slice(col_start, min(col_start + _STRIP_COLUMNS, col_stop))
            )
            left, right = pairs = np.stack(
                np.divmod(np.flatnonzero(mask), mask.shape[1])
            ) + [[row_start], [col_start]]
            buffered.append(
                pairs[:, (right >= partner_starts[left]) & (right < partner_ends[left])]
            )
            n_buffered += buffered[-1].shape[1]
            if n_buffered >= _PAIRS_PER_CHUNK:
                yield tuple(np.hstack(buffered))
                buffered, n_buffered = [], 0
    if n_buffered:
        yield tuple(np.hstack(buffered))
