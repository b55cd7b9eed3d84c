"""Lossless compression of TF-IDF unit vectors to about three bytes per term.

A ``bag`` stores a document's ascending term ids, delta-encoded and interleaved with their counts, as varints.
The weights are reconstructed from the counts, the terms' IDF and the document's ``norm``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termspace.runtime.batches import list_bounds, map_batches

_VARINT_BITS = 7
_CONTINUATION_BIT = 1 << _VARINT_BITS


def pack_bags(batch: pa.RecordBatch) -> list[pa.Array]:
    """Encode each row's ascending ``indices`` and their ``counts`` as a binary ``bag``."""
    indices = batch["indices"].flatten().to_numpy()
    bounds = list_bounds(batch["indices"])
    deltas = np.diff(indices, prepend=0)
    row_starts = bounds[:-1][np.diff(bounds) > 0]
    deltas[row_starts] = indices[row_starts]
    values = np.column_stack([deltas, batch["counts"].flatten().to_numpy()]).ravel()
    sizes = 1 + np.searchsorted(_CONTINUATION_BIT ** np.arange(1, 9), values, "right")
    varint_starts = np.concatenate([[0], np.cumsum(sizes)])
    byte_positions = np.arange(varint_starts[-1]) - varint_starts[:-1].repeat(sizes)
    data = (values.repeat(sizes) >> (_VARINT_BITS * byte_positions)).astype(
        np.uint8
    ) | _CONTINUATION_BIT
    data[varint_starts[1:] - 1] -= _CONTINUATION_BIT
    offsets = pa.array(varint_starts[2 * bounds], pa.int32())
    return [
        pa.Array.from_buffers(
            pa.binary(), len(batch), [None, offsets.buffers()[1], pa.py_buffer(data)]
        )
    ]


def _get_bytes_and_offsets(bags: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all bags and their start offsets, followed by the final end offset."""
    bags = bags.cast(pa.binary())
    _, offsets, data = bags.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        bags.offset : bags.offset + len(bags) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def compute_prefix_sizes(bags: pa.BinaryArray) -> np.ndarray:
    """For each term in each bag, return the byte length of the bag's prefix up to and including that term."""
    data, offsets = _get_bytes_and_offsets(bags)
    term_ends = np.flatnonzero(data < _CONTINUATION_BIT)[1::2]
    return (
        term_ends
        + 1
        - offsets[:-1].repeat(np.diff(np.searchsorted(term_ends, offsets)))
    )


class SparseRows(NamedTuple):
    """A CSR matrix: row ``r`` spans entries ``bounds[r]`` to ``bounds[r + 1]``, with ascending ``columns``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.arange(len(self.bounds) - 1).repeat(np.diff(self.bounds))

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        entry_indices = np.arange(bounds[-1]) + (
            self.bounds[row_indices] - bounds[:-1]
        ).repeat(lengths)
        return SparseRows(
            self.columns[entry_indices], self.values[entry_indices], bounds
        )


class IdfSteps(NamedTuple):
    """Run-length encoded IDF values for term ids assigned by descending ``df``. Runs start at ``first_ids``.

    A corpus of ``n`` tokens has at most ``sqrt(2n)`` distinct document frequencies, regardless of vocabulary size.
    """

    first_ids: np.ndarray
    idfs: np.ndarray

    @classmethod
    def of(cls, dictionary: DataFrame) -> "IdfSteps":
        steps = (
            dictionary.groupBy("idf")
            .agg(F.min("term_id").alias("term_id"))
            .toArrow()
            .sort_by("term_id")
        )
        return cls(steps["term_id"].to_numpy(), steps["idf"].to_numpy())

    def unpack(self, batch: pa.RecordBatch) -> SparseRows:
        """Decode each ``bag`` into TF-IDF weights divided by its ``norm``."""
        data, offsets = _get_bytes_and_offsets(batch["bag"])
        varint_ends = np.flatnonzero(data < _CONTINUATION_BIT)
        decoded = data[varint_ends].astype(np.int64)
        sizes = np.diff(varint_ends, prepend=-1).astype(np.int8)
        for i in range(1, sizes.max(initial=0)):
            pending = np.flatnonzero(sizes > i)
            decoded[pending] = (decoded[pending] << _VARINT_BITS) + (
                data[varint_ends[pending] - i] - _CONTINUATION_BIT
            )
        bounds = np.searchsorted(varint_ends, offsets) // 2
        delta_sums = np.concatenate([[0], np.cumsum(decoded[::2])])
        lengths = np.diff(bounds)
        columns = delta_sums[1:] - delta_sums[bounds[:-1]].repeat(lengths)
        weights = (
            decoded[1::2]
            * self.idfs[np.searchsorted(self.first_ids, columns, "right") - 1]
        )
        return SparseRows(
            columns, weights / batch["norm"].to_numpy().repeat(lengths), bounds
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Replace ``bag`` and ``norm`` with the decoded ``indices`` and ``values``."""

        def decode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            columns, values, bounds = self.unpack(batch)
            return [
                pa.ListArray.from_arrays(bounds, entries)
                for entries in (columns, values)
            ]

        return map_batches(
            docs,
            decode_batch,
            "indices array<bigint>, values array<double>",
            drops=["bag", "norm"],
        )
