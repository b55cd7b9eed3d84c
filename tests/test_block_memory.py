"""Tests for per-task memory usage when processing sparse matrix blocks."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa

from termspace.linalg import row_blocks
from termspace.linalg.kernels import standard_normal
from termspace.runtime.batches import to_matrix


def test_emitted_batch_does_not_retain_sums_array():
    sums = np.ones((20_000, 120))
    sums_ref = weakref.ref(sums)
    *_, last_batch = row_blocks._iter_sum_batches(np.arange(len(sums)), sums)
    del sums
    assert sums_ref() is None and (to_matrix(last_batch["vec"], 120) == 1).all()


def test_block_vectors_are_not_duplicated_in_memory():
    ids = np.arange(30_000)
    batches = [
        pa.record_batch({"_col_no": batch_ids}) for batch_ids in np.split(ids, 3)
    ]
    tracemalloc.start()
    try:
        col_ids, vectors = row_blocks._unpack_block_vectors(
            batches, lambda batch: standard_normal(batch[0].to_numpy(), 120, 0), 120
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.4 * vectors.nbytes
    assert np.array_equal(col_ids, ids) and np.array_equal(
        vectors, standard_normal(ids, 120, 0)
    )
