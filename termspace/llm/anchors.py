"""Anchors (minimizers): the minimum hash among the k-mers in each window of a text (Roberts et al., 2004).

Identical windows have the same anchor regardless of position, and adjacent windows usually share an anchor. A text
therefore reduces to a short list of runs with one anchor each, and only runs with the same anchor can contain
identical windows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termspace.llm.buffers import enumerate_runs, flat_bytes

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 1 << 15
_MAX_WINDOWS_PER_RUN = 1024


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, with their ``text`` index, ``start`` offset and window count.

    A run can contain duplicate windows only if its anchor ``recurs`` within it, as in periodic text.
    """

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_window_runs(
    data: np.ndarray, window_size: int, n_kmers: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows in a buffer, and whether the anchor recurs in it."""
    powers, inverses = (
        np.cumprod(np.full(_WINDOWS_PER_BATCH + window_size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    powers *= np.uint64(_HASH_BASE)
    kmer_size = window_size - n_kmers + 1
    run_starts = []
    anchors = []
    recurrences = []
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        block = data[start : start + _WINDOWS_PER_BATCH + window_size]
        sums = np.cumulative_sum(block * powers[: len(block)], include_initial=True)
        hashes = (
            (sums[kmer_size:] - sums[:-kmer_size]) * inverses[: len(sums) - kmer_size]
        ).view(np.int64)
        min_hashes = _sliding_minimum(hashes, n_kmers)
        is_unchanged = min_hashes[1:] == min_hashes[:-1]
        changes = np.flatnonzero(np.append(start == 0, ~is_unchanged))
        run_starts.append(start + changes)
        anchors.append(min_hashes[changes])
        # If a window's anchor is its first k-mer and the next window has the same anchor, it must occur again later.
        recurrences.append(
            start
            + np.flatnonzero(
                is_unchanged & (hashes[: len(is_unchanged)] == min_hashes[:-1])
            )
        )
    run_starts = np.concatenate(run_starts)
    recurs = np.zeros(len(run_starts), bool)
    recurs[
        np.searchsorted(run_starts, np.concatenate(recurrences), side="right") - 1
    ] = True
    return run_starts, np.concatenate(anchors), recurs


def find_anchor_runs(texts: pa.Array, window_size: int, n_kmers: int) -> AnchorRuns:
    """Return the anchor runs, in order, of texts of at least ``window_size`` bytes. Each window is in exactly one run.

    Each window selects its anchor from ``n_kmers`` k-mers, so a run averages about half that many windows. Fewer
    k-mers per window means longer k-mers, and with only one the anchor is the hash of the whole window.
    """
    data, offsets = flat_bytes(texts)
    run_starts, anchors, recurs = _find_window_runs(data, window_size, n_kmers)
    lows = offsets[:-1]
    highs = offsets[1:] - window_size + 1
    first_run = np.searchsorted(run_starts, lows, side="right") - 1
    text_idx, run_offset = enumerate_runs(
        np.searchsorted(run_starts, highs) - first_run
    )
    run_idx = first_run[text_idx] + run_offset
    starts = np.maximum(run_starts[run_idx], lows[text_idx])
    ends = np.minimum(np.append(run_starts, len(data))[run_idx + 1], highs[text_idx])
    parent_idx, chunk_idx = enumerate_runs(-((starts - ends) // _MAX_WINDOWS_PER_RUN))
    starts = starts[parent_idx] + chunk_idx * _MAX_WINDOWS_PER_RUN
    text_idx = text_idx[parent_idx]
    run_idx = run_idx[parent_idx]
    n_windows = np.minimum(ends[parent_idx] - starts, _MAX_WINDOWS_PER_RUN)
    return AnchorRuns(
        text_idx, starts - lows[text_idx], n_windows, anchors[run_idx], recurs[run_idx]
    )
