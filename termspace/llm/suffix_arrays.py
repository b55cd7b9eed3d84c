"""Linear-time, non-recursive suffix array construction by grouping (GSACA; Baier, 2016).

Suffixes are kept in ordered groups that share a Lyndon prefix, initially one byte long. Groups are processed in
descending order. Each member finds its previous smaller suffix (its parent) and extends that suffix's prefix, moving
it to a new group directly above its old one. After this phase, the members of each group share their longest Lyndon
prefix. A single ascending pass then emits each group's members, ordered by the suffixes that follow that prefix.
"""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Sentinel for a missing suffix or group. As an index it selects a list's extra last entry: an empty group that sorts
# below all others.
_NO_INDEX = -1


def _build_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group, identified by its start index in the suffix array, and previous smaller suffix."""
    symbol_order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols)
    group_starts = (np.cumsum(counts) - counts)[symbols]
    initial_ranks = np.empty_like(symbol_order)
    initial_ranks[symbol_order] = np.arange(len(symbols))
    order = symbol_order.tolist()
    ranks = initial_ranks.tolist()
    groups = [*group_starts.tolist(), _NO_INDEX]
    group_sizes = np.bincount(group_starts, minlength=len(symbols) + 1).tolist()
    prev_smaller = [_NO_INDEX] * len(symbols)

    end = len(symbols)
    while end:
        start = groups[order[end - 1]]
        parents, repeated_parents, last_parent = [], [], _NO_INDEX
        for suffix in sorted(order[start:end]) if end - start > 1 else (order[start],):
            parent = suffix - 1
            while (parent_group := groups[parent]) >= start:
                parent = prev_smaller[parent]
            prev_smaller[suffix] = parent
            if group_sizes[parent_group] > 1:
                (repeated_parents if parent == last_parent else parents).append(parent)
                last_parent = parent
        end = start
        # Move the parents to the end of their groups and split them off, once per child in the current group.
        while parents:
            for parent in parents:
                parent_group = groups[parent]
                old_rank = ranks[parent]
                group_sizes[parent_group] = remaining = group_sizes[parent_group] - 1
                ranks[parent] = new_rank = parent_group + remaining
                if new_rank != old_rank:
                    order[old_rank] = displaced = order[new_rank]
                    order[new_rank], ranks[displaced] = parent, old_rank
            for parent in parents:
                groups[parent] += group_sizes[groups[parent]]
            for parent in parents:
                group_sizes[groups[parent]] += 1
            if not repeated_parents:
                break
            parents = list(dict.fromkeys(repeated_parents))
            repeated_parents = [
                parent
                for previous, parent in pairwise(repeated_parents)
                if parent == previous
            ]
    return groups, prev_smaller


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order of the suffixes."""
    groups, prev_smaller = _build_lyndon_groups(
        np.append(data.astype(np.int16) + 1, np.int16(0))
    )
    order = [len(data)] * len(prev_smaller)
    next_free = list(range(len(prev_smaller)))
    for suffix in order:
        predecessor = suffix - 1
        while (group_start := groups[predecessor]) != _NO_INDEX:
            order[next_free[group_start]], groups[predecessor] = predecessor, _NO_INDEX
            next_free[group_start] += 1
            predecessor = prev_smaller[predecessor]
    return np.array(order[1:], np.int64)


def find_repeated_windows(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start offsets of ``length``-byte windows that occur more than once, weighted by ``weights``.

    Offsets with zero weight are ignored. Equal windows are adjacent in the suffix array.
    """
    suffix_array = build_suffix_array(data)
    starts = suffix_array[weights[suffix_array] > 0]
    windows = sliding_window_view(data, length)[starts]
    window_ids = np.cumulative_sum(
        (windows[1:] != windows[:-1]).any(axis=1), include_initial=True
    )
    return np.sort(starts[np.bincount(window_ids, weights[starts])[window_ids] > 1])
