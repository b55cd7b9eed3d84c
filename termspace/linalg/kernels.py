"""NumPy kernels that tasks apply to one batch at a time."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from termspace.functions.scores import SCORE_SCALE
from termspace.runtime.batches import run_bounds

_CACHE_BLOCK_VALUES = 1 << 16
_PAIRS_PER_BATCH = 1 << 15
_SCORES_PER_BATCH = 1 << 20
_SUMS_PER_BATCH = 1 << 18
# Approximate cost of one cosine between non-contiguous rows, relative to one in a dense matrix product.
_SCATTER_COST = 40
_CHOLESKY_TOLERANCE = 1e-3


def weighted_segment_sums(
    matrix: np.ndarray, indices: np.ndarray, weights: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute a sparse-dense product: row ``s`` sums ``weights[e] * matrix[indices[e]]`` over segment ``s``.

    Segments of equal length are stacked into one batched product, in chunks that fit in the CPU cache.
    """
    matrix = np.ascontiguousarray(matrix)
    lengths = np.diff(bounds)
    sums = np.zeros((len(lengths), matrix.shape[1]))
    chunk_size = max(1, _CACHE_BLOCK_VALUES // max(1, matrix.shape[1]))
    length_order = np.argsort(lengths)
    for run_start, run_end in pairwise(run_bounds(lengths[length_order])):
        length = lengths[length_order[run_start]]
        step = max(1, chunk_size // max(1, length))
        for start in range(run_start, run_end, step):
            segments = length_order[start : min(start + step, run_end)]
            for offset in range(0, length, chunk_size):
                entries = bounds[segments, None] + np.arange(
                    offset, min(offset + chunk_size, length)
                )
                sums[segments] += np.einsum(
                    "se,sew->sw",
                    weights[entries],
                    matrix.take(indices[entries], axis=0),
                )
    return sums


def sum_rows_by_key(
    keys: np.ndarray,
    matrix: np.ndarray,
    indices: np.ndarray | None = None,
    weights: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each key's sum of ``matrix`` rows. By default, entry ``e`` selects row ``e``."""
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    indices = order if indices is None else indices[order]
    weights = np.ones(len(keys)) if weights is None else weights[order]
    return keys[order[bounds[:-1]]], weighted_segment_sums(
        matrix, indices, weights, bounds
    )


def add_transpose_product(
    totals: np.ndarray,
    matrix: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    bounds: np.ndarray,
) -> None:
    """Add ``A.T @ matrix`` to ``totals`` in place for sparse rows ``A``, one chunk of output rows at a time."""
    order = np.argsort(columns)
    rows = np.repeat(np.arange(len(matrix)), np.diff(bounds))[order]
    weights = values[order]
    column_bounds = run_bounds(columns[order])
    step = max(1, _SUMS_PER_BATCH // max(1, matrix.shape[1]))
    for start in range(0, len(column_bounds) - 1, step):
        chunk_bounds = column_bounds[start : start + step + 1]
        totals[columns[order[chunk_bounds[:-1]]]] += weighted_segment_sums(
            matrix, rows, weights, chunk_bounds
        )


def iter_segment_pairs(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size chunks of the entry pairs ``left <= right`` multiplied in a sparse ``A.T @ A``."""
    pair_counts = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
    offsets = np.cumsum(pair_counts) - pair_counts
    for start, end in pairwise(run_bounds(offsets // _PAIRS_PER_BATCH)):
        left = np.repeat(np.arange(start, end), pair_counts[start:end])
        yield left, left + np.arange(len(left)) - (offsets[left] - offsets[start])


def try_cholesky(gram: np.ndarray) -> np.ndarray | None:
    """Compute R from ``A.T @ A``, or return None if the columns are so nearly dependent that it lost precision."""
    with np.errstate(all="ignore"):
        cosines = gram / np.sqrt(np.outer(np.diag(gram), np.diag(gram)))
    if (
        np.isfinite(cosines).all()
        and np.linalg.eigvalsh(cosines).min(initial=1) > _CHOLESKY_TOLERANCE
    ):
        return np.linalg.cholesky(gram, upper=True)
    return None


def triangular(*blocks: np.ndarray) -> np.ndarray:
    """Return the R factor of the stacked blocks' QR factorization, with a non-negative diagonal."""
    matrix = blocks[0] if len(blocks) == 1 else np.vstack(blocks)
    if len(matrix) > 4 * matrix.shape[1] > 0:
        # Try Cholesky first: it costs a tenth as much as Householder QR.
        with np.errstate(all="ignore"):
            r = try_cholesky(matrix.T @ matrix)
        if r is not None:
            return r
    r = np.linalg.qr(matrix, mode="r")
    return r * np.where(np.diag(r) < 0, -1.0, 1.0)[:, None] + 0.0


def leaders(*blocks: np.ndarray) -> np.ndarray:
    """Return a single row containing the first largest-magnitude entry of each column of the stacked blocks."""
    matrix = blocks[0] if len(blocks) == 1 else np.vstack(blocks)
    if not len(matrix):
        return np.zeros((1, matrix.shape[1]))
    return np.take_along_axis(
        matrix, np.abs(matrix).argmax(axis=0, keepdims=True), axis=0
    )


def leading_signs(matrix: np.ndarray) -> np.ndarray:
    """Return, for each column, the sign that makes its first largest-magnitude entry positive."""
    return np.where(leaders(matrix)[0] < 0, -1.0, 1.0)


def find_top_k_candidates(
    scores: np.ndarray, k: int, tol: float, min_score: float = -np.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of scores of at least ``min_score`` within ``tol`` of their row's top ``k``.

    The result may include a few extra candidates: the threshold is the ``k``-th largest maximum over groups of
    columns, which is much cheaper to find than the ``k``-th largest score and never exceeds it.
    """
    height, width = scores.shape
    threshold = np.full((height, 1), min_score, scores.dtype)
    if width > k:
        n_groups = min(width, 12 * k)
        maxima = (
            scores[:, : width - width % n_groups]
            .reshape(height, -1, n_groups)
            .max(axis=1)
        )
        threshold = np.maximum(
            threshold, np.partition(maxima, -k, axis=1)[:, -k, None] - tol
        )
    return np.divmod(np.flatnonzero(scores >= threshold), width)


def top_k_mask(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` entries per row. ``rows`` must be sorted in ascending order.

    Scores are compared at nine decimal places, and ties go to the earlier entry.
    """
    order = np.lexsort((np.rint(scores * -SCORE_SCALE), rows))
    return order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]


def find_nearest_neighbours(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of (query row, candidate row, cosine) for the top ``k`` candidates of each query.

    All vectors must have unit length. Candidates are shortlisted in single precision, allowing for its worst-case
    error, then ranked in double precision.
    """
    candidates_f32 = candidates.astype(np.float32).T
    tol = 2 * (queries.shape[1] + 2) * np.finfo(np.float32).eps
    step = max(1, _SCORES_PER_BATCH // max(1, len(candidates)))
    for start in range(0, len(queries), step):
        chunk = queries[start : start + step]
        rows, columns = find_top_k_candidates(
            chunk.astype(np.float32) @ candidates_f32, k, tol
        )
        if _SCATTER_COST * len(rows) < len(chunk) * len(candidates):
            scores = np.einsum("ew,ew->e", chunk[rows], candidates[columns])
        else:
            scores = (chunk @ candidates.T)[rows, columns]
        top_k = top_k_mask(rows, scores, k)
        yield start + rows[top_k], columns[top_k], scores[top_k]


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, n_nearest: int = 1
) -> np.ndarray:
    """Return the indices of each vector's ``n_nearest`` centroids by Euclidean distance, nearest first."""
    nearest = np.empty((len(vectors), n_nearest), np.int64)
    half_squared_norms = np.sum(centroids**2, axis=1) / 2
    step = max(64, _SCORES_PER_BATCH // max(1, len(centroids)))
    for start in range(0, len(vectors), step):
        distance_scores = (
            half_squared_norms - vectors[start : start + step] @ centroids.T
        )
        selected = np.argpartition(distance_scores, n_nearest - 1, axis=1)[
            :, :n_nearest
        ]
        order = np.argsort(
            np.take_along_axis(distance_scores, selected, axis=1), axis=1
        )
        nearest[start : start + step] = np.take_along_axis(selected, order, axis=1)
    return nearest


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood, 2014)."""
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return state ^ (state >> 31)


def random_bits(keys: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Generate ``count`` random 64-bit words per key, determined only by the key and the seed."""
    golden_gamma = 0x9E3779B97F4A7C15
    streams = _splitmix64(
        _splitmix64(keys.astype(np.uint64)) + (seed + 1) * golden_gamma % (1 << 64)
    )
    return _splitmix64(
        streams[..., None] + np.arange(1, count + 1, dtype=np.uint64) * golden_gamma
    )


def standard_normal(keys: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Generate ``width`` independent standard normal values per key using the Box-Muller transform."""
    bits = random_bits(keys, (width + 1) // 2, seed)
    radius = np.sqrt(-2 * np.log(((bits >> 32) + 0.5) / (1 << 32)))
    angle = (bits & 0xFFFFFFFF) * (2 * np.pi / (1 << 32))
    pairs = np.stack([radius * np.cos(angle), radius * np.sin(angle)], axis=2)
    return np.ascontiguousarray(pairs.reshape(len(keys), 2 * bits.shape[1])[:, :width])
