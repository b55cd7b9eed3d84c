"""Text similarity digests built from statistically improbable features (Roussev, 2010).

Each 64-byte window is ranked by the rarity of its entropy. A window that is the rarest in many overlapping
neighborhoods is selected as a feature. Selection depends only on nearby bytes, so shared passages yield shared
features. Features are inserted in order into a sequence of small Bloom filters, and digests are compared by bit overlap.
"""

import base64
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from termspace.llm.buffers import (
    sizes_to_offsets,
    enumerate_runs,
    flat_bytes,
    map_texts,
    slice_by_size,
    splitmix64,
    utf8,
)
from termspace.runtime.batches import run_bounds, to_vectors

WINDOW_BYTES = 64
POPULARITY_WINDOW = 64
MIN_POPULARITY = 16
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
# In bits per byte: the typical entropy of prose, and the cutoff below which a window is padding or repetition.
TYPICAL_ENTROPY = 3.9
MIN_ENTROPY = 1.5

_LEVELS_PER_BIT = 160
_FIXED_POINT_BITS = 12
_POSITION_BITS = 20
_BYTES_PER_BLOCK = 1 << 16
_FILTER_PAIRS_PER_BATCH = 1 << 15
_TEXT_BATCH_BYTES = 4 << 20
_OUT_OF_BOUNDS_RANK = (1 << (32 - _POSITION_BITS)) - 1


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Compute each window's entropy in units of 1/160 bit, using integer sums so equal windows get equal levels.

    A byte with count c lowers the entropy by c * log2(c) / 64. Sliding the window changes only two counts: that of
    the outgoing byte, given by its repeats ahead, and that of the incoming byte, given by its repeats behind.
    """
    repeats_ahead, repeats_behind = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        repeats_ahead[:-distance] += is_equal
        repeats_behind[distance:] += is_equal
    counts = np.arange(WINDOW_BYTES + 1)
    scale = _LEVELS_PER_BIT << _FIXED_POINT_BITS
    entropy_terms = np.rint(
        counts * np.log2(np.maximum(counts, 1)) / WINDOW_BYTES * scale
    ).astype(np.int32)
    increments = np.diff(entropy_terms)
    deltas = increments.take(repeats_behind)
    deltas[WINDOW_BYTES:] -= increments.take(repeats_ahead[:-WINDOW_BYTES])
    return (
        entropy_terms[-1] - np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
    ) >> _FIXED_POINT_BITS


def entropy_ranks() -> np.ndarray:
    """Rank entropy levels rarest first, by distance from the typical entropy, with padding ranked last.

    The ranking is fixed, not learned from a corpus, so that digests from different runs can be compared.
    """
    entropy = (
        np.arange(round(np.log2(WINDOW_BYTES)) * _LEVELS_PER_BIT + 1) / _LEVELS_PER_BIT
    )
    rarity = np.where(
        entropy < MIN_ENTROPY, entropy - MIN_ENTROPY, np.abs(entropy - TYPICAL_ENTROPY)
    )
    return np.argsort(np.argsort(-rarity, kind="stable")).astype(np.uint32)


def _popularity_scores(data: np.ndarray, in_bounds: np.ndarray) -> np.ndarray:
    """Count the neighborhoods in which each window is the rarest ``in_bounds`` window, with ties going leftmost."""
    ranks = entropy_ranks()
    scores = np.zeros(len(data), np.uint8)
    lookahead = WINDOW_BYTES + POPULARITY_WINDOW - 2
    for start in range(0, len(data) - lookahead, _BYTES_PER_BLOCK):
        levels = entropy_levels(data[start : start + _BYTES_PER_BLOCK + lookahead])
        window_ranks = np.where(
            in_bounds[start : start + len(levels)],
            ranks.take(levels),
            np.uint32(_OUT_OF_BOUNDS_RANK),
        )
        rolling_min = window_ranks << _POSITION_BITS | np.arange(
            len(window_ranks), dtype=np.uint32
        )
        span = 1
        while span < POPULARITY_WINDOW:
            rolling_min = np.minimum(rolling_min[span:], rolling_min[:-span])
            span = 2 * span
        run_offsets = run_bounds(rolling_min)
        scores[start:][
            rolling_min[run_offsets[:-1]] & ((1 << _POSITION_BITS) - 1)
        ] += np.diff(run_offsets).astype(np.uint8)
    return scores * in_bounds


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct features, in order. A text under 64 bytes is one feature."""
    data, bounds = flat_bytes(texts)
    # Pad between texts so that no neighborhood spans two of them.
    padding = WINDOW_BYTES + POPULARITY_WINDOW
    data = np.insert(data, bounds.repeat(padding), 0)
    starts = bounds[:-1] + padding * np.arange(1, len(bounds))
    sizes = np.diff(bounds)
    edges = np.zeros(len(data), np.int8)
    edges[starts] += 1
    edges[starts + np.maximum(sizes - WINDOW_BYTES + 1, sizes > 0)] -= 1
    positions = np.flatnonzero(
        _popularity_scores(data, np.cumsum(edges, dtype=np.int8).view(bool))
        >= MIN_POPULARITY
    )

    text_indices = np.searchsorted(starts, positions, side="right") - 1
    hashes = np.minimum(sizes, WINDOW_BYTES)[text_indices].astype(np.uint64)
    for word in sliding_window_view(data, WINDOW_BYTES)[positions].view("<u8").T:
        hashes = splitmix64(splitmix64(hashes) ^ word)
    order = np.argsort(hashes, kind="stable")
    first_occurrences = np.sort(
        order[run_bounds(hashes[order], text_indices[order])[:-1]]
    )
    return text_indices[first_occurrences], hashes[first_occurrences]


def compute_digests(texts: pa.Array) -> list[np.ndarray]:
    """Return one matrix of 64-bit words per text, with a Bloom filter per row. An empty text gets one empty filter."""
    text_indices, hashes = _features(texts)
    counts = np.bincount(text_indices, minlength=len(texts))
    filter_offsets = sizes_to_offsets(np.maximum(-(-counts // FEATURES_PER_FILTER), 1))
    rows = (
        filter_offsets[text_indices] + enumerate_runs(counts)[1] // FEATURES_PER_FILTER
    )
    filters = np.zeros((filter_offsets[-1], FILTER_BITS // 64), "<u8")
    for _ in range(BITS_PER_FEATURE):
        hashes, bit = np.divmod(hashes, np.uint64(FILTER_BITS))
        np.bitwise_or.at(filters, (rows, bit >> 6), np.uint64(1) << (bit & 63))
    return np.split(filters, filter_offsets[1:])[:-1]


def _max_adjacent_sum(scores: np.ndarray) -> np.ndarray:
    """Return the maximum sum of two adjacent scores in each row, capped at 1."""
    sums = scores[:, 1:] + scores[:, :-1] if scores.shape[1] > 1 else scores
    return np.minimum(sums.max(axis=1), 1)


def digest_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a symmetric similarity score between two digests, from 0 to 1.

    A pair of filters is scored by the bits shared beyond chance, as a fraction of their set bits. Edits shift
    features from one filter to the next, so each filter is matched with the best two adjacent filters of the other
    digest. The result is the mean of these scores, weighted by each filter's number of set bits.
    """
    if np.array_equal(left, right):
        return 1.0
    left_bits, right_bits = (
        np.bitwise_count(digest).sum(axis=1, dtype=float) for digest in (left, right)
    )
    best_left = np.zeros(len(left))
    best_right = np.zeros(len(right))
    step = max(1, _FILTER_PAIRS_PER_BATCH // len(right))
    for start in range(0, len(left), step):
        chunk = slice(start, start + step + 1)
        shared_bits = np.bitwise_count(left[chunk, None] & right).sum(axis=2)
        expected = left_bits[chunk, None] * right_bits / FILTER_BITS
        noise_floor = expected + 2 * np.sqrt(expected)
        scores = np.maximum(shared_bits - noise_floor, 0) / np.maximum(
            np.sqrt(left_bits[chunk, None] * right_bits) - noise_floor, 1
        )
        best_left[chunk], best_right = _max_adjacent_sum(scores), np.maximum(
            best_right, _max_adjacent_sum(scores.T)
        )
    return min(
        1.0,
        float(
            (left_bits @ best_left + right_bits @ best_right)
            / (left_bits.sum() + right_bits.sum())
        ),
    )


def _encode_digests(digests: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [base64.b64encode(digest.tobytes()) for digest in digests], pa.string()
    )


def _decode_digest(digest: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(digest), "<u8").reshape(-1, FILTER_BITS // 64)


def fingerprint(text: Column) -> Column:
    """Compute the Base64-encoded digest of each full text. Null is treated as empty, and empty input returns no rows.

    The digest depends only on the text, so duplicate rows get the same value, and its size grows with the text length.
    Features are 64 bytes long, so texts of up to about twice that length only match nearly identical texts.
    """
    return map_texts(
        text,
        lambda texts: _encode_digests(compute_digests(texts)),
        "string",
        _TEXT_BATCH_BYTES,
    )


def likeness(left: Column, right: Column) -> Column:
    """Compute ``digest_similarity`` of two stored fingerprints: 1 if equal, near 0 if unrelated, null if either is null."""

    def compare_batch(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [
                None if None in pair else digest_similarity(*map(_decode_digest, pair))
                for pair in pairs
            ],
            pa.float64(),
        )

    return arrow_udf(compare_batch, "double")(left, right)


def compare_texts(text: Column, others: Sequence[Column]) -> Column:
    """Compute ``fingerprint`` and ``likeness`` in one pass, digesting each distinct text once per chunk of rows.

    Returns a struct of ``fingerprints`` (for ``text`` followed by ``others``) and ``likeness`` (the similarity of
    ``text`` to each of ``others``).
    """
    n_columns = len(others) + 1

    def compare_chunk(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        digests = compute_digests(encoded.dictionary)
        rows = encoded.indices.to_numpy().reshape(n_columns, -1).T
        scores = np.array(
            [
                [digest_similarity(digests[first], digests[other]) for other in rest]
                for first, *rest in rows.tolist()
            ]
        )
        fingerprints = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * n_columns,
            _encode_digests(digests).take(rows.ravel()),
        )
        return pa.StructArray.from_arrays(
            [fingerprints, to_vectors(scores)], ["fingerprints", "likeness"]
        )

    def compare_batch(*columns: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            sum(pc.binary_length(column).to_numpy() for column in columns),
            _TEXT_BATCH_BYTES,
        )
        return pa.concat_arrays(
            [
                compare_chunk(pa.concat_arrays([c[chunk] for c in columns]))
                for chunk in chunks
            ]
        )

    compare_udf = arrow_udf(
        compare_batch, "fingerprints array<string>, likeness array<double>"
    )
    return compare_udf(*map(utf8, [text, *others]))
