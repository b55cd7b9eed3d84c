"""Utilities for treating a batch of texts as one contiguous byte buffer, for vectorized processing with NumPy."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from termspace.runtime.batches import run_bounds

ASCII_WHITESPACE = b" \t\n\v\f\r"

_CACHE_BLOCK_BYTES = 1 << 14


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of the ``distinct`` words at ``codes[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def utf8(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and the start offset of each text followed by the total length."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and its offsets. This is the inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items of the given sizes, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, for contiguous runs of the given sizes."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence of items into slices whose total size exceeds ``limit`` by less than one item."""
    starts = run_bounds(sizes_to_offsets(sizes)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise(starts.tolist()))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers in which every bit affects every other."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_bytes(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each short byte string. Hashes are deterministic across tasks."""
    hashes = [np.zeros(0, np.uint64)]
    for data, offsets in map(flat_bytes, iter_text_batches(texts, _CACHE_BLOCK_BYTES)):
        positions = np.arange(1, len(data) + 1) - offsets[:-1].repeat(np.diff(offsets))
        sums = np.cumulative_sum(
            splitmix64((positions << 8 | data).view(np.uint64)), include_initial=True
        )
        hashes.append(splitmix64(np.diff(sums[offsets])))
    return np.concatenate(hashes)


def tokenize_lowercase(
    texts: pa.Array, separators: bytes = ASCII_WHITESPACE
) -> EncodedWords:
    """Lowercase texts and split them on the given ASCII separators. Invalid UTF-8 bytes are replaced with U+FFFD."""
    try:
        strings = texts.cast(pa.string())
    except pa.ArrowInvalid:
        strings = pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()]
        )
    data, offsets = flat_bytes(pc.utf8_lower(strings))
    in_word = np.isin(np.arange(256), list(separators), invert=True)[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = split_bytes(
        data[in_word], sizes_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def iter_text_batches(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split an array of byte strings into batches of about ``max_bytes``. Individual texts are never split."""
    return (
        texts[batch_slice]
        for batch_slice in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int
) -> Column:
    """Apply ``func`` as an Arrow UDF to UTF-8 texts, in batches of about ``max_bytes``. Null is treated as empty."""

    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_batches(texts, max_bytes))

    return arrow_udf(apply_in_batches, return_type)(utf8(text))
