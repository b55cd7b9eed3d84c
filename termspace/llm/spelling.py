"""Group spelling variants in a corpus using blocked Gram matrices of letter counts.

A single edit moves a word's letter-count vector by a squared distance of at most two. One matrix product gives all
pairwise distances within a block of words, and only the few candidate pairs within that threshold are verified letter
by letter.

A block initially contains all words of one length plus those one letter longer. Oversized blocks are split repeatedly
by edit position: the first or second half of the remaining edit range. Letters outside that range must match, which
splits the block into many small ones without missing any pair.
"""

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    shiftright,
    stack,
    struct,
    translate,
    when,
    xxhash64,
)

from termspace.llm.buffers import (
    sizes_to_offsets,
    enumerate_runs,
    flat_bytes,
    slice_by_size,
)
from termspace.llm.tiles import iter_filtered_pairs
from termspace.runtime.batches import map_contiguous_groups
from termspace.runtime.lookup import Lookup
from termspace.runtime.skew import salted_join
from termspace.runtime.workspace import materialize, materialize_and_measure

LETTER = r"[A-Za-zÀ-ÿ]"
MAX_BLOCK_WORDS = 1024

# Above this many distinct letters, letters share a counter. Collisions only reduce distances, so no pair is missed.
_MAX_COUNTS = 128
_LETTERS_PER_BATCH = 1 << 18


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``LETTER`` characters in ``text``.

    The full text is scanned, and only A-Z are lowercased. A null text produces no rows.
    """
    token = col("run")
    tokens = explode(regexp_extract_all("text", lit(f"{LETTER}{{{min_length},}}"), 0))
    # translate() is slow, so skip it for tokens that are already lowercase, as most are.
    word = when(lower(token) == token, token).otherwise(
        translate(token, ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", tokens.alias("run")).select(
        "doc_id", word.alias("word")
    )


def _block_key() -> Column:
    """Return the blocking key shared by words whose edit is in ``[low, high)`` of the word of length ``n_letters``."""
    suffix = F.right("word", col("n_letters") - col("high"))
    return xxhash64("n_letters", "low", "high", F.left("word", "low"), suffix)


def _assign_blocks(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to every ``block`` it must be compared in. Blocks with one edit position are never split."""
    length = F.length("word")
    low = col("low")
    high = col("high")
    middle = shiftright(low + high, 1)
    halves = stack(lit(2), low, middle, middle, high).alias("low", "high")
    members = vocabulary.withColumn("n_letters", explode(array(length, length - 1)))
    members = members.withColumns({"low": lit(0), "high": col("n_letters")})
    completed_dfs = []
    while True:
        members = members.withColumn("block", _block_key())
        block_sizes = members.filter(high - low > 1).groupBy("block").count()
        oversized_blocks = Lookup(
            block_sizes.filter(col("count") > block_words).select("block"), "block"
        )
        if not oversized_blocks.n_rows:
            return reduce(DataFrame.unionByName, completed_dfs, members)
        completed_dfs.append(oversized_blocks.join(members, "left_anti", reread=True))
        members = materialize(
            oversized_blocks.join(members, "left_semi", reread=True)
        ).select("word", "n", "n_letters", halves)


class _CodePointBuffer:
    """A flat buffer of the dictionary-encoded code points of an array of words."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy()
        self._starts = sizes_to_offsets(self.lengths)
        code_points = np.frombuffer(
            flat_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._codes = pa.array(code_points).dictionary_encode().indices.to_numpy()

    def counts(self) -> np.ndarray:
        """Return a letter-count matrix with one row per word."""
        width = min(self._codes.max() + 1, _MAX_COUNTS)
        flat_indices = (
            np.arange(len(self.lengths)).repeat(self.lengths) * width
            + self._codes % width
        )
        # Single precision is exact while sums of squares stay below 2²⁴.
        dtype = np.float32 if self.lengths.max() < 2048 else np.float64
        return (
            np.bincount(flat_indices, minlength=len(self.lengths) * width)
            .reshape(-1, width)
            .astype(dtype)
        )

    def edit_positions(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Return each word pair's edit position, or -1 unless its edit distance is 1. Lengths may differ by at most 1."""
        lengths = self.lengths[shorter]
        (pair, position), length_diff = (
            enumerate_runs(lengths),
            self.lengths[longer] - lengths,
        )
        shorter_codes = self._codes[self._starts[shorter][pair] + position]
        longer_offsets = self._starts[longer][pair] + position
        is_mismatch = shorter_codes != self._codes[longer_offsets]
        first_mismatch = lengths.astype(np.int64)
        np.minimum.at(first_mismatch, pair[is_mismatch], position[is_mismatch])
        is_later_mismatch = (position + length_diff[pair] > first_mismatch[pair]) & (
            shorter_codes != self._codes[longer_offsets + length_diff[pair]]
        )
        suffix_matches = (
            np.bincount(pair[is_later_mismatch], minlength=len(first_mismatch)) == 0
        )
        return np.where(
            suffix_matches & (first_mismatch < lengths + length_diff),
            first_mismatch,
            -1,
        )


def _find_similar_pairs_in_blocks(
    members: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the word pairs at edit distance 1 in a batch of blocks. Each block must be sorted by word length."""
    code_points = _CodePointBuffer(members["word"])
    counts = code_points.counts()
    half_sq_norms = np.vecdot(counts, counts) / 2
    n_letters, low, high = (
        members[name].to_numpy() for name in ("n_letters", "low", "high")
    )

    def is_candidate_pair(rows: slice, columns: slice) -> np.ndarray:
        return (
            counts[rows] @ counts[columns].T - half_sq_norms[columns]
            >= half_sq_norms[rows, None] - 1
        )

    partner_starts = np.arange(len(members)) + 1
    partner_ends = np.where(
        code_points.lengths == n_letters,
        bounds[1:].repeat(np.diff(bounds)),
        partner_starts,
    )
    for left, right in iter_filtered_pairs(
        partner_starts, partner_ends, is_candidate_pair
    ):
        for span in slice_by_size(n_letters[left], _LETTERS_PER_BATCH):
            shorter, longer = left[span], right[span]
            # A pair can occur in several blocks. Deduplicate by emitting it only where the edit range contains its edit.
            edit_position = code_points.edit_positions(shorter, longer)
            in_range = (low[shorter] <= edit_position) & (
                (edit_position < high[shorter]) | (high[shorter] == n_letters[shorter])
            )
            columns = [
                members[name].take(side[in_range])
                for side in (shorter, longer)
                for name in ("word", "n")
            ]
            yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def find_similar_word_pairs(
    vocabulary: DataFrame, block_words: int = MAX_BLOCK_WORDS
) -> DataFrame:
    """Return all pairs of distinct ``word, n`` rows that differ by one code point insertion, deletion or substitution.

    Each pair appears once, as ``word, n, other, other_n``. A word has at most two neighbors per position and letter
    of the alphabet, which bounds the number of pairs relative to the vocabulary size.
    """
    block_keys = ["block", "n_letters", "low", "high"]
    members = _assign_blocks(vocabulary.select("word", "n"), block_words)
    non_singleton_df = members.withColumn(
        "size", count("*").over(Window.partitionBy(*block_keys))
    ).filter(col("size") > 1)
    sorted_df = non_singleton_df.drop("size").sortWithinPartitions(
        *block_keys, F.length("word")
    )
    return map_contiguous_groups(
        sorted_df,
        block_keys,
        _find_similar_pairs_in_blocks,
        "word string, n bigint, other string, other_n bigint",
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve each ``word`` that has a ``form`` to the ``root`` at the end of its form chain, using pointer doubling."""
    roots_df = forms_df.select("word", col("form").alias("root"))
    while True:
        joined_df = salted_join(
            roots_df, roots_df.toDF("root", "next"), ["root"], ["word"], "left"
        )
        materialized_df, metrics = materialize_and_measure(
            joined_df, n_moved=count("next")
        )
        roots_df = materialized_df.select(
            "word", coalesce("next", "root").alias("root")
        )
        if not metrics["n_moved"]:
            return roots_df


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_count_ratio: int = 5,
    block_words: int = MAX_BLOCK_WORDS,
) -> DataFrame:
    """Map each word to its canonical spelling, given one input row per occurrence of a ``word``.

    Words with fewer than ``min_length`` code points or ``min_count`` occurrences are ignored. Two words are neighbors
    if they differ by one code point insertion, deletion or substitution. A word's ``form`` is its most frequent
    neighbor (ties broken by code point order) if that neighbor is at least ``min_count_ratio`` times as frequent, and
    null otherwise. Its ``root`` is the end of the chain of forms, which may be the word itself. The remaining columns
    are the word's count ``n``, its number of neighbors ``n_near``, and its form's count ``form_n``.

    Null words and other columns are ignored, invalid UTF-8 bytes are treated as U+FFFD, and word length is unlimited.
    Duplicate rows are all counted, and empty input gives empty output.
    """
    if min_count_ratio <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    word_counts = occurrences.groupBy(make_valid_utf8("word").alias("word")).agg(
        count("*").alias("n")
    )
    # A single predicate prevents pushdown of the length filter, so it runs once per word rather than per occurrence.
    vocabulary = materialize(
        word_counts.filter(when(F.length("word") >= min_length, col("n")) >= min_count)
    )
    symmetric_pairs = stack(
        lit(2), "word", "other", "other_n", "other", "word", "n"
    ).alias("word", "form", "form_n")
    neighbors_by_word = (
        find_similar_word_pairs(vocabulary, block_words)
        .select(symmetric_pairs)
        .groupBy("word")
    )
    sort_key = struct(-col("form_n"), "form", "form_n")
    top_neighbor_df = neighbors_by_word.agg(
        count("*").alias("n_near"), F.min(sort_key).alias("best")
    ).hint("merge")
    dominant_neighbor = when(
        col("best.form_n") >= min_count_ratio * col("n"), col("best")
    )
    matched_df = (
        vocabulary.join(top_neighbor_df, "word", "left")
        .withColumn("best", dominant_neighbor)
        .fillna({"n_near": 0})
    )
    words_df = materialize(
        matched_df.select("word", "n", "n_near", "best.form", "best.form_n")
    )
    resolved_df = words_df.join(
        _resolve_roots(words_df.dropna(subset="form")).hint("merge"), "word", "left"
    )
    return resolved_df.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
