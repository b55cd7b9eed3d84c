"""Frequent phrase mining using the partitioning algorithm of Savasere, Omiecinski and Navathe (1995).

Documents are hash-partitioned into shards. Each shard is mined in full, with the minimum support scaled by its share
of the total word count. A globally frequent phrase must be frequent in at least one shard, so the union of the shards'
results is a complete candidate set. A second pass computes exact counts for those candidates across all shards.

Shards small enough for one task would lower the support to one and make every phrase a candidate. The shard count
therefore stays small at any scale, and each shard is mined by many tasks. The words starting at each position (its
context) are routed to a cell, a ``(lang, shard, bucket)`` group, by the hash of the first word. If that word is a hot
key, the first two words are hashed instead, and so on.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    rtrim,
    sequence,
    xxhash64,
)

from termspace.llm.buffers import (
    sizes_to_offsets,
    split_bytes,
    flat_bytes,
    hash_bytes,
    iter_text_batches,
    utf8,
)
from termspace.runtime.batches import run_bounds
from termspace.runtime.limits import max_broadcast_vectors
from termspace.runtime.skew import get_shuffle_partitions
from termspace.runtime.workspace import materialize

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t".encode() + PHRASE_DELIMITERS,
    f"{ascii_lowercase} ".encode() + b"\n" * len(PHRASE_DELIMITERS),
)
_SPACE, _BREAK = b" \n"
_CELL_KEYS = ("lang", "shard", "bucket")
_SAMPLE_SCHEMA = "lang string, shard int, start bigint, n bigint"
_BLOCK_SCHEMA = "lang string, shard int, bucket int, contexts binary, facts binary"
_CONTEXT_STATS_DTYPE = np.dtype(
    [("n_words", "u1"), ("shortest", "u1"), ("count", "<u4")]
)
_TEXT_BATCH_BYTES = 1 << 20
_CONTEXTS_PER_CELL = 400_000
# A prefix is hot if it would fill this fraction of a cell. Hot prefixes are detected by sampling at a fixed stride.
_HOT_PREFIX_FRACTION = 1 / 8
_SAMPLE_STRIDE = 1024


class _TokenizedTexts:
    """Space-terminated words of a batch of texts. ``left`` counts the words from each position to its segment's end."""

    def __init__(self, texts: pa.Array):
        data, bounds = flat_bytes(texts)
        data = np.frombuffer(
            np.insert(data, bounds[1:], _BREAK)
            .tobytes()
            .translate(_NORMALIZATION_TABLE),
            np.uint8,
        )
        in_word = (data != _SPACE) & (data != _BREAK)
        follows_word = np.append(False, in_word[:-1])
        starts, ends = np.flatnonzero(in_word != follows_word).reshape(-1, 2).T
        word_bytes = data[in_word | follows_word]
        offsets = sizes_to_offsets(ends - starts + 1)
        word_bytes[offsets[1:] - 1] = _SPACE
        self._words = split_bytes(word_bytes, offsets)
        segment_ends = np.searchsorted(starts, np.flatnonzero(data == _BREAK))
        self.left = segment_ends.repeat(np.diff(segment_ends, prepend=0)) - np.arange(
            len(starts)
        )

    def phrases(self, positions: np.ndarray, n_words: np.ndarray | int) -> pa.Array:
        """Return the phrase of ``n_words`` words starting at each position."""
        bounds = sizes_to_offsets(np.broadcast_to(n_words, positions.shape))
        words = self._words.take(
            np.arange(bounds[-1]) + (positions - bounds[:-1]).repeat(np.diff(bounds))
        )
        data, offsets = flat_bytes(words)
        return split_bytes(data, offsets[bounds])


def _iter_word_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _TokenizedTexts]]:
    """Yield size-bounded batches of tokenized text, each paired with its single-row ``lang, shard`` key."""
    for batch in batches:
        keys = (
            batch["shard"].to_numpy(),
            batch["lang"].dictionary_encode().indices.to_numpy(),
        )
        order = np.lexsort(keys)
        for start, end in pairwise(run_bounds(*(key[order] for key in keys))):
            rows = batch.take(order[start:end])
            for texts in iter_text_batches(rows["text"], _TEXT_BATCH_BYTES):
                yield rows.select(["lang", "shard"])[:1], _TokenizedTexts(texts)


def _with_key_columns(
    key: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    rows = pa.record_batch(columns)
    repeated_key = key.take(np.zeros(len(rows), np.int64))
    return pa.record_batch(
        [*repeated_key.columns, *rows.columns], [*key.schema.names, *columns]
    )


def _sample_prefix_counts(
    max_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield counts ``n``: exact word counts where ``start`` is null, and estimates where it is a sampled prefix hash."""
    for key, words in _iter_word_batches(batches):
        yield _with_key_columns(
            key, start=pa.nulls(1, pa.int64()), n=np.array([len(words.left)])
        )
        positions = np.arange(_SAMPLE_STRIDE // 2, len(words.left), _SAMPLE_STRIDE)
        for n_words in range(1, max_words):
            hashes = hash_bytes(
                words.phrases(positions[words.left[positions] >= n_words], n_words)
            )
            yield _with_key_columns(
                key, start=hashes.view(np.int64), n=np.full(len(hashes), _SAMPLE_STRIDE)
            )


def _partition_contexts(
    max_words: int, n_buckets: int, common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's distinct contexts and their ``_CONTEXT_STATS_DTYPE`` records into one block per cell.

    A context partitioned by its first k words counts toward phrases of k or more words; k is stored as ``shortest``.
    If that prefix is hot (its hash is in ``common``), it is emitted alone and the context is rerouted by k + 1 words.
    """
    for key, words in _iter_word_batches(batches):
        positions, parts = np.arange(len(words.left)), []
        for prefix_len in range(1, max_words + 1):
            hashes = hash_bytes(words.phrases(positions, prefix_len)).view(np.int64)
            is_hot = (common.value[np.searchsorted(common.value, hashes)] == hashes) & (
                prefix_len < max_words
            )
            n_words = np.where(
                is_hot, prefix_len, np.minimum(words.left[positions], max_words)
            )
            contexts = words.phrases(positions, n_words).dictionary_encode()
            codes = contexts.indices.to_numpy()
            stats = np.zeros(len(contexts.dictionary), _CONTEXT_STATS_DTYPE)
            stats["n_words"][codes], stats["shortest"], stats["count"] = (
                n_words,
                prefix_len,
                np.bincount(codes),
            )
            buckets = np.zeros(len(stats), np.min_scalar_type(n_buckets))
            buckets[codes] = hashes % n_buckets
            parts.append((contexts.dictionary, stats, buckets))
            positions = positions[is_hot & (words.left[positions] > prefix_len)]
        yield _with_key_columns(key, **_build_blocks(*zip(*parts)))


def _build_blocks(
    contexts: Iterable[pa.Array],
    stats: Iterable[np.ndarray],
    buckets: Iterable[np.ndarray],
) -> dict:
    bucket_ids = np.concatenate(buckets)
    order = np.argsort(bucket_ids, kind="stable")
    (data, offsets), bounds = flat_bytes(
        pa.concat_arrays(contexts).take(order)
    ), run_bounds(bucket_ids[order])
    return {
        "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32),
        "contexts": split_bytes(data, offsets[bounds]),
        "facts": split_bytes(
            np.concatenate(stats).take(order).view(np.uint8),
            bounds * _CONTEXT_STATS_DTYPE.itemsize,
        ),
    }


class _CellContexts:
    """The contexts of one cell, scanned by increasing phrase length. Pruned contexts are skipped at later lengths."""

    def __init__(self, blocks: pa.Table):
        self._data = flat_bytes(blocks["contexts"].combine_chunks())[0]
        self._facts = flat_bytes(blocks["facts"].combine_chunks())[0].view(
            _CONTEXT_STATS_DTYPE
        )
        self._word_starts = np.flatnonzero(np.append(True, self._data == _SPACE))
        self._first_words = sizes_to_offsets(self._facts["n_words"])[:-1]
        self._is_open = np.ones(len(self._facts), bool)

    def levels(self) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """For each phrase length, yield the indices, phrases and counts of the eligible unpruned contexts."""
        for n_words in range(1, self._facts["n_words"].max(initial=0) + 1):
            is_eligible = (self._facts["shortest"] <= n_words) & (
                n_words <= self._facts["n_words"]
            )
            context_indices = np.flatnonzero(self._is_open & is_eligible)
            offsets = self._word_starts[
                self._first_words[context_indices, None] + [0, n_words]
            ]
            phrases = split_bytes(self._data, np.append(offsets, len(self._data))).take(
                2 * np.arange(len(context_indices))
            )
            yield context_indices, phrases, self._facts["count"][context_indices]

    def give_up(self, context_indices: np.ndarray) -> None:
        self._is_open[context_indices] = False


def _mine_candidates(
    min_supports: dict[int, int], key: tuple[pa.Scalar, ...], blocks: pa.Table
) -> pa.Table:
    """Return a cell's phrases that meet its shard's minimum support, pruning extensions of infrequent prefixes."""
    (lang, shard, bucket), cell, frequent = key, _CellContexts(blocks), []
    for context_indices, phrases, counts in cell.levels():
        encoded = phrases.dictionary_encode()
        is_frequent = (
            np.bincount(encoded.indices.to_numpy(), counts)
            >= min_supports[shard.as_py()]
        )
        cell.give_up(context_indices[~is_frequent[encoded.indices.to_numpy()]])
        frequent.append(encoded.dictionary.filter(is_frequent))
    frequent = pa.concat_arrays(frequent)
    return pa.table(
        {
            "lang": pa.repeat(lang, len(frequent)),
            "bucket": pa.repeat(bucket, len(frequent)),
            "phrase": frequent,
        }
    )


def _count_candidates(blocks: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the candidates that occur in a cell, with their occurrence count ``n``."""
    cell = _CellContexts(blocks)
    totals = np.zeros(len(candidates), np.int64)
    for context_indices, phrases, counts in cell.levels():
        matches = pc.index_in(phrases, candidates["phrase"]).fill_null(-1).to_numpy()
        cell.give_up(context_indices[matches < 0])
        np.add.at(totals, matches[matches >= 0], counts[matches >= 0].astype(np.int64))
    return (
        candidates.select(["lang", "phrase"])
        .append_column("n", pa.array(totals))
        .filter(totals > 0)
    )


class FrequentPhrases(NamedTuple):
    """Phrase occurrence ``counts`` (``lang, phrase, n``) and per-language word ``totals`` (``lang, n``)."""

    counts: DataFrame
    totals: DataFrame


def find_frequent_phrases(
    docs: DataFrame, min_count: int = 30, max_words: int = 4, n_shards: int = 3
) -> FrequentPhrases:
    """Find phrases of one to ``max_words`` words that occur at least ``min_count`` times in a ``lang``'s full texts.

    Only A to Z are lowercased. Each ``text`` is split into segments on ``PHRASE_DELIMITERS``, then into words on spaces
    and tabs. A phrase is a run of consecutive words in a segment, joined by spaces; occurrences may overlap. The
    result does not depend on ``n_shards``, but more shards produce more false positive candidates.

    A null ``lang`` is treated as ``und`` and a null text as empty. Duplicate rows are each counted, other columns are
    ignored, and empty input returns no rows.
    """
    if min(min_count, n_shards) < 1 or not 1 <= max_words < 255:
        raise ValueError(
            "min_count and n_shards must be positive, and max_words from 1 to 254"
        )
    spark = docs.sparkSession
    text = utf8(col("text"))
    sum_n = F.sum("n").alias("n")
    shard = pmod(xxhash64(text), lit(n_shards)).cast("int")
    texts = docs.select(
        coalesce("lang", lit("und")).alias("lang"),
        shard.alias("shard"),
        text.alias("text"),
    )

    sample_stats = materialize(
        texts.mapInArrow(partial(_sample_prefix_counts, max_words), _SAMPLE_SCHEMA)
    )
    word_counts = sample_stats.filter(isnull("start"))
    prefix_counts = sample_stats.dropna(subset="start").groupBy("start").agg(sum_n)
    shard_sizes = dict(word_counts.groupBy("shard").agg(sum_n).collect())
    total_words = max(1, sum(shard_sizes.values()))
    min_supports = {
        shard: -(-min_count * size // total_words)
        for shard, size in shard_sizes.items()
    }
    n_buckets = max(
        get_shuffle_partitions(spark),
        math.ceil(total_words / n_shards / _CONTEXTS_PER_CELL),
    )
    max_hot_prefixes = min(
        max_broadcast_vectors(spark, 1),
        math.ceil(max_words * n_buckets / _HOT_PREFIX_FRACTION),
    )
    hot_prefixes = (
        prefix_counts.filter(col("n") > _HOT_PREFIX_FRACTION * total_words / n_buckets)
        .orderBy(desc("n"))
        .limit(max_hot_prefixes)
    )
    hot_hashes = np.sort(
        np.append(hot_prefixes.toArrow()["start"].to_numpy(), np.iinfo(np.int64).max)
    )

    # The mining and counting passes reuse the same shuffle.
    blocks = texts.mapInArrow(
        partial(
            _partition_contexts,
            max_words,
            n_buckets,
            spark.sparkContext.broadcast(hot_hashes),
        ),
        _BLOCK_SCHEMA,
    )
    cells = blocks.repartition(n_buckets, *_CELL_KEYS).groupBy(*_CELL_KEYS)
    locally_frequent = cells.applyInArrow(
        lambda key, cell: _mine_candidates(min_supports, key, cell),
        "lang string, bucket int, phrase binary",
    )
    candidates = locally_frequent.distinct().withColumn(
        "shard", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    shard_counts = cells.cogroup(candidates.groupBy(*_CELL_KEYS)).applyInArrow(
        _count_candidates, "lang string, phrase binary, n bigint"
    )
    counts = shard_counts.groupBy(
        "lang", rtrim(col("phrase").cast("string")).alias("phrase")
    ).agg(sum_n)
    return FrequentPhrases(
        materialize(counts.filter(col("n") >= min_count)),
        word_counts.groupBy("lang").agg(sum_n),
    )
