"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

A single suffix array over the corpus would not fit in one task, and would mostly sort unique text. Instead, byte
windows are partitioned across small suffix arrays by anchor, since identical windows have the same anchor:

1. Shuffle only the anchors, and assign a shard to each one that occurs more than once. A rare anchor's shard id comes
   from the first page of text that contains it, which co-locates the anchors of a passage. A common anchor gets its
   own shard.
2. Extract each contiguous run of text that belongs to one shard as an excerpt. Deduplicate the excerpts, keeping
   a count.
3. Build a suffix array over each shard's excerpts, in which identical windows are adjacent.
4. Join each excerpt's repeated windows back to all of its occurrences, and merge them into spans.

Anchors only determine where bytes are compared, so an anchor collision costs a little time but never changes results.

At the boundary of a very frequent passage, one anchor has a different excerpt for every text. Such a skewed shard
would not fit in one task, so its windows are counted individually across all tasks.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from termspace.functions.arrays import let
from termspace.llm.anchors import find_anchor_runs
from termspace.llm.buffers import (
    sizes_to_offsets,
    split_bytes,
    enumerate_runs,
    flat_bytes,
    slice_by_size,
    utf8,
)
from termspace.llm.key_filter import KeyBloomFilter
from termspace.llm.suffix_arrays import find_repeated_windows
from termspace.llm.window_counts import with_unique_windows
from termspace.runtime.batches import map_contiguous_groups, run_bounds
from termspace.runtime.lookup import Lookup
from termspace.runtime.skew import salted_join, get_shuffle_partitions
from termspace.runtime.workspace import materialize, materialize_and_measure

SPANS_SCHEMA = "array<struct<start int, end int>>"

_DIGEST_BYTES = 16
_TEXT_BATCH_BYTES = 2 << 20
_SORT_BATCH_BYTES = 2 << 10
_EXCERPT_BATCH_BYTES = 128 << 10
_MIN_SORT_BYTES_PER_TASK = 128 << 10
_PAGE_BYTES = 4096
# An anchor that occurs in more runs than this is considered common.
_MAX_RARE_COUNT = 8


def _digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, _DIGEST_BYTES)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, a merged span ends wherever the next start is past the current end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, _span)

    return let(
        sort_array(spans.start),
        lambda starts: let(
            sort_array(spans.end), lambda ends: merge_sorted(starts, ends)
        ),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by ``spans``, which must be sorted and disjoint."""

    def extract_gaps(buffer: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, F.length(buffer))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(buffer, start + 1, end - start).cast("string"),
        )

    return when(
        size(spans) > 0, array_join(let(data, extract_gaps), "").cast("binary")
    ).otherwise(data)


def _map_text_batches(
    texts: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _TEXT_BATCH_BYTES
            ):
                yield from map(pa.record_batch, func(batch[chunk]))

    return texts.mapInArrow(map_partition, schema)


def _deduplicate_texts(texts: DataFrame, *keys: str) -> DataFrame:
    return texts.groupBy("digest", *keys).agg(
        any_value("text").alias("text"), F.sum("n_copies").alias("n_copies")
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Finds repeated windows of ``length`` bytes. Each window's anchor is selected from ``n_choices`` candidates."""

    length: int
    n_choices: int
    shard_bytes: int

    def spans(self, texts: DataFrame) -> DataFrame:
        """Return ``digest`` and ``spans`` for each text with repeats, given rows of ``digest, text, n_copies``."""
        excerpts = materialize(self._excerpts(texts))
        distinct_excerpts, metrics = materialize_and_measure(
            _deduplicate_texts(excerpts, "shard"), n_bytes=F.sum(F.length("text"))
        )
        excerpt_spans = self._spans_of_excerpts(
            distinct_excerpts, metrics["n_bytes"] or 0
        )
        occurrences = excerpts.select("digest", "holder", "offset")
        joined = salted_join(occurrences, excerpt_spans, ["digest"], ["holder"]).select(
            "holder", "offset", inline("spans")
        )
        absolute_span = _span(col("offset") + col("start"), col("offset") + col("end"))
        text_spans = joined.groupBy(col("holder").alias("digest")).agg(
            collect_list(absolute_span).alias("spans")
        )
        return text_spans.withColumn("spans", _merge_spans(col("spans")))

    def _holders(self, texts: DataFrame) -> DataFrame:
        """Return the ``digest`` of each text with repeated anchors, and those anchors and their shards as ``shared``."""
        schema = "anchor bigint, digest binary, page int, asks boolean, shared boolean, common boolean"
        anchors = _map_text_batches(texts, self._list_anchors, schema)
        anchor_window = Window.partitionBy(
            "anchor", when(~col("asks"), F.hash("digest"))
        )
        n_runs = count("*").over(anchor_window)
        first_page = F.min(xxhash64("digest", "page")).over(anchor_window)
        is_rare = (n_runs <= _MAX_RARE_COUNT) & ~bool_or("common").over(anchor_window)
        shard = when(is_rare, first_page).otherwise(col("anchor"))
        shared_anchors = anchors.withColumns(
            {"shard": shard, "shared": col("shared") | (n_runs > 1)}
        ).filter("shared")
        return shared_anchors.groupBy("digest").agg(
            collect_set(struct("anchor", "shard")).alias("shared")
        )

    def _excerpts(self, texts: DataFrame) -> DataFrame:
        """Extract excerpts that may repeat, each with its ``shard``, source text digest (``holder``) and ``offset``."""
        text_anchors, metrics = materialize_and_measure(self._holders(texts))
        candidates, _ = KeyBloomFilter(text_anchors, "digest", metrics["n_rows"]).split(
            texts
        )
        schema = "shard bigint, text binary, n_copies bigint, holder binary, offset int"
        excerpts = _map_text_batches(
            _deduplicate_texts(candidates).join(text_anchors.hint("merge"), "digest"),
            self._cut_excerpts,
            schema,
        )
        return excerpts.withColumn("digest", _digest(col("text")))

    def _spans_of_excerpts(self, excerpts: DataFrame, n_bytes: int) -> DataFrame:
        shard_sizes = excerpts.groupBy("shard").agg(
            F.sum(F.length("text")).alias("n_bytes")
        )
        skewed_shards = Lookup(
            shard_sizes.filter(col("n_bytes") > self.shard_bytes).select("shard"),
            "shard",
        )
        n_tasks = min(
            get_shuffle_partitions(excerpts.sparkSession),
            n_bytes // _MIN_SORT_BYTES_PER_TASK + 1,
        )
        partitioned = skewed_shards.join(
            excerpts, "left_anti", reread=True
        ).repartition(n_tasks, "shard")
        excerpt_spans = map_contiguous_groups(
            partitioned.sortWithinPartitions("shard"),
            ["shard"],
            self._sort,
            f"digest binary, spans {SPANS_SCHEMA}",
        )
        if not skewed_shards.n_rows:
            return excerpt_spans
        return excerpt_spans.union(
            self._count_windows(skewed_shards.join(excerpts, "left_semi", reread=True))
        )

    def _count_windows(self, excerpts: DataFrame) -> DataFrame:
        """Find repeated spans in the excerpts of skewed shards by counting individual windows."""
        repeated_starts = array_except(
            sequence(lit(0), F.length("text") - self.length), "unique"
        )
        spans = let(
            transform(repeated_starts, lambda start: _span(start, start + self.length)),
            _merge_spans,
        )
        return with_unique_windows(excerpts, self.length).select(
            "digest", spans.alias("spans")
        )

    def _list_anchors(self, texts: pa.RecordBatch) -> Iterator[dict]:
        """Yield each run's anchor and location, and whether this batch alone shows the anchor to be shared or common.

        For a common anchor, only one run per batch has ``asks`` set and is grouped with those of other batches. The
        rest are salted by digest, so a hot anchor does not overload a single task.
        """
        digest_codes = texts["digest"].dictionary_encode().indices.to_numpy()
        distinct_texts = texts.take(np.unique(digest_codes, return_index=True)[1])
        has_duplicates = np.bincount(digest_codes, texts["n_copies"].to_numpy()) > 1
        runs = find_anchor_runs(distinct_texts["text"], self.length, self.n_choices)
        _, first_indices, anchor_codes, counts = np.unique_all(runs.anchor)
        yield {
            "anchor": runs.anchor,
            "digest": distinct_texts["digest"].take(runs.text),
            "page": (runs.start // _PAGE_BYTES).astype(np.int32),
            "asks": (counts[anchor_codes] <= _MAX_RARE_COUNT)
            | (first_indices[anchor_codes] == np.arange(len(anchor_codes))),
            "shared": (counts[anchor_codes] > 1)
            | runs.recurs
            | has_duplicates[runs.text],
            "common": counts[anchor_codes] > _MAX_RARE_COUNT,
        }

    def _cut_excerpts(self, texts: pa.RecordBatch) -> Iterator[dict]:
        """Yield the excerpts of each text. Recomputing its runs is cheaper than shuffling them with all its anchors."""
        runs = find_anchor_runs(texts["text"], self.length, self.n_choices)
        shared_anchors = texts["shared"].flatten()
        match_indices = (
            pc.index_in(runs.anchor, shared_anchors.field("anchor"))
            .fill_null(-1)
            .to_numpy()
        )
        shards = shared_anchors.field("shard").to_numpy()[match_indices]
        group_bounds = run_bounds(
            runs.text, runs.start // _PAGE_BYTES, match_indices < 0, shards
        )
        first_runs, last_runs = np.stack([group_bounds[:-1], group_bounds[1:] - 1])[
            :, match_indices[group_bounds[:-1]] >= 0
        ]
        text_indices = runs.text[first_runs]
        offsets = runs.start[first_runs]
        sizes = (
            runs.start[last_runs]
            + runs.n_windows[last_runs]
            + self.length
            - 1
            - offsets
        )
        data, text_bounds = flat_bytes(texts["text"])
        # Excerpts overlap, so their total size can be many times that of the source texts.
        for chunk in slice_by_size(sizes, _EXCERPT_BATCH_BYTES):
            excerpt_bounds = sizes_to_offsets(sizes[chunk])
            starts = text_bounds[text_indices[chunk]] + offsets[chunk]
            yield {
                "shard": shards[first_runs[chunk]],
                "text": split_bytes(
                    data[
                        np.arange(excerpt_bounds[-1])
                        + (starts - excerpt_bounds[:-1]).repeat(sizes[chunk])
                    ],
                    excerpt_bounds,
                ),
                "n_copies": texts["n_copies"].take(text_indices[chunk]),
                "holder": texts["digest"].take(text_indices[chunk]),
                "offset": offsets[chunk].astype(np.int32),
            }

    def _sort(
        self, batch: pa.RecordBatch, shard_bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans of each excerpt in a batch of shards. Small shards share a suffix array."""
        shard_sizes = np.diff(flat_bytes(batch["text"])[1][shard_bounds])
        for chunk in slice_by_size(shard_sizes, _EXCERPT_BATCH_BYTES):
            excerpts, shard_offsets = batch[
                shard_bounds[chunk.start] : shard_bounds[chunk.stop]
            ], sizes_to_offsets(shard_sizes[chunk])
            data, bounds = flat_bytes(excerpts["text"])
            excerpt_indices, offsets = enumerate_runs(np.diff(bounds))
            weights = excerpts["n_copies"].to_numpy()[excerpt_indices] * (
                offsets + self.length <= np.diff(bounds)[excerpt_indices]
            )
            segments = (
                slice(shard_offsets[group.start], shard_offsets[group.stop])
                for group in slice_by_size(shard_sizes[chunk], _SORT_BATCH_BYTES)
            )
            starts = np.concatenate(
                [
                    segment.start
                    + find_repeated_windows(
                        data[segment], weights[segment], self.length
                    )
                    for segment in segments
                ]
            )
            first_windows = starts[np.diff(starts, prepend=-2) > 1]
            last_windows = starts[np.diff(starts, append=len(data)) > 1]
            columns = [
                offsets[first_windows].astype(np.int32),
                offsets[last_windows].astype(np.int32) + self.length,
            ]
            row_indices, list_starts = np.unique(
                excerpt_indices[first_windows], return_index=True
            )
            spans = pa.StructArray.from_arrays(columns, ["start", "end"])
            span_lists = pa.ListArray.from_arrays(
                np.append(list_starts, len(spans)), spans
            )
            yield pa.record_batch(
                {"digest": excerpts["digest"].take(row_indices), "spans": span_lists}
            )


def _join_spans(df: DataFrame, spans: Lookup) -> DataFrame:
    """Left join ``spans`` on ``digest``. Only rows that may have a match are shuffled."""
    if spans.is_small:
        return spans.join(df, "left")
    candidates, unmatched = KeyBloomFilter(spans.table, "digest", spans.n_rows).split(
        df
    )
    return spans.join(candidates, "left", reread=True).unionByName(
        unmatched, allowMissingColumns=True
    )


def remove_repeats(
    docs: DataFrame, length: int = 200, shard_bytes: int = 64 << 10
) -> DataFrame:
    """Add ``removed``, the repeated byte spans of each UTF-8 encoded ``text``, and ``kept``, the remaining bytes.

    A byte is repeated if it is part of a ``length``-byte substring that also occurs at any other position in the
    input, including in the same text and with overlap. Substrings never cross text boundaries, and every occurrence
    is removed, including the first. ``removed`` lists the maximal spans of repeated bytes as ``start`` and exclusive
    ``end``. ``kept`` is binary because a span may end in the middle of a character. ``shard_bytes`` is the maximum
    size of a shard that is processed with a suffix array.

    Null text is treated as empty, and nothing is removed from text shorter than ``length``. There is one output row
    per input row, so empty input gives empty output. Duplicate rows count as repeats of each other. All other columns
    are passed through unchanged and do not affect the result.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    text_bytes = utf8(col("text"))
    digest = _digest(utf8(col("text"))).alias("digest")
    texts = docs.filter(octet_length("text") >= length).select(
        digest, text_bytes.alias("text"), lit(1).alias("n_copies")
    )
    spans = Lookup(
        _RepeatSearch(length, length - length // 4, shard_bytes).spans(texts), "digest"
    )
    joined = _join_spans(docs.select(digest, struct("*").alias("row")), spans)
    removed = coalesce("spans", array().cast(SPANS_SCHEMA))
    output_row = (
        col("row")
        .withField("removed", removed)
        .withField("kept", _remove_spans(utf8(col("row.text")), removed))
    )
    return joined.select(output_row.alias("row")).select("row.*")
