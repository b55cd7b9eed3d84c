"""Similarity self-join of texts on the Jaccard similarity of their word n-grams, with Bayesian candidate pruning.

Texts that collide in a MinHash LSH band become candidate pairs. Their remaining hash values are compared in rounds,
and a pair is pruned as soon as the posterior probability that it reaches the threshold falls below a tolerance
(Satuluri and Parthasarathy, 2012). Surviving pairs are verified exactly. A Bloom filter over the texts in those pairs
avoids shuffling the other texts.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    min_by,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    xxhash64,
)

from termspace.llm.buffers import (
    sizes_to_offsets,
    split_bytes,
    enumerate_runs,
    flat_bytes,
    tokenize_lowercase,
    map_texts,
    slice_by_size,
    splitmix64,
    utf8,
)
from termspace.llm.copies import LINK_SUMMARY_SCHEMA, ExactDuplicates, summarize_links
from termspace.llm.key_filter import KeyBloomFilter
from termspace.llm.tiles import (
    TARGET_BLOCK_LOAD,
    assign_tiles,
    map_tiles,
    get_tile_bounds,
    iter_tile_pairs,
)
from termspace.runtime.batches import run_bounds
from termspace.runtime.workspace import materialize_and_measure

BAND_VALUES = 5
VALUES_PER_ROUND = 32

# Signatures store one byte per MinHash value, so different values collide with this probability.
_RANDOM_MATCH_PROBABILITY = 1 / 256
_TEXT_BYTES_PER_LOAD = 8 << 10
_TEXT_BATCH_BYTES = 2 << 20
_SHINGLES_PER_BATCH = 1 << 15
_COLUMNS_PER_BATCH = 4096
_POSTERIOR_STEPS = 4000


def _digest(text: Column) -> Column:
    return unhex(sha2(utf8(text), 256))


def _pairwise_jaccard(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the Jaccard similarity matrix of texts, given their concatenated shingles and per-text ``counts``."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_ids = np.repeat(np.arange(len(counts)), counts)[order]
    distinct = run_bounds(shingles, text_ids)[:-1]
    text_ids = text_ids[distinct]
    doc_freq = np.diff(run_bounds(shingles[distinct]))
    sizes = np.bincount(text_ids)
    rows, (columns, _) = text_ids[np.repeat(doc_freq > 1, doc_freq)], enumerate_runs(
        doc_freq[doc_freq > 1]
    )
    intersections = np.zeros((len(counts), len(counts)))
    for start, stop in pairwise(run_bounds(columns // _COLUMNS_PER_BATCH)):
        incidence = np.zeros(
            (len(counts), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        intersections += incidence @ incidence.T
    return intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)


class JaccardJoin:
    """Links documents whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are lowercased and split on ASCII whitespace. A text shorter than ``n_words`` forms a single shingle, so all
    texts without words, including null, are duplicates of each other. There are no false positives. The false negative
    rate is on the order of ``tolerance`` for pairs right at the threshold, and much lower for more similar pairs.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        n_words: int = 5,
        tolerance: float = 1e-7,
        seed: int = 0,
        block_load: int = TARGET_BLOCK_LOAD,
    ):
        if not (0 < threshold < 1 and 0 < tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")
        self.threshold = threshold
        self.n_words = n_words
        self.tolerance = tolerance
        self._block_load = block_load
        self.n_bands = math.ceil(math.log(tolerance, 1 - threshold**BAND_VALUES))
        self.n_values = (
            math.ceil(self.n_bands * BAND_VALUES / VALUES_PER_ROUND) * VALUES_PER_ROUND
        )
        self._multipliers = (
            np.random.default_rng(seed).integers(
                1 << 32, size=self.n_values, dtype=np.uint32
            )
            | 1
        )
        self._needed = [
            self.matches_needed(n)
            for n in range(VALUES_PER_ROUND, self.n_values + 1, VALUES_PER_ROUND)
        ]

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_links`` and ``class_id`` for each ``doc_id, text`` input row.

        ``n_links`` is the number of other rows directly linked to the row, including its exact duplicates.
        ``class_id`` is the smallest id in its connected component. Rows with a null id are treated like any other.
        Other columns are ignored, and empty input returns no rows.
        """
        exact_duplicates, classes = self._search(docs)
        return exact_duplicates.members(classes).withColumnRenamed("id", "doc_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per duplicate class, one with the smallest ``doc_id``, preserving all columns.

        Identical rows collapse to one, and a null id is kept only if its class has no other id. Empty input returns no
        rows. Rows are selected by digest, which avoids shuffling those that have no duplicates.
        """
        _, classes = self._search(docs)
        duplicates, metrics = materialize_and_measure(
            classes.filter(col("n_links") > 0).select("digest", "leads")
        )
        sort_key = struct(col("doc_id").isNull(), "doc_id")
        rows = docs.select(
            _digest(col("text")).alias("digest"),
            sort_key.alias("rank"),
            struct("*").alias("row"),
        )
        candidates, unique_rows = KeyBloomFilter(
            duplicates, "digest", metrics["n_rows"]
        ).split(rows)
        first_rows = candidates.groupBy("digest").agg(
            min_by("row", "rank").alias("row")
        )
        canonical_rows = first_rows.join(
            duplicates.filter(~col("leads")).hint("merge"), "digest", "left_anti"
        )
        return (
            unique_rows.select("row")
            .union(canonical_rows.select("row"))
            .select("row.*")
        )

    def matches_needed(self, n_compared: int) -> int:
        """Return the minimum number of matches among ``n_compared`` hash values for a pair to survive pruning.

        With fewer matches, the posterior probability of reaching the threshold, under a uniform prior on the
        similarity, is below the per-round share of the tolerance.
        """
        similarity = (np.arange(_POSTERIOR_STEPS) + 0.5) / _POSTERIOR_STEPS
        match_prob = similarity + (1 - similarity) * _RANDOM_MATCH_PROBABILITY
        n_matches = np.arange(n_compared + 1)[:, None]
        log_likelihood = n_matches * np.log(match_prob) + (
            n_compared - n_matches
        ) * np.log1p(-match_prob)
        posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        tail_prob = posterior[:, similarity >= self.threshold].sum(
            axis=1
        ) / posterior.sum(axis=1)
        return int(
            np.argmax(tail_prob >= self.tolerance * VALUES_PER_ROUND / self.n_values)
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute each text's signature: ``n_values`` MinHash values, each reduced to one byte."""
        shingles, bounds = self._shingles(texts)
        shingles = (shingles >> 32).astype(np.uint32)
        min_hashes = np.empty((self.n_values, len(texts)), np.uint32)
        for batch in slice_by_size(np.diff(bounds), _SHINGLES_PER_BATCH):
            values = shingles[bounds[batch.start] : bounds[batch.stop]]
            starts = bounds[batch] - bounds[batch.start]
            for row, multiplier in zip(min_hashes, self._multipliers):
                row[batch] = np.minimum.reduceat(values * multiplier, starts)
        signature_bytes = splitmix64(min_hashes.T.astype(np.uint64)).astype(np.uint8)
        return split_bytes(
            signature_bytes.ravel(), np.arange(len(texts) + 1) * self.n_values
        )

    def _search(self, docs: DataFrame) -> tuple[ExactDuplicates, DataFrame]:
        text = col("text")
        duplicates = ExactDuplicates(
            docs.select(
                col("doc_id").alias("id"),
                _digest(text).alias("digest"),
                greatest(length(utf8(text)) / _TEXT_BYTES_PER_LOAD, lit(1)).alias(
                    "load"
                ),
                map_texts(text, self.signatures, "binary", _TEXT_BATCH_BYTES).alias(
                    "signature"
                ),
            )
        )
        tiled = assign_tiles(self._band_entries(duplicates.nodes), self._block_load)
        candidates = tiled.join(
            duplicates.nodes.select("node", "digest", "n_copies", "signature").hint(
                "merge"
            ),
            "node",
        )
        survivors, metrics = materialize_and_measure(
            map_tiles(candidates, self._prune, candidates.schema.toDDL())
        )
        texts = docs.select(_digest(text).alias("digest"), utf8(text).alias("text"))
        matched_texts, _ = KeyBloomFilter(
            survivors, "digest", min(metrics["n_rows"], duplicates.n_nodes)
        ).split(texts)
        with_texts = survivors.join(
            matched_texts.dropDuplicates(["digest"]).hint("merge"), "digest"
        ).drop("digest")
        links = map_tiles(with_texts, self._verify, LINK_SUMMARY_SCHEMA)
        return duplicates, duplicates.classes(links)

    def _band_entries(self, nodes: DataFrame) -> DataFrame:
        """Return each node's LSH bucket in every band. The band index is ``bucket % n_bands``."""
        band = col("band")
        key = shiftrightunsigned(
            xxhash64(substring("signature", band * BAND_VALUES + 1, BAND_VALUES)), 2
        )
        bands = nodes.withColumn(
            "band", explode(sequence(lit(0), lit(self.n_bands - 1)))
        )
        return bands.select(
            (key - key % self.n_bands + band).alias("bucket"), "node", "load"
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles, and each text's start offset followed by the final end offset."""
        words = tokenize_lowercase(texts)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64
        )
        sizes = np.diff(words.bounds)
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded = np.insert(
            vocab_hashes[words.codes], words.bounds[1:].repeat(self.n_words), 0
        )
        hashes = np.zeros(len(padded) - self.n_words + 1, np.uint64)
        for offset in range(self.n_words):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += padded[offset : offset + len(hashes)]
        counts = np.maximum(sizes - self.n_words + 1, 1)
        text_ids, indices = enumerate_runs(counts)
        return splitmix64(
            hashes[sizes_to_offsets(sizes + self.n_words)[text_ids] + indices]
        ), sizes_to_offsets(counts)

    def _promising_pairs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs in these tiles that survive all pruning rounds, each only in its first matching band."""
        values = flat_bytes(batch["signature"])[0].reshape(len(batch), self.n_values)
        rounds = np.ascontiguousarray(
            values.reshape(len(batch), -1, VALUES_PER_ROUND).swapaxes(0, 1)
        )
        banded = values[:, : self.n_bands * BAND_VALUES].reshape(
            len(batch), self.n_bands, BAND_VALUES
        )
        band_keys = banded @ 256 ** np.arange(BAND_VALUES)
        band_index = batch["bucket"].to_numpy() % self.n_bands
        for left, right in iter_tile_pairs(batch):
            keep_mask = (band_keys[left] == band_keys[right]).argmax(
                axis=1
            ) == band_index[left]
            matches = np.zeros(len(left), np.int64)
            for round_values, min_matches in zip(rounds, self._needed, strict=True):
                left, right = left[keep_mask], right[keep_mask]
                matches = matches[keep_mask] + (
                    round_values[left] == round_values[right]
                ).sum(axis=1)
                keep_mask = matches >= min_matches
            yield left[keep_mask], right[keep_mask]

    def _prune(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Keep the rows that belong to a surviving pair. Recomputing the pairs later is cheaper than shuffling them."""
        keep_mask = np.zeros(len(batch), bool)
        for left, right in self._promising_pairs(batch):
            keep_mask[left] = keep_mask[right] = True
        yield batch.filter(keep_mask)

    def _verify(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bounds = get_tile_bounds(batch)
        tile_memory = (
            np.add.reduceat(pc.binary_length(batch["text"]).to_numpy(), bounds[:-1])
            + np.diff(bounds) ** 2
        )
        for tile_slice in slice_by_size(tile_memory, _TEXT_BATCH_BYTES):
            yield self._exact_links(
                batch[bounds[tile_slice.start] : bounds[tile_slice.stop]]
            )

    def _exact_links(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, bounds = self._shingles(batch["text"])
        left, right = map(np.concatenate, zip(*self._promising_pairs(batch)))
        is_linked = np.zeros(len(left), bool)
        for start, end in pairwise(get_tile_bounds(batch)):
            pairs = slice(*np.searchsorted(left, [start, end]))
            similarity = _pairwise_jaccard(
                shingles[bounds[start] : bounds[end]], np.diff(bounds[start : end + 1])
            )
            is_linked[pairs] = (
                similarity[left[pairs] - start, right[pairs] - start] >= self.threshold
            )
        return summarize_links(batch, left[is_linked], right[is_linked])
