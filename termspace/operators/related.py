"""Exact nearest neighbours by TF-IDF cosine similarity, using prefix filtering (Bayardo, Ma and Srikant, 2007).

Take two unit vectors with terms ordered from common to rare. All their shared terms lie at or before the rarest
shared one, so their cosine is bounded by the norm of either vector's prefix up to that term. A document is therefore
indexed only under the terms where its prefix norm reaches the threshold, which are its rarest few, and is compared
only with documents in the same term bucket. Common terms contribute to every score without creating large buckets.

Each document is shuffled in packed form once per indexed term, and each bucket is searched within one task, so
shuffle size scales with the corpus rather than with the number of comparisons. Candidate pairs are prefiltered with
compact sketches: the norms of each vector within groups of terms. The dot product of two sketches is an upper bound
on the cosine, so only the few pairs whose bound reaches the threshold are scored.

Buckets too large for one task extend the same bound: unless the term alone reaches the threshold, a match must share
a second term, so their documents are indexed by term pairs instead. These buckets are split into tiles and
prefiltered by sketch, and vectors are joined in only for the remaining candidates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    col,
    count,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from termspace.functions.arrays import squared_l2_norm
from termspace.functions.scores import SCORE_SCALE
from termspace.linalg.kernels import (
    top_k_mask,
    find_top_k_candidates,
    iter_segment_pairs,
)
from termspace.operators.copies import MATCHES, Copies, matches_in
from termspace.operators.packed_bags import (
    IdfSteps,
    SparseRows,
    pack_bags,
    compute_prefix_sizes,
)
from termspace.operators.weights import TfIdf
from termspace.runtime.batches import (
    list_bounds,
    map_batches,
    map_groups,
    pack_rows,
    run_bounds,
    to_matrix,
)
from termspace.runtime.lookup import Lookup
from termspace.runtime.workspace import materialize

TILE_KEYS = ["heading", "low_block", "high_block"]

# A term found in at least one in this many of a tile's documents is cheaper to multiply as a dense column.
_DENSE_SHARE = 32
# Indexing by term pairs adds rows, so it is used only where each added row saves at least this many comparisons.
_PAIRS_PER_ROW = 32
_SKETCH_BYTES = 128
_QUANTIZATION_LEVELS = 255
# Memory footprint of one document's sketch within a task, measured in sparse vector entries.
_SKETCH_ENTRIES = 32
# A bucket is searched in a single task if its entry count does not exceed the number of scores in this many tiles.
_TILES_PER_HOT_BUCKET = 8
# Upper bound on the rounding error of a float32 sketch dot product or a cumulative sum of squares.
_TOLERANCE = 2e-5

# Parallel arrays of row indices within a batch, their neighbours' row indices, and the scores.
type _Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_related_documents(
    corpus: TfIdf, k: int, threshold: float, block_size: int = 1024
) -> DataFrame:
    """Return up to ``k`` neighbours per document with cosine >= ``threshold``, as ``doc_id, place, other_id, score``.

    Each bucket is split into blocks of about ``block_size`` documents. A task scores one pair of blocks (a tile) at a
    time, limits its entries to the size of a few tiles' score matrices, and emits only each document's top matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    min_score = threshold - 0.5 / SCORE_SCALE
    dictionary = corpus.dictionary(common_first=True).rows
    idfs = IdfSteps.of(dictionary)
    copies = Copies(_pack_shared_term_vectors(corpus, dictionary), ["bag", "norm"], k)

    postings = build_bag_prefix_index(copies.originals, idfs, min_score)
    bucket_sizes = postings.groupBy("term_id").agg(
        F.sum(col("length") + _SKETCH_ENTRIES).alias("size")
    )
    oversized = Lookup(
        bucket_sizes.filter(
            col("size") > _TILES_PER_HOT_BUCKET * block_size**2
        ).select("term_id"),
        "term_id",
    )
    single_task_postings = oversized.join(postings, "left_anti", reread=True).drop(
        "length"
    )
    search_fn = partial(
        _search_hot_buckets, idfs=idfs, k=k + 1, least=min_score, block_size=block_size
    )
    matches = map_groups(
        single_task_postings, ["term_id"], ["doc_id"], search_fn, MATCHES
    )
    if oversized.n_rows:
        vectors = idfs.rows(copies.originals)
        candidates = build_candidate_tiles(
            vectors, min_score, block_size, oversized
        ).join(vectors.hint("merge"), "doc_id")
        prefixes = candidates.withColumns(
            {name: F.slice(name, 1, col("length")) for name in ("indices", "values")}
        )
        score_fn = partial(_score_tiles, k=k + 1, least=min_score)
        matches = matches.unionByName(
            map_groups(prefixes, TILE_KEYS, ["block", "doc_id"], score_fn, MATCHES)
        )
    duplicates = idfs.rows(copies.originals.filter(size("ids") > 1))
    self_scores = duplicates.select(
        "doc_id", "fingerprint", "ids", squared_l2_norm(col("values")).alias("score")
    )
    duplicate_matches = self_scores.filter(col("score") >= min_score).withColumn(
        "scores", array_repeat("score", size("ids"))
    )
    return copies.neighbours(matches.unionByName(duplicate_matches.drop("score")))


def _pack_shared_term_vectors(corpus: TfIdf, dictionary: DataFrame) -> DataFrame:
    """Pack unit vectors with common terms first, dropping the terms that occur in only one document.

    Those terms contribute to no cosine, and dropping them turns texts that differ only by a unique number into exact
    duplicates.
    """
    n_shared = dictionary.filter(col("df") > 1).count()
    vectors = corpus.rows(dictionary).withColumn(
        "norm", sqrt(squared_l2_norm(col("values")))
    )
    shared_indices = F.filter("indices", lambda index: index < n_shared)
    with_length = vectors.withColumn(
        "length", when(col("norm") > 0, size(shared_indices)).otherwise(0)
    )
    truncated_cols = (
        F.slice(name, 1, col("length")).alias(name) for name in ("indices", "counts")
    )
    return map_batches(
        with_length.select("doc_id", "norm", *truncated_cols),
        pack_bags,
        "bag binary",
        drops=["indices", "counts"],
    )


def build_bag_prefix_index(docs: DataFrame, idfs: IdfSteps, least: float) -> DataFrame:
    """Return one row per document and indexed ``term_id``, with the ``bag`` and ``length`` of its prefix to that term."""

    def compute_prefixes(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = idfs.unpack(batch)
        cumulative_squares = np.concatenate([[0], np.cumsum(rows.values**2)])
        row_starts = rows.bounds[rows.owners()]
        indexed = np.flatnonzero(
            cumulative_squares[1:] - cumulative_squares[row_starts]
            >= least**2 - _TOLERANCE
        )
        fields = [
            rows.columns[indexed],
            indexed + 1 - row_starts[indexed],
            compute_prefix_sizes(batch["bag"])[indexed].astype(np.int32),
        ]
        structs = pa.StructArray.from_arrays(fields, ["term_id", "length", "n_bytes"])
        return [
            pa.ListArray.from_arrays(np.searchsorted(indexed, rows.bounds), structs)
        ]

    with_prefixes = map_batches(
        docs,
        compute_prefixes,
        "cuts array<struct<term_id: bigint, length: bigint, n_bytes: int>>",
    )
    postings = with_prefixes.select(*docs.columns, inline("cuts"))
    return postings.withColumn("bag", col("bag").substr(lit(1), col("n_bytes"))).drop(
        "n_bytes"
    )


def _search_hot_buckets(
    batch: pa.RecordBatch,
    crowds: np.ndarray,
    idfs: IdfSteps,
    k: int,
    least: float,
    block_size: int,
) -> list[pa.RecordBatch]:
    """Find each document's top ``k`` matches in each bucket. ``crowds`` holds the bucket boundaries in the batch."""
    search = _HotBucketSearch(idfs.unpack(batch), k, least, block_size)
    matches = []
    n_buffered = 0
    for start, end in pairwise(crowds):
        for chunk in search.matches(start, end) if end - start > 1 else ():
            matches.append(chunk)
            n_buffered += len(chunk[0])
            if n_buffered > 2 * k * len(batch):
                matches = [_select_top_k(matches, k)]
                n_buffered = 0
    return matches_in(batch, matches and [_select_top_k(matches, k)])


def _select_top_k(matches: list[_Found], k: int) -> _Found:
    rows, neighbours, scores = map(np.concatenate, zip(*matches))
    order = np.lexsort((neighbours, rows))
    top_k = order[top_k_mask(rows[order], scores[order], k)]
    return rows[top_k], neighbours[top_k], scores[top_k]


class _HotBucketSearch:
    """Similarity search within buckets, each of which is a contiguous range of a batch's rows."""

    def __init__(self, rows: SparseRows, k: int, least: float, block_size: int):
        self._rows = rows
        self._k = k
        self._least = least
        self._block_size = block_size
        self._lengths = np.diff(rows.bounds)
        self._n_cols = rows.columns.max() + 1
        row_indices = rows.owners()
        self._norms = np.sqrt(np.bincount(row_indices, rows.values**2))
        self._cells = row_indices * self._n_cols + rows.columns

    def matches(self, start: int, end: int) -> Iterator[_Found]:
        """Yield a superset of each row's top ``k`` matches.

        Blocks are ordered by descending norm so that block pairs that cannot reach the threshold are skipped.
        """
        by_norm = start + np.argsort(-self._norms[start:end])
        cutoff = self._least - _TOLERANCE
        blocks = [
            np.sort(by_norm[i : i + self._block_size])
            for i in range(0, len(by_norm), self._block_size)
        ]
        max_norms = self._norms[by_norm[:: self._block_size]]
        sketches = [
            _compute_group_norms(self._rows.take(block)).astype(np.float32)
            for block in blocks
        ]
        for low, low_block in enumerate(blocks):
            for high in range(
                low, np.count_nonzero(max_norms[low] * max_norms >= cutoff)
            ):
                is_candidate = sketches[low] @ sketches[high].T >= cutoff
                rows, neighbours = np.divmod(
                    np.flatnonzero(is_candidate), is_candidate.shape[1]
                )
                if low == high:
                    rows, neighbours = (
                        rows[rows < neighbours],
                        neighbours[rows < neighbours],
                    )
                if len(rows):
                    yield from self._scored(
                        low_block[rows],
                        blocks[high][neighbours],
                        low_block,
                        blocks[high],
                    )

    def _scored(
        self,
        rows: np.ndarray,
        neighbours: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> Iterator[_Found]:
        """Yield the matches among two blocks' candidate pairs. With many pairs, scoring the whole tile is cheaper."""
        is_shorter = self._lengths[rows] <= self._lengths[neighbours]
        shorter = np.where(is_shorter, rows, neighbours)
        longer = np.where(is_shorter, neighbours, rows)
        if self._lengths[shorter].sum() > self._block_size**2:
            tile_rows, split = (
                (low, 0) if low is high else (np.concatenate([low, high]), len(low))
            )
            for query_rows, match_rows, scores in _find_tile_matches(
                self._rows.take(tile_rows), split, self._k, self._least
            ):
                yield tile_rows[query_rows], tile_rows[match_rows], scores
            return
        entries = self._rows.take(shorter)
        probe_keys = (longer * self._n_cols).repeat(
            np.diff(entries.bounds)
        ) + entries.columns
        positions = np.searchsorted(self._cells, probe_keys).clip(
            max=len(self._cells) - 1
        )
        products = (
            entries.values
            * self._rows.values[positions]
            * (self._cells[positions] == probe_keys)
        )
        scores = np.add.reduceat(products, entries.bounds[:-1])
        is_match = scores >= self._least
        if is_match.any():
            yield rows[is_match], neighbours[is_match], scores[is_match]
            yield neighbours[is_match], rows[is_match], scores[is_match]


def _count_prefix_entries(values: Column, squared_norm_limit: Column) -> Column:
    """Return the length of the longest prefix of ``values`` whose sum of squares is below ``squared_norm_limit``."""

    def accumulate(acc: Column, value: Column) -> Column:
        total = acc["squares"] + value * value
        return struct(
            total.alias("squares"),
            (acc["n"] + (total < squared_norm_limit).cast("int")).alias("n"),
        )

    return aggregate(
        values, struct(lit(0.0).alias("squares"), lit(0).alias("n")), accumulate
    )["n"]


def _to_sparse_rows(batch: pa.RecordBatch) -> SparseRows:
    columns = batch["indices"].flatten().to_numpy()
    values = batch["values"].flatten().to_numpy()
    return SparseRows(columns, values, list_bounds(batch["indices"]))


def _compute_group_norms(rows: SparseRows) -> np.ndarray:
    """Return each vector's L2 norm within each term group. Terms are grouped by id modulo ``_SKETCH_BYTES``."""
    bins = rows.owners() * _SKETCH_BYTES + rows.columns % _SKETCH_BYTES
    squared_norms = np.bincount(
        bins, rows.values**2, (len(rows.bounds) - 1) * _SKETCH_BYTES
    )
    return np.sqrt(squared_norms).reshape(-1, _SKETCH_BYTES)


def _build_sketches(batch: pa.RecordBatch) -> list[pa.Array]:
    """Quantize each vector's group norms to one byte each, rounding up."""
    return [
        pack_rows(
            np.ceil(
                _compute_group_norms(_to_sparse_rows(batch)).clip(max=1)
                * _QUANTIZATION_LEVELS
            ),
            np.uint8,
        )
    ]


def build_sketch_prefix_index(
    vectors: DataFrame, least: float, terms: Lookup | None = None
) -> DataFrame:
    """Return one row per ``doc_id`` and bucket key (``heading``), with its ``sketch`` and prefix ``length``.

    If ``terms`` is given, documents are indexed only under those terms.
    """
    indices, values, length, first = map(col, ["indices", "values", "length", "first"])
    min_squared_norm = lit(least**2 - 1e-12)
    lengths = F.slice(
        sequence(lit(0), size(indices)),
        _count_prefix_entries(values, min_squared_norm) + 2,
        size(indices),
    )
    # The squared norm that the prefix up to the next rarest shared term must still contribute.
    residual = min_squared_norm - element_at(values, length) ** 2
    with_sketches = map_batches(
        vectors.select("doc_id", indices, values), _build_sketches, "sketch binary"
    )
    prefixes = with_sketches.withColumn("length", explode(lengths)).withColumn(
        "term_id", element_at(indices, length)
    )
    prefixes = terms.join(prefixes, "left_semi", reread=True) if terms else prefixes
    prefixes = prefixes.withColumn("first", _count_prefix_entries(values, residual))
    # A term that reaches the threshold on its own is also paired with itself.
    second_terms = F.slice(
        indices,
        first + 1,
        greatest(length - first - (residual > 0).cast("int"), lit(0)),
    )
    by_term = materialize(
        prefixes.select(
            "doc_id", "sketch", length, "term_id", second_terms.alias("seconds")
        )
    )

    n_pairs = count("*") * (count("*") - 1.0) / 2
    use_term_pairs = n_pairs > _PAIRS_PER_ROW * F.sum(size("seconds"))
    shared_terms = (
        by_term.groupBy("term_id")
        .agg(when(n_pairs > 0, use_term_pairs).alias("is_crowded"))
        .dropna()
    )
    second_term = explode(
        when(col("is_crowded"), col("seconds")).otherwise(array("term_id"))
    )
    postings = (
        Lookup(shared_terms, "term_id")
        .join(by_term, reread=True)
        .withColumn("second", second_term)
    )
    return postings.select(
        "doc_id", "sketch", xxhash64("term_id", "second").alias("heading"), length
    )


def build_candidate_tiles(
    vectors: DataFrame, least: float, block_size: int, terms: Lookup | None = None
) -> DataFrame:
    """Assign documents to tiles, keeping those whose sketch could match another document in the same tile."""
    postings = build_sketch_prefix_index(vectors, least, terms)
    bucket_sizes = postings.groupBy("heading").count().filter(col("count") > 1)
    block_counts = Lookup(
        bucket_sizes.select("heading", ceil(col("count") / block_size).alias("blocks")),
        "heading",
    )
    block = pmod(xxhash64("doc_id"), col("blocks"))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    tile_cols = {
        "low_block": F.least(block, "partner"),
        "high_block": greatest(block, "partner"),
        "block": block,
    }
    replicated = block_counts.join(postings, reread=True).withColumn(
        "partner", explode(all_blocks)
    )
    tiled = replicated.withColumns(tile_cols).drop("blocks", "partner")
    prefilter_fn = partial(_prefilter_tiles, least=least)
    return map_groups(
        tiled,
        TILE_KEYS,
        ["block", "doc_id"],
        prefilter_fn,
        tiled.drop("sketch").schema.toDDL(),
    )


def _prefilter_tiles(
    batch: pa.RecordBatch, tiles: np.ndarray, least: float
) -> list[pa.RecordBatch]:
    """Drop rows whose sketch rules out any match in their tile.

    Dot products of byte sketches are exact in float32, so rounding causes no false negatives.
    """
    sketches = to_matrix(batch["sketch"], _SKETCH_BYTES, np.uint8).astype(np.float32)
    blocks = batch["block"].to_numpy()
    keep_mask = np.zeros(len(batch), bool)
    for start, end in pairwise(tiles):
        split = start + np.searchsorted(blocks[start:end], blocks[end - 1])
        low = slice(start, split if split > start else end)
        high = slice(split, end)
        is_candidate = sketches[low] @ sketches[high].T >= int(
            least * _QUANTIZATION_LEVELS**2
        )
        if low == high:
            np.fill_diagonal(is_candidate, False)
        keep_mask[low], keep_mask[high] = is_candidate.any(axis=1), is_candidate.any(
            axis=0
        )
    return [batch.drop_columns("sketch").filter(keep_mask)]


def _score_tiles(
    batch: pa.RecordBatch, tiles: np.ndarray, k: int, least: float
) -> list[pa.RecordBatch]:
    """Find each document's top ``k`` matches in each tile. A tile pairs a block with another block or with itself."""
    rows = _to_sparse_rows(batch)
    blocks = batch["block"].to_numpy()
    matches = []
    for start, end in pairwise(tiles):
        split = np.searchsorted(blocks[start:end], blocks[end - 1])
        for query_rows, match_rows, scores in _find_tile_matches(
            rows.take(np.arange(start, end)), split, k, least
        ):
            matches.append((start + query_rows, start + match_rows, scores))
    return matches_in(batch, matches)


def _find_tile_matches(
    tile: SparseRows, split: int, k: int, least: float
) -> Iterator[_Found]:
    """Yield each row's top ``k`` matches on the other side of ``split``, or among all other rows if ``split`` is 0."""

    def select_top_matches(
        scores: np.ndarray, row_offset: int, column_offset: int
    ) -> _Found:
        rows, neighbours = find_top_k_candidates(scores, k, 2 / SCORE_SCALE, least)
        is_top_k = top_k_mask(rows, scores[rows, neighbours], k)
        return (
            row_offset + rows[is_top_k],
            column_offset + neighbours[is_top_k],
            scores[rows[is_top_k], neighbours[is_top_k]],
        )

    scores = _compute_cosines(tile.columns, tile.values, np.diff(tile.bounds), split)
    if not split:
        np.fill_diagonal(scores, 0)
    if scores.max() >= least:
        if split:
            yield select_top_matches(scores.T, split, 0)
        yield select_top_matches(scores, 0, split)


def _compute_cosines(
    columns: np.ndarray, values: np.ndarray, lengths: np.ndarray, split: int
) -> np.ndarray:
    """Return the dot products of sparse rows ``[:split]`` with rows ``[split:]``, or of all pairs if ``split`` is 0."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    _, terms, doc_freqs = np.unique(columns, return_inverse=True, return_counts=True)
    is_common_term = doc_freqs >= max(2, len(lengths) // _DENSE_SHARE)
    is_dense = is_common_term[terms]
    dense = np.zeros((len(lengths), np.count_nonzero(is_common_term)))
    dense[rows[is_dense], np.cumsum(is_common_term)[terms[is_dense]] - 1] = values[
        is_dense
    ]
    scores = dense[: split or None] @ dense[split:].T

    rare_entries = np.flatnonzero(~is_dense & (doc_freqs[terms] > 1))
    if len(rare_entries):
        rare_entries = rare_entries[np.argsort(terms[rare_entries])]
        rare_rows = rows[rare_entries]
        weights = values[rare_entries]
        for left, right in iter_segment_pairs(run_bounds(terms[rare_entries])):
            products = weights[left] * weights[right]
            for row, neighbour in (
                (rare_rows[left], rare_rows[right]),
                (rare_rows[right], rare_rows[left]),
            ):
                in_bounds = (row < len(scores)) & (neighbour >= split)
                np.add.at(
                    scores.ravel(),
                    (row * scores.shape[1] + neighbour - split)[in_bounds],
                    products[in_bounds],
                )
    return scores
