"""Near-duplicate vector detection using cross-polytope LSH that adapts to the data distribution.

Each vector is assigned to its top few buckets in each table, and vectors that share a bucket are compared exactly.
Real embeddings are not uniform on the sphere and would cause bucket skew, which is mitigated in two ways:

* Vectors with a common directional bias are mean-centered before hashing, which spreads them out. This also widens
  the angle between near duplicates, so vectors closer to the centroid are indexed in more tables.
* Vectors still in skewed buckets, such as those of a large cluster, are rehashed with more rotations per bucket and
  more tables for as long as that lowers the cost. A pair is compared at the deepest level that indexes both vectors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    get,
    least,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from termspace.functions.arrays import is_finite, squared_l2_norm
from termspace.linalg.kernels import sum_rows_by_key
from termspace.llm.buffers import slice_by_size
from termspace.llm.copies import LINK_SUMMARY_SCHEMA, ExactDuplicates, summarize_links
from termspace.llm.cross_polytope import CrossPolytopeTables
from termspace.llm.tiles import (
    TARGET_BLOCK_LOAD,
    find_skewed_buckets,
    assign_tiles,
    map_tiles,
    iter_filtered_pairs,
    get_partner_ranges,
)
from termspace.runtime.batches import list_bounds, map_batches, to_matrix, to_vectors
from termspace.runtime.lookup import Lookup
from termspace.runtime.workspace import materialize, materialize_and_measure

_VALUES_PER_BATCH = 1 << 18
# Centroids are smoothed with this many zero vectors, and ignored if their norm is then below the minimum.
_BLANK_VECTORS = 256
_MIN_CENTROID_NORM = 0.25
# Vectors are binned into rings by distance from their centroid. This is the ratio between successive ring radii.
_RING_RATIO = 0.9
_MIN_CENTROID_DISTANCE = 0.2
_EXTRA_HASHES_PER_LEVEL = 2


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a vector matrix per dimension, scaled by powers of two so that squares cannot overflow."""
    dims = pc.list_value_length(batch["vector"]).to_numpy()
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        vectors = to_matrix(batch["vector"].take(rows), dim).astype(np.float64)
        yield rows, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_centroids(nodes: DataFrame, max_norm: float) -> Lookup:
    """Compute the ``centre`` of each directionally biased ``scope``: its mean unit vector, clipped to ``max_norm``."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _group_by_dimension(batch):
                with_counts = np.column_stack(
                    [np.ones(len(rows)), _normalize_rows(vectors)]
                )
                scopes, sums = sum_rows_by_key(
                    batch["scope"].to_numpy()[rows], with_counts
                )
                yield pa.record_batch(
                    {"scope": scopes, "n": sums[:, 0], "sum": to_vectors(sums[:, 1:])}
                )

    sums = nodes.select("scope", "vector").mapInArrow(
        compute_partial_sums, "scope bigint, n double, sum array<double>"
    )
    by_axis = sums.select("scope", "n", posexplode("sum").alias("axis", "sum")).groupBy(
        "scope", "axis"
    )
    axis_means = by_axis.agg(
        (F.sum("sum") / (F.sum("n") + _BLANK_VECTORS)).alias("value")
    )
    means = axis_means.groupBy("scope").agg(
        sort_array(collect_list(struct("axis", "value"))).value.alias("mean")
    )
    norm = col("length")
    with_norms = means.withColumn("length", sqrt(squared_l2_norm(col("mean"))))
    centroid = transform("mean", lambda value: value * least(lit(1.0), max_norm / norm))
    biased_scopes = with_norms.filter(least(norm, lit(max_norm)) >= _MIN_CENTROID_NORM)
    return Lookup(biased_scopes.select("scope", centroid.alias("centre")), "scope")


def _assign_buckets(
    by_ring: list[CrossPolytopeTables], batch: pa.RecordBatch
) -> list[pa.Array]:
    """Return each vector's ring and its bucket keys in that ring's hash tables."""
    rings = np.zeros(len(batch), np.int32)
    row_indices = []
    buckets = []
    for rows, vectors in _group_by_dimension(batch):
        centroids = batch["centre"].take(rows)
        residuals = _normalize_rows(vectors)
        residuals[centroids.is_valid().to_numpy(zero_copy_only=False)] -= to_matrix(
            centroids.drop_null(), vectors.shape[1]
        )
        log_distances = np.log(np.linalg.norm(residuals, axis=1)) / math.log(
            _RING_RATIO
        )
        rings[rows] = np.ceil(log_distances.round(6)).clip(0, len(by_ring) - 1)
        for ring in np.unique(rings[rows]):
            members = np.flatnonzero(rings[rows] == ring)
            for chunk in slice_by_size(
                np.full(len(members), vectors.shape[1]), _VALUES_PER_BATCH
            ):
                row_indices.append(rows[members[chunk]])
                buckets.append(
                    to_vectors(by_ring[ring].buckets(residuals[members[chunk]]))
                )
    bucket_lists = pa.concat_arrays(buckets).take(
        np.argsort(np.concatenate(row_indices))
    )
    bounds = list_bounds(bucket_lists)
    scoped_buckets = bucket_lists.flatten().to_numpy() ^ batch[
        "scope"
    ].to_numpy().repeat(np.diff(bounds))
    return [rings, pa.ListArray.from_arrays(bounds, scoped_buckets)]


def _buckets_by_table(bucket_lists: pa.Array, n_probes: int) -> np.ndarray:
    """Reshape bucket keys to (row, table, probe), padding a row's unused tables with a key unique to that row."""
    sizes = np.diff(list_bounds(bucket_lists))
    buckets = np.arange(len(bucket_lists))[:, None].repeat(sizes.max(), axis=1)
    buckets[np.arange(sizes.max()) < sizes[:, None]] = bucket_lists.flatten().to_numpy()
    return buckets.reshape(len(bucket_lists), -1, n_probes)


def _first_shared_bucket(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each pair's smallest shared bucket in its first colliding table. Inputs are (pair, table, probe)."""
    is_shared = (left[:, :, :, None] == right[:, :, None, :]).any(axis=3)
    first_table = np.arange(len(left)), is_shared.any(axis=2).argmax(axis=1)
    return np.where(
        is_shared[first_table], left[first_table], np.iinfo(np.int64).max
    ).min(axis=1)


def _iter_candidate_pairs(
    tile_rows: pa.RecordBatch, vectors: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield same-scope pairs that pass a conservative float32 cosine prefilter, unless both rows have ``is_guest``."""
    unit_f32 = _normalize_rows(vectors).astype(np.float32)
    scope = tile_rows["scope"].to_numpy()
    min_cosine = threshold - (vectors.shape[1] + 4) * np.finfo(np.float32).eps
    is_guest = tile_rows["is_guest"].to_numpy(zero_copy_only=False)
    for left, right in iter_filtered_pairs(
        *get_partner_ranges(tile_rows),
        lambda i, j: unit_f32[i] @ unit_f32[j].T >= min_cosine,
    ):
        is_candidate = ~(is_guest[left] & is_guest[right]) & (
            scope[left] == scope[right]
        )
        yield left[is_candidate], right[is_candidate]


def _verify(
    threshold: float, n_probes: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs and yield link summaries. Each pair is counted once, in its first shared bucket."""
    for rows, vectors in _group_by_dimension(batch):
        tile_rows = batch.take(rows)
        squared_norms = np.vecdot(vectors, vectors)
        current_bucket = tile_rows["bucket"].to_numpy()
        buckets = _buckets_by_table(tile_rows["buckets"], n_probes)
        current_table = (
            (buckets == current_bucket[:, None, None]).any(axis=2).argmax(axis=1)
        )
        primary_buckets = np.ascontiguousarray(buckets[:, :-1, 0].T)
        for left, right in _iter_candidate_pairs(tile_rows, vectors, threshold):
            # Most pairs that collided in an earlier table did so on their first probe, which is cheap to check.
            for table_idx, bucket in enumerate(primary_buckets):
                is_new = (bucket[left] != bucket[right]) | (
                    current_table[left] <= table_idx
                )
                left, right = left[is_new], right[is_new]
            for chunk in slice_by_size(
                np.full(len(left), vectors.shape[1] + buckets[0].size),
                _VALUES_PER_BATCH,
            ):
                src, dst = left[chunk], right[chunk]
                cosines = np.vecdot(vectors[src], vectors[dst]) / np.sqrt(
                    squared_norms[src] * squared_norms[dst]
                )
                is_match = (cosines >= threshold) & (
                    _first_shared_bucket(buckets[src], buckets[dst])
                    == current_bucket[src]
                )
                yield summarize_links(tile_rows, src[is_match], dst[is_match])


def _entries(bucketed: DataFrame) -> DataFrame:
    return bucketed.select(
        "node", "is_guest", explode("buckets").alias("bucket"), lit(1).alias("load")
    )


def _count_extra_replicas(bucketed: DataFrame, skewed_buckets: Lookup) -> DataFrame:
    """For each ``node`` in a skewed bucket, count the tile replicas it needs beyond one per bucket (``extra_seats``)."""
    skewed_entries = skewed_buckets.join(_entries(bucketed), reread=True)
    return (
        skewed_entries.groupBy("node")
        .agg(F.sum(col("n_blocks") - 1).alias("extra_seats"))
        .hint("merge")
    )


@dataclass(frozen=True)
class AdaptiveIndex:
    """Multi-level LSH index over ``n_vectors`` that co-locates pairs whose cosine may reach ``threshold``."""

    n_vectors: int
    threshold: float = 0.98
    miss: float = 1e-7
    n_probes: int = 4
    seed: int = 0
    block_load: int = TARGET_BLOCK_LOAD
    level: int = 0

    def seats(self, nodes: DataFrame) -> list[DataFrame]:
        """Assign ``node, scope, vector`` rows to tiles, returning one DataFrame per level with their ``buckets``."""
        with_centroids = _compute_centroids(nodes, 1 - self._least_distance).join(
            nodes, "left", reread=True
        )
        return self._seats(self._file(with_centroids))

    @property
    def _reach(self) -> float:
        """Euclidean distance between two unit vectors at the cosine threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def _least_distance(self) -> float:
        """Minimum distance from a centroid to the unit sphere, so near duplicates span at most 30 degrees around it."""
        return min(1.0, max(2 * self._reach, _MIN_CENTROID_DISTANCE))

    @cached_property
    def _tables_by_ring(self) -> list[CrossPolytopeTables]:
        """Hash tables for each ring.

        The sine of a pair's angle is at most ``_reach`` divided by either vector's distance from the centroid, so the
        outer ring's tables suffice for a pair that spans two rings.
        """
        distances = _RING_RATIO ** np.arange(
            math.ceil(math.log(self._least_distance, _RING_RATIO)) + 1
        )
        cosines = (
            np.sqrt(1 - (self._reach / distances) ** 2)
            if len(distances) > 1
            else [self.threshold]
        )
        lsh_params = (
            self.miss,
            self.n_probes,
            self.seed,
            self.level * _EXTRA_HASHES_PER_LEVEL,
        )
        return [
            CrossPolytopeTables.sized_for(self.n_vectors, cosine, *lsh_params)
            for cosine in cosines
        ]

    def _file(self, with_centroids: DataFrame) -> DataFrame:
        bucketed = map_batches(
            with_centroids,
            partial(_assign_buckets, self._tables_by_ring),
            "ring int, buckets array<bigint>",
        )
        return materialize(bucketed.withColumn("is_guest", lit(False)))

    def _seats(self, bucketed: DataFrame) -> list[DataFrame]:
        """Assign tiles at this level and any deeper ones.

        Vectors promoted to the next level also stay here, flagged ``is_guest``, to be compared with unpromoted ones.
        """
        skewed_buckets = find_skewed_buckets(_entries(bucketed), self.block_load)
        next_index = replace(self, level=self.level + 1)
        deeper_levels = []
        if skewed_buckets.n_rows and (
            promoted := next_index._better_off(
                bucketed.join(_count_extra_replicas(bucketed, skewed_buckets), "node")
            )
        ):
            promoted_flags = promoted.select("node", lit(True).alias("is_guest")).hint(
                "merge"
            )
            bucketed = materialize(
                bucketed.drop("is_guest")
                .join(promoted_flags, "node", "left")
                .fillna({"is_guest": False})
            )
            skewed_buckets = None
            deeper_levels = next_index._seats(promoted)
        tile_rows = assign_tiles(_entries(bucketed), self.block_load, skewed_buckets)
        return [
            tile_rows.join(bucketed.drop("centre", "ring").hint("merge"), "node"),
            *deeper_levels,
        ]

    def _better_off(self, skewed_nodes: DataFrame) -> DataFrame | None:
        """Rehash at this level and return the vectors that need fewer replicas than their previous ``extra_seats``.

        Return None if there are none. Nearly identical vectors cause skew at every level, so they are not promoted.
        """
        n_buckets = get(
            lit([tables.n_tables * tables.n_probes for tables in self._tables_by_ring]),
            col("ring"),
        )
        rehashed = self._file(
            skewed_nodes.withColumnRenamed("extra_seats", "saving").filter(
                n_buckets < col("saving")
            )
        )
        with_costs = rehashed.join(
            _count_extra_replicas(
                rehashed, find_skewed_buckets(_entries(rehashed), self.block_load)
            ),
            "node",
            "left",
        )
        improved = with_costs.filter(
            n_buckets + zeroifnull("extra_seats") < col("saving")
        )
        promoted, metrics = materialize_and_measure(
            improved.drop("extra_seats", "saving")
        )
        return promoted if metrics["n_rows"] else None


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, is_finite) & exists(vector, lambda value: value != 0)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    miss: float = 1e-7,
    n_probes: int = 4,
    seed: int = 0,
    block_load: int = TARGET_BLOCK_LOAD,
) -> DataFrame:
    """Link ``vec_id, embedding`` rows whose double-precision cosine similarity is at least ``threshold``.

    Only rows with the same dimension and the same non-null value in the ``within`` column are compared. There are no
    false positives. The false negative rate is about ``miss`` at the threshold, and lower for more similar pairs.

    Returns one row per input row, with ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id``
    (smallest id in the connected component) and ``kept`` (whether the row has that id). Vectors that are null, empty,
    all zero, or contain a null or non-finite value are never linked. Duplicate rows link to each other. Rows with a
    null id are linked as usual but never kept. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = col("embedding")
    group = col(within) if within else lit(0)
    digest = unhex(sha2(to_json(struct(group.alias("group"), vector)), 256))
    duplicates = ExactDuplicates(
        vectors.select(
            col("vec_id").alias("id"),
            when(group.isNotNull() & _is_finite_nonzero(vector), digest).alias(
                "digest"
            ),
            xxhash64(group, size(vector)).alias("scope"),
            vector.alias("vector"),
        )
    )
    index = AdaptiveIndex(
        duplicates.n_nodes, threshold, miss, n_probes, seed, block_load
    )
    levels = index.seats(duplicates.nodes.select("node", "n_copies", "scope", "vector"))
    verify = partial(_verify, threshold, n_probes)
    links = reduce(
        DataFrame.union,
        (map_tiles(tile_rows, verify, LINK_SUMMARY_SCHEMA) for tile_rows in levels),
    )
    members = duplicates.members(duplicates.classes(links)).toDF(
        "vec_id", "n_links", "component_id"
    )
    return members.withColumn(
        "kept", coalesce(col("vec_id") == col("component_id"), lit(False))
    )
