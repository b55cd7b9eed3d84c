import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    when,
)

from termspace.llm import queries, queries_sql
from termspace.llm.components import connected_components
from termspace.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from termspace.llm.embedding_dedup import AdaptiveIndex, find_near_duplicate_vectors
from termspace.llm.jaccard import JaccardJoin
from termspace.llm.key_filter import KeyBloomFilter
from termspace.llm.tiles import TILE_KEYS, assign_tiles, map_tiles, iter_tile_pairs
from termspace.runtime.batches import to_vectors
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_binary_array,
    documents,
    compute_degrees_and_components,
    prose,
    perturb_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import (
    assert_close,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    create_df,
)


def count_candidate_pairs(tiled_df):
    batch = (
        map_tiles(tiled_df, lambda tiles: [tiles], tiled_df.schema.toDDL())
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    nodes = batch["node"].to_numpy()
    return Counter(
        tuple(sorted(pair))
        for left, right in iter_tile_pairs(batch)
        for pair in zip(nodes[left], nodes[right])
    )


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark, cramped):
    entries = [(1, node, 1) for node in range(90)] + [(2, 0, 1), (2, 7, 1), (3, 5, 1)]
    tiled_df = assign_tiles(
        create_df(spark, entries, "bucket bigint, node bigint, load int"), block_load=10
    )
    assert tiled_df.groupBy(*TILE_KEYS).count().agg(F.max("count")).first()[0] <= 35
    assert tiled_df.filter("bucket = 3").isEmpty()
    assert count_candidate_pairs(tiled_df) == Counter(
        [*combinations(range(90), 2), (0, 7)]
    )


def test_probe_entries_pair_with_all_indexed_entries_but_few_other_probes(spark):
    entries = [(1, node, 1, node >= 15) for node in range(200)] + [
        (2, node, 1, True) for node in range(200, 400)
    ]
    schema = "bucket bigint, node bigint, load int, is_guest boolean"
    tiled_df = assign_tiles(create_df(spark, entries, schema), block_load=10)
    pair_counts = count_candidate_pairs(tiled_df)
    assert all(
        pair_counts[indexed_node, other] == 1
        for indexed_node in range(15)
        for other in range(indexed_node + 1, 200)
    )
    assert pair_counts.total() < 4500 and tiled_df.filter("bucket = 2").isEmpty()


@pytest.mark.parametrize("n_keys, most_false", [(0, 0), (1500, 0.01), (15_000, 0.5)])
def test_single_page_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, cramped, n_keys, most_false
):
    matched_df, unmatched_df = KeyBloomFilter(spark.range(n_keys), "id", n_keys).split(
        spark.range(n_keys + 10_000)
    )
    matched_ids = {row.id for row in matched_df.collect()}
    assert (
        matched_ids >= set(range(n_keys))
        and len(matched_ids) - n_keys <= most_false * 10_000
    )
    assert sorted([*matched_ids, *(row.id for row in unmatched_df.collect())]) == list(
        range(n_keys + 10_000)
    )


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(500, n) for n in range(100, 400)]
        + [(-1, -2), (-2, -1)]
    )
    labels_df = connected_components(
        create_df(spark, edges, "node bigint, other bigint")
    )
    components = (
        labels_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        [-2, -1],
        list(range(41)),
        [*range(100, 400), 500],
    ]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


@pytest.fixture(scope="module")
def texts_with_copies():
    base = prose(1)
    long_text = prose(2, 30_000)
    words = prose(3, 54).split()
    chain = [prose(4, 60)]
    for step in range(6):
        chain.append(perturb_text(chain[-1], step))
    return [
        *(perturb_text(base, seed, 1 + seed % 3) for seed in range(70)),
        *[base] * 60,
        base.upper().replace(" ", "\n "),
        *(f"{prose(5, 30)} {prose(seed, 12)}" for seed in range(10, 40)),
        *chain,
        *(" ".join(words[:length]) for length in (54, 44, 43)),
        long_text,
        perturb_text(long_text, 0, 50),
        long_text[: len(long_text) // 2] + prose(6, 15_000),
        *EDGE_CASE_TEXTS * 2,
    ]


@pytest.fixture(scope="module")
def expected_classes(texts_with_copies):
    """Return input rows and their brute-force clusters, covering null IDs, a duplicate row and an ID with two texts."""
    rows = [(1000 - i, text) for i, text in enumerate(texts_with_copies)]
    rows += [
        (None, prose(1)),
        (None, prose(77)),
        rows[3],
        (5, prose(78)),
        (5, perturb_text(prose(78), 1)),
    ]
    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = [
        5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))
        for a in shingle_sets
        for b in shingle_sets
    ]
    return rows, compute_degrees_and_components(
        [doc_id for doc_id, _ in rows], adjacency
    )


@pytest.mark.parametrize("block_load", [256, 8])
def test_jaccard_join_matches_brute_force(spark, cramped, expected_classes, block_load):
    rows, expected = expected_classes
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )
    assert (
        collect_sorted_rows(JaccardJoin(block_load=block_load).classes(docs))
        == expected
    )


def test_deduplicate_keeps_one_complete_row_per_cluster(spark, expected_classes):
    rows, expected = expected_classes
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in actual) == Counter(
        {class_id for *_, class_id in expected}
    )
    assert all(
        row[:2] in rows and list(row[2:]) == CONFLICTING_COLUMNS for row in actual
    )


def test_signatures_estimate_jaccard_similarity():
    pairs = [
        (prose(seed, 200), perturb_text(prose(seed, 200), seed, 8))
        for seed in range(60)
    ]
    signatures = (
        JaccardJoin()
        .signatures(to_binary_array(text for pair in pairs for text in pair))
        .to_pylist()
    )
    signature_matrix = np.array([list(signature) for signature in signatures])
    exact_jaccard = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    errors = (signature_matrix[0::2] == signature_matrix[1::2]).mean(
        axis=1
    ) - exact_jaccard
    assert abs(errors.mean()) < 0.015
    assert errors.std() < 0.045


def test_pruning_drops_dissimilar_pairs_early_and_keeps_pairs_at_threshold():
    join = JaccardJoin()

    def pruning_probability(similarity, n):
        return sum(
            math.comb(n, m) * similarity**m * (1 - similarity) ** (n - m)
            for m in range(join.matches_needed(n))
        )

    assert pruning_probability(0.2, 32) > 0.95
    assert pruning_probability(0.55, join.n_values) > 0.99
    assert (
        sum(pruning_probability(0.8, n) for n in range(32, join.n_values + 1, 32))
        < 1e-6
    )


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert_close(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit.shape)
    orthogonal -= unit * np.vecdot(unit, orthogonal)[:, None]
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


@pytest.mark.parametrize(
    "n_vectors, width", [(1000, 64), (10**9, 64), (10**6, 5), (10**6, 300)]
)
def test_pairs_at_threshold_share_lsh_bucket_at_any_scale(n_vectors, width):
    rng = np.random.default_rng(1)
    tables = CrossPolytopeTables.sized_for(
        n_vectors, 0.98, miss=1e-7, n_probes=4, seed=0
    )
    vectors = rng.normal(size=(1500, width))
    buckets = tables.buckets(vectors)
    neighbor_buckets = tables.buckets(rotate_to_cosine(vectors, 0.98, rng))
    assert (buckets[:, :, None] == neighbor_buckets[:, None, :]).any(axis=(1, 2)).all()
    assert (buckets[1:, :, None] == buckets[:-1, None, :]).any(axis=(1, 2)).mean() < (
        0.02 if width > 5 else 0.3
    )


@pytest.fixture(scope="module")
def vector_rows():
    rng = np.random.default_rng(0)
    unrelated = rng.normal(size=(40, 64))
    centroid = rng.normal(size=(1, 64))
    chain = [rng.normal(size=(1, 64))]
    for _ in range(5):
        chain.append(rotate_to_cosine(chain[-1], 0.985, rng))
    boundary_cases = [
        rotate_to_cosine(unrelated[:20], 0.98001, rng),
        rotate_to_cosine(unrelated[20:], 0.97999, rng),
        -centroid,
        3 * centroid,
    ]
    dense_cluster = [
        centroid.repeat(70, axis=0),
        rotate_to_cosine(centroid.repeat(60, axis=0), 0.99, rng),
    ]
    base = centroid[0].tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        [None, *base[1:]],
        [math.nan, *base[1:]],
        [math.inf, *base[1:]],
        base[:63],
        [2.0],
    ]
    vectors = (
        np.vstack([unrelated, *boundary_cases, *dense_cluster, *chain]).tolist()
        + edge_cases * 2
    )
    other_label_rows = [(1, base, 2), (2, base, None), (3, base, None)]
    return [(900 - n, vector, 1) for n, vector in enumerate(vectors)] + other_label_rows


def test_near_duplicate_vectors_match_brute_force(spark, cramped, vector_rows):
    huge_vector = [value * 1e300 for value in vector_rows[0][1]]
    rows = [
        *vector_rows,
        vector_rows[0],
        (None, vector_rows[1][1], 1),
        (None, None, 1),
        (4, huge_vector, 1),
    ]

    def normalize(vector):
        values = np.array(vector or [0], float)
        if np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            return values / np.linalg.norm(values)
        return np.zeros(0)

    normalized = [(normalize(vector), label) for _, vector, label in rows]
    adjacency = [
        p is not None and p == q and len(a) == len(b) and a @ b >= 0.98
        for a, p in normalized
        for b, q in normalized
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, rows, "vec_id bigint, embedding array<double>, label int")
    )
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(vectors_df.repartition(3), block_load=16)
    )
    assert [row[:3] for row in actual] == compute_degrees_and_components(
        [row[0] for row in rows], adjacency
    )
    assert all(
        is_kept == (vec_id is not None and vec_id == component)
        for vec_id, _, component, is_kept in actual
    )


def make_clustered_vectors(n_vectors, n_clusters, mean_cosine, rng):
    """Generate random vectors with intra-cluster cosine near ``mean_cosine``. Cluster axes come in antipodal pairs."""
    axes = rng.normal(size=(n_clusters, 64))
    axes[1::2] = -axes[: n_clusters // 2 * 2 : 2]
    return rotate_to_cosine(
        axes[np.arange(n_vectors) % n_clusters], math.sqrt(mean_cosine), rng
    )


def candidate_pair_rates(spark, vectors, **index_kwargs):
    """Return the number of candidate pairs at each index level as a fraction of all possible pairs."""
    nodes = pa.table(
        {
            "node": range(len(vectors)),
            "scope": [0] * len(vectors),
            "vector": to_vectors(vectors),
        }
    )
    n_low = count_if(col("block") == col("low_block"))
    n_all = count("*")
    n_pairs = when(expr("low_block = high_block"), n_all * (n_all - 1) / 2).otherwise(
        n_low * (n_all - n_low)
    )
    levels = AdaptiveIndex(len(vectors), **index_kwargs).seats(
        spark.createDataFrame(nodes).repartition(8)
    )
    totals = [
        tiled_df.groupBy(*TILE_KEYS).agg(n_pairs.alias("n")).agg(F.sum("n")).first()[0]
        or 0
        for tiled_df in levels
    ]
    return [total / math.comb(len(vectors), 2) for total in totals]


def assert_planted_pairs_match_brute_force(spark, base_vectors, rng, **dedup_kwargs):
    planted = [
        rotate_to_cosine(base_vectors[:300], 0.98001, rng),
        rotate_to_cosine(base_vectors[300:600], 0.97999, rng),
    ]
    vectors = np.vstack([base_vectors, *planted])
    table = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": to_vectors(vectors),
            "label": [1] * len(vectors),
        }
    )
    actual = (
        find_near_duplicate_vectors(
            spark.createDataFrame(table).repartition(4), **dedup_kwargs
        )
        .toArrow()
        .sort_by("vec_id")
    )
    assert (
        actual["n_links"].to_pylist()
        == ((vectors @ vectors.T >= 0.98).sum(axis=1) - 1).tolist()
    )


def test_anisotropic_vectors_generate_few_candidate_pairs(spark):
    assert (
        sum(
            candidate_pair_rates(
                spark, make_clustered_vectors(40_000, 1, 0.7, np.random.default_rng(0))
            )
        )
        < 0.01
    )


@pytest.mark.parametrize("mean_cosine", [0.7, 0.9])
def test_anisotropic_near_duplicates_match_brute_force(spark, mean_cosine):
    rng = np.random.default_rng(1)
    clustered = make_clustered_vectors(2000, 1, mean_cosine, rng)
    outliers = [
        rotate_to_cosine(clustered[:50], cosine, rng) for cosine in (0.9, 0.5, -0.5)
    ]
    assert_planted_pairs_match_brute_force(
        spark, np.vstack([*outliers, clustered]), rng
    )


def test_oversized_buckets_are_rehashed_without_losing_matches(spark):
    rng = np.random.default_rng(2)
    vectors = make_clustered_vectors(4000, 2, 0.7, rng)
    (baseline_rate,), rehashed_rates = (
        candidate_pair_rates(spark, vectors, block_load=load) for load in (4000, 1)
    )
    assert len(rehashed_rates) > 1 and sum(rehashed_rates) < baseline_rate / 2
    assert_planted_pairs_match_brute_force(spark, vectors, rng, block_load=4)


def test_embedding_duplicates_report_matches_reference_sql(
    spark, tmp_path, vector_rows
):
    input_dir = write_tables(tmp_path, embeddings=vector_rows)
    assert_same_rows(
        queries.embedding_duplicates(spark, input_dir),
        run_sql(input_dir, queries_sql.EMBEDDING_DUPLICATES),
    )


def test_jaccard_report_matches_reference_sql(spark, folders):
    expected = run_sql(folders["sample"], queries_sql.JACCARD_CLASSES)
    assert pa.compute.max(expected["n_links"]).as_py() > 1
    assert_same_rows(queries.jaccard_classes(spark, folders["sample"]), expected)


def test_deduplicate_keeps_all_unrelated_documents(spark):
    assert (
        JaccardJoin()
        .deduplicate(documents(spark, [prose(seed) for seed in range(9)]))
        .count()
        == 9
    )
