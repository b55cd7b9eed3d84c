"""Tests for related documents, nearest neighbours, clustering and classification on skewed or degenerate groups."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from termspace.operators.classification import train_and_evaluate
from termspace.operators.packed_bags import IdfSteps, pack_bags, compute_prefix_sizes
from termspace.operators.related import (
    build_candidate_tiles,
    build_sketch_prefix_index,
    find_related_documents,
)
from termspace.operators.weights import TfIdf
from termspace.runtime.batches import map_groups
from tests.support import (
    assert_close,
    make_dense_rows_df,
    documents,
    collect_sorted_rows,
    create_df,
)


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def vectors(spark, matrix):
    return make_dense_rows_df(spark, matrix).withColumnRenamed("row_id", "doc_id")


def exact_neighbours(unit_vectors, k, threshold=-2.0, first_id=0):
    cosines = (unit_vectors @ unit_vectors.T - 5 * np.eye(len(unit_vectors))).round(9)
    return [
        (doc + first_id, rank, neighbour + first_id)
        for doc, top_k in enumerate(np.argsort(-cosines, kind="stable")[:, :k])
        for rank, neighbour in enumerate(top_k, 1)
        if cosines[doc, neighbour] >= threshold
    ]


@pytest.mark.parametrize("pairs_per_row", [0, 32])
@pytest.mark.parametrize(
    "n_terms, block_size, threshold", [(12, 8, 0.7), (150, 1024, 0.3)]
)
def test_related_documents_match_brute_force_with_skewed_terms(
    spark, monkeypatch, n_terms, block_size, threshold, pairs_per_row
):
    monkeypatch.setattr("termspace.operators.related._PAIRS_PER_ROW", pairs_per_row)
    counts = np.random.default_rng(0).poisson(
        1.5 / np.arange(1, n_terms + 1) ** 0.8, (500, n_terms)
    )
    counts = counts[counts.any(axis=1)][:, counts.any(axis=0)]
    docs = documents(
        spark,
        [np.repeat(np.arange(len(row)), row).astype(str).tolist() for row in counts],
    )
    weights = normalize_rows(
        counts * np.log(len(counts) / np.count_nonzero(counts, axis=0))
    )
    related_df = find_related_documents(TfIdf.fit(docs), 3, threshold, block_size).drop(
        "score"
    )
    assert collect_sorted_rows(related_df) == exact_neighbours(
        weights, 3, threshold, first_id=1
    )


def test_shuffled_row_count_scales_linearly_with_document_count(spark, monkeypatch):
    shuffled_row_counts = []

    def counting_map_groups(df, *args):
        shuffled_row_counts[-1] += df.count()
        return map_groups(df, *args)

    monkeypatch.setattr("termspace.operators.related.map_groups", counting_map_groups)
    for n_docs in (300, 1200):
        shuffled_row_counts.append(0)
        counts = np.random.default_rng(0).poisson(0.5, (n_docs, 24))
        docs = documents(
            spark,
            [np.repeat(np.arange(24), row).astype(str).tolist() for row in counts],
        )
        weights = normalize_rows(
            counts * np.log(n_docs / np.count_nonzero(counts, axis=0))
        )
        related_df = find_related_documents(
            TfIdf.fit(docs), 3, 0.7, block_size=64
        ).drop("score")
        assert collect_sorted_rows(related_df) == exact_neighbours(
            weights, 3, 0.7, first_id=1
        )
    assert shuffled_row_counts[1] < 4.4 * shuffled_row_counts[0]


def test_near_duplicates_in_skewed_group_break_ties_by_id(spark):
    counts = np.random.default_rng(0).poisson(0.3, (400, 14))
    counts[:200, 8:], counts[200:, 8:], counts[200:, 0] = 3, 0, 1
    docs = documents(
        spark, [np.repeat(np.arange(14), row).astype(str).tolist() for row in counts]
    )
    weights = normalize_rows(counts * np.log(400 / np.count_nonzero(counts, axis=0)))
    related_df = find_related_documents(TfIdf.fit(docs), 3, 0.7, block_size=32).drop(
        "score"
    )
    assert collect_sorted_rows(related_df) == exact_neighbours(
        weights, 3, 0.7, first_id=1
    )


def test_bag_packing_is_lossless():
    batch = pa.record_batch(
        {
            "indices": [[5], [], [0, 128, 1 << 40], [127]],
            "counts": [[1], [], [1, 70_000, 2], [128]],
        }
    )
    packed = pa.record_batch(
        {"bag": pack_bags(batch)[0], "norm": [1.0, 0.0, 2.0, 4.0]}
    )[1:]
    columns, values, offsets = IdfSteps(
        np.array([0, 128]), np.array([1.0, 3.0])
    ).unpack(packed)
    assert (columns.tolist(), offsets.tolist()) == (
        [0, 128, 1 << 40, 127],
        [0, 0, 3, 4],
    )
    assert values.tolist() == [0.5, 105_000, 3, 32]
    assert compute_prefix_sizes(packed["bag"]).tolist() == [2, 7, 14, 3]


def test_prefix_index_splits_hot_key_by_second_term(spark):
    rows = [(doc_id, [doc_id % 50, 99], [0.8, 0.6]) for doc_id in range(1000)]
    index_df = build_sketch_prefix_index(
        create_df(
            spark, rows, "doc_id bigint, indices array<bigint>, values array<double>"
        ),
        0.7,
    )
    assert index_df.groupBy("heading").count().agg(F.max("count")).first()[0] == 20


def test_sketches_prune_candidates_with_low_overlap(spark):
    rows = [(doc_id, [min(doc_id, 28), 99], [0.8, 0.6]) for doc_id in range(30)]
    vectors_df = create_df(
        spark, rows, "doc_id bigint, indices array<bigint>, values array<double>"
    )
    candidates = build_candidate_tiles(vectors_df, 0.7, block_size=8)
    assert collect_sorted_rows(candidates.select("doc_id", "length")) == [
        (28, 1),
        (28, 2),
        (29, 1),
        (29, 2),
    ]


def test_document_with_only_zero_idf_terms_has_no_matches(spark):
    docs = documents(spark, [["a"], ["a"], ["a", "b"], ["b", "a", "a"]])
    assert collect_sorted_rows(
        find_related_documents(TfIdf.fit(docs), 5, threshold=1)
    ) == [(3, 1, 4, 1), (4, 1, 3, 1)]


def test_exact_duplicates_skip_pairwise_comparison(spark):
    tokens = when(col("id") < 60_000, lit(["me", "too"])).otherwise(
        array(col("id").cast("string"))
    )
    docs = spark.range(90_000).select(col("id").alias("doc_id"), tokens.alias("tokens"))
    related_df = find_related_documents(TfIdf.fit(docs), 2, threshold=0.7)
    assert collect_sorted_rows(related_df.groupBy("other_id").count()) == [
        (0, 59_999),
        (1, 59_999),
        (2, 2),
    ]


def test_holdout_labels_do_not_leak_into_training(spark):
    points = np.tile(np.eye(3), (100, 1)) + np.random.default_rng(0).normal(
        0, 0.1, (300, 3)
    )
    docs = vectors(spark, points).withColumn(
        "label", (col("doc_id") % 3).cast("string")
    )
    baseline = train_and_evaluate(docs, 3, "label")
    holdout_ids = [
        row.doc_id for row in baseline.predictions.filter("role = 'holdout'").collect()
    ]
    corrupted_label = when(col("doc_id").isin(holdout_ids), "other").otherwise(
        col("label")
    )
    corrupted = train_and_evaluate(
        docs.withColumn("label", corrupted_label), 3, "label"
    )
    assert (baseline.accuracy, corrupted.accuracy) == (1, 0)
    assert_close(corrupted.classifier.weights, baseline.classifier.weights)
