"""Tests for word vectors, model alignment and topic coherence, on inputs small enough to verify by hand."""

import numpy as np
import pytest

from termspace.linalg.alignment import align_vectors
from termspace.operators.coherence import get_top_term_indices, compute_topic_coherence
from tests.support import (
    assert_close,
    make_dense_rows_df,
    documents,
    collect_sorted_rows,
    collect_matrix,
    create_df,
)


def test_alignment_inverts_rotation_and_detects_changed_vector(spark, any_room):
    rng = np.random.default_rng(0)
    targets = rng.normal(size=(400, 4))
    vectors = (
        np.vstack([-targets[:1], targets[1:], np.ones(4)])
        @ np.linalg.qr(rng.normal(size=(4, 4))).Q
    )
    aligned = align_vectors(
        make_dense_rows_df(spark, vectors),
        4,
        make_dense_rows_df(spark, targets),
        4,
        "row_id",
    )
    assert_close(
        collect_matrix(aligned, "row_id")[1:], np.vstack([targets[1:], np.ones(4)])
    )
    *matched_similarities, unmatched_similarity = (
        similarity
        for _, similarity in collect_sorted_rows(aligned.select("row_id", "similarity"))
    )
    assert (
        matched_similarities == pytest.approx([-1] + [1] * 399)
        and unmatched_similarity is None
    )


def test_coherence_of_cooccurring_disjoint_and_independent_terms(spark):
    rows = [
        ([0, 1, 2, 5, 10**9], [1] * 5),
        ([0, 1, 2, 4], [1, 2, 3, 0]),
        ([0, 1, 4, 5], [1] * 4),
        ([0, 1], [1, 1]),
    ]
    counts_df = create_df(spark, rows, "indices array<bigint>, values array<bigint>")
    assert_close(
        compute_topic_coherence(
            counts_df, np.array([[0, 1], [2, 4], [2, 5], [2, 10**9], [3, 0]])
        ),
        [1, -1, 0, 0.5, -1],
    )
    assert get_top_term_indices(
        np.array([[0.5], [-0.7], [0.5 + 1e-12], [0]]), 3
    ).tolist() == [[1, 0, 2]]
