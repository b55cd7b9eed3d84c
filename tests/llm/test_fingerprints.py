import base64
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from termspace.llm import fingerprints
from termspace.llm.fingerprints import (
    WINDOW_BYTES,
    compare_texts,
    compute_digests,
    entropy_levels,
    fingerprint,
    likeness,
    digest_similarity,
)
from termspace.llm.successors import with_next_text
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_binary_array,
    documents,
    prose,
    perturb_text,
    with_conflicting_columns,
)
from tests.support import create_df


def fingerprint_similarity(left, right):
    return digest_similarity(*compute_digests(to_binary_array([left, right])))


def test_rolling_entropy_matches_per_window_entropy():
    data = np.frombuffer(
        (prose(1) + "x" * 90 + "日本語").encode() + bytes(range(100)), np.uint8
    )
    byte_probs = [
        np.unique_counts(data[i : i + WINDOW_BYTES]).counts / WINDOW_BYTES
        for i in range(len(data) - WINDOW_BYTES + 1)
    ]
    np.testing.assert_allclose(
        entropy_levels(data) / 160,
        [-(p * np.log2(p)).sum() for p in byte_probs],
        atol=0.0064,
    )


@pytest.mark.parametrize("n_words", [3, 12, 200, 3000])
def test_bloom_filters_match_reference_feature_selection(n_words):
    data = prose(2, n_words).encode().ljust(WINDOW_BYTES, b"\0")
    ranks = fingerprints.entropy_ranks()[entropy_levels(np.frombuffer(data, np.uint8))]
    starts = range(1 - fingerprints.POPULARITY_WINDOW, len(ranks))
    popularity = Counter(
        max(i, 0) + ranks[max(i, 0) : i + fingerprints.POPULARITY_WINDOW].argmin()
        for i in starts
    )
    features = [
        data[i : i + WINDOW_BYTES].rstrip(b"\0").decode()
        for i in sorted(popularity)
        if popularity[i] >= 16
    ]
    feature_digests = np.vstack(compute_digests(to_binary_array(features)))
    expected = np.bitwise_or.reduceat(
        feature_digests,
        range(0, len(feature_digests), fingerprints.FEATURES_PER_FILTER),
    )
    assert np.array_equal(
        compute_digests(to_binary_array([prose(2, n_words)]))[0], expected
    )


def test_digest_depends_only_on_input_text():
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        *(prose(seed, seed) for seed in range(60)),
    ]
    batch_digests = compute_digests(to_binary_array(texts))
    assert all(
        np.array_equal(digest, compute_digests(to_binary_array([text]))[0])
        for text, digest in zip(texts, batch_digests)
    )
    assert len({digest.tobytes() for digest in batch_digests}) == len(
        {text or "" for text in texts}
    )


@pytest.mark.parametrize("n_words", [200, 40_000])
def test_similarity_tracks_text_overlap(n_words):
    text, other = prose(1, n_words), prose(2, n_words)
    half = len(text) // 2
    assert fingerprint_similarity(text, text) == 1
    assert fingerprint_similarity(text, perturb_text(text, 0, n_words // 200)) > 0.8
    assert 0.3 < fingerprint_similarity(text, text[:half] + other[:half]) < 0.65
    assert 0.2 < fingerprint_similarity(text, other[:half] + text[half:]) < 0.65
    assert fingerprint_similarity(text, other) == pytest.approx(
        fingerprint_similarity(other, text)
    )
    assert fingerprint_similarity(text, other) < 0.05
    assert fingerprint_similarity(text, "") == 0


def test_single_pass_comparison_matches_precomputed_fingerprints(spark, cramped):
    text = col("text")
    other = concat(text, lit(prose(9, 30)))
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS * 2, *map(prose, range(120))])
    )
    comparison_col = compare_texts(text, [other, text])
    fingerprints_df = docs.select(
        comparison_col, fingerprint(text).alias("a"), fingerprint(other).alias("b")
    )
    for comparison, left, right, score in fingerprints_df.withColumn(
        "score", likeness(col("a"), col("b"))
    ).collect():
        assert (comparison.fingerprints, comparison.likeness) == (
            [left, right, left],
            [score, 1.0],
        )
        assert 0 <= score <= 1
    assert (
        docs.select(likeness(fingerprint(text), lit(None).cast("string"))).first()[0]
        is None
    )
    assert (
        not documents(spark, [])
        .select(compare_texts(text, [other]), fingerprint(text))
        .collect()
    )


def reference_similarity(left, right):
    """Compute the similarity of two base64-encoded fingerprints by comparing their Bloom filters pairwise."""

    def decode_filters(encoded):
        data = base64.b64decode(encoded)
        return [
            int.from_bytes(data[start : start + 256])
            for start in range(0, len(data), 256)
        ]

    def score_pair(bloom, other):
        product = bloom.bit_count() * other.bit_count()
        noise_floor = product / 2048 + 2 * math.sqrt(product / 2048)
        return max((bloom & other).bit_count() - noise_floor, 0) / max(
            math.sqrt(product) - noise_floor, 1
        )

    def score_best_match(bloom, filters):
        return min(
            1,
            max(
                sum(score_pair(bloom, other) for other in filters[i : i + 2])
                for i in range(len(filters))
            ),
        )

    if left == right:
        return 1
    left_filters = decode_filters(left)
    right_filters = decode_filters(right)
    weighted_sum = sum(
        bloom.bit_count() * score_best_match(bloom, others)
        for filters, others in [
            (left_filters, right_filters),
            (right_filters, left_filters),
        ]
        for bloom in filters
    )
    return weighted_sum / sum(
        bloom.bit_count() for bloom in left_filters + right_filters
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 200])
def test_similarity_to_next_document_matches_reference(spark, n_rows):
    ids = [5, None, 2**63 - 1, 2**63 - 2, -7, 40, 40, *range(10, 3000, 10)]
    near_duplicates = [perturb_text(prose(i // 4, 300), i, i % 9) for i in range(170)]
    rows = list(
        zip(
            ids,
            [
                *near_duplicates,
                *EDGE_CASE_TEXTS * 2,
                prose(1, 9000),
                perturb_text(prose(1, 9000), 0, 200),
            ],
        )
    )[:n_rows]
    paired_df = with_next_text(
        with_conflicting_columns(create_df(spark, rows, "doc_id bigint, text string"))
    )
    actual = paired_df.withColumn(
        "compared", compare_texts(col("text"), [col("next_text")])
    ).collect()

    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    expected = [
        (*row, next_text)
        for row, (_, next_text) in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    assert Counter((row.doc_id, row.text, row.next_text) for row in actual) == Counter(
        expected
    )
    assert all(list(row[2:-2]) == CONFLICTING_COLUMNS for row in actual)
    assert all(
        row.compared.likeness
        == pytest.approx([reference_similarity(*row.compared.fingerprints)])
        for row in actual
    )
