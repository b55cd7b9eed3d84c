"""Properties of the arithmetic that runs inside tasks."""

from itertools import combinations_with_replacement, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from termspace.linalg import kernels
from termspace.runtime.batches import pack_rows, to_matrix, to_vectors
from tests.support import assert_close, with_positive_diagonal

seeds = st.integers(0, 2**32)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(
    seeds,
    st.lists(st.sampled_from([0, 1, 2, 5, 3000]), max_size=12),
    st.integers(0, 40),
)
def test_weighted_sums(seed, lengths, width):
    random = np.random.default_rng(seed)
    bounds = np.cumsum([0, *lengths])
    matrix = random.random((9, width))
    picks = random.integers(9, size=bounds[-1])
    weights = random.random(bounds[-1])
    expected = np.reshape(
        [weights[a:b] @ matrix[picks[a:b]] for a, b in pairwise(bounds)],
        (len(lengths), width),
    )
    assert_close(
        kernels.weighted_segment_sums(matrix, picks, weights, bounds), expected
    )


@deterministic_settings
@given(st.lists(st.integers(0, 7), max_size=8))
def test_segment_products(lengths):
    bounds = np.cumsum([0, *lengths])
    found = [
        pair for piece in kernels.iter_segment_pairs(bounds) for pair in zip(*piece)
    ]
    assert found == [
        pair
        for a, b in pairwise(bounds)
        for pair in combinations_with_replacement(range(a, b), 2)
    ]


def test_a_long_segment_comes_in_bounded_pieces():
    sizes = [len(left) for left, _ in kernels.iter_segment_pairs(np.array([0, 5000]))]
    assert sum(sizes) == 5000 * 5001 // 2 and max(sizes) < sum(sizes) / 4


@deterministic_settings
@given(seeds, st.integers(1, 60), st.integers(1, 6), st.sampled_from([1, 1e-2, 1e-5]))
def test_triangular_is_accurate_however_close_the_columns(seed, height, width, spread):
    random = np.random.default_rng(seed)
    matrix = random.standard_normal((height, 1)) + spread * random.standard_normal(
        (height, width)
    )
    assert_close(kernels.triangular(matrix), with_positive_diagonal(matrix), 1e-12)


@deterministic_settings
@given(seeds, st.integers(1, 3000), st.integers(1, 12), st.sampled_from([1, 1e-4]))
def test_nearest_rows_are_exact_and_prefer_the_first_of_equals(seed, count, k, spread):
    random = np.random.default_rng(seed)
    points = (1 + spread * random.standard_normal((count, 8)))[
        random.integers(count, size=count + 5)
    ]
    asking, candidates = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [5]
    )
    rows, found, scores = map(
        np.concatenate, zip(*kernels.find_nearest_neighbours(asking, candidates, k))
    )
    cosines = asking @ candidates.T
    assert list(found) == list(
        np.argsort(-cosines.round(9), kind="stable")[:, :k].ravel()
    )
    assert_close(scores, cosines[rows, found], 1e-14)


def test_noise_does_not_decide_between_equal_scores():
    scores = np.array([0.5, 0.5 + 1e-13, 0.5 + 1e-8, 0.1])
    assert list(kernels.top_k_mask(np.array([0, 0, 0, 1]), scores, 2)) == [2, 0, 3]


def test_normal_values_depend_on_key_and_seed_alone():
    keys = np.array([0, -5, 2**62, 3])
    drawn = kernels.standard_normal(keys, 7, seed=1)
    assert (kernels.standard_normal(keys[::-1], 7, seed=1) == drawn[::-1]).all()
    assert not np.isin(kernels.standard_normal(keys, 7, seed=2), drawn).any()


@deterministic_settings
@given(st.integers(0, 6), st.integers(0, 4), st.integers(0, 6))
def test_slices_of_arrow_columns_read_back(height, width, start):
    matrix = np.arange(height * width, dtype=float).reshape(width, height).T
    assert_close(to_matrix(to_vectors(matrix)[start:], width), matrix[start:])
    assert_close(to_matrix(pack_rows(matrix)[start:], width), matrix[start:])
