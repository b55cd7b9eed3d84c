import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termspace.llm import queries
from termspace.llm.anchors import find_anchor_runs
from termspace.llm.repeats import remove_repeats
from termspace.llm.suffix_arrays import build_suffix_array
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_binary_array,
    documents,
    prose,
    perturb_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, run_sql


def assert_valid_suffix_array(data):
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )


def test_suffix_array_on_all_short_strings():
    for length in range(8):
        for symbols in product([0, 1, 255], repeat=length):
            assert_valid_suffix_array(bytes(symbols))


@given(st.lists(st.tuples(st.text("abc", max_size=5), st.integers(1, 9)), max_size=12))
def test_suffix_array_on_repetitive_strings(runs):
    assert_valid_suffix_array(
        "".join(pattern * n_repeats for pattern, n_repeats in runs).encode() * 2
    )


@pytest.mark.parametrize("n_choices", [1, 7, 30])
def test_anchor_runs_cover_each_window_once_and_equal_windows_share_anchor(n_choices):
    texts = to_binary_array(
        [prose(1, 9000), "ab" * 2000, prose(1, 9000)[31:], "x" * 40, "xyz" * 14 + "x"]
    )
    data = texts.to_pylist()
    anchor_by_window = {}
    positions = []
    for text_idx, start, n_windows, anchor, may_repeat in zip(
        *find_anchor_runs(texts, 40, n_choices)
    ):
        windows = [
            data[text_idx][offset : offset + 40]
            for offset in range(start, start + n_windows)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == n_windows
        positions += [(text_idx, start + offset) for offset in range(n_windows)]
    assert positions == [
        (text_idx, offset)
        for text_idx in range(len(data))
        for offset in range(len(data[text_idx]) - 39)
    ]


def brute_force_remove_repeats(texts, window_size=200):
    """Yield the removed spans and remaining bytes of each text, computed by counting every sliding window."""
    texts = [(text or "").encode() for text in texts]
    windows_per_text = [
        [
            text[offset : offset + window_size]
            for offset in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    counts = Counter(window for windows in windows_per_text for window in windows)
    for text, windows in zip(texts, windows_per_text):
        removed_mask = np.zeros(len(text), bool)
        for offset in (
            offset for offset, window in enumerate(windows) if counts[window] > 1
        ):
            removed_mask[offset : offset + window_size] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield list(map(tuple, spans.tolist())), np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_brute_force(docs, texts, window_size=200, **kwargs):
    actual = remove_repeats(docs, window_size, **kwargs).orderBy("doc_id").collect()
    assert [(row.removed, row.kept) for row in actual] == list(
        brute_force_remove_repeats(texts, window_size)
    )
    return actual


def test_removes_only_repeated_spans(spark, any_room):
    passage = prose(1, 70)
    boundary_text = prose(2, 99)
    long_text = prose(3, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"<{boundary_text[:199]}>",
            f"[{boundary_text[:199]}]",
            f"<{boundary_text[300:500]}>",
            f"[{boundary_text[300:500]}]",
        ),
        *(
            f"{prose(seed, seed % 30)} {passage} {prose(-seed, seed % 7)}"
            for seed in range(10, 50)
        ),
        *(perturb_text(prose(4, 300), seed, 3) for seed in range(5)),
        *[prose(5)] * 3,
        *["short copy"] * 2,
        f"{prose(6)} and {prose(7)} and {prose(6)}",
        *("ab" * 101, "cd" * 100 + "c", "y" * 201, "z" * 200, prose(8, 9) * 30),
        *(f"é{prose(9)}é", f"©{prose(9)}è"),
        *(prose(60)[:150], prose(60)[150:300], prose(60)[:300]),
        *(prose(61)[:200], prose(62)[:200], prose(61)[:200] + prose(62)[:200]),
        *(long_text, long_text[60_000:61_000]),
    ]
    actual = assert_matches_brute_force(
        with_conflicting_columns(documents(spark, texts)), texts
    )
    assert [row.text for row in actual] == texts
    assert all(list(row[5:-2]) == CONFLICTING_COLUMNS for row in actual)


def test_results_are_exact_when_shards_exceed_suffix_array_limit(spark, cramped):
    texts = [
        f"{prose(seed, 5)} {prose(0, 35)} {prose(seed + 999, 5)} {prose(1, 20)} {seed}"
        for seed in range(2, 150)
    ]
    assert_matches_brute_force(documents(spark, texts), texts, shard_bytes=1000)


@pytest.mark.parametrize("length", [2, 13])
def test_random_texts_over_binary_alphabet_match_brute_force(spark, length):
    texts = ["".join(random.Random(seed).choices("ab", k=seed)) for seed in range(90)]
    assert_matches_brute_force(documents(spark, texts), texts, length)


def test_repeat_removal_query_matches_brute_force(spark, data_dir):
    docs = run_sql(
        data_dir / "sf0.001", "SELECT doc_id, text FROM documents ORDER BY 1"
    ).to_pydict()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            *docs.values(), brute_force_remove_repeats(docs["text"])
        )
    ]
    assert (
        collect_sorted_rows(queries.repeat_removal(spark, str(data_dir / "sf0.001")))
        == expected
    )
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
