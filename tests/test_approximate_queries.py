"""Tests for approximate and model-based queries, validated against exact results and held-out labels."""

import numpy as np
import pandas as pd
import pytest

from termspace.queries import corpus, corpus_sql, dumps, streams, streams_sql
from termspace.queries.common_sql import RAW_WORD_PATTERN
from tests.support import assert_close, covers_queries, collect_sorted_rows, run_sql


@covers_queries(dumps.approx_vocabulary_size)
def test_approx_vocabulary_size(outcome, folder):
    words_sql = f"SELECT file_name, unnest(list_append(regexp_extract_all(line, {RAW_WORD_PATTERN}), NULL)) AS word FROM dump_lines"
    select_list = "coalesce(file_name, '') AS name, count(word) AS n_words, count(DISTINCT word) AS n_distinct"
    exact = run_sql(
        folder,
        f"SELECT {select_list} FROM ({words_sql}) GROUP BY ROLLUP (file_name) ORDER BY 1",
    ).to_pandas()
    result = outcome.toPandas().sort_values("file_name", ignore_index=True)
    assert result.file_name.equals(exact.name) and result.n_words.equals(exact.n_words)
    assert result.is_total.equals(exact.name == "")
    assert (
        (result.n_distinct - exact.n_distinct).abs() <= 0.03 * exact.n_distinct
    ).all()


@covers_queries(corpus.approx_frequent_terms)
def test_approx_frequent_terms(outcome, folder):
    exact = (
        run_sql(folder, corpus_sql.TOKEN_FILES_TO_TERM_COUNTS)
        .to_pandas()
        .set_index("term")
        .n
    )
    result = outcome.toPandas().set_index("term")
    total = exact.sum()
    assert set(result.n_tokens) == {total}
    assert (
        set(exact.index[exact >= 0.001 * total])
        <= set(result.index)
        <= set(exact.index[exact >= 0.0005 * total])
    )
    assert (result.n_estimate - exact[result.index]).abs().max() <= 0.0005 * total


def test_sketches_handle_empty_tables(spark, empty_folder):
    assert collect_sorted_rows(dumps.approx_vocabulary_size(spark, empty_folder)) == [
        (True, "", 0, 0)
    ]
    assert collect_sorted_rows(corpus.approx_frequent_terms(spark, empty_folder)) == []


def assert_clusters_converged(result, vectors):
    """Assert that clustering converged and return the ratio of within-cluster to total sum of squares."""
    assert result.index.equals(vectors.index)
    assert result.cluster.isna().equals(
        vectors[0].isna()
    ) and result.distance.isna().equals(vectors[0].isna())
    vectors = vectors.dropna()
    result = result.dropna()
    assert set(result.cluster) == set(range(12))
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - vectors.groupby(result.cluster).mean().to_numpy(),
        axis=2,
    )
    assert_close(
        result.distance, distances[np.arange(len(result)), result.cluster.astype(int)]
    )
    assert np.mean(distances.argmin(axis=1) == result.cluster) >= 0.99
    return np.sum(result.distance**2) / np.sum(
        (vectors - vectors.mean()).to_numpy() ** 2
    )


@covers_queries(streams.stream_dictionary_growth)
def test_stream_dictionary_growth(outcome, folder):
    stored_term_ids = (
        run_sql(folder, "FROM term_dictionary").to_pandas().set_index("term").term_no
    )
    line_counts = (
        run_sql(folder, streams_sql.STREAM_TERM_STATISTICS)
        .to_pandas()
        .set_index("term")
        .df
    )
    result = outcome.toPandas().set_index("term")
    assert sorted(result.index) == sorted({*stored_term_ids.index, *line_counts.index})
    assert sorted(result.term_no) == list(range(len(result)))
    assert result.term_no[~result.is_new].to_dict() == stored_term_ids.to_dict()
    assert result.n_lines[result.n_lines != 0].to_dict() == line_counts.to_dict()
