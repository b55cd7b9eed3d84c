"""Tests that compare matrix factorization queries with NumPy results on the full matrix."""

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from termspace.linalg.qr import DependentColumnsError
from termspace.queries import counts, dumps, steps, streams, tall, updates
from termspace.queries.common_sql import CORPUS, DELIVERIES, DUMP_TERMS, RECORDS, TALL
from tests.support import (
    with_outlier_tables,
    assert_approximates_singular_values,
    assert_close,
    assert_valid_svd,
    assert_orthonormal,
    covers_queries,
    count_matrix,
    pivot,
    with_positive_diagonal,
    run_sql,
    singular_values,
    load_tall_matrix,
    load_wide_matrix,
)


@cache
def wide_spectrum(folder):
    return np.linalg.svd(load_wide_matrix(folder), compute_uv=False)


@cache
def count_svd(folder):
    """Return the SVD of the count matrix, deflating the first component as a dominant one would cost the rest half their significant digits."""
    matrix = count_matrix(folder).to_numpy()
    svd = np.linalg.svd(matrix, full_matrices=False)
    deflated_svd = np.linalg.svd(matrix @ svd.Vh[1:].T, full_matrices=False)
    svd.U[:, 1:], svd.S[1:], svd.Vh[1:] = (
        deflated_svd.U,
        deflated_svd.S,
        deflated_svd.Vh @ svd.Vh[1:],
    )
    return svd


def load_term_names(folder):
    return run_sql(folder, "SELECT term FROM term_dictionary ORDER BY term_no")[
        "term"
    ].to_numpy()


def factors(result_df, pivot_col="component"):
    return {
        name: pivot(entries, "id", pivot_col)
        for name, entries in result_df.toPandas().groupby("factor")
    }


def collect_by_component(result_df):
    return result_df.toPandas().sort_values("component", ignore_index=True)


def normalize_signs(v):
    return v * np.sign(v[np.abs(v).argmax(axis=0), np.arange(v.shape[1])])


@covers_queries(tall.merged_r_factor, streams.stream_r_factor)
def test_r_factor(outcome, folder):
    y = load_tall_matrix(folder)
    result = outcome.toPandas()
    assert len(result) == 210 and set(result.n_rows) == {len(y)}
    assert_close(pivot(result, "i", "j"), with_positive_diagonal(y))


@covers_queries(steps.merge_r)
def test_r_factor_merged_from_random_groups(outcome, folder):
    assert_close(
        pivot(outcome.toPandas(), "i", "j"),
        with_positive_diagonal(load_tall_matrix(folder)),
    )


@covers_queries(tall.block_r_factors)
def test_block_r_factors(outcome, folder):
    y = load_tall_matrix(folder).to_numpy()
    result = outcome.toPandas()
    assert (result.j >= result.i).all() and set(result.block_id) == set(
        np.arange(len(y)) // 500
    )
    for block_id, entries in result.groupby("block_id"):
        block = y[500 * block_id :][:500]
        r = pivot(entries, "i", "j").to_numpy()
        assert len(r) == min(20, len(block)) and (np.diag(r) >= 0).all()
        assert_close(r.T @ r, block.T @ block, 1e-8)


@covers_queries(tall.tall_skinny_qr)
def test_tall_skinny_qr(outcome, folder):
    y = load_tall_matrix(folder)
    result = outcome.toPandas()
    q = pivot(result, "row_id", "j", "q")
    assert (
        q.index.equals(y.index)
        and result.residual.max() <= 1e-12 * np.abs(y.to_numpy()).max()
    )
    assert_orthonormal(q)
    assert_close(q.to_numpy() @ with_positive_diagonal(y), y)


@covers_queries(tall.tall_matrix_svd)
def test_tall_matrix_svd(outcome, folder):
    y = load_tall_matrix(folder)
    svd_factors = factors(outcome)
    _, sigma, vt = np.linalg.svd(y, full_matrices=False)
    assert svd_factors["u"].index.equals(y.index)
    assert_close(svd_factors["s"].loc[0], sigma)
    assert_close(svd_factors["v"], normalize_signs(vt.T))
    assert_close(svd_factors["u"], y.to_numpy() @ normalize_signs(vt.T) / sigma)


@covers_queries(tall.least_squares_fit)
def test_least_squares_fit(outcome, folder):
    rows = run_sql(folder, f"WITH {TALL} FROM tall WHERE isfinite(outcome)").to_pandas()
    coefficients, sum_squared_errors, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(len(rows)), np.stack(rows.vec)]), rows.outcome
    )
    result = outcome.toPandas().sort_values("j")
    assert list(result.j) == list(range(-1, 20)) and set(result.n_rows) == {len(rows)}
    assert_close(result.coefficient, coefficients)
    assert_close(result.rmse.unique(), np.sqrt(sum_squared_errors / len(rows)))


@covers_queries(tall.embedding_principal_components)
def test_embedding_principal_components(outcome, folder):
    valid_filter = (
        "len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
    )
    x = np.stack(
        run_sql(folder, f"FROM embeddings WHERE {valid_filter} ORDER BY vec_id")
        .to_pandas()
        .embedding
    ).astype(float)
    centred = x - x.mean(axis=0)
    _, sigma, vt = np.linalg.svd(centred, full_matrices=False)
    result = outcome.toPandas()
    assert_close(
        pivot(result, "vec_id", "component", "score"),
        centred @ normalize_signs(vt[:10].T),
    )
    assert_close(
        result.groupby("component").variance_share.max(),
        sigma[:10] ** 2 / np.sum(centred**2),
    )


@covers_queries(tall.random_row_split)
def test_random_row_split(outcome, folder):
    row_ids = load_tall_matrix(folder).index
    result = outcome.toPandas().sort_values("row_id")
    assert list(result.row_id) == list(row_ids) and set(result.n_groups) == {
        len(row_ids) // 30
    }
    assert set(result.group_id) == set(range(len(row_ids) // 30))
    assert result.group_rows.equals(result.groupby("group_id").row_id.transform("size"))
    assert result.group_rows.max() <= 90 and (result.group_id.diff() == 0).mean() < 0.2


@covers_queries(counts.singular_spectrum)
def test_singular_spectrum(outcome, folder):
    sigma = count_svd(folder).S
    result = collect_by_component(outcome)
    truncated_sigma = sigma[sigma > 1e-5 * sigma[0]]
    assert_close(result.sigma, truncated_sigma, 1e-8)
    assert_close(result.energy, np.cumsum(truncated_sigma**2) / np.sum(sigma**2))


@with_outlier_tables
@covers_queries(streams.stream_truncated_svd)
def test_stream_truncated_svd(outcome, folder):
    result = collect_by_component(outcome)
    assert set(result.n_rows) == {len(count_svd(folder).U)}
    assert_close(result.sigma, count_svd(folder).S[:100])


@with_outlier_tables
@covers_queries(counts.lsa_topic_terms)
def test_lsa_topic_terms(outcome, folder):
    (_, sigma, vt), result = count_svd(folder), outcome.toPandas()
    result = result.sort_values(["component", "place"])
    top_indices = np.argsort(-np.abs(vt[:100]).round(9), axis=1, kind="stable")[:, :10]
    loadings = np.take_along_axis(vt[:100], top_indices, axis=1)
    assert list(result.term) == list(load_term_names(folder)[top_indices].ravel())
    assert_close(result.loading, (loadings * np.sign(loadings[:, :1])).ravel())
    assert_close(result.sigma, np.repeat(sigma[:100], 10))


@with_outlier_tables
@covers_queries(counts.lsa_related_terms)
def test_lsa_related_terms(outcome, folder):
    _, sigma, vt = count_svd(folder)
    vectors = vt[:100].T * sigma[:100]
    norms = np.linalg.norm(vectors, axis=1)
    valid_mask = norms > 1e-6 * sigma[0]
    terms = load_term_names(folder)[valid_mask]
    unit_vectors = vectors[valid_mask] / norms[valid_mask, None]
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(terms))
    neighbour_indices = np.argsort(-cosines.round(9), axis=1, kind="stable")[
        :, : min(5, len(terms) - 1)
    ]
    result = outcome.toPandas()
    result = result.assign(number=pd.Index(terms).get_indexer(result.term)).sort_values(
        ["number", "place"]
    )
    assert list(zip(result.number, result.place - 1)) == list(
        np.ndindex(neighbour_indices.shape)
    )
    assert list(result.other_term) == list(terms[neighbour_indices].ravel())
    assert_close(
        result.score, np.take_along_axis(cosines, neighbour_indices, axis=1).ravel()
    )


@with_outlier_tables
@covers_queries(counts.lsa_suggested_terms)
def test_lsa_suggested_terms(outcome, folder):
    a = count_matrix(folder)
    vt = count_svd(folder).Vh[:100]
    scores = np.where(
        a == 0,
        a.to_numpy() @ vt.T @ vt / np.linalg.norm(a, axis=1, keepdims=True).clip(1),
        0,
    )
    top_indices = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :5]
    rows, ranks = np.nonzero(
        np.take_along_axis(scores, top_indices, axis=1).round(9) > 0.001
    )
    result = outcome.toPandas().sort_values(["line_id", "place"])
    expected = zip(
        a.index[rows], ranks + 1, load_term_names(folder)[top_indices[rows, ranks]]
    )
    assert list(zip(result.line_id, result.place, result.term)) == list(expected)
    assert_close(result.score, scores[rows, top_indices[rows, ranks]])


@with_outlier_tables
@covers_queries(counts.lsa_row_residuals)
def test_lsa_row_residuals(outcome, folder):
    a = count_matrix(folder)
    vt = count_svd(folder).Vh[:100]
    norms = np.linalg.norm(a, axis=1)
    residuals = np.linalg.norm(a - a.to_numpy() @ vt.T @ vt, axis=1)
    result = outcome.toPandas().sort_values("line_id")
    assert list(result.line_id) == list(a.index)
    assert_close(result.norm, norms)
    assert_close(
        result.residual, np.where(residuals < 0.001 * norms, 0, residuals), 1e-8
    )


@covers_queries(counts.tf_file_to_svd)
def test_tf_file_to_svd(outcome, folder):
    result = outcome.toPandas()
    sigma = result.groupby("component").sigma.max().to_numpy()
    v = pivot(result, "term_no", "component", "loading")
    assert v.shape == (1000, 100)
    assert (
        np.linalg.norm(count_matrix(folder).to_numpy() @ v.to_numpy(), axis=0)
        >= sigma * (1 - 1e-9)
    ).all()
    assert_orthonormal(v)
    assert_approximates_singular_values(
        sigma, count_svd(folder).S, each=0.85, first=0.999
    )


@pytest.mark.parametrize(
    "query, width", [(dumps.xml_to_r_factor, 20), (dumps.xml_to_stored_r_factor, 1000)]
)
def test_xml_to_r_factor(outcome, folder, width):
    vocabulary_sql = f"SELECT *, row_number() OVER (ORDER BY df DESC, term) AS j FROM dump_terms QUALIFY j <= {width}"
    tfidf_sql = f"SELECT *, tf * idf AS value FROM dump_counts JOIN ({vocabulary_sql}) USING (term)"
    cells = run_sql(folder, f"WITH {DUMP_TERMS} {tfidf_sql}")
    cells = cells.to_pandas()
    result = outcome.toPandas()
    a = pivot(cells, "doc_no", "j").to_numpy()
    r = pivot(result, "i", "j").to_numpy()
    assert list(result.groupby("j").term.max()) == list(cells.groupby("j").term.max())
    assert len(result) == a.shape[1] * (a.shape[1] + 1) // 2 and (np.diag(r) >= 0).all()
    assert_close(r.T @ r, a.T @ a)


@covers_queries(dumps.xml_to_lsa_model)
def test_xml_to_lsa_model(outcome, folder):
    a = pivot(
        run_sql(folder, f"WITH {DUMP_TERMS} FROM dump_counts").to_pandas(),
        "doc_no",
        "term",
        "tf",
    )
    result = collect_by_component(outcome)
    assert len(result) == 100 and set(result.n_terms) == {a.shape[1]}
    assert set(result.n_docs) == {len(run_sql(folder, f"WITH {RECORDS} FROM records"))}
    assert_approximates_singular_values(
        result.sigma, singular_values(a), each=0.8, first=0.999
    )


@covers_queries(steps.randomized_svd)
def test_randomized_svd_without_power_iteration(outcome, folder):
    vocabulary_sql = (
        "SELECT term, row_number() OVER (ORDER BY n DESC, term) AS j FROM corpus_terms"
    )
    cells = run_sql(
        folder, f"WITH {CORPUS} FROM corpus_counts JOIN ({vocabulary_sql}) USING (term)"
    ).to_pandas()
    doc_ids = run_sql(folder, "SELECT doc_id FROM doc_tokens ORDER BY 1")[
        "doc_id"
    ].to_numpy()
    a = pivot(cells, "doc_id", "j", "tf").reindex(doc_ids, fill_value=0)
    svd_factors = factors(outcome)
    sigma = svd_factors["s"].loc[0].to_numpy()
    assert len(sigma) == 100
    assert_valid_svd(a, svd_factors["u"], sigma, svd_factors["v"])
    assert_approximates_singular_values(sigma, singular_values(a), each=0.5, first=0.95)


@covers_queries(updates.append_documents_to_svd)
def test_append_documents_to_svd(outcome, folder):
    with_clause = f"WITH {CORPUS}, {DELIVERIES}"
    tokens_sql = "SELECT doc_id, term FROM corpus_tokens UNION ALL SELECT -doc_no, term FROM delivered_tokens"
    cells = run_sql(
        folder,
        f"{with_clause} SELECT doc_id, term, count(*) AS value FROM ({tokens_sql}) GROUP BY ALL",
    ).to_pandas()
    n_docs = len(
        run_sql(
            folder,
            f"{with_clause} SELECT 1 FROM corpus UNION ALL SELECT 1 FROM deliveries",
        )
    )
    result = collect_by_component(outcome)
    assert (
        len(result) == 100
        and set(result.n_docs) == {n_docs}
        and set(result.n_terms) == {cells.term.nunique()}
    )
    assert_approximates_singular_values(
        result.sigma,
        singular_values(pivot(cells, "doc_id", "term")),
        each=0.8,
        first=0.99,
    )


@covers_queries(counts.lsa_topic_coherence)
def test_topic_coherence(outcome, folder):
    has_term = count_matrix(folder).to_numpy() != 0
    svd = count_svd(folder)
    result = collect_by_component(outcome)

    def compute_npmi(x, y):
        joint_prob = (has_term[:, x] & has_term[:, y]).mean()
        return {0: -1, 1: 1}.get(joint_prob) or np.log(
            joint_prob / has_term[:, x].mean() / has_term[:, y].mean()
        ) / -np.log(joint_prob)

    rank = min(100, np.linalg.matrix_rank(count_matrix(folder)))
    topics = [
        sorted(range(1000), key=lambda index: -round(abs(v[index]), 9))[:10]
        for v in svd.Vh[:rank]
    ]
    assert_close(result.sigma, svd.S[:rank])
    assert_close(
        result.coherence,
        [
            np.mean([compute_npmi(*pair) for pair in combinations(terms, 2)])
            for terms in topics
        ],
    )


@covers_queries(tall.tall_skinny_qr, tall.least_squares_fit, steps.qr_reconstruct)
def test_queries_requiring_full_column_rank_reject_empty_matrix(
    spark, empty_folder, query
):
    with pytest.raises(DependentColumnsError):
        query(spark, empty_folder)
