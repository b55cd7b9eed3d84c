"""Tests for model evaluation on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from termspace.functions.scores import deterministic_uniform
from termspace.linalg.svd import SvdSettings
from termspace.operators.evaluation import compute_energy_by_rank
from termspace.queries.common_sql import CORPUS
from tests.support import assert_close, documents, pivot, collect_sorted_rows, run_sql


def test_energy_by_rank_matches_exact_svd(spark):
    counts = np.random.default_rng(0).poisson(3 / np.arange(1, 16), (80, 15))
    docs_df = documents(
        spark, [np.repeat(np.arange(15), row).astype(str).tolist() for row in counts]
    )
    held_out = np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                docs_df.select("doc_id", deterministic_uniform(col("doc_id"), 7) < 0.2)
            )
        ]
    )
    v = np.linalg.svd(counts[~held_out]).Vh[:5].T
    energy_ratios = [
        np.cumsum(np.sum((split @ v) ** 2, 0)) / np.sum(split**2)
        for split in (counts[~held_out], counts[held_out])
    ]
    assert_close(
        collect_sorted_rows(
            compute_energy_by_rank(docs_df, SvdSettings(rank=5, seed=7))
        ),
        np.column_stack([range(1, 6), *energy_ratios]),
    )


def corpus_counts(folder):
    return pivot(
        run_sql(folder, f"WITH {CORPUS} FROM corpus_counts").to_pandas(),
        "doc_id",
        "term",
        "tf",
    )
