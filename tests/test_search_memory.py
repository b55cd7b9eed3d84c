"""Tests for memory usage of the search for converged components."""

import numpy as np

from termspace.linalg.factors import Tail
from termspace.linalg.kernels import standard_normal
from tests.support import assert_close, with_positive_diagonal


def test_gaussian_tail_computes_r_factor_during_row_generation(spark, monkeypatch):
    monkeypatch.delattr("termspace.linalg.factors.r_factor")
    columns = spark.range(50).selectExpr("id AS col_no", "id AS col_id")
    assert_close(
        Tail.gaussian(columns, 4, 0).source.r,
        with_positive_diagonal(standard_normal(np.arange(50), 4, 0)),
    )
    assert Tail.gaussian(columns.filter("col_id < 2"), 4, 0).source.r.shape == (4, 4)
