"""Tests that every query with a SQL equivalent returns the same rows as DuckDB."""

import importlib
import pkgutil

import pytest

from termspace import queries
from tests.support import assert_same_rows, on_empty_tables, run_sql


def _discover_cross_checks():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if importlib.util.find_spec(f"{module.name}_sql"):
            sql_statements = vars(importlib.import_module(f"{module.name}_sql"))
            for name, query in vars(importlib.import_module(module.name)).items():
                if (
                    getattr(query, "__module__", None) == module.name
                    and name.upper() in sql_statements
                ):
                    yield pytest.param(query, sql_statements[name.upper()], id=name)


CROSS_CHECKS = list(_discover_cross_checks())


@pytest.mark.parametrize("query, sql", CROSS_CHECKS)
def test_query_matches_duckdb(outcome, folder, sql):
    assert_same_rows(outcome, run_sql(folder, sql))


# Exclude qr_reconstruct: an empty matrix has no QR factorization. test_numeric_queries.py checks that it raises.
@on_empty_tables
@pytest.mark.parametrize(
    "query, sql", [check for check in CROSS_CHECKS if check.id != "qr_reconstruct"]
)
def test_query_matches_duckdb_on_empty_tables(outcome, folder, sql):
    assert_same_rows(outcome, run_sql(folder, sql))
