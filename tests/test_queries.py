"""Tests that each query with a reference SQL statement matches DuckDB's result for that statement."""

from importlib import import_module

import pytest

from tallyflow.cli import QUERY_PACKAGES
from tests.comparing import iter_queries_with_sql

CASES = [
    pytest.param(query, statement, id=query.__name__)
    for package in QUERY_PACKAGES
    for query, statement in iter_queries_with_sql(
        import_module(f"tallyflow.{package}.queries")
    )
]


@pytest.mark.parametrize("lake", ["small", "odd"])
@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_reference_sql(sql_comparisons, query, statement, lake):
    sql_comparisons[query, statement, lake].result()
