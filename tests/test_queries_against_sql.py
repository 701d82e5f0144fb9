"""Compare each query that has reference SQL against DuckDB's result on the same tables."""

import pytest

from tests.compare import assert_same_table
from tremorgrid.cli import discover_queries
from tremorgrid.expected import load_expected_sql

STATEMENTS = [
    pytest.param(sql, id=name, marks=pytest.mark.query(name))
    for name, query in discover_queries().items()
    if (sql := load_expected_sql(query))
]


@pytest.mark.parametrize("sql", STATEMENTS)
def test_query_matches_reference_sql(result, duck, sql):
    assert_same_table(result, duck.sql(sql).to_arrow_table())
