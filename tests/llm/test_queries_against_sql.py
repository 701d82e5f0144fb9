"""Compare the corpus queries that can be expressed in SQL against reference SQL run in DuckDB."""

import duckdb
import pytest

from tests.compare import assert_same_table
from tremorgrid.expected import load_expected_sql
from tremorgrid.llm.queries import (
    benchmark_overlap,
    near_duplicate_documents,
    nearest_embeddings,
)
from tremorgrid.sources.inputs import get_input_path


@pytest.mark.parametrize(
    "query", [benchmark_overlap, near_duplicate_documents, nearest_embeddings]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    conn = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        conn.read_parquet(get_input_path(data_dir, name)).create_view(name)
    expected = conn.sql(load_expected_sql(query)).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)
