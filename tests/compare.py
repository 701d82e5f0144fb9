"""Helpers for comparing query results against DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremorgrid.sources.inputs import SCHEMAS, get_input_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each input table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(get_input_path(data_dir, name)).create_view(name)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-11
            )
        else:
            is_equal = pc.equal(left, right).fill_null(False).to_numpy()
        diffs = np.flatnonzero(
            ~(is_equal | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )
        assert not len(diffs), (
            f"{name} differs in {len(diffs)} rows, such as "
            f"{actual.take(diffs[:1]).to_pylist()} and {expected.take(diffs[:1]).to_pylist()}"
        )


def _normalize_table(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    types = {
        f.name: utc_type if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
