"""Helpers for comparing query results against reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from quotemill.queries.expected import load_expected_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def compute_expected_rows(query_name: str, data_dir: str) -> pa.Table:
    """Compute a query's expected result by running its reference SQL against ``data_dir``."""
    return run_sql(load_expected_sql(query_name), data_dir)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, absolute: float = 1e-9
) -> None:
    """Assert that columns, types and rows match in any order. Floats are compared with a tolerance; any NaN fails."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        np.testing.assert_array_equal(
            actual_col.is_null().to_numpy(),
            expected_col.is_null().to_numpy(),
            f"nulls of {name}",
        )
        if name in float_columns:
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                rtol=1e-9,
                atol=absolute,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null().to_numpy(),
                expected_col.drop_null().to_numpy(),
                name,
            )
