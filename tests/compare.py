"""Helpers for comparing Spark results with DuckDB SQL results on the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.tables import TABLE_SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(data_dir, name)
        if Path(path).exists():
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
    return connection


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive microseconds and sort by the non-floating-point columns."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_keys = [
        (name, "ascending") for name, dtype in fields if not pa.types.is_floating(dtype)
    ]
    return table.cast(pa.schema(fields)).sort_by(sort_keys)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            row, expected_row = next(
                (row, expected_row)
                for row, expected_row in row_pairs
                if row[name] != expected_row[name]
            )
            raise AssertionError(f"{name} differs:\n{row}\n{expected_row}")


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the result of running `sql` in DuckDB on the `data_dir` tables."""
    with connect_duckdb(data_dir) as connection:
        assert_same_table(df.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames have the same rows, comparing only the columns of `expected`."""
    assert_same_table(actual.select(*expected.columns).toArrow(), expected.toArrow())
