"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import math
import os
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@cache
def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        source = f"read_parquet('{file_pattern}', can_have_nan = true)"
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM {source}")
    return connection


def run_sql(folder: str, query: str) -> pa.Table:
    return connect_duckdb(str(folder)).sql(query).to_arrow_table()


def collect_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_rows_equal(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-10
) -> None:
    """Assert that the rows are equal, ignoring order.

    Floats are compared with an absolute tolerance of `tolerance` or a relative tolerance of 1e-8.
    """

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            (row[i] is None, float(f"{row[i] or 0:.6g}")) for i in sorted(float_indices)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, (int, float)):
            return math.isclose(left, right, rel_tol=1e-8, abs_tol=tolerance)
        return left == right

    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, folder: str, query: str, **extra_tables: DataFrame
) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result.

    Any `extra_tables` are registered as views before the query runs.
    """
    for name, table_df in extra_tables.items():
        connect_duckdb(str(folder)).register(name, table_df.toArrow())
    actual = df.toArrow()
    expected = run_sql(folder, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    # Offsetting dollar amounts leave more floating-point error than returns and weights do.
    tolerance = 1e-6 if "portfolio_id" in actual.column_names else 1e-11
    assert_rows_equal(collect_rows(actual), collect_rows(expected), tolerance)
