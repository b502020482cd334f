"""Helpers for comparing a job's result with a DuckDB reference query over the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from relaylens.catalog import Job, get_duckdb_sql

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER": "int",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result: DataFrame, job: Job, data_dir: str) -> None:
    assert_rows_match_sql(result.dtypes, result.collect(), job, data_dir)


def assert_rows_match_sql(
    columns: list[tuple], rows: list, job: Job, data_dir: str
) -> None:
    """Assert that column names, types and rows match the job's reference SQL."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_duckdb_sql(job))
        expected_types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_columns = list(zip(expected.columns, expected_types))
        assert columns == expected_columns, f"{columns} != {expected_columns}"
        assert_same_rows(rows, expected.fetchall())


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    """Sort by non-float values first so that floating-point error cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
