"""Helpers for comparing Spark results against DuckDB results and expected rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def to_multiset(rows: DataFrame | list) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def _sort_rows(rows: list) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return exact_values, [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return repr(one) == repr(other)


def assert_same_rows(actual: DataFrame | list, expected: list) -> None:
    """Assert that rows match in any order. Floats use a tolerance; other values must also match in type."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same columns and rows as DuckDB returns for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == list(expected.columns)
        assert_same_rows(result_df, expected.fetchall())
