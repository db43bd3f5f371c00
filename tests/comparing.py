"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same Parquet files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            () if value is None else (0,) if isinstance(value, float) else (value,)
            for value in row
        ]
        return exact_key, [
            float(f"{value:.8g}") for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], columns: list[str]
) -> None:
    """Assert that the rows match, ignoring order. Only doubles get a tolerance, far below the published precision."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row, strict=True)
            if not _values_equal(a, b)
        }
        assert (
            not mismatches
        ), f"(actual, expected) differ in {mismatches} for the row {actual_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the result of running ``sql`` on the dataset."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert df.columns == result.columns
        assert_same_rows(collect_rows(df), result.fetchall(), df.columns)
