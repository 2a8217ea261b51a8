"""Helpers for comparing Spark results with DuckDB results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cashweir.sources.schemas import RAW_TABLES

SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the raw tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in RAW_TABLES:
        connection.read_parquet(str(Path(data_dir) / table.parquet_name)).create_view(
            table.name
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[dict]:
    """Run a query against the tables in ``data_dir`` and return the rows as dicts keyed by column name."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Doubles only break ties, since their final digits may differ between engines."""

    def sort_key(row: tuple) -> list[tuple]:
        non_float_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return non_float_key + [(value is not None, value) for value in row]

    utc_rows = [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(utc_rows, key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: doubles to nine significant digits, everything else exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert all(
            _values_match(*pair) for pair in zip(left, right, strict=True)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query against the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(dtype, dtype)
            for dtype in (str(dtype).lower() for dtype in expected.types)
        ]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
        assert_same_rows(df.collect(), expected.fetchall())


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
