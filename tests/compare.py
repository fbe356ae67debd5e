"""Helpers for comparing a job's output with the result of its reference SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from slipbook.schemas import SCHEMAS

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run `sql` against the tables in `data_dir` and return all rows."""
    return connect(data_dir).sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the SQL result's column names, types and rows, in any row order."""
    expected = connect(data_dir).sql(sql)
    expected_types = [
        SPARK_TYPE_NAMES.get(name, name)
        for name in (str(t).lower() for t in expected.types)
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
