"""Compare Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfline.sources.tables import TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load the tables from ``folder``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {name} AS FROM read_parquet('{files}')")
    return connection


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value + 0.0 for value in row if isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in floats], repr(floats)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match in any order, including duplicates, within float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL query."""
    expected = connection.sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = dict(zip(expected.columns, types, strict=True))
    assert (
        dict(result.dtypes) == expected_dtypes
    ), f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(result.collect(), expected.select(*result.columns).fetchall())
