"""Helpers for comparing results with DuckDB and with each other, ignoring row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to a deterministically sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(result, key=_sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table | Iterable[tuple], expected) -> None:
    """Assert that rows match, including duplicates. Doubles use a tolerance because summation order can vary."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if row != expected_row:
            assert row == tuple(
                _approx_if_float(value) for value in expected_row
            ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra: {actual_rows[len(expected_rows) :][:3]}, missing: {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    expected = run_sql(data_dir, sql)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    ), expected.schema
    assert_rows_equal(actual, expected)


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, str(value) if isinstance(value, list) else value)
        for value in row
    ]
