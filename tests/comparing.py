"""Compare tables as multisets of rows, with a tolerance for floating-point sums."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.sources.schemas import TABLE_SCHEMAS


def run_statement(statement: str, sf_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a source directory."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(sf_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps normalized to naive UTC regardless of the system time zone."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return _normalize_value(arrow_table.to_pylist())


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples."""
    return sorted(
        (tuple(record.values()) for record in to_records(table)), key=_sort_key
    )


def assert_rows_equal(
    actual: DataFrame,
    expected: DataFrame | pa.Table | list[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match as multisets, and that column names match if `expected` has a schema."""
    if not isinstance(expected, list):
        assert actual.columns == expected.schema.names
        expected = to_sorted_tuples(expected)
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return {key: _normalize_value(item) for key, item in value.items()}
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(actual, expected, tolerance: float) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    if isinstance(actual, dict):
        return _values_equal(list(actual.items()), list(expected.items()), tolerance)
    if isinstance(actual, list | tuple):
        return len(actual) == len(expected) and all(
            _values_equal(*pair, tolerance) for pair in zip(actual, expected)
        )
    return actual == expected
