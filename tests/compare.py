"""Helpers for comparing results with each other and with their SQL definitions run on DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtally.definitions import prepend_dependencies
from gridtally.sources.schemas import INPUT_SCHEMAS
from gridtally.sources.tables import table_path


def run_sql(data_dir: str, statement: str, with_definitions: bool = True) -> pa.Table:
    """Run SQL on the tables in `data_dir`. The statement may reference the library's definitions."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = f"{path}/**/*.parquet" if path.is_dir() else path
                source = f"read_parquet('{files}', hive_partitioning = false)"
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM {source}")
        return pa.table(
            connection.sql(
                prepend_dependencies(statement) if with_definitions else statement
            )
        )


def as_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert rows to tuples in a deterministic order. Timestamps stay timezone-aware."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(
            *[_normalize_timestamps(column).to_pylist() for column in rows.columns],
            strict=True,
        )
    return sorted(map(tuple, rows), key=_row_sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates, within a float tolerance."""
    actual_rows = as_tuples(actual)
    expected_rows = as_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        )
        assert is_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, statement: str
) -> None:
    """Assert that `result` has the same columns, types and rows as `statement` run on `data_dir`."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, statement)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (name, _normalize_timestamps(table[name]).type) for name in table.column_names
    ]


def _normalize_timestamps(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _is_close(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float | int):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def _row_sort_key(row: tuple) -> tuple:
    # Sort on floats after exact values so rounding error cannot reorder rows with different keys.
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded_floats = [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
    return exact_values, rounded_floats, [value is None for value in row]
