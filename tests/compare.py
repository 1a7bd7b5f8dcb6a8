"""Helpers for comparing results with DuckDB and with each other, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from perigee.sources.extracts import SCHEMAS, extract_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each extract in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = extract_path(data_dir, name)
        file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so that floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, with a relative float tolerance of 1e-9."""
    actual_rows = collect_rows(actual)
    expected_rows = sort_rows(expected)
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _rows_equal(a, b)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found, expected: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running `sql` in DuckDB."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    with connect_duckdb(data_dir) as connection:
        expected_table = connection.sql(sql).to_arrow_table()
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} != {_column_types(expected_table)}"
    assert_rows(actual_table, collect_rows(expected_table))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _rows_equal(actual: tuple, expected: tuple) -> bool:
    return (
        actual == expected
        or all(map(_values_equal, actual, expected))
        and len(actual) == len(expected)
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b
