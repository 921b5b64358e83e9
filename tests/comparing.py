"""Helpers for comparing tables regardless of row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the table's rows as a sorted list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(v, tolerance, tolerance) if type(v) is float else v
            for v in expected_row
        ]
        assert (
            row == expected_row or list(row) == approx_row
        ), f"{row} instead of {expected_row}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.sql(sql).to_arrow_table()
