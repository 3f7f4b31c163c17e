"""Compare results as multisets of rows, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom.queries.dataset import TABLES

Result = DataFrame | pa.Table


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: Result) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with arrays as tuples and times in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: Result, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that ``actual`` contains exactly the expected rows, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _close(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and expected: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(actual: Result, expected: Result) -> None:
    """Assert that both results have the same column names and rows."""
    assert actual.schema.names == expected.schema.names
    assert_rows(actual, collect_sorted_rows(expected))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple[str, list[float]]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(_normalize_value, rows), key=floats_last_key)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _close(actual_row: tuple, expected_row: tuple, tolerance: float) -> bool:
    return len(actual_row) == len(expected_row) and all(
        (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-300)
            if isinstance(actual, float) and isinstance(expected, float)
            else actual == expected
        )
        for actual, expected in zip(actual_row, expected_row)
    )
