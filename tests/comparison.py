"""Helpers for order-insensitive result comparison and DuckDB reference queries."""

from __future__ import annotations

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls first."""
    return _sort_rows(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns))
    )


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual = collect_sorted_rows(result)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row) and all(
                map(_values_match, actual_row, expected_row)
            ), (actual_row, expected_row)


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> pa.Table:
    """Assert that columns and rows match DuckDB's output for ``sql``, and return that output."""
    actual = _to_arrow(result)
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_rows(actual, collect_sorted_rows(expected))
    return expected


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _sort_rows(rows) -> list[tuple]:
    """Sort by non-float columns, then by rounded floats, so rounding error cannot reorder rows."""
    rows = list(rows)
    is_float_col = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_float_col)), key=is_float_col.__getitem__)

    def row_sort_key(row: tuple) -> list[tuple]:
        coarse_key = [_sort_key(row[index], places=6) for index in column_order]
        return coarse_key + [
            _sort_key(value, places=15) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=row_sort_key)


def _sort_key(value, places: int) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, places))
    return (1, value)


def _values_match(found, wanted) -> bool:
    if not isinstance(found, float) or wanted is None:
        return found == wanted
    both_nan = math.isnan(found) and math.isnan(wanted)
    return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
