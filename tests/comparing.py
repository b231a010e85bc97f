"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from uptally.sources.schemas import SCHEMAS


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(input_dir: Path | str, query: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in `input_dir` with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result: DataFrame, input_dir: Path | str, query: str) -> None:
    columns, expected = run_sql(input_dir, query)
    assert result.columns == columns
    assert_same_rows(result, expected)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    Floats are compared with a tolerance because summation order can vary.
    """
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{len(actual)} rows for {len(expected)}; first difference:\n{got}\n{wanted}"
    assert len(actual) == len(expected)


def _sort_rows(rows: DataFrame | list) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = ["" if isinstance(value, float) else repr(value) for value in row]
        return exact_key, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted and type(got) is type(wanted)
