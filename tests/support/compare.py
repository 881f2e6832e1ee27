"""Compare query results as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flagfall.definitions import prepend_ctes
from flagfall.sources.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def select(query: str, data_dir: str) -> list[tuple]:
    """Run a query that may reference the CTEs in `terms.sql` and return its rows."""
    return collect_rows(run_sql(prepend_ctes(query), data_dir))


def _normalize_table(table: pa.Table) -> pa.Table:
    """Make all columns nullable and cast timestamps to timezone-naive UTC."""
    types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    return table.cast(pa.schema(types))


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in _normalize_table(result).columns))
        )
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact = [repr(value) for i, value in enumerate(row) if i not in float_indices]
        rounded = [
            -math.inf if row[i] is None else round(row[i], 6)
            for i in sorted(float_indices)
        ]
        return exact, rounded

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        rows_match = all(
            values_match(left, right)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _normalize_table(table).schema == _normalize_table(expected).schema, (
        table.schema,
        expected.schema,
    )
    assert_same_rows(table, expected)
