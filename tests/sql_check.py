"""Helpers for comparing results with DuckDB queries over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from firmlink.plans.definitions import load_sql_definition, with_shared_views


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def run_query(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement, which may reference the shared views, and return its rows."""
    return connect(data_dir).sql(with_shared_views(statement)).fetchall()


def assert_matches_definition(result: pa.Table, name: str, data_dir: str) -> None:
    assert_matches_statement(result, load_sql_definition(name), data_dir)


def assert_matches_statement(result: pa.Table, statement: str, data_dir: str) -> None:
    expected = connect(data_dir).sql(statement)
    assert result.column_names == list(expected.columns)
    assert_same_rows(collect_normalized_rows(result), expected.fetchall())


def collect_normalized_rows(result: pa.Table) -> list[tuple]:
    """Return the rows as Python tuples, preserving timestamp time zones."""
    return list(zip(*(column.to_pylist() for column in result.columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point sums."""
    for got, wanted in zip(
        sorted(actual, key=sortable), sorted(expected, key=sortable)
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def sortable(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
