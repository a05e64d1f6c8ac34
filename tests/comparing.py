"""Compare Spark results against reference SQL queries run in DuckDB."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledger_metrics.sources.inputs import INPUT_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        nulls_last_keys = [(value is None, value) for value in row]
        return tuple(
            value
            for _, value in sorted(zip(is_float, nulls_last_keys), key=lambda p: p[0])
        )

    is_float = [pa.types.is_floating(column.type) for column in table.columns]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` matches the query's columns and rows, and its ORDER BY if it has one."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert df.columns == expected.column_names
    actual = df.toArrow()
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    if order_by := re.search(r"^ORDER BY (.+)\n\Z", query, re.MULTILINE):
        for name in (term.split()[0] for term in order_by[1].split(",")):
            in_order = map(
                _values_equal, actual[name].to_pylist(), expected[name].to_pylist()
            )
            assert all(in_order), f"rows are not ordered by {name}"
