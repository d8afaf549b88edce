"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    for path in Path(export_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, export_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's, with a small tolerance for floats."""
    relation = connect_duckdb(export_dir).sql(sql)
    expected_types = [
        DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in relation.types
    ]
    assert result_df.dtypes == list(zip(relation.columns, expected_types))
    got = _sort_rows(result_df.collect())
    expected = _sort_rows(relation.fetchall())
    assert len(got) == len(expected)
    for got_row, expected_row in zip(got, expected):
        assert all(
            map(_values_match, got_row, expected_row)
        ), f"{got_row} != {expected_row}"


def _sort_rows(rows: list) -> list[tuple]:
    def non_float_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=non_float_key)


def _values_match(got: object, expected: object) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-12)
    return got == expected
