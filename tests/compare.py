"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from lastleg.plans import sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path if path.is_file() else path / "*.parquet")
        ).create_view(path.stem)
    return conn


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named reference query in DuckDB and return its result."""
    with connect(data_dir) as conn:
        return conn.sql(sql.definition(name)).df()


def assert_matches_reference_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `result` has the same schema and rows as the named reference query."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql.definition(name))
        expected_types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, wanted in zip(actual, expected):
        assert row == wanted or all(
            map(_is_close, row, wanted)
        ), f"found {row} but expected {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list:
    non_float_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return [non_float_key, [value for value in row if isinstance(value, float)]]


def _is_close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-8, abs_tol=1e-12)
    return value == wanted
