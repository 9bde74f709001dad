"""Helpers for comparing job output with expected rows, ignoring row order."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is None, isinstance(value, float), value) for value in floats_last]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order. Only floats are compared with a tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame's schema and rows match a DuckDB query on the same tables."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        dtypes = [re.sub(r"\s", "", str(dtype).lower()) for dtype in relation.types]
        columns = list(
            zip(relation.columns, [_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes])
        )
        assert df.dtypes == columns, f"{df.dtypes} != {columns}"
        sort_keys = [
            (name, "ascending") for name, dtype in columns if dtype != "double"
        ]
        actual = df.toArrow().sort_by(sort_keys)
        expected = pa.table(relation).sort_by(sort_keys)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            for i, (left, right) in enumerate(pairs):
                assert _values_match(
                    left, right
                ), f"{name} is not {right}: {actual.slice(i, 1).to_pylist()}"


def get_file_mtimes(data_dir: str | Path) -> dict[Path, int]:
    """Return the mtime of each Parquet file under ``data_dir``, to check that none changed."""
    return {path: path.stat().st_mtime_ns for path in Path(data_dir).rglob("*.parquet")}


def name_of(value) -> str:
    """Return a pytest ID: the job's name, or a short placeholder for its SQL."""
    return getattr(value, "__name__", "sql")


def assert_gapless(df: DataFrame, column: str) -> None:
    """Assert that the column holds consecutive IDs from 1, with no gaps or duplicates."""
    ids = sorted(df.select(column).toArrow()[column].to_pylist())
    assert ids == list(range(1, len(ids) + 1))
