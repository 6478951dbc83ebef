"""Helpers for collecting results, inspecting query plans and comparing rows in any order."""

from __future__ import annotations

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving their order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def collect_mapping(df: DataFrame, key: str, value: str) -> dict:
    """Collect the ``key`` and ``value`` columns as a dict, asserting that the keys are unique."""
    pairs = collect_sorted_tuples(df, key, value)
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_table_scans(table_name: str, plans: list[str]) -> int:
    """Count the file scans of a table in the given query plans."""
    return len(re.findall(rf"Location: .*/{table_name}\b", "".join(plans)))


def count_scanned_rows(df: DataFrame) -> int:
    """Return the output row count of the plan's only scan, before Spark's post-scan filter."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan().plan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(field)) for name, field in value.items())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return value.timestamp() if isinstance(value, datetime) else value


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]

    def normalize_rows(table: pa.Table) -> list[tuple[str, list]]:
        rows = []
        for row in table.to_pylist():
            floats = [row.pop(name) for name in float_cols]
            rows.append((repr(_to_hashable(row)), floats))
        return sorted(
            rows, key=lambda row: (row[0], [(x is None, x or 0) for x in row[1]])
        )

    actual_rows = normalize_rows(actual)
    expected_rows = normalize_rows(expected)
    actual_keys, expected_keys = (
        Counter(key for key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    unexpected = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:2]}, missing {missing[:2]}"
    for (key, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        for value, target in zip(actual_floats, expected_floats):
            approx_target = (
                target if target is None else pytest.approx(target, rel=1e-9, abs=1e-12)
            )
            assert value == target or value == approx_target, key
