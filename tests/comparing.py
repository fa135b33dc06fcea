"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return value


def _sort_key(row: tuple):
    non_floats = [value for value in row if not isinstance(value, float)]
    return (
        repr(non_floats),
        [f"{value:.6e}" for value in row if isinstance(value, float)],
        repr(row),
    )


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps in UTC and NaNs as strings so they compare equal."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    return str(data_type)


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ignoring: Collection[str] = ()
) -> None:
    """Assert that ``result``, without the ``ignoring`` columns, has the same schema and rows as the SQL query."""
    actual = result.drop(*ignoring).toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert not mismatches, f"first difference (Spark, SQL): {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
