"""Helpers for collecting small results and running the reference SQL statements on DuckDB."""

import re
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from earmark.statements import build_statement


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(result).to_pylist()


def index_by_key(result: DataFrame | pa.Table, key: str = "order_guid") -> dict:
    rows = collect_rows(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def get_values(row: dict, *columns: str) -> tuple:
    return tuple(row[column] for column in columns)


def run_sql(source_dir: str, sql: str, **views: str) -> pa.Table:
    """Run SQL over a source directory. ``views`` overrides a table with a ``SELECT`` that omits the ``FROM`` clause."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in (path.stem for path in Path(source_dir).glob("*.parquet")):
            view_sql = views.get(table, "SELECT *")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet' {view_sql}"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(source_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL statement and return its result."""
    return run_sql(source_dir, build_statement(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        ]


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring timestamp time zones, list element names and nullability."""
    return [
        (field.name, re.sub(r", tz=.*|(?<=list<)\w+: | not null", "", str(field.type)))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [list(row.values()) for row in table.to_pylist()]
    rows = [
        [
            value.timestamp().hex() if isinstance(value, datetime) else value
            for value in row
        ]
        for row in rows
    ]
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )
