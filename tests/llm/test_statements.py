"""Compare the reports expressible in plain SQL against their reference statements on DuckDB."""

import duckdb
import pytest

from earmark.llm import queries
from earmark.statements import has_statement, build_statement
from tests.support.results import assert_same_rows


@pytest.mark.parametrize("name", [name for name in dir(queries) if has_statement(name)])
def test_report_matches_reference_sql(spark, sample_corpus, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_corpus}/{table}.parquet'"
            )
        expected = connection.sql(build_statement(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_corpus), expected)
