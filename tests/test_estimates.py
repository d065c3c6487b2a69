"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from math import ceil

import pytest

from earmark.plans.demand.estimates import (
    QUANTILES,
    approx_most_missed_materials,
    approx_order_size_quantiles,
    approx_rolling_buyers,
    approx_trailing_reach,
)
from earmark.statements import build_statement
from tests.support.results import index_by_key, get_values, collect_rows, run_sql
from tests.support.tables import line


@pytest.fixture(params=["messy", "sample"])
def source(request, messy, data_dir):
    return messy if request.param == "messy" else f"{data_dir}/sf0.1"


def run_sales_query(source: str, sql: str):
    return run_sql(source, f"WITH sales AS ({build_statement('sale_lines')}) {sql}")


def assert_close_counts(estimates: dict, exact: dict, *columns: str) -> None:
    assert {key: row["line_count"] for key, row in estimates.items()} == {
        k: row["n"] for k, row in exact.items()
    }
    for column in columns:
        errors = [
            (abs(estimates[key][column] - row[column]), row[column])
            for key, row in exact.items()
        ]
        assert all(error <= max(0.2 * count, 3) for error, count in errors)
        assert sum(error > max(0.05 * count, 2) for error, count in errors) <= ceil(
            len(errors) / 100
        )


def test_trailing_reach_is_within_tolerance(spark, source):
    exact = run_sales_query(
        source,
        """SELECT material, count(*) n, count(DISTINCT s_ord_num) approx_orders, count(DISTINCT sold_to) approx_accounts
        FROM sales WHERE accepted AND material IS NOT NULL AND doc_date >= '2024-06-30' GROUP BY ALL""",
    )
    estimates = index_by_key(approx_trailing_reach(spark, source), "material")
    assert_close_counts(
        estimates, index_by_key(exact, "material"), "approx_orders", "approx_accounts"
    )


def test_account_count_includes_empty_strings_and_excludes_nulls(spark, make_source):
    lines = [
        line("empty", 1, "2025-01-01", sold_to=""),
        line("null", 1, "2025-01-01", sold_to=None),
    ]
    reach_df = approx_trailing_reach(spark, make_source(order_lines=lines))
    assert sorted(reach_df.collect()) == [("empty", 1, 1, 1), ("null", 1, 1, 0)]


def test_rolling_buyer_counts_are_within_tolerance(spark, source):
    exact = run_sales_query(
        source,
        """, buyers AS (
            SELECT plant, date_trunc('month', doc_date)::DATE month_start, sold_to, count(*) n FROM sales
            WHERE accepted AND plant IS NOT NULL AND sold_to IS NOT NULL AND doc_date IS NOT NULL GROUP BY ALL
        )
        SELECT plant, month_start, sum(n) n, count(*) approx_month_buyers, (
            SELECT count(DISTINCT sold_to) FROM buyers y
            WHERE y.plant = m.plant AND date_diff('month', y.month_start, m.month_start) BETWEEN 0 AND 11
        ) approx_year_buyers
        FROM buyers m GROUP BY plant, month_start""",
    )
    estimates, exact = (
        {get_values(row, "plant", "month_start"): row for row in collect_rows(result)}
        for result in (approx_rolling_buyers(spark, source), exact)
    )
    assert_close_counts(estimates, exact, "approx_month_buyers", "approx_year_buyers")


def test_order_size_quantiles_are_within_rank_tolerance(spark, source):
    exact = run_sales_query(
        source,
        """SELECT material, list_sort(list(cml_or_qty)) sizes
        FROM sales WHERE accepted AND material IS NOT NULL AND cml_or_qty > 0 GROUP BY ALL""",
    )
    estimates = index_by_key(approx_order_size_quantiles(spark, source), "material")
    assert len(estimates) == exact.num_rows
    for material, sizes in (row.values() for row in collect_rows(exact)):
        assert get_values(estimates[material], "line_count", "max_qty") == (
            len(sizes),
            sizes[-1],
        )
        for column, quantile in QUANTILES.items():
            low_rank, high_rank = (
                search(sizes, estimates[material][column])
                for search in (bisect_left, bisect_right)
            )
            assert low_rank < high_rank
            assert (
                low_rank / len(sizes) <= quantile + 0.01
                and high_rank / len(sizes) >= quantile - 0.01
            )


def test_quantiles_preserve_precision_of_large_quantities(spark, make_source):
    median_qty = Decimal("123456789012345.678")
    max_qty = Decimal("999999999999999.999")
    source = make_source(
        order_lines=[line("M", quantity) for quantity in ("0.001", median_qty, max_qty)]
    )
    assert approx_order_size_quantiles(spark, source).collect() == [
        ("M", 3, median_qty, max_qty, max_qty, max_qty)
    ]


def test_most_missed_materials_match_exact_counts(spark, source):
    exact = run_sales_query(
        source,
        """SELECT material, count(*) n, sum(count(*)) OVER () total FROM sales
        WHERE NOT accepted AND material IS NOT NULL GROUP BY material ORDER BY n DESC, material LIMIT 100""",
    )
    assert sorted(approx_most_missed_materials(spark, source).collect()) == sorted(
        tuple(row.values()) for row in collect_rows(exact)
    )
