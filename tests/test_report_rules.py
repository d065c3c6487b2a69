"""Test the business rules of the commitment and error reports against hand-computed results.

Each commitment uses a material with the same name, which keeps the test cases isolated.
"""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from earmark import Scope, Warehouse
from earmark.plans.report.errors import build_error_report
from earmark.plans.report.materials import (
    latest_price_snapshot,
    material_stocking_status,
)
from earmark.plans.report.performance import commitment_report
from earmark.plans.report.sales import trailing_demand
from tests.support.results import index_by_key, get_values, collect_rows
from tests.support.tables import commitment, line, price, stock

ACTIVE_COMMITMENT = {
    "fixed_demand_indicator": "Active",
    "date_from": "20250330",
    "date_to": "20260330",
}

# For a commitment of 120 units per year: (column overrides, ordered quantity, expected rank).
RANK_CASES = {
    "nothing": ({}, 0, "ZERO SALES"),
    "69%": ({}, "83.399", "UNDERPERFORMING"),
    "70%": ({}, "83.4", "PERFORMING"),
    "140%": ({}, "168.599", "PERFORMING"),
    "141%": ({}, "168.6", "OVERPERFORMING"),
    "returned": ({}, -10, None),
    "no promise": ({"note": "x_TBD_12_bob"}, 10, "UNDERPERFORMING"),
    "on pace": (ACTIVE_COMMITMENT, 30, "PERFORMING"),
    "behind pace": (ACTIVE_COMMITMENT, 29, "UNDERPERFORMING"),
    "two months old": (
        {**ACTIVE_COMMITMENT, "date_from": "20250430"},
        0,
        "GRACE PERIOD",
    ),
    "not begun": ({**ACTIVE_COMMITMENT, "date_from": "20251201"}, 0, "GRACE PERIOD"),
    "running without end": ({**ACTIVE_COMMITMENT, "date_to": ""}, 10, "ZERO SALES"),
    "expired without end": ({"date_to": None}, 10, None),
}

# For a commitment starting on 2024-01-01: (status, status date, in commitment report, in error report).
STATUS_CASES = {
    "DV on day 28": ("DV", "2024-01-29", False, True),
    "DG before the start": ("DG", "2020-01-01", False, True),
    "DV on day 29": ("DV", "2024-01-30", True, False),
    "DV undated": ("DV", None, False, False),
    "dv": ("dv", "2024-01-01", True, False),
    "unknown on day 28": (None, "2024-01-29", False, False),
    "unknown on day 29": (None, "2024-01-30", True, False),
    "on sale undated": ("AC", None, True, False),
}


@pytest.fixture(scope="module")
def source(make_source):
    priced_commitments = [
        *(
            commitment(name, **overrides)
            for name, (overrides, _, _) in RANK_CASES.items()
        ),
        commitment("promise", "x_ 100.5 _26_bob", **ACTIVE_COMMITMENT),
        commitment("odd frequency", "x_120_7_nobody"),
        commitment("by plant", reason_code=90019, account_number="TRACKED"),
        commitment("by track", account_number="TRACKED"),
        commitment("by account"),
        commitment("edges"),
        *[commitment("twice", requestor_for_fixed="twin")] * 2,
        commitment("two sellers", account_number="SHARED"),
        commitment("sold out"),
        commitment("excess"),
        commitment("no account", account_number=None),
        commitment("unknown account", account_number="c1"),
        commitment("half named", account_number="HALF"),
        commitment("three pieces", "a_1_bob"),
        commitment("five pieces", "a_b_1_12_bob"),
        commitment("no note", None),
        commitment("no such day", date_from="20240231"),
        commitment("too old", date_from="20221231"),
        commitment("other plant", apo_location="a1"),
    ]
    level_overrides = [
        {"cml_or_qty": 1, "sold_to": "other"},
        {"cml_or_qty": 10, "sold_to": "other", "plant": "A2", "zzna_cd": "T1"},
        {"cml_or_qty": 100, "plant": "A2"},
    ]
    return make_source(
        commitments=[
            *priced_commitments,
            *map(commitment, [*STATUS_CASES, "unpriced"]),
            commitment("launch", reason_code=90014),
        ],
        material_weeks=[
            *(
                price(name, 10, std_price_unit=4)
                for name in {row["apo_product"] for row in priced_commitments}
            ),
            *(
                price(name, dchain_sales_status=case[0], valid_from=case[1])
                for name, case in STATUS_CASES.items()
            ),
            *[price("launch", dchain_sales_status="DV")] * 2,
            price("unpriced", week_of="2025-06-23"),
        ],
        order_lines=[
            *(
                line(name, case[1], day)
                for name, case in RANK_CASES.items()
                for day in ("2024-03-01", "2025-05-01")
            ),
            *(
                line(name, 0, **overrides)
                for name in ("by plant", "by track", "by account")
                for overrides in level_overrides
            ),
            line("edges", 1, "2023-12-31"),
            line("edges", 2, "2024-01-01"),
            line("edges", 4, "2025-01-01"),
            line("edges", 8, "2025-01-02"),
            line("edges", 16, reason_rej="30", s_ord_num="missed"),
            line("edges", 32, reason_rej="99", s_ord_num="cancelled"),
            line("edges", 64, fiscyear=2022, s_ord_num="old"),
            line("twice", 5),
            line("two sellers", 5, sold_to="SHARED"),
            line("sold out", 60, "2024-07-01"),
        ],
        stock_balances=[
            stock("sold out", 10, 4, 3),
            stock("sold out", 1, 4, plant="A2"),
            stock("sold out", 9, None, plant="A3"),
            stock("sold out", 7, plant="A4"),
            stock("sold out", 500, plant="B1"),
            stock("excess", 10),
        ],
        customer_accounts=[
            {"customer": "TRACKED", "salesorg": "CAN", "zzna_cd": "T1"},
            {"customer": "C1", "salesorg": "USA", "zzna_cd": "T1"},
        ],
        customer_master=[
            *(
                {"customer": account, "customername": "Name"}
                for account in ("C1", "TRACKED", "SHARED", "HALF")
            ),
            {"customer": "HALF"},
        ],
        seller_alignment=[
            {"account": "SHARED", "csg_desc": team, "seller_username": seller}
            for team, seller in [
                ("AM1", "s1"),
                ("AM2", "s1"),
                ("AM1", "s2"),
                ("Inside", "s3"),
            ]
        ],
        employees=[
            {"username": "bob", "full_name": "Bob"},
            *[{"username": "twin"}] * 3,
        ],
    )


def group_rows(df) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in collect_rows(df):
        groups[row["order_guid"]].append(row)
    return dict(groups)


@pytest.fixture(scope="module")
def report(spark, source):
    return group_rows(commitment_report(spark, source))


@pytest.fixture(scope="module")
def errors(spark, source):
    return group_rows(build_error_report(Warehouse(spark, source)))


def get_report_values(report, order_guid, *columns):
    (row,) = report[order_guid]
    return get_values(row, *columns)


@pytest.mark.parametrize("name", RANK_CASES)
def test_performance_rank(report, name):
    assert get_report_values(report, name, "performance_rank") == RANK_CASES[name][2:]


@pytest.mark.parametrize("name", STATUS_CASES)
def test_early_discontinuation(report, errors, name):
    assert (name in report, name in errors) == STATUS_CASES[name][2:]


@pytest.mark.parametrize(
    "name",
    [
        "three pieces",
        "five pieces",
        "no note",
        "no such day",
        "too old",
        "other plant",
        "unpriced",
    ],
)
def test_ineligible_commitments_are_excluded_from_both_reports(report, errors, name):
    assert name not in report and name not in errors


def test_forecast_is_prorated_by_month(report):
    assert get_report_values(
        report, "promise", "forecast_sale", "forecast_frequency_month"
    ) == (101, 6)
    assert get_report_values(
        report, "promise", "monthly_forecast_sale", "months_active", "months_remain"
    ) == (17, 3, 9)
    assert get_report_values(
        report, "promise", "current_expected_sale_qty", "total_expected_sale_qty"
    ) == (51, 204)
    assert get_report_values(
        report,
        "odd frequency",
        "monthly_forecast_sale",
        "months_active",
        "months_remain",
    ) == (0, 12, 0)


def test_unmatched_requestor_defaults_to_ex_employee(report):
    assert get_report_values(report, "promise", "requestor_name") == ("Bob",)
    assert get_report_values(report, "odd frequency", "requestor_name") == (
        "EX-EMPLOYEE",
    )


def test_each_attribution_level_uses_its_own_join_key(report):
    columns = ("sale_level_flag", "sold_to", "actual_sold_qty")
    assert get_report_values(report, "by plant", *columns) == ("MAT_PLANT", None, 1)
    assert get_report_values(report, "by track", *columns) == (
        "TRACK_CODE",
        "TRACKED",
        10,
    )
    assert get_report_values(report, "by account", *columns) == ("SOLD_TO", "C1", 100)


def test_date_bounds_are_inclusive_and_order_count_is_distinct(report):
    assert get_report_values(
        report, "edges", "actual_sold_qty", "missed_sale_qty", "invoice_count"
    ) == (6, 16, 2)


def test_duplicate_rows_merge_and_multiply_quantities_but_not_order_count(report):
    assert get_report_values(report, "twice", "actual_sold_qty", "invoice_count") == (
        5 * 2 * 3,
        1,
    )


def test_report_has_one_row_per_distinct_account_manager(report):
    rows = [
        get_values(row, "seller_racfid", "actual_sold_qty")
        for row in report["two sellers"]
    ]
    assert sorted(rows) == [("s1", 5), ("s2", 5)]


def test_recovered_cost_is_capped_at_held_quantity(report):
    assert get_report_values(report, "sold out", "mi_cost", "cogs", "mi_cogs") == (
        125,
        150,
        125,
    )
    assert get_report_values(report, "edges", "mi_cost", "cogs", "mi_cogs") == (
        125,
        15,
        15,
    )


def test_supply_metrics(report):
    columns = ("plant_atp", "network_atp", "network_month_supply", "excess_indicator")
    assert get_report_values(report, "sold out", *columns) == (
        3,
        10,
        Decimal("2.0"),
        "HEALTHY",
    )
    assert get_report_values(report, "excess", *columns) == (10, 10, 999999, "EXCESS")
    assert get_report_values(report, "promise", *columns) == (0, 0, 0, "HEALTHY")


def test_account_errors(report, errors):
    assert get_report_values(errors, "no account", "error", "disco_date") == (
        "MISSING ACCOUNT NUMBER",
        None,
    )
    assert "no account" not in report
    for name in ("unknown account", "half named"):
        assert get_report_values(errors, name, "error") == ("INVALID ACCOUNT NUMBER",)
        assert get_report_values(report, name, "sale_level_flag") == ("SOLD_TO",)


def test_excluded_reason_code_is_still_validated_and_errors_are_deduplicated(
    report, errors
):
    assert "launch" not in report
    assert get_report_values(errors, "launch", "error", "disco_date") == (
        "DISCONTINUED EARLY",
        date(2020, 1, 1),
    )


def test_stocking_status(spark, make_source):
    cases = {
        ("D1", "C11", "ED"): "DISCONTINUED",
        ("W2", None, "ED"): "WHILE STOCK LAST",
        ("CS", None, "ED"): "CSI ED",
        (None, "C11", "SI"): "CSI THIRD PARTY",
        ("CS", None, "CR"): "CSI REGIONAL STOCKED",
        (None, None, "C4"): "PROCURE TO ORDER",
        ("d1", "C12", "RH"): "CENTRAL RH",
        ("CS", "C11", "XX"): "CS",
        (None, None, None): None,
    }
    columns = ("ag_dchain_spec_status", "product_category_manager_code", "bod_code")
    items = [{"material": str(case), **dict(zip(columns, case))} for case in cases]
    statuses = index_by_key(
        material_stocking_status(spark, make_source(item_master=items)), "material"
    )
    assert {case: statuses[str(case)]["stocking_status"] for case in cases} == cases


def test_custom_scope_selects_another_business_unit(spark, make_source):
    scope = Scope(
        plant_prefix="U",
        sales_org="1000",
        account_reasons=(7,),
        plant_reasons=(),
        missed_sale_codes=("99",),
    )
    source = make_source(
        commitments=[
            commitment("M", apo_location="U1", reason_code=7),
            commitment("default", apo_product="M"),
        ],
        order_lines=[
            line("M", 1),
            line("M", 2, salesorg="1000"),
            line("M", 4, salesorg="1000", reason_rej="99"),
        ],
        material_weeks=[price("M"), price("M", 3, sales_org="1000")],
    )
    (row,) = collect_rows(commitment_report(spark, source, scope))
    assert get_values(
        row, "order_guid", "actual_sold_qty", "missed_sale_qty", "cogs"
    ) == ("M", 2, 4, 6)


def test_trailing_year_from_a_leap_day(spark, make_source):
    lines = [
        line("M", 1, "2023-02-27"),
        line("M", 2, "2023-02-28"),
        line("M", 4, "2024-09-01"),
    ]
    assert trailing_demand(
        spark, make_source(order_lines=lines), Scope(date(2024, 2, 29))
    ).collect() == [("M", 6, 1)]


def test_snapshot_is_empty_when_only_another_sales_org_has_the_latest_week(
    spark, make_source
):
    weeks = [price("M", week_of="2025-06-23"), price("M", sales_org="1000")]
    assert latest_price_snapshot(spark, make_source(material_weeks=weeks)).isEmpty()
