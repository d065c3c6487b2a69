"""Tests that check every analysis against hand-calculated results for a small synthetic warehouse.

Material M costs 2. It has two commitments for account C1 (``acct`` and its overlapping successor ``next``)
and one for plant A1 in May. Material X costs 5 and has one commitment, ``idle``, with no sales.
Each commitment has expected sales of 10 units per month.
"""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from earmark.catalog import queries
from tests.support.results import collect_rows
from tests.support.tables import commitment, line, price, stock

# Expected rows per query, in output column order, with "-" for null and numbers rounded to three decimals.
EXPECTED = {
    "demand_coverage": ["M 44 22 18 18 2 0.5"],
    "missed_sales_by_reason": ["A1 2025-06-01 30 3 3 1 2"],
    "commitment_candidates": ["M C2 4 4 4 0 A2"],
    "attribution_detail": [
        "acct O1 2025-04-10 1 4 0 4 False",
        "acct O2 2025-05-10 2 12 0 16 False",
        "acct O3 2025-06-10 3 6 0 22 False",
        "acct O4 2025-06-20 4 0 3 22 False",
        "next O3 2025-06-10 1 6 0 6 False",
        "next O4 2025-06-20 2 0 3 6 False",
        "plant O2 2025-05-10 1 12 0 12 True",
    ],
    "attribution_level_comparison": [
        "acct SOLD_TO 23 16 - 22",
        "next SOLD_TO 6 6 - 6",
        "plant MAT_PLANT 12 12 - -",
        "idle TRACK_CODE 0 0 0 0",
    ],
    "single_credit_attribution": [
        "acct M 22 22 3 0",
        "next M 6 0 0 6",
        "plant M 12 0 0 12",
        "idle X 0 0 0 0",
    ],
    "off_plant_fulfilment": [
        "A1 A1 16 1 False 0.727",
        "A1 A2 6 1 True 0.273",
        "A2 A2 6 1 False 1",
    ],
    "overlapping_commitments": [
        "acct next M SOLD_TO C1 2025-06-01 2025-07-30 60 20 False"
    ],
    "held_quantity_timeline": [
        "M A1 2025-04-01 2025-04-30 1 50 False",
        "M A1 2025-05-01 2025-05-31 2 60 True",
        "M A1 2025-06-01 2025-07-30 1 50 False",
        "M A2 2025-06-01 2025-12-31 1 20 True",
        "X A1 2024-01-01 2024-02-29 1 5 True",
    ],
    "commitment_monthly_progress": [
        "acct 2025-04-01 4 0 4 9",
        "acct 2025-05-01 12 0 16 20",
        "acct 2025-06-01 6 3 22 29",
        "next 2025-06-01 6 3 6 9",
        "plant 2025-05-01 12 0 12 10",
        "idle 2024-01-01 0 0 0 10",
        "idle 2024-02-01 0 0 0 19",
    ],
    "cohort_sell_through": [
        "2025-04-01 90003 30 2 2 70 10 0.143",
        "2025-04-01 90003 60 1 1 50 16 0.32",
        "2025-04-01 90003 90 1 1 50 22 0.44",
        *(f"2025-04-01 90019 {age} 1 1 10 10 1" for age in (30, 60)),
        *(f"2024-01-01 90003 {age} 1 0 5 0 0" for age in (30, 60, 90, 180, 360)),
    ],
    "expiring_commitments": ["acct M A1 2025-07-30 30 50 22 20.747 True"],
    "commitment_sales_uplift": [
        "acct 18 22 91 12.9 False",
        "next 34 6 30 0.333 False",
        "plant 22 12 31 8.211 False",
        "idle 0 0 60 0 False",
    ],
    "performance_summary": [
        "ALL ALL 4 4 85 40 6 185 80 76 0.411",
        "ALL GRACE PERIOD 3 3 35 18 3 85 36 32 0.376",
        "SOLD_TO ALL 2 2 70 28 6 140 56 56 0.4",
        "SOLD_TO GRACE PERIOD 1 1 20 6 3 40 12 12 0.3",
        *(
            f"{level} UNDERPERFORMING 1 1 50 22 3 100 44 44 0.44"
            for level in ("ALL", "SOLD_TO")
        ),
        *(
            f"MAT_PLANT {rank} 1 1 10 12 0 20 24 20 1"
            for rank in ("ALL", "GRACE PERIOD")
        ),
        *(f"TRACK_CODE {rank} 1 1 5 0 0 25 0 0 0" for rank in ("ALL", "GRACE PERIOD")),
    ],
    "plant_exposure": [
        "East A1 - 1 1 100 0 0 0 0 0.714",
        "East A2 - 1 1 40 0 0 40 0 0.286",
    ],
    "requestor_scorecard": [
        "REQUESTOR dan cat bob 3 1 0 0 0 145 64",
        "MANAGER dan cat - 3 1 0 0 0 145 64",
        "SENIOR_MANAGER dan - - 3 1 0 0 0 145 64",
        "REQUESTOR - - eve 1 0 0 0 - 40 12",
        "MANAGER - - - 1 0 0 0 - 40 12",
        "SENIOR_MANAGER - - - 1 0 0 0 - 40 12",
    ],
    "seller_scorecard": ["max sue 2024 1 1 25 25 - 1", "max sue 2025 2 1 140 84 25 1"],
    "analyst_review_list": ["ann acct 1 56 True False False"],
    "management_chain": [
        "ann ann 0 True True",
        "bob bob 0 True False",
        "bob cat 1 True False",
        "bob dan 2 False False",
        "cat cat 0 True False",
        "cat dan 1 False False",
    ],
    "org_commitment_rollup": [
        "ann 1 0 0 0 0 0",
        "bob 1 0 3 1 65 34",
        "cat 2 1 3 1 65 34",
        "dan 2 2 3 1 65 34",
    ],
    "account_families": ["C1 C1 1 0", "C2 C2 2 2", "C3 C2 2 2"],
    "report_reconciliation": [
        "acct 1 1 0 REPORT_ONLY 100 0",
        "next 1 1 0 REPORT_ONLY 40 0",
        "plant 1 1 0 REPORT_ONLY 20 0",
        "idle 1 1 0 REPORT_ONLY 25 0",
        "typo 2 0 1 ERRORS_ONLY 0 0",
    ],
    "repeated_key_audit": ["commitments typo  2 1"],
    "orphan_key_audit": [
        "commitments.apo_product 6 0 2 1 2",
        "commitments.apo_location 6 0 0 0 0",
        "commitments.account_number 6 0 2 1 0",
        "commitments.requestor_for_fixed 6 0 0 0 0",
        "customer_accounts.customer 3 0 1 1 0",
        *(
            f"order_lines.{column} 11 0 0 0 0"
            for column in ("material", "plant", "sold_to")
        ),
    ],
    "account_number_suggestions": ["77 0077 FORMAT Firm 1"],
    "track_code_drift": ["C2 OLD T 4 4 2025-01-05 2025-04-05"],
    "order_line_arrival_audit": [
        "2025-01-01 2 2 0 0 0 0 0",
        *(f"2025-0{month}-01 1 1 0 0 0 0 0" for month in (2, 3, 5)),
        "2025-04-01 4 3 0 0 0 0 2",
        "2025-06-01 2 2 22 22 1 6 0",
    ],
    "uncounted_order_lines": ["acct doc_type ZRE 1 7 2025-04-11"],
    "redelivery_inflation": ["acct M 22 3 20 3"],
    "commitment_profitability": [
        "acct M A1 50 22 3472 22 3 34.72 -12.72",
        "next M A2 20 6 474 6 3 4.74 1.26",
        "plant M A1 10 10 90 10 0 0.9 9.1",
        "idle X A1 5 0 300 - - - -",
    ],
    "price_week_changes": ["M REPRICED 1.5 2", "X ADDED - 5"],
    "plant_stock_cover": ["M A1 1 50 30 20 0", "M A2 1 20 0 20 0", "X A1 0 0 8 0 8"],
    "excess_stock_value": ["X 8 5 40 1 5 25"],
    "rolling_demand_history": [
        "M 2025-01-31 19 2 1",
        "M 2025-02-28 20 3 2",
        "M 2025-03-31 21 4 3",
        "M 2025-04-30 26 6 4",
        "M 2025-05-31 38 7 5",
        "M 2025-06-30 44 8 6",
    ],
}


@pytest.fixture(scope="module")
def example(make_source):
    def make_commitment(guid, quantity, start, end, **overrides):
        return commitment(
            guid,
            quantity=quantity,
            date_from=start,
            date_to=end,
            **{"apo_product": "M", **overrides},
        )

    active = {"fixed_demand_indicator": "Active"}
    managers = {"ann": ("ann", None), "bob": ("cat", "dan"), "cat": ("dan", None)}
    track_codes = {"C1": None, "C2": "T", "C3": "OLD"}
    return make_source(
        commitments=[
            make_commitment("acct", 50, "20250401", "20250730", **active),
            make_commitment(
                "next",
                20,
                "20250601",
                "20251231",
                apo_location="A2",
                note="x_120_12_eve",
                **active,
            ),
            make_commitment("plant", 10, "20250501", "20250531", reason_code=90019),
            make_commitment(
                "idle", 5, "20240101", "20240229", apo_product="X", account_number="C2"
            ),
            *[
                make_commitment(
                    "typo", 1, "20240101", None, apo_product="N", account_number="77"
                )
            ]
            * 2,
        ],
        order_lines=[
            line("M", 18, "2025-01-10", s_ord_num="O0"),
            *[line("M", 2, "2025-04-10", s_ord_num="O1")] * 2,
            line("M", 12, "2025-05-10", s_ord_num="O2"),
            line(
                "M", 6, "2025-06-10", s_ord_num="O3", plant="A2", loaded_at="2025-07-02"
            ),
            line("M", 3, "2025-06-20", s_ord_num="O4", reason_rej="30"),
            line("M", 7, "2025-04-11", s_ord_num="O5", doc_type="ZRE"),
            *(
                line(
                    "M",
                    1,
                    f"2025-0{n}-05",
                    s_ord_num=n,
                    sold_to="C2",
                    zzna_cd="OLD",
                    plant="A2",
                )
                for n in "1234"
            ),
        ],
        stock_balances=[stock("M", 30), stock("X", 8)],
        material_weeks=[
            price("M", "1.5", week_of="2025-06-23"),
            price("M"),
            price("X", 5),
        ],
        material_costs=[
            {"material": "M", "unit_margin": margin, "daily_holding_cost": "0.01"}
            for margin in (1, -2)
        ],
        item_master=[{"material": material} for material in "MXn"],
        plants=[{"plant": plant, "geo_region": "East"} for plant in ("A1", "A2")],
        customer_accounts=[
            {"customer": name, "salesorg": "CAN", "zzna_cd": code}
            for name, code in track_codes.items()
        ],
        customer_master=[
            {"customer": name, "customername": "Firm"} for name in ("C1", "C2", "0077")
        ],
        seller_alignment=[
            {
                "account": name,
                "csg_desc": "AM",
                "seller_username": "sue",
                "manager_username": "max",
            }
            for name in track_codes
        ],
        employees=[
            {
                "username": name,
                "full_name": name,
                "manager_username": manager,
                "second_manager_username": second_manager,
            }
            for name, (manager, second_manager) in managers.items()
        ],
    )


@pytest.fixture(scope="module")
def results(spark, example):
    """Submit each query in ``EXPECTED`` to a thread pool and yield the futures, keyed by query name."""
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(
            lambda query: query(spark, example).collect(), queries()[name]
        )
        for name in EXPECTED
    }
    pool.shutdown(cancel_futures=True)


def shown(value) -> str:
    if isinstance(value, Decimal | float):
        return f"{round(float(value), 3):g}"
    return "-" if value is None else str(value)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_rows(results, name):
    assert sorted(
        " ".join(map(shown, row)) for row in results[name].result()
    ) == sorted(EXPECTED[name])


def test_commitments_with_reported_outcome_match_report(spark, messy):
    exclusions, report = (
        collect_rows(queries()[name](spark, messy))
        for name in ("report_exclusions", "commitment_report")
    )
    reported_guids = {
        row["order_guid"] for row in exclusions if row["outcome"] == "REPORTED"
    }
    assert reported_guids == {row["order_guid"] for row in report}


def test_covered_plus_overcounted_demand_equals_window_sales(spark, messy):
    coverage, windows = (
        collect_rows(queries()[name](spark, messy))
        for name in ("demand_coverage", "commitment_windows")
    )
    for row in coverage:
        sold_qty = sum(
            window["sold_qty"]
            for window in windows
            if window["material"] == row["material"]
        )
        assert row["covered_qty"] + row["overcounted_qty"] == sold_qty
