"""Tests for note recovery and hold recommendations, which are heuristic and have no reference SQL."""

from collections import Counter
from datetime import date

import pytest

from earmark import Scope
from earmark.plans.audits.notes import malformed_note_recovery
from earmark.plans.inventory.recommendation import (
    DEFAULT_POLICY,
    hold_quantity_recommendation,
)
from tests.support.results import (
    index_by_key,
    get_values,
    collect_rows,
    run_reference_sql,
)
from tests.support.tables import commitment, line, price, stock

# Synthetic malformed notes mapped to the expected (repaired_note, frequency_source, requestor_listed).
REPAIR_CASES = {
    "rev_new site_120_26_bob": ("rev new site_120_26_bob", "NOTE", True),
    "site_120_26_BOB _": ("site_120_26_bob", "NOTE", True),
    "site 120/26/gone": ("site_120_26_gone", "NOTE", False),
    "rev_site_1,200ea_12.0_bob": ("rev site_1200_12_bob", "NOTE", True),
    "rev_site_40_wk_bob": ("rev site_40_6_bob", "REQUESTOR_HABIT", True),
    "site #12_52_bob": ("site #12_52_6_bob", "REQUESTOR_HABIT", True),
    "line one\nline two_40_gone": ("line one\nline two_40_52_gone", "COMMONEST", False),
    "site_40_26": ("site_40_26_", "NOTE", False),
    "rev_site_37_13_bob": ("rev site_37_13_bob", "NOTE", True),
    "site_37_13": ("site_37_13_", "NOTE", False),
    "site_40": ("site_40_52_", "COMMONEST", False),
    "rev_site__52_bob": (None, "NOTE", True),
    "ticket 4711": (None, None, False),
    None: (None, None, False),
}


def test_repairs_malformed_notes(spark, make_source):
    well_formed = [
        commitment(f"good {n}", note)
        for n, note in enumerate(["x_1_6_bob", "x_1_52_eve", "x_1_52_eve"])
    ]
    superseded = commitment("good 0", "broken once", loaded_at="2023-01-01")
    malformed = [commitment(str(note), note) for note in REPAIR_CASES]
    source = make_source(
        commitments=[*well_formed, superseded, *malformed],
        employees=[{"username": "bob"}] * 2,
    )
    recovered = index_by_key(
        malformed_note_recovery(spark, source), "fixreq_comments_note"
    )
    columns = ("repaired_note", "frequency_source", "requestor_listed")
    assert {
        note: get_values(row, *columns) for note, row in recovered.items()
    } == REPAIR_CASES


def test_recovers_forecasts_from_corrupted_sample_notes(spark, data_dir, make_source):
    parsed = collect_rows(
        run_reference_sql(f"{data_dir}/sf0.01", "commitment_expectations")
    )
    valid_rows = [
        row
        for row in parsed
        if row["forecast_sale"] is not None and row["forecast_frequency_month"]
    ]
    corrupted = {}
    for i, row in enumerate(valid_rows):
        text, quantity, _, requestor = row["fixreq_comments_note"].split("_")
        corrupted[f"prefixed {i}"] = (f"re_{row['fixreq_comments_note']}", row)
        corrupted[f"shortened {i}"] = (f"{text}_{quantity}_{requestor}", row)
    source = make_source(
        commitments=[commitment(name, note) for name, (note, _) in corrupted.items()]
    )
    recovered = index_by_key(malformed_note_recovery(spark, source))
    for name, (_, row) in corrupted.items():
        columns = (
            ["forecast_sale", "forecast_frequency"]
            if name.startswith("prefixed")
            else ["forecast_sale"]
        )
        assert get_values(recovered[name], *columns) == get_values(row, *columns)


@pytest.fixture(scope="module")
def advice(spark, make_source):
    """Recommendations by commitment. Materials with sales average one unit a day, or about 90 per review period."""
    active_fields = {
        "fixed_demand_indicator": "Active",
        "date_to": "20251231",
        "quantity": 100,
    }
    overrides = {
        "fits": {},
        "too much": {"quantity": 500},
        "too little": {"quantity": 5},
        "ending": {"quantity": 500},
        "shipped elsewhere": {},
        "shipped abroad": {},
        "missed": {},
        "idle": {},
        "new": {"date_from": "20250630", "note": "x_360_12_bob"},
        "new and vague": {"date_from": "20250620", "note": "x_TBD_12_bob"},
    }
    sale_overrides = {name: {} for name in ("fits", "too much", "too little", "ending")}
    sale_overrides |= {
        "shipped elsewhere": {"plant": "A2"},
        "shipped abroad": {"plant": "B1"},
        "missed": {"reason_rej": "30"},
    }
    source = make_source(
        commitments=[
            *(
                commitment(name, **active_fields | fields)
                for name, fields in overrides.items()
            ),
            commitment("over"),
        ],
        order_lines=[
            line(name, 1, "2025-05-01", **fields)
            for name, fields in sale_overrides.items()
            for _ in range(180)
        ],
        material_weeks=[
            price("too much"),
            price("too little"),
            price("ending", dchain_sales_status="DV"),
        ],
        stock_balances=[stock("shipped elsewhere", 7, plant="A2")],
        plants=[{"plant": plant} for plant in ("A1", "A2", "A2", "B1")],
    )
    return index_by_key(hold_quantity_recommendation(spark, source))


def test_recommends_expected_actions(advice):
    assert {name: row["action"] for name, row in advice.items()} == {
        **dict.fromkeys(
            ["fits", "shipped abroad", "missed", "new", "new and vague"], "KEEP"
        ),
        **dict.fromkeys(["too much", "too little", "ending"], "RESIZE"),
        "shipped elsewhere": "MOVE",
        "idle": "RELEASE",
    }
    assert get_values(
        advice["shipped elsewhere"], "recommended_plant", "available_qty"
    ) == ("A2", 7)
    assert get_values(advice["idle"], "recommended_qty", "expected_saving") == (0, None)


def test_holds_safety_stock_unless_excess_would_be_written_off(advice):
    quantities = {name: row["recommended_qty"] for name, row in advice.items()}
    assert (
        quantities["ending"]
        < 90
        < quantities["too much"]
        == quantities["too little"]
        < 110
    )
    assert all(
        advice[name]["expected_saving"] > 0
        for name in ("too much", "too little", "ending")
    )


def test_accounts_for_move_costs_and_reports_shortfalls(spark, make_source):
    """Each material sells one unit a day at a price of 2, so the optimal hold quantity is 98."""
    active_fields = {"fixed_demand_indicator": "Active", "date_to": "20251231"}
    cases = {
        "move": (60, "A2"),
        "dear to change": (60, "A2"),
        "dear way back": (98, "A3"),
        "grow": (5, "A1"),
    }
    cases["slow to buy"] = (5, "A1")
    sales = [
        line(name, 1, "2025-05-01", plant=plant)
        for name, (_, plant) in cases.items()
        for _ in range(170)
    ]
    source = make_source(
        commitments=[
            commitment(name, quantity=held_qty, **active_fields)
            for name, (held_qty, _) in cases.items()
        ],
        order_lines=sales
        + [line(name, 1, "2025-05-01") for name in cases for _ in range(10)],
        material_weeks=list(map(price, cases)),
        stock_balances=[
            stock(name, 20, plant=plant) for name, (_, plant) in cases.items()
        ],
        plants=[{"plant": plant} for plant in ("A1", "A2", "A3")],
        material_costs=[
            {"material": "dear to change", "change_cost": 500},
            {"material": "slow to buy", "lead_time_days": 200},
        ],
        transfer_lanes=[{"from_plant": "A3", "to_plant": "A1", "unit_cost": 1}],
    )
    columns = (
        "action",
        "recommended_plant",
        "recommended_qty",
        "transfer_qty",
        "purchase_qty",
    )
    assert {
        name: get_values(row, *columns)
        for name, row in index_by_key(
            hold_quantity_recommendation(spark, source)
        ).items()
    } == {
        "move": ("MOVE", "A2", 98, 60, 18),
        "dear to change": ("KEEP", "A1", 60, 0, 0),
        "dear way back": ("KEEP", "A1", 98, 0, 0),
        "grow": ("RESIZE", "A1", 98, 0, 73),
        "slow to buy": ("RESIZE", "A1", 25, 0, 0),
    }


def test_every_open_window_has_recommendation_with_non_negative_saving(spark, messy):
    recommendations = index_by_key(hold_quantity_recommendation(spark, messy))
    assert recommendations.keys() == {
        row["order_guid"]
        for row in collect_rows(run_reference_sql(messy, "current_windows"))
        if row["is_open"]
    }
    assert all(
        row["recommended_qty"] >= 0 and (row["expected_saving"] or 0) >= 0
        for row in recommendations.values()
    )


def test_recommended_quantities_cost_less_than_held_quantities_in_backtest(
    spark, data_dir
):
    source = f"{data_dir}/sf0.1"
    policy = DEFAULT_POLICY
    recommendations = index_by_key(
        hold_quantity_recommendation(spark, source, Scope(date(2025, 3, 31)))
    )
    demand = Counter()
    for sale in collect_rows(run_reference_sql(source, "window_matches")):
        if date(2025, 4, 1) <= sale["doc_date"] <= date(2025, 6, 29):
            demand[sale["order_guid"]] += max(sale["sold"] + sale["missed"], 0)

    def compute_cost(qty_column: str) -> float:
        shortages = [
            float(demand[guid] - row[qty_column])
            for guid, row in recommendations.items()
        ]
        return sum(
            (
                gap * policy.lost_margin
                if gap > 0
                else -gap * policy.yearly_holding_cost / 4
            )
            for gap in shortages
        )

    assert compute_cost("recommended_qty") < 0.85 * compute_cost("held_qty")
