"""Compare commitment consumption with a brute-force reference that checks every sale against every window."""

from datetime import date

import pytest

from earmark.plans.windows.consumption import commitment_consumption
from tests.support.results import (
    index_by_key,
    get_values,
    collect_rows,
    run_reference_sql,
)
from tests.support.tables import commitment, line

KEY_COLUMNS = {"MAT_PLANT": "plant", "TRACK_CODE": "track_code", "SOLD_TO": "sold_to"}


def brute_force_consumption(source: str) -> dict:
    windows = sorted(
        collect_rows(run_reference_sql(source, "current_windows")),
        key=lambda row: get_values(row, "end_date", "order_guid"),
    )
    sales = [
        row
        for row in collect_rows(run_reference_sql(source, "sales_at_grain"))
        if row["reason_rej"] is None
    ]
    sort_columns = ("doc_date", "s_ord_num", "plant", "track_code", "sold_to")
    remaining_qty = {window["order_guid"]: window["held_qty"] for window in windows}
    exhausted_dates = {}
    for sale in sorted(
        sales,
        key=lambda row: [
            (value is not None, value) for value in get_values(row, *sort_columns)
        ],
    ):
        unallocated_qty = sale["cml_or_qty"] or 0
        for window in windows:
            guid = window["order_guid"]
            if (
                unallocated_qty > 0
                and remaining_qty[guid] > 0
                and matches(window, sale)
            ):
                consumed_qty = min(unallocated_qty, remaining_qty[guid])
                unallocated_qty -= consumed_qty
                remaining_qty[guid] -= consumed_qty
                if remaining_qty[guid] == 0:
                    exhausted_dates[guid] = sale["doc_date"]
    held_qty = {window["order_guid"]: window["held_qty"] for window in windows}
    return {
        guid: (held_qty[guid] - qty, qty, exhausted_dates.get(guid))
        for guid, qty in remaining_qty.items()
    }


def matches(window: dict, sale: dict) -> bool:
    return (
        sale["material"] == window["material"]
        and sale[KEY_COLUMNS[window["sale_level_flag"]]] == window["match_key"]
        and sale["doc_date"] is not None
        and window["start_date"] <= sale["doc_date"] <= window["end_date"]
    )


def outcomes(spark, source, **options) -> dict:
    rows = index_by_key(commitment_consumption(spark, source, **options))
    return {
        guid: get_values(row, "consumed_qty", "remaining_qty", "exhausted_date")
        for guid, row in rows.items()
    }


@pytest.mark.parametrize(
    "busy_sales", [0, 200, 10**6], ids=["all busy", "one busy", "none busy"]
)
def test_matches_brute_force_on_messy_data(cluster_like, messy, busy_sales):
    assert outcomes(
        cluster_like, messy, busy_sales=busy_sales
    ) == brute_force_consumption(messy)


def test_matches_brute_force_on_sample_data(spark, data_dir):
    assert outcomes(
        spark, f"{data_dir}/sf0.001", busy_sales=0
    ) == brute_force_consumption(f"{data_dir}/sf0.001")


def test_excess_carries_over_to_next_window_across_match_levels(spark, make_source):
    source = make_source(
        commitments=[
            commitment("over", apo_product="M", quantity=9, date_to="20240201"),
            commitment(
                "plant",
                apo_product="M",
                quantity=5,
                date_to="20240601",
                reason_code=90019,
            ),
            commitment("account", apo_product="M", quantity=10),
            commitment("empty", apo_product="M", quantity=0),
        ],
        order_lines=[
            line("M", 8),
            line("M", -3, "2024-03-02"),
            line("M", 4, "2024-03-03", sold_to="other"),
        ],
    )
    assert outcomes(spark, source) == {
        "over": (0, 9, None),
        "plant": (5, 0, date(2024, 3, 1)),
        "account": (3, 7, None),
        "empty": (0, 0, None),
    }
