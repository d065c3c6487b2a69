"""Boundary tests for analysis thresholds, with hand-calculated expected values."""

from decimal import Decimal

from earmark.plans.demand.history import demand_pattern_classes
from earmark.plans.inventory.cover import stock_transfer_proposals
from earmark.plans.inventory.value import material_abc_classes
from earmark.plans.windows.credit import cogs_at_historic_price
from earmark.plans.windows.promises import customer_promise_record
from earmark.plans.windows.renewals import commitment_renewal_chains
from tests.support.results import index_by_key, get_values
from tests.support.tables import commitment, line, price, stock


def test_promise_is_fulfilled_at_seventy_percent_or_above(spark, make_source):
    ordered_qty = {"a": "83.999", "b": 84, "c": 0, "d": "83.96", "e": 120}
    oversized = commitment("f", f"x_{'9' * 37}_12_bob")
    source = make_source(
        commitments=[*map(commitment, ordered_qty), oversized],
        order_lines=[line(*sale) for sale in ordered_qty.items()],
    )
    record = index_by_key(customer_promise_record(spark, source), "match_key")["C1"]
    assert get_values(
        record, "commitment_count", "failed_count", "longest_failed_run"
    ) == (6, 4, 2)


def test_variation_at_threshold_is_classified_as_lumpy(spark, make_source):
    monthly_qty = {
        "at": (17, 3),
        "under": ("16.999", 3),
        "huge": ("999999999999999.999",) * 2,
    }
    days = ["2024-03-01", "2024-04-01"]
    lines = [
        line(name, qty, day)
        for name, quantities in monthly_qty.items()
        for qty, day in zip(quantities, days)
    ]
    patterns = index_by_key(
        demand_pattern_classes(spark, make_source(order_lines=lines * 20)), "material"
    )
    assert {name: row["pattern"] for name, row in patterns.items()} == {
        "at": "LUMPY",
        "under": "INTERMITTENT",
        "huge": "INTERMITTENT",
    }


def test_abc_class_changes_when_preceding_cumulative_share_reaches_threshold(
    spark, make_source
):
    values = {"first": 80, "second": 15, "third": 5, "returned": -9}
    lines = [line(name, value, "2025-01-01") for name, value in values.items()]
    classes_df = material_abc_classes(
        spark, make_source(order_lines=lines, material_weeks=list(map(price, values)))
    )
    assert [row.abc_class for row in classes_df.orderBy("value_rank").collect()] == [
        "A",
        "B",
        "C",
        "C",
    ]


def test_historic_cost_is_rounded_after_aggregation(spark, make_source):
    source = make_source(
        commitments=[commitment("M")],
        order_lines=[
            line("M", 1, day)
            for day in ("2024-02-04", "2024-02-05", "2024-03-01", "2024-04-01")
        ],
        material_weeks=[
            price("M", "0.0020", week_of="2024-02-05"),
            price("M", None, week_of="2024-03-04"),
            price("M"),
        ],
    )
    assert cogs_at_historic_price(spark, source).collect() == [
        ("M", "M", 4, 1, Decimal("0.01"), 8)
    ]


def test_renewal_starts_within_45_days_of_previous_end_date(spark, make_source):
    dates = {
        "first": ("20230101", "20230331"),
        "day 45": ("20230515", "20230831"),
        "day 46": ("20231016", "20231231"),
    }
    rows = [
        commitment(name, apo_product="M", date_from=start, date_to=end)
        for name, (start, end) in dates.items()
    ]
    chains = index_by_key(
        commitment_renewal_chains(spark, make_source(commitments=rows))
    )
    assert [
        get_values(chains[name], "previous_guid", "idle_run") for name in dates
    ] == [(None, 1), ("first", 2), (None, 1)]


def test_surplus_equal_to_shortfall_is_allocated_to_single_plant(spark, make_source):
    active_fields = {
        "apo_product": "M",
        "fixed_demand_indicator": "Active",
        "date_to": "20251231",
    }
    shortfalls = {"A1": 10, "A2": 7}
    source = make_source(
        commitments=[
            commitment(plant, apo_location=plant, quantity=qty, **active_fields)
            for plant, qty in shortfalls.items()
        ],
        stock_balances=[
            stock("M", on_hand, plant=plant)
            for plant, on_hand in [("A3", 10), ("A4", 3), ("A5", 3)]
        ],
    )
    assert sorted(stock_transfer_proposals(spark, source).collect()) == [
        ("M", "A3", "A1", 10),
        ("M", "A4", "A2", 3),
        ("M", "A5", "A2", 3),
    ]
