"""Tests for the shuffle cost of counting distinct orders across batches of order lines."""

import pytest

from earmark.streaming.attribution import stream_attributed_sales
from tests.support.results import assert_same_rows, run_reference_sql
from tests.support.tables import commitment, line
from tests.support.usage import collect_stage_metrics

MONTHS = (3, 4, 5)
ORDERS_PER_MONTH = 1000


@pytest.fixture(scope="module")
def three_months(make_source):
    """Build a source with separate orders for each month, plus one order with a line in all three months."""
    lines = [
        line(
            "M",
            1,
            f"2024-{month:02d}-{i % 28 + 1:02d}",
            s_ord_num=f"O{month}-{i}" if i else "long",
        )
        for month in MONTHS
        for i in range(ORDERS_PER_MONTH)
    ]
    date_ranges = [
        ("20240101", "20250101"),
        ("20240301", "20240315"),
        ("20240401", "20240510"),
    ]
    commitments = [
        commitment(start, apo_product="M", date_from=start, date_to=end)
        for start, end in date_ranges
    ]
    return make_source(commitments=commitments, order_lines=lines)


def test_large_batch_does_not_shuffle_previous_orders(
    cluster_like, three_months, monkeypatch
):
    monkeypatch.setattr("earmark.operators.joins.MAX_BROADCAST_KEYS", 10)
    stages = collect_stage_metrics(
        cluster_like, lambda: stream_attributed_sales(cluster_like, three_months)
    )
    assert (
        sum(stage.rows_shuffled for stage in stages)
        < 4 * len(MONTHS) * ORDERS_PER_MONTH
    )


def test_false_positive_matches_on_previous_orders_do_not_affect_results(
    spark, three_months, monkeypatch
):
    monkeypatch.setattr("earmark.operators.repeated_keys.WORD_INDEX_BITS", 1)
    assert_same_rows(
        stream_attributed_sales(spark, three_months),
        run_reference_sql(three_months, "stream_attributed_sales"),
    )
