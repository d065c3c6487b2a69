"""Shuffle cost of the window models under skew, where one material has many sales and commitments."""

import pytest
from pyspark.sql import functions as F

from earmark import Warehouse
from earmark.operators.range_totals import MAX_JOINED_FOR_SUMS
from earmark.plans.models.windows import _build_examples
from earmark.sources.scratch import materialize
from tests.support.tables import commitment, line
from tests.support.usage import collect_stage_metrics

LINE_COUNT = 20_000


@pytest.fixture
def small_limits(monkeypatch):
    monkeypatch.setattr("earmark.operators.ranges.MAX_BROADCAST_REACH", 10)
    monkeypatch.setattr("earmark.operators.range_totals.MAX_BROADCAST_RANGES", 10)
    monkeypatch.setattr("earmark.session.ROWS_PER_TASK", 2000)


def test_hot_key_sales_are_shuffled_once_into_small_partitions(
    spark, make_source, small_limits
):
    hot_commitments = [
        commitment(f"H{i}", apo_product="HOT") for i in range(MAX_JOINED_FOR_SUMS + 1)
    ]
    other_commitments = [commitment(f"M{i}") for i in range(20)]
    warehouse = Warehouse(
        spark,
        make_source(
            commitments=hot_commitments + other_commitments,
            order_lines=[line("HOT", 1), line("M0", 7)],
        ),
    )
    copy_index = F.expr(f"explode(sequence(1, if(material = 'HOT', {LINE_COUNT}, 1)))")
    lines_df = materialize(
        warehouse.table("order_lines").withColumn("n", copy_index).repartition(8),
        "test-input",
    )

    examples = []
    stages = collect_stage_metrics(
        spark,
        lambda: examples.extend(
            _build_examples(warehouse.with_tables(order_lines=lines_df)).collect()
        ),
    )
    assert [
        stage.rows_received / stage.tasks < 2500
        for stage in stages
        if stage.rows_received >= LINE_COUNT
    ] == [True]
    demand = {row.order_guid: row.demand_qty for row in examples if row.demand_qty}
    assert demand == {"M0": 7} | {
        row["order_guid"]: LINE_COUNT for row in hot_commitments
    }
