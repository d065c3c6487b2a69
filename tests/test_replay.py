"""Test splitting historical data into micro-batches for replay."""

from earmark import Warehouse
from earmark.streaming.arrivals import replay
from tests.support.tables import line
from tests.support.usage import collect_stage_metrics


def test_replay_writes_batches_without_sorting(spark, make_source):
    lines = [line("M", i, f"2024-03-{i % 30 + 1:02d}") for i in range(300)]
    warehouse = Warehouse(spark, make_source(order_lines=lines))
    stages = collect_stage_metrics(
        spark, lambda: replay(lambda arrivals, output: None, warehouse, ["order_lines"])
    )
    assert [
        (stage.rows_written, stage.memory) for stage in stages if stage.rows_written
    ] == [(len(lines), 0)]
