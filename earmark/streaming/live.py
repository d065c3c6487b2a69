"""Run the streaming jobs incrementally on landing directories."""

from pyspark.sql import DataFrame

from earmark.sources.warehouse import Warehouse
from earmark.streaming.arrivals import read_arrivals
from earmark.streaming.attribution import keep_window_sales
from earmark.streaming.commitments import flag_errors, pair_early_orders
from earmark.streaming.discontinuations import alert_on_discontinuation
from earmark.streaming.order_lines import keep_daily_plant_sales, keep_line_versions
from earmark.streaming.sell_through import alert_on_sell_through

# Maps each job name to its function and streaming input tables.
LIVE_JOBS = {
    "attributed_sales": (keep_window_sales, ["order_lines"]),
    "commitment_errors": (flag_errors, ["commitments"]),
    "daily_plant_sales": (keep_daily_plant_sales, ["order_lines"]),
    "discontinuation_alerts": (alert_on_discontinuation, ["material_weeks"]),
    "early_orders": (pair_early_orders, ["commitments", "order_lines"]),
    "order_line_versions": (keep_line_versions, ["order_lines"]),
    "sell_through_alerts": (alert_on_sell_through, ["order_lines"]),
}

# These jobs need each delivery in a single micro-batch, and a byte limit could split it.
WHOLE_DELIVERY_JOBS = {"discontinuation_alerts", "sell_through_alerts"}
BATCH_BYTES = 64 << 30


def process_new_files(
    job_name: str,
    warehouse: Warehouse,
    landing_dir: str,
    output: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run the named job on its unprocessed files under ``landing_dir`` and return the result."""
    job, tables = LIVE_JOBS[job_name]
    streaming_warehouse = read_arrivals(
        warehouse,
        landing_dir,
        tables,
        0 if job_name in WHOLE_DELIVERY_JOBS else batch_bytes,
    )
    return job(streaming_warehouse, f"{output}/{job_name}")
