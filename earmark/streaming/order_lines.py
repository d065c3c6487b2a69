"""Incrementally maintained tables that depend only on the order line stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import utc_date
from earmark.functions.decimals import total
from earmark.operators.repeated_keys import DuplicateKeyBitmap
from earmark.operators.versions import get_latest_records
from earmark.plans.report.sales import is_sale, sold_and_missed_columns
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.tables import AppendOnlyTable, MergedTable
from earmark.sources.warehouse import Warehouse
from earmark.streaming.arrivals import for_each_batch, replay

ALLOWED_LAG_DAYS = 14

_LINE_KEY = ["s_ord_num", "s_ord_item"]


def stream_order_line_versions(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Replay the order lines into a table that holds the latest version of each line."""
    return replay(keep_line_versions, Warehouse(spark, source, scope), ["order_lines"])


def stream_daily_plant_sales(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Replay the order lines into daily totals per plant, routing late-arriving lines to a separate table."""
    return replay(
        keep_daily_plant_sales, Warehouse(spark, source, scope), ["order_lines"]
    )


def keep_line_versions(warehouse: Warehouse, output: str) -> DataFrame:
    """Upsert lines by order number and item. A late-arriving older version never overwrites a newer one."""
    table = MergedTable(
        warehouse.spark, f"{output}/current_order_lines", _get_latest_versions
    )
    lines = warehouse.table("order_lines")
    for_each_batch(
        lines,
        output,
        lambda batch, batch_label: table.merge(
            _get_latest_versions(batch), batch_label
        ),
    )
    return table.read()


def keep_daily_plant_sales(warehouse: Warehouse, output: str) -> DataFrame:
    """Add on-time sales to the daily plant totals and write late ones to a separate table.

    Lateness is computed from each line's own dates. A watermark would make it depend on the order
    in which lines arrive.
    """
    totals_table = MergedTable(
        warehouse.spark, f"{output}/daily_plant_sales", _aggregate_daily_totals
    )
    late_lines_table = AppendOnlyTable(warehouse.spark, f"{output}/late_order_lines")
    is_late = F.datediff(utc_date("loaded_at"), "doc_date") > ALLOWED_LAG_DAYS
    metric_columns = {
        "line_count": (~is_late).cast("int"),
        **{
            name: F.when(~is_late, quantity)
            for name, quantity in sold_and_missed_columns().items()
        },
        "late_count": is_late.cast("int"),
    }

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        late_lines_table.merge(batch.filter(is_late), batch_label)
        totals_table.merge(
            _aggregate_daily_totals(batch.withColumns(metric_columns)), batch_label
        )

    sales = warehouse.table("order_lines").filter(
        is_sale(warehouse.scope) & F.col("doc_date").isNotNull()
    )
    for_each_batch(sales, output, process_batch)
    return totals_table.read()


def _get_latest_versions(lines: DataFrame) -> DataFrame:
    """Return the latest version of each order line, skipping the shuffle and sort for unique keys."""
    unique_lines, duplicate_candidates = DuplicateKeyBitmap(
        lines.select(_LINE_KEY)
    ).split(lines, *_LINE_KEY)
    return unique_lines.unionByName(
        get_latest_records(duplicate_candidates, _LINE_KEY, "loaded_at")
    )


def _aggregate_daily_totals(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("plant", "doc_date").agg(
        total("line_count", "bigint").alias("line_count"),
        total("sold_qty").alias("sold_qty"),
        total("missed_qty").alias("missed_qty"),
        total("late_count", "bigint").alias("late_count"),
    )
