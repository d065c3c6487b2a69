"""Streaming alerts for when a window's cumulative sales first reach its held quantity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.functions.dates import SECONDS_PER_DAY
from earmark.functions.decimals import (
    QUANTITY_TYPE,
    clamp_non_negative,
    null_to_zero,
    total,
)
from earmark.operators.joins import lookup_join
from earmark.operators.range_totals import range_totals
from earmark.operators.ranges import DAY, range_join
from earmark.operators.running import running_totals
from earmark.plans.report.matching import MATCH_KEY, get_candidate_sales
from earmark.plans.windows.base import get_sold_lines, get_candidate_windows
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.tables import AppendOnlyTable, MergedTable
from earmark.sources.warehouse import Warehouse
from earmark.streaming.arrivals import (
    for_each_batch,
    replay,
    get_or_create_window_snapshot,
)

_SLOT_SECONDS = 7 * SECONDS_PER_DAY
_SLOT_KEY = [*MATCH_KEY, "slot"]


def stream_sell_through_alerts(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Replay the order lines and alert once for each window whose accepted sales reach its held quantity."""
    return replay(
        alert_on_sell_through, Warehouse(spark, source, scope), ["order_lines"]
    )


def alert_on_sell_through(warehouse: Warehouse, output: str) -> DataFrame:
    """Check a static set of windows against order lines, which must arrive in ``loaded_at`` order.

    Returns can reduce a running total, so the first threshold crossing must be located within the batch.
    To avoid joining every window to every sale, the batch is first aggregated into time buckets, and
    individual sales are checked only in buckets where a window may reach its threshold.
    """
    windows = get_or_create_window_snapshot(warehouse, output)
    alerts_table = AppendOnlyTable(warehouse.spark, f"{output}/sell_through_alerts")
    totals_table = MergedTable(warehouse.spark, f"{output}/running_totals", _sum_deltas)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        pending_windows = windows.filter(F.col("held_qty") > 0)
        if totals_table.exists():
            pending_windows = lookup_join(
                pending_windows, alerts_table.read(), "order_guid", "left_anti"
            )
            pending_windows = lookup_join(
                pending_windows,
                totals_table.read().toDF("order_guid", "carried_qty"),
                "order_guid",
            )
        else:
            pending_windows = pending_windows.withColumn("carried_qty", F.lit(0))
        sales = materialize(_aggregate_arrivals(batch, windows), "arrivals")
        bucket_totals = materialize(
            _compute_slot_totals(pending_windows, sales), "slots"
        )
        # Write alerts first: once this batch is merged into the totals, its alerts cannot be recomputed.
        alerts_table.merge(
            _find_first_threshold_crossings(
                bucket_totals.filter("may_cross"), sales, warehouse.scope
            ),
            batch_label,
        )
        totals_table.merge(_sum_deltas(bucket_totals), batch_label)

    for_each_batch(get_sold_lines(warehouse), output, process_batch)
    return alerts_table.read()


def _aggregate_arrivals(batch: DataFrame, windows: DataFrame) -> DataFrame:
    return (
        get_candidate_sales(batch, windows)
        .groupBy(*MATCH_KEY, DAY, "loaded_at")
        .agg(total("cml_or_qty").alias("net_qty"))
        .withColumn("rise_qty", clamp_non_negative("net_qty"))
        .withColumn("slot", F.floor(F.unix_seconds("loaded_at") / _SLOT_SECONDS))
    )


def _compute_slot_totals(pending_windows: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each window's opening total per time bucket and flag where it may first reach its threshold."""
    window_spec = Window.partitionBy("order_guid").orderBy("slot")
    before_qty = F.col("before_qty")
    held_qty = F.col("held_qty")
    window_buckets = get_candidate_windows(pending_windows, sales, ["slot"])
    return (
        range_totals(
            window_buckets,
            ["order_guid", "slot"],
            sales,
            _SLOT_KEY,
            ["net_qty", "rise_qty"],
        )
        .withColumn(
            "before_qty",
            null_to_zero("carried_qty")
            + F.sum("net_qty").over(window_spec)
            - F.col("net_qty"),
        )
        .withColumn(
            "may_cross",
            (before_qty + F.col("rise_qty") >= held_qty)
            & (F.max(before_qty).over(window_spec) < held_qty),
        )
        .select(
            "order_guid",
            *_SLOT_KEY,
            "start_date",
            "end_date",
            held_qty,
            before_qty,
            "net_qty",
            "may_cross",
        )
    )


def _find_first_threshold_crossings(
    candidate_buckets: DataFrame, sales: DataFrame, scope: Scope
) -> DataFrame:
    sales_by_timestamp = (
        range_join(sales, candidate_buckets.drop("net_qty"), _SLOT_KEY, scope.as_of)
        .groupBy(
            "order_guid", "material", "held_qty", "slot", "before_qty", "loaded_at"
        )
        .agg(F.sum("net_qty").alias("net_qty"))
    )
    alert = F.struct(F.col("loaded_at").alias("alerted_at"), "qty_at_alert")
    return (
        running_totals(
            sales_by_timestamp,
            ["order_guid", "slot"],
            ["loaded_at"],
            in_slot_qty=F.col("net_qty"),
        )
        .withColumn(
            "qty_at_alert",
            (F.col("before_qty") + F.col("in_slot_qty")).cast(QUANTITY_TYPE),
        )
        .filter("qty_at_alert >= held_qty")
        .groupBy("order_guid", "material", "held_qty")
        .agg(F.min(alert).alias("alert"))
        .select("order_guid", "material", "held_qty", "alert.*")
    )


def _sum_deltas(changes: DataFrame) -> DataFrame:
    return changes.groupBy("order_guid").agg(total("net_qty").alias("net_qty"))
