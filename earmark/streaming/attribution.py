"""Incremental attribution of streaming order lines to commitment windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import total
from earmark.operators.range_totals import LAST_DAY, DistinctCount, range_totals
from earmark.operators.ranges import DAY
from earmark.operators.repeated_keys import flag_candidate_keys
from earmark.plans.report.matching import MATCH_KEY, get_candidate_sales
from earmark.plans.report.sales import attributable_lines, sold_and_missed_columns
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.tables import AppendOnlyTable, MergedTable
from earmark.sources.warehouse import Warehouse
from earmark.streaming.arrivals import (
    for_each_batch,
    replay,
    get_or_create_window_snapshot,
)

_ORDER_KEY = [*MATCH_KEY, "s_ord_num"]


def stream_attributed_sales(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Replay order lines to compute each window's sold quantity, missed quantity, order count and last sale date."""
    return replay(keep_window_sales, Warehouse(spark, source, scope), ["order_lines"])


def keep_window_sales(warehouse: Warehouse, output: str) -> DataFrame:
    """Merge incoming order lines into the stored totals for a fixed snapshot of windows.

    An order must be counted once even if its lines arrive months apart, so a state table records each
    order's sale dates for deduplication. It grows with the sales, not with the windows each sale matches.
    """
    windows = get_or_create_window_snapshot(warehouse, output)
    state_table = AppendOnlyTable(warehouse.spark, f"{output}/order_days")
    totals_table = MergedTable(warehouse.spark, f"{output}/window_sales", _sum_deltas)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        quantity_aggs = (
            F.sum(quantity).alias(name)
            for name, quantity in sold_and_missed_columns().items()
        )
        order_days = (
            get_candidate_sales(batch_df, windows)
            .groupBy(*_ORDER_KEY, DAY)
            .agg(*quantity_aggs)
        )
        state_table.merge(order_days.withColumn("batch", F.lit(label)), label)
        state_df = state_table.read()
        is_new = F.col("batch") == label
        totals_table.merge(
            _sum_deltas(
                _compute_window_deltas(
                    windows, state_df.filter(is_new), state_df.filter(~is_new)
                )
            ),
            label,
        )

    for_each_batch(attributable_lines(warehouse), output, process_batch)
    return totals_table.read()


def _compute_window_deltas(
    windows: DataFrame, batch_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute a batch's deltas per window, counting an order only if none of its recorded dates fall in the window.

    False positives from the key filter are harmless: the history of an order outside the batch affects no totals.
    """
    prior_events = flag_candidate_keys(
        history_df.select(*_ORDER_KEY, DAY), batch_df.select(_ORDER_KEY), "was_counted"
    ).filter("was_counted")
    events = batch_df.unionByName(prior_events, allowMissingColumns=True)
    order_count = DistinctCount("s_ord_num", "order_count", unless="was_counted")
    deltas = range_totals(
        windows,
        ["order_guid"],
        events,
        MATCH_KEY,
        ["sold_qty", "missed_qty"],
        order_count,
    )
    return deltas.filter(F.col(LAST_DAY).isNotNull()).withColumnRenamed(
        LAST_DAY, "last_sale_date"
    )


def _sum_deltas(gains: DataFrame) -> DataFrame:
    return gains.groupBy("order_guid").agg(
        total("sold_qty").alias("sold_qty"),
        total("missed_qty").alias("missed_qty"),
        F.sum("order_count").alias("order_count"),
        F.max("last_sale_date").alias("last_sale_date"),
    )
