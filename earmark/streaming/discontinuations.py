"""Streaming alerts for windows whose material becomes discontinued in a weekly snapshot."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.operators.joins import lookup_join
from earmark.operators.versions import get_latest_records
from earmark.plans.report.materials import (
    is_discontinued,
    is_soon_after_start,
    get_snapshots,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.tables import AppendOnlyTable, MergedTable
from earmark.sources.warehouse import Warehouse
from earmark.streaming.arrivals import (
    for_each_batch,
    replay,
    get_or_create_window_snapshot,
)


def stream_discontinuation_alerts(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Replay the weekly snapshots and alert on active and future windows whose material becomes discontinued."""
    return replay(
        alert_on_discontinuation, Warehouse(spark, source, scope), ["material_weeks"]
    )


def alert_on_discontinuation(warehouse: Warehouse, output: str) -> DataFrame:
    """Check a static set of windows against a stream of complete snapshots, which must arrive oldest first.

    An alert fires when a material is discontinued but was not in the previous snapshot that included it.
    """
    scope = warehouse.scope
    windows = get_or_create_window_snapshot(warehouse, output)
    alerts_table = AppendOnlyTable(warehouse.spark, f"{output}/discontinuation_alerts")
    status_table = MergedTable(
        warehouse.spark, f"{output}/last_statuses", _get_latest_statuses
    )
    discontinued = is_discontinued("dchain_sales_status", scope).eqNullSafe(True)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        statuses = batch.groupBy("material", "week_of").agg(
            F.bool_or(discontinued).alias("is_discontinued"),
            F.min(F.when(discontinued, F.col("valid_from"))).alias("disco_date"),
        )
        status_history = (
            statuses.unionByName(status_table.read())
            if status_table.exists()
            else statuses
        )
        # Write alerts first: once this batch's statuses are merged, its transitions can no longer be detected.
        alerts_table.merge(_build_alerts(status_history, windows, scope), batch_label)
        status_table.merge(_get_latest_statuses(statuses), batch_label)

    for_each_batch(get_snapshots(warehouse), output, process_batch)
    return alerts_table.read()


def _build_alerts(statuses: DataFrame, windows: DataFrame, scope: Scope) -> DataFrame:
    was_discontinued = F.lag("is_discontinued").over(
        Window.partitionBy("material").orderBy("week_of")
    )
    newly_discontinued = statuses.withColumn(
        "turns", F.col("is_discontinued") & ~was_discontinued
    ).filter("turns")
    return lookup_join(
        newly_discontinued,
        windows,
        "material",
        "inner",
        F.col("end_date") >= F.col("week_of"),
    ).select(
        "order_guid",
        "week_of",
        "material",
        "held_qty",
        "disco_date",
        is_soon_after_start("disco_date", scope).eqNullSafe(True).alias("is_early"),
    )


def _get_latest_statuses(statuses: DataFrame) -> DataFrame:
    return get_latest_records(statuses, ["material"], "week_of")
