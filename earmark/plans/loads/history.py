"""Historical snapshots of the commitment report at past quarter ends."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.functions.dates import parse_compact_date, recent_quarter_ends
from earmark.functions.decimals import MONEY_TYPE, safe_divide, safe_ratio, total
from earmark.plans.report.performance import (
    REPORT_SOURCES,
    build_report,
    rank_or_unranked,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import create_scratch_folder
from earmark.sources.tables import StoredTable
from earmark.sources.warehouse import Warehouse

BACKFILL_QUARTERS = 3


def report_history_backfill(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Backfill point-in-time report snapshots for recent quarter ends and return a summary of the history."""
    history = get_report_history_table(
        spark, output or create_scratch_folder(spark, "history")
    )
    backfill(
        history,
        Warehouse(spark, source, scope),
        recent_quarter_ends(scope.as_of, BACKFILL_QUARTERS),
    )
    return (
        history.read()
        .groupBy(
            "report_date",
            "sale_level_flag",
            rank_or_unranked().alias("performance_rank"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_guid").alias("commitment_count"),
            total("actual_sold_qty").alias("actual_sold_qty"),
            total("mi_cost", MONEY_TYPE).alias("mi_cost"),
            total("cogs", MONEY_TYPE).alias("cogs"),
        )
    )


def rank_transitions(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count commitments by performance rank transition between the last two quarter ends."""
    warehouse = Warehouse(spark, source, scope)
    previous, current = (
        build_report_snapshot(warehouse, quarter_end)
        .select("order_guid", rank_or_unranked().alias(name))
        .distinct()
        for name, quarter_end in zip(
            ["previous_rank", "current_rank"], recent_quarter_ends(scope.as_of, 2)
        )
    )
    previous_rank_total = F.sum("commitment_count").over(
        Window.partitionBy("previous_rank")
    )
    return (
        previous.join(current, "order_guid", "full")
        .fillna("ABSENT", ["previous_rank", "current_rank"])
        .groupBy("previous_rank", "current_rank")
        .agg(F.count("*").alias("commitment_count"))
        .withColumn(
            "share_of_previous", safe_ratio("commitment_count", previous_rank_total)
        )
    )


def report_cost_bridge(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Break down each plant's committed cost change over the last quarter into additions, drops, quantity and price.

    Quantity changes are valued at the opening price. The residual is attributed to price.
    """
    warehouse = Warehouse(spark, source, scope)
    join_keys = ["order_guid", "material", "plant"]
    opening, closing = (
        build_report_snapshot(warehouse, quarter_end)
        .filter(F.col("mi_cost").isNotNull())
        .groupBy(join_keys)
        .agg(
            total("mi_qty").alias(f"{side}_qty"),
            total("mi_cost", MONEY_TYPE).alias(side),
        )
        for side, quarter_end in zip(
            ["opening", "closing"], recent_quarter_ends(scope.as_of, 2)
        )
    )
    old_cost = F.col("opening")
    new_cost = F.col("closing")
    at_opening_price = safe_divide(
        old_cost * (F.col("closing_qty") - F.col("opening_qty")),
        F.col("opening_qty"),
        2,
    )
    quantity_effect = F.when(F.col("opening_qty") == 0, new_cost - old_cost).otherwise(
        at_opening_price
    )
    return (
        opening.join(closing, join_keys, "full")
        .withColumn("by_quantity", quantity_effect)
        .groupBy("plant")
        .agg(
            total(old_cost, MONEY_TYPE).alias("opening_cost"),
            total(new_cost, MONEY_TYPE, where=old_cost.isNull()).alias("added_cost"),
            total(old_cost, MONEY_TYPE, where=new_cost.isNull()).alias("dropped_cost"),
            total("by_quantity", MONEY_TYPE).alias("quantity_effect"),
            total(new_cost - old_cost - F.col("by_quantity"), MONEY_TYPE).alias(
                "price_effect"
            ),
            total(new_cost, MONEY_TYPE).alias("closing_cost"),
        )
    )


def build_report_snapshot(warehouse: Warehouse, report_date: date) -> DataFrame:
    """Build the report as of ``report_date``, using only the rows available at that time.

    The source holds each commitment's status as of ``scope.as_of``, so commitments that have expired
    since ``report_date`` are reset to active.
    """
    snapshot = warehouse.known_on(report_date)
    if report_date < warehouse.scope.as_of:
        status = F.col("fixed_demand_indicator")
        was_active = (status == "Expired") & (
            parse_compact_date(F.col("date_to")) >= report_date
        )
        past_status = F.when(was_active, "Active").otherwise(status)
        snapshot = snapshot.with_tables(
            commitments=snapshot.table("commitments").withColumn(
                "fixed_demand_indicator", past_status
            )
        )
    return build_report(snapshot)


def get_report_history_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/commitment_report_history")


def backfill(
    history: StoredTable,
    warehouse: Warehouse,
    report_dates: Iterable[date],
    rebuild: bool = False,
) -> None:
    """Write a snapshot for each date. Completed dates are skipped, or overwritten one at a time with ``rebuild``."""
    warehouse.check(*REPORT_SOURCES)
    for report_date in report_dates:
        if rebuild or not history.has(str(report_date)):
            history.put(
                build_report_snapshot(warehouse, report_date),
                str(report_date),
                partition_by=["report_date"],
            )
