"""Renewal chains of commitment windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.operators.graphs import aggregate_to_root
from earmark.operators.joins import lookup_join
from earmark.operators.ranges import DAY, range_join
from earmark.plans.report.matching import MATCH_KEY, with_sales
from earmark.plans.report.sales import attributable_lines
from earmark.plans.windows.base import materialize_windows
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

# A renewal must start within this many days before or after the previous window's end date.
RENEWAL_DAYS = 45


def commitment_renewal_chains(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Trace each window to the root of its renewal chain to find stock that is repeatedly reserved but not sold.

    ``idle_run`` is the number of consecutive windows with no orders, counting back from the current one.
    """
    warehouse = Warehouse(spark, source, scope)
    windows = materialize_windows(warehouse)
    window_sales = with_sales(windows, attributable_lines(warehouse))
    links = lookup_join(
        window_sales, _find_predecessors(windows, scope), [*MATCH_KEY, "start_date"]
    ).selectExpr(
        "order_guid",
        "previous_guid",
        "order_guid AS root_guid",
        "start_date AS chain_start_date",
        "0 AS renewal_count",
        "sold_qty AS chain_sold_qty",
        "int(order_count = 0) AS idle_run",
    )
    merge_exprs = {
        "root_guid": F.col("above_root_guid"),
        "chain_start_date": F.col("above_chain_start_date"),
        "renewal_count": F.expr("renewal_count + 1 + above_renewal_count"),
        "chain_sold_qty": F.expr("chain_sold_qty + above_chain_sold_qty"),
        "idle_run": F.expr(
            "idle_run + if(idle_run > renewal_count, above_idle_run, 0)"
        ),
    }
    return aggregate_to_root(links, "order_guid", "previous_guid", merge_exprs)


def _find_predecessors(windows: DataFrame, scope: Scope) -> DataFrame:
    """For each match key and start date, find the latest-ending earlier window within the renewal range."""
    renewal_ranges = (
        windows.groupBy(*MATCH_KEY, "start_date", "end_date")
        .agg(F.min("order_guid").alias("order_guid"))
        .select(
            *MATCH_KEY,
            F.struct(-F.unix_date("end_date"), "order_guid").alias("preference"),
            F.greatest(
                F.date_add("start_date", 1), F.date_sub("end_date", RENEWAL_DAYS)
            ).alias("start_date"),
            F.date_add("end_date", RENEWAL_DAYS).alias("end_date"),
        )
    )
    start_dates = windows.select(*MATCH_KEY, F.col("start_date").alias(DAY)).distinct()
    return (
        range_join(start_dates, renewal_ranges, MATCH_KEY, scope.as_of)
        .groupBy(*MATCH_KEY, DAY)
        .agg(F.min("preference")["order_guid"].alias("previous_guid"))
        .withColumnRenamed(DAY, "start_date")
    )
