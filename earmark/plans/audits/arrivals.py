"""Audit of late-arriving and duplicate order lines in the warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.functions.dates import utc_date
from earmark.functions.decimals import QUANTITY_TYPE, total
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

LAG_PERCENTILE = 95


def order_line_arrival_audit(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report arrival lag, rows loaded after month end and duplicate loads for each order month."""
    lines = (
        Warehouse(spark, source, scope)
        .table("order_lines")
        .filter(F.col("doc_date").isNotNull())
        .withColumn("month_start", F.trunc("doc_date", "month"))
    )
    deduplicated_totals = (
        lines.groupBy("month_start", "s_ord_num", "s_ord_item")
        .agg(F.max("cml_or_qty").alias("cml_or_qty"))
        .groupBy("month_start")
        .agg(
            F.count("*").alias("line_count"),
            total("cml_or_qty").alias("delivered_once_qty"),
        )
    )
    return (
        _compute_lag_stats(lines)
        .join(deduplicated_totals, "month_start")
        .select(
            "month_start",
            "row_count",
            "line_count",
            "p95_lag_days",
            "max_lag_days",
            "after_close_rows",
            "after_close_qty",
            (F.col("total_qty") - F.col("delivered_once_qty"))
            .cast(QUANTITY_TYPE)
            .alias("redelivered_qty"),
        )
    )


def _compute_lag_stats(lines: DataFrame) -> DataFrame:
    """Compute monthly lag statistics. A histogram of lag days gives the exact percentile without sorting raw rows."""
    arrival_date = utc_date("loaded_at")
    lag = F.col("lag")
    is_after_close = F.col("after_close")
    month_window = Window.partitionBy("month_start")
    reaches_percentile = (
        F.sum("rows").over(month_window.orderBy(lag)) * 100
        >= F.sum("rows").over(month_window) * LAG_PERCENTILE
    )
    return (
        lines.groupBy(
            "month_start",
            F.datediff(arrival_date, "doc_date").alias("lag"),
            (arrival_date > F.last_day("doc_date")).alias("after_close"),
        )
        .agg(F.count("*").alias("rows"), F.sum("cml_or_qty").alias("quantity"))
        .withColumn("is_high", reaches_percentile)
        .groupBy("month_start")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min(F.when(F.col("is_high"), lag)).alias("p95_lag_days"),
            F.max(lag).alias("max_lag_days"),
            total("rows", "bigint", is_after_close).alias("after_close_rows"),
            total("quantity", where=is_after_close).alias("after_close_qty"),
            total("quantity").alias("total_qty"),
        )
    )
