"""Profitability of the stock held for commitments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.functions.decimals import (
    LINE_QUANTITY_TYPE,
    QUANTITY_TYPE,
    null_to_zero,
    total,
    extended_price,
)
from earmark.operators.joins import lookup_join
from earmark.operators.ranges import DAY, range_join
from earmark.plans.inventory.rates import material_rates
from earmark.plans.report.matching import MATCH_KEY, get_candidate_sales
from earmark.plans.report.sales import attributable_lines, sold_and_missed_columns
from earmark.plans.windows.base import current_windows
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse


def commitment_profitability(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare earned margin with accumulated daily holding cost for each window that has started.

    Daily stock is the held quantity minus cumulative sales. Returns replenish it, capped at the
    held quantity. An amount is null if the material has no corresponding rate.
    """
    warehouse = Warehouse(spark, source, scope)
    started_windows = current_windows(warehouse).filter(
        F.col("start_date") <= scope.as_of
    )
    windows = materialize(
        started_windows.withColumn("end_date", F.least("end_date", F.lit(scope.as_of))),
        "windows",
    )
    df = lookup_join(
        lookup_join(windows, _compute_window_usage(warehouse, windows), "order_guid"),
        material_rates(warehouse),
        "material",
    )
    max_unit_days = F.col("held_qty") * (F.datediff("end_date", "start_date") + 1)
    df = df.withColumns(
        {
            "used_qty": null_to_zero("used_qty", LINE_QUANTITY_TYPE),
            "unit_days": (max_unit_days - null_to_zero("freed")).cast(QUANTITY_TYPE),
        }
    )
    profitability = df.select(
        "order_guid",
        "material",
        "plant",
        "held_qty",
        "used_qty",
        "unit_days",
        extended_price("used_qty", "unit_margin").alias("earned_margin"),
        extended_price(null_to_zero("missed_qty"), "unit_margin").alias(
            "missed_margin"
        ),
        extended_price("unit_days", "daily_holding_cost").alias("holding_cost"),
    )
    return profitability.withColumn(
        "net_gain", F.col("earned_margin") - F.col("holding_cost")
    )


def _compute_window_usage(warehouse: Warehouse, windows: DataFrame) -> DataFrame:
    """Return the final ``used_qty``, unit-days ``freed`` by sales, and ``missed_qty`` for each window with sales.

    Sales are pre-aggregated by day, so the range join produces at most one row per window and day.
    """
    quantity_aggs = (
        total(quantity).alias(name)
        for name, quantity in sold_and_missed_columns().items()
    )
    daily_sales = (
        get_candidate_sales(attributable_lines(warehouse), windows)
        .groupBy(*MATCH_KEY, DAY)
        .agg(*quantity_aggs)
    )
    window_ranges = windows.select(
        "order_guid", *MATCH_KEY, "start_date", "end_date", "held_qty"
    )
    by_day = Window.partitionBy("order_guid").orderBy(DAY)
    next_change_date = F.coalesce(F.lead(DAY).over(by_day), F.date_add("end_date", 1))
    return (
        range_join(daily_sales, window_ranges, MATCH_KEY, warehouse.scope.as_of)
        .withColumns(
            {
                "used": _clamp_to_held_qty(F.sum("sold_qty").over(by_day)),
                "days": F.datediff(next_change_date, DAY),
            }
        )
        .groupBy("order_guid")
        .agg(
            F.max_by("used", DAY).alias("used_qty"),
            total(F.col("used") * F.col("days")).alias("freed"),
            total("missed_qty").alias("missed_qty"),
        )
    )


def _clamp_to_held_qty(quantity: Column) -> Column:
    return F.least(F.greatest(quantity, F.lit(0)), "held_qty").cast(LINE_QUANTITY_TYPE)
