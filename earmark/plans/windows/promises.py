"""Commitment fulfillment metrics per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import QUANTITY_TYPE, safe_ratio, total
from earmark.operators.joins import lookup_join
from earmark.operators.running import running_totals
from earmark.plans.report.matching import PLANT_LEVEL
from earmark.plans.report.performance import PERFORMING_THRESHOLD
from earmark.plans.report.sales import attributable_lines
from earmark.plans.windows.base import materialize_windows, with_quantities
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse

_CUSTOMER_KEY = ["sale_level_flag", "match_key"]


def customer_promise_record(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarize ended windows per account or customer group, including the longest failure streak."""
    outcomes = materialize(
        _get_window_outcomes(Warehouse(spark, source, scope)), "outcomes"
    )
    summary = outcomes.groupBy(*_CUSTOMER_KEY).agg(
        F.count("*").alias("commitment_count"),
        F.count_if("failed").alias("failed_count"),
        F.try_sum("promised_qty").alias("promised_qty"),
        total("demand_qty").alias("demand_qty"),
    )
    return summary.join(_compute_median_ratios(outcomes, summary), _CUSTOMER_KEY).join(
        _compute_longest_failure_streaks(outcomes), _CUSTOMER_KEY
    )


def _get_window_outcomes(warehouse: Warehouse) -> DataFrame:
    promised_qty = F.col("total_expected_sale_qty")
    demand_qty = F.col("demand_qty")
    ended_windows = materialize_windows(warehouse).filter(
        (F.col("sale_level_flag") != PLANT_LEVEL)
        & (F.col("end_date") < warehouse.scope.as_of)
        & (promised_qty > 0)
    )
    # Narrow the threshold, because comparing with a 38-digit decimal would drop the demand's fractional digits.
    # A threshold that overflows the cast becomes null and counts as a failure.
    threshold = F.try_multiply(promised_qty, F.lit(PERFORMING_THRESHOLD)).try_cast(
        QUANTITY_TYPE
    )
    is_failed = threshold.isNull() | (demand_qty < threshold)
    return with_quantities(
        ended_windows,
        attributable_lines(warehouse),
        {"demand_qty": F.col("cml_or_qty")},
    ).select(
        *_CUSTOMER_KEY,
        "order_guid",
        "end_date",
        promised_qty.alias("promised_qty"),
        demand_qty,
        safe_ratio(demand_qty, promised_qty).alias("ratio"),
        is_failed.alias("failed"),
    )


def _compute_median_ratios(outcomes: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute each customer's exact median by rank, since the built-in aggregate holds a whole group in memory."""
    ranked = running_totals(
        outcomes, _CUSTOMER_KEY, ["ratio", "order_guid"], position=F.lit(1)
    )
    is_median_row = F.abs(2 * F.col("position") - 1 - F.col("commitment_count")) <= 1
    median_rows = lookup_join(
        ranked,
        summary.select(*_CUSTOMER_KEY, "commitment_count"),
        _CUSTOMER_KEY,
        "inner",
        is_median_row,
    )
    return median_rows.groupBy(*_CUSTOMER_KEY).agg(F.avg("ratio").alias("median_ratio"))


def _compute_longest_failure_streaks(outcomes: DataFrame) -> DataFrame:
    """Find each customer's longest failure streak by grouping on the running count of fulfilled commitments."""
    running_counts = running_totals(
        outcomes,
        _CUSTOMER_KEY,
        ["end_date", "order_guid"],
        kept=(~F.col("failed")).cast("int"),
    )
    streaks = running_counts.groupBy(*_CUSTOMER_KEY, "kept").agg(
        F.count_if("failed").alias("failures")
    )
    return streaks.groupBy(*_CUSTOMER_KEY).agg(
        F.max("failures").alias("longest_failed_run")
    )
