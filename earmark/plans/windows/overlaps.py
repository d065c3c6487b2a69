"""Analyses of commitment windows with overlapping date ranges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.functions.decimals import QUANTITY_TYPE
from earmark.operators.ranges import DAY, range_join, split_overlapping_ranges
from earmark.plans.report.matching import MATCH_KEY
from earmark.plans.windows.base import current_windows, materialize_windows
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse


def overlapping_commitments(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return pairs of windows that share a match key and overlap by at least one day.

    Two windows overlap when the later one starts within the other. The self-join generates only these pairs.
    """
    windows = materialize_windows(Warehouse(spark, source, scope))
    window_starts = windows.select(
        *MATCH_KEY,
        F.col("start_date").alias(DAY),
        F.struct("order_guid", "end_date", "held_qty", "plant").alias("later"),
    )
    overlap_end = F.least("end_date", "later.end_date")
    return (
        range_join(window_starts, windows, MATCH_KEY, scope.as_of)
        .filter(
            (F.col("start_date") < F.col(DAY))
            | (F.col("order_guid") < F.col("later.order_guid"))
        )
        .select(
            F.least("order_guid", "later.order_guid").alias("order_guid_a"),
            F.greatest("order_guid", "later.order_guid").alias("order_guid_b"),
            *MATCH_KEY,
            F.col(DAY).alias("overlap_start"),
            overlap_end.alias("overlap_end"),
            (F.datediff(overlap_end, DAY) + 1).alias("overlap_days"),
            F.least("held_qty", "later.held_qty").alias("doubled_qty"),
            (F.col("plant") == F.col("later.plant")).alias("same_plant"),
        )
    )


def held_quantity_timeline(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return held quantity over time by material and plant, one row per unchanged interval, with peaks flagged."""
    keys = ["material", "plant"]
    held_qty = F.col("held_qty")
    segments = split_overlapping_ranges(
        current_windows(Warehouse(spark, source, scope)),
        keys,
        ["held_qty"],
        merge_equal=True,
    )
    return segments.select(
        *keys,
        F.col("start_date").alias("from_date"),
        F.col("end_date").alias("to_date"),
        F.col("range_count").alias("commitment_count"),
        held_qty.cast(QUANTITY_TYPE),
        (held_qty == F.max(held_qty).over(Window.partitionBy(*keys))).alias("is_peak"),
    )
