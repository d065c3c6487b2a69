"""Sales performance of commitment windows over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.functions.decimals import (
    QUANTITY_TYPE,
    clamp_non_negative,
    safe_divide,
    safe_ratio,
    total,
)
from earmark.operators.ranges import DAY, range_join, split_overlapping_ranges
from earmark.plans.report.commitments import expected_qty_between
from earmark.plans.report.matching import MATCH_KEY
from earmark.plans.report.sales import (
    get_accepted_lines,
    attributable_lines,
    sold_and_missed_columns,
)
from earmark.plans.windows.base import (
    get_sold_lines,
    materialize_windows,
    with_quantities,
    with_sold_qty,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

EXPIRY_NOTICE_DAYS = 60
COHORT_AGES_DAYS = (30, 60, 90, 180, 360)
BASELINE_DAYS = 180


def commitment_monthly_progress(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each started window's monthly sales and cumulative expected quantity, including months with no sales."""
    warehouse = Warehouse(spark, source, scope)
    as_of = F.lit(scope.as_of)
    cutoff_date = F.least("end_date", as_of)
    monthly_ranges = (
        materialize_windows(warehouse)
        .filter(F.col("start_date") <= as_of)
        .withColumn(
            "month_start",
            F.explode(
                F.sequence(
                    F.trunc("start_date", "month"),
                    cutoff_date,
                    F.expr("INTERVAL 1 MONTH"),
                )
            ),
        )
        .withColumns(
            {
                "first_day": F.col("start_date"),
                "start_date": F.greatest("start_date", "month_start"),
                "end_date": F.least(F.last_day("month_start"), cutoff_date),
            }
        )
    )
    cumulative_spec = Window.partitionBy("order_guid").orderBy("month_start")
    lines = attributable_lines(warehouse).withColumn(
        "month_start", F.trunc("doc_date", "month")
    )
    return with_quantities(
        monthly_ranges, lines, sold_and_missed_columns(), per=["month_start"]
    ).select(
        "order_guid",
        "month_start",
        "sold_qty",
        "missed_qty",
        F.sum("sold_qty")
        .over(cumulative_spec)
        .cast(QUANTITY_TYPE)
        .alias("cumulative_sold_qty"),
        expected_qty_between(F.col("first_day"), F.col("end_date")).alias(
            "cumulative_expected_qty"
        ),
    )


def cohort_sell_through(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the sell-through rate of held stock at fixed ages, by start quarter and reason code.

    A window is included only at ages it has reached, to avoid understating the rate for recent cohorts.
    """
    warehouse = Warehouse(spark, source, scope)
    cutoff_date = F.date_add("start_date", F.col("age_days") - 1)
    windows_by_age = (
        materialize_windows(warehouse)
        .filter(F.col("held_qty") > 0)
        .withColumn("age_days", F.explode(F.lit(list(COHORT_AGES_DAYS))))
        .filter(cutoff_date <= scope.as_of)
        .withColumn("end_date", F.least("end_date", cutoff_date))
    )
    return (
        with_sold_qty(windows_by_age, get_sold_lines(warehouse), per=["age_days"])
        .groupBy(
            F.trunc("start_date", "quarter").alias("cohort_start"),
            "reason_code",
            "age_days",
        )
        .agg(
            F.count("*").alias("commitment_count"),
            F.count_if(F.col("sold_qty") > 0).alias("started_count"),
            total("held_qty").alias("held_qty"),
            total(F.least(clamp_non_negative("sold_qty"), "held_qty")).alias(
                "sold_through_qty"
            ),
        )
        .withColumn("sell_through_share", safe_ratio("sold_through_qty", "held_qty"))
    )


def expiring_commitments(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return open windows near expiry, with ending stock projected at the current run rate and a successor flag."""
    warehouse = Warehouse(spark, source, scope)
    as_of = F.lit(scope.as_of)
    windows = materialize_windows(warehouse)
    expiring = (
        windows.withColumn("days_left", F.datediff("end_date", as_of))
        .filter(F.col("is_open") & (F.col("days_left") <= EXPIRY_NOTICE_DAYS))
        .withColumns({DAY: F.date_add("end_date", 1), "end_date": as_of})
    )

    elapsed_days = F.datediff(as_of, "start_date") + 1
    sold_qty = F.col("sold_qty")
    ending_qty = safe_divide(
        (F.col("held_qty") - sold_qty) * elapsed_days - sold_qty * F.col("days_left"),
        elapsed_days,
        3,
    )
    projected = with_sold_qty(expiring, get_sold_lines(warehouse)).withColumn(
        "projected_left_qty", clamp_non_negative(ending_qty)
    )

    segments = split_overlapping_ranges(windows, MATCH_KEY)
    return range_join(
        projected.drop("start_date", "end_date"),
        segments,
        MATCH_KEY,
        scope.as_of,
        "left",
    ).select(
        "order_guid",
        "material",
        "plant",
        F.date_sub(DAY, 1).alias("end_date"),
        "days_left",
        "held_qty",
        sold_qty.alias("sold_to_date_qty"),
        "projected_left_qty",
        F.col("range_count").isNotNull().alias("has_successor"),
    )


def commitment_sales_uplift(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each commitment's sales uplift over the daily rate in the ``BASELINE_DAYS`` before it started."""
    warehouse = Warehouse(spark, source, scope)
    is_before = F.col("is_before")
    periods = (
        materialize_windows(warehouse)
        .filter(F.col("start_date") <= scope.as_of)
        .withColumn("is_before", F.explode(F.lit([True, False])))
        .withColumns(
            {
                "start_date": F.date_sub(
                    "start_date", F.when(is_before, BASELINE_DAYS).otherwise(0)
                ),
                "end_date": F.when(is_before, F.date_sub("start_date", 1)).otherwise(
                    F.least("end_date", F.lit(scope.as_of))
                ),
            }
        )
    )
    before_qty = F.col("before_qty")
    during_qty = F.col("during_qty")
    uplift = safe_divide(
        during_qty * BASELINE_DAYS - before_qty * F.col("during_days"),
        F.lit(BASELINE_DAYS),
        3,
    )
    return (
        with_sold_qty(periods, get_accepted_lines(warehouse), per=["is_before"])
        .groupBy("order_guid")
        .agg(
            total("sold_qty", where=is_before).alias("before_qty"),
            total("sold_qty", where=~is_before).alias("during_qty"),
            F.max(F.when(~is_before, F.datediff("end_date", "start_date") + 1)).alias(
                "during_days"
            ),
        )
        .withColumns(
            {
                "uplift_qty": uplift.cast(QUANTITY_TYPE),
                "is_new_demand": (before_qty == 0) & (during_qty > 0),
            }
        )
    )
