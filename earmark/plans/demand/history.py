"""Monthly demand history for the last two years."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import last_month_end, month_index, month_start
from earmark.functions.decimals import QUANTITY_TYPE, safe_ratio, total
from earmark.operators.ranges import sum_columns
from earmark.plans.report.sales import get_accepted_lines
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

HISTORY_MONTHS = 24
PERIOD_MONTHS = 12

# Standard demand classification thresholds (Syntetos, Boylan and Croston, 2005).
INTERVAL_LIMIT = Decimal("1.32")
VARIATION_LIMIT = Decimal("0.49")

_EPSILON = 1e-9


def rolling_demand_history(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return rolling 12-month demand and exact distinct order counts per material for the last 24 month ends.

    Each order and each month is reduced to a bitmask of the rolling periods it belongs to. Only a few
    hundred distinct masks are possible, so each material has few rows before being exploded into periods.
    """
    period_mask = f"(({2**PERIOD_MONTHS - 1}L << months_ago) >> {PERIOD_MONTHS - 1}) & {2**HISTORY_MONTHS - 1}"
    lines = get_recent_lines(
        Warehouse(spark, source, scope), HISTORY_MONTHS + PERIOD_MONTHS - 1
    )
    monthly_totals = (
        lines.groupBy("material", "months_ago")
        .agg(F.sum("cml_or_qty").alias("quantity"))
        .selectExpr("material", f"{period_mask} AS periods", "quantity", "1 AS months")
    )
    orders = (
        lines.groupBy("material", "s_ord_num")
        .agg(F.bit_or(F.expr(period_mask)).alias("periods"))
        .selectExpr("material", "periods", "1 AS orders")
    )
    period_end = F.last_day(
        F.add_months(F.lit(last_month_end(scope.as_of)), -F.col("ended_ago"))
    )
    return (
        monthly_totals.unionByName(orders, allowMissingColumns=True)
        .groupBy("material", "periods")
        .agg(*sum_columns(["quantity", "months", "orders"]))
        .repartition("material")
        .withColumn("ended_ago", F.explode(F.lit(list(range(HISTORY_MONTHS)))))
        .filter(F.getbit("periods", "ended_ago") == 1)
        .groupBy("material", "ended_ago")
        .agg(
            total("quantity").alias("demand_qty"),
            F.sum("orders").alias("order_count"),
            total("months", "int").alias("selling_months"),
        )
        .select(
            "material",
            period_end.alias("month_end"),
            "demand_qty",
            "order_count",
            "selling_months",
        )
    )


def demand_pattern_classes(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Classify each material's monthly demand as smooth, erratic, intermittent or lumpy, and fit a linear trend."""
    quantity = F.col("quantity")
    demand_months = F.col("demand_months")
    # Doubling each month's offset from the midpoint of the history makes it an integer, which keeps the sum exact.
    doubled_offset = HISTORY_MONTHS - 1 - 2 * F.col("months_ago")
    moments = (
        monthly_demand(Warehouse(spark, source, scope), HISTORY_MONTHS)
        .groupBy("material")
        .agg(
            F.count("*").cast("int").alias("demand_months"),
            F.try_multiply(F.sum(quantity), F.sum(quantity)).alias("squared_sum"),
            F.try_multiply(
                F.try_sum(F.try_multiply(quantity, quantity)), F.count("*")
            ).alias("scaled_squares"),
            (F.var_pop(quantity) / F.pow(F.avg(quantity.cast("double")), 2)).alias(
                "rough_variation"
            ),
            F.sum(quantity * doubled_offset).cast("double").alias("tilt"),
        )
    )
    # Classify with exact decimal arithmetic, falling back to doubles only on overflow.
    scaled_variance = F.col("scaled_squares") - F.col("squared_sum")
    squared_sum = F.col("squared_sum")
    numerator, denominator = (
        F.lit(part) for part in VARIATION_LIMIT.as_integer_ratio()
    )
    has_low_variation = F.coalesce(
        F.try_multiply(scaled_variance, denominator)
        < F.try_multiply(squared_sum, numerator),
        F.col("rough_variation") < VARIATION_LIMIT,
    )
    is_frequent = demand_months * INTERVAL_LIMIT > HISTORY_MONTHS
    pattern = (
        F.when(is_frequent & has_low_variation, "SMOOTH")
        .when(is_frequent, "ERRATIC")
        .when(has_low_variation, "INTERMITTENT")
    )
    return moments.select(
        "material",
        demand_months,
        (HISTORY_MONTHS / demand_months).alias("mean_interval"),
        _snap_to_zero(
            F.coalesce(safe_ratio(scaled_variance, squared_sum), "rough_variation")
        ).alias("cv_squared"),
        pattern.otherwise("LUMPY").alias("pattern"),
        _snap_to_zero(
            F.col("tilt") / ((HISTORY_MONTHS**3 - HISTORY_MONTHS) / 6)
        ).alias("monthly_trend"),
    )


def get_recent_lines(warehouse: Warehouse, num_months: int) -> DataFrame:
    """Return accepted lines from the last ``num_months`` complete months, with ``months_ago`` 0 for the latest."""
    last_day = last_month_end(warehouse.scope.as_of)
    return (
        get_accepted_lines(warehouse)
        .filter(
            F.col("material").isNotNull()
            & F.col("doc_date").between(month_start(last_day, 1 - num_months), last_day)
        )
        .withColumn(
            "months_ago", month_index(F.lit(last_day)) - month_index("doc_date")
        )
    )


def monthly_demand(warehouse: Warehouse, num_months: int) -> DataFrame:
    """Sum positive line quantities into ``quantity`` per material and month, omitting months with no demand."""
    return (
        get_recent_lines(warehouse, num_months)
        .filter(F.col("cml_or_qty") > 0)
        .groupBy("material", "months_ago")
        .agg(F.sum("cml_or_qty").cast(QUANTITY_TYPE).alias("quantity"))
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
