"""Approximate demand metrics using mergeable sketches, which keep shuffle size bounded for skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import LINE_QUANTITY_TYPE
from earmark.operators.joins import lookup_join
from earmark.plans.report.sales import (
    get_accepted_lines,
    is_accepted,
    sale_lines,
    get_trailing_year_lines,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import create_scratch_folder
from earmark.sources.tables import StoredTable
from earmark.sources.warehouse import Warehouse

# 2**14 HyperLogLog registers give a 0.8% standard error and use at most 16 KiB (far less at low cardinality).
SKETCH_BITS = 14

# Line quantity quantiles, each with a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILES = {"p50_qty": 0.5, "p90_qty": 0.9, "p99_qty": 0.99}
QUANTILE_ACCURACY = 1000

MOST_MISSED_COUNT = 100

# Quantities below this have at most 15 digits, so they round-trip through a double without losing precision.
_EXACT_DOUBLE_LIMIT = 10**12


def approx_trailing_reach(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate distinct order and account counts per material over the last twelve months."""
    return (
        get_trailing_year_lines(Warehouse(spark, source, scope))
        .filter(F.col("material").isNotNull())
        .groupBy("material")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_estimate(_hll_sketch("s_ord_num")).alias("approx_orders"),
            F.hll_sketch_estimate(_hll_sketch("sold_to")).alias("approx_accounts"),
        )
    )


def approx_order_size_quantiles(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate line quantity quantiles per material. Every estimate is an observed order quantity."""
    quantity = F.col("cml_or_qty")
    lines = get_accepted_lines(Warehouse(spark, source, scope)).filter(
        F.col("material").isNotNull() & (quantity > 0)
    )
    quantity_stats = lines.groupBy("material").agg(
        F.count("*").alias("line_count"),
        F.percentile_approx(
            quantity.cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
        F.max(quantity).alias("max_qty"),
    )
    # The sketch uses doubles, so recover the exact decimals of the rare very large quantities from the order lines.
    large_quantities = (
        lines.filter(quantity >= _EXACT_DOUBLE_LIMIT)
        .groupBy("material", quantity.cast("double").alias("estimate"))
        .agg(F.max(quantity).alias("exact"))
    )
    for index, name in enumerate(QUANTILES):
        joined = lookup_join(
            quantity_stats.withColumn("estimate", F.col("estimates")[index]),
            large_quantities,
            ["material", "estimate"],
        )
        quantity_stats = joined.withColumn(
            name, F.coalesce("exact", F.col("estimate").try_cast(LINE_QUANTITY_TYPE))
        ).drop("exact")
    return quantity_stats.select("material", "line_count", *QUANTILES, "max_qty")


def approx_most_missed_materials(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the top 100 materials by number of missed order lines.

    The counts are exact, because a sketch would be no smaller than one count per material.
    """
    counts = (
        sale_lines(Warehouse(spark, source, scope))
        .filter(~is_accepted() & F.col("material").isNotNull())
        .groupBy("material")
        .agg(F.count("*").alias("approx_missed_lines"))
    )
    return (
        counts.orderBy(F.desc("approx_missed_lines"), "material")
        .limit(MOST_MISSED_COUNT)
        .withColumn(
            "total_missed_lines", counts.select(F.sum("approx_missed_lines")).scalar()
        )
    )


def approx_rolling_buyers(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Store an HLL sketch of buyers per plant and month, then estimate monthly and trailing-year distinct buyers."""
    warehouse = Warehouse(spark, source, scope)
    warehouse.check("order_lines")
    sketch_table = StoredTable(
        spark, f"{output or create_scratch_folder(spark, 'buyers')}/monthly_buyers"
    )
    sketch_table.replace(
        get_accepted_lines(warehouse)
        .filter("plant IS NOT NULL AND sold_to IS NOT NULL AND doc_date IS NOT NULL")
        .groupBy("plant", F.trunc("doc_date", "month").alias("month_start"))
        .agg(F.count("*").alias("line_count"), _hll_sketch("sold_to").alias("buyers"))
    )
    return estimate_rolling_buyers(sketch_table.read())


def estimate_rolling_buyers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate rolling distinct buyers by merging each month's sketch with those of the previous eleven months."""
    is_current_month = F.col("age") == 0
    return (
        monthly_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(
            "plant", F.add_months("month_start", F.col("age")).alias("month_start")
        )
        .agg(
            F.max(F.when(is_current_month, F.col("line_count"))).alias("line_count"),
            F.max(F.when(is_current_month, F.hll_sketch_estimate("buyers"))).alias(
                "approx_month_buyers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
                "approx_year_buyers"
            ),
        )
        .filter(F.col("line_count").isNotNull())
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )
