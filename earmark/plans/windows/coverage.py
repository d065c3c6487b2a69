"""Sales coverage: which sales match commitment windows, how many windows they match, and which are unmatched."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import month_start
from earmark.functions.decimals import null_to_zero, safe_ratio, total
from earmark.operators.joins import lookup_join
from earmark.operators.ranges import DAY, range_join, split_overlapping_ranges
from earmark.plans.report.matching import MATCH_KEY, get_candidate_sales
from earmark.plans.report.sales import (
    SALE_GRAIN,
    aggregate_to_sale_grain,
    attributable_lines,
    is_accepted,
    sold_and_missed_columns,
)
from earmark.plans.windows.base import (
    get_sales_by_level,
    get_sold_lines,
    materialize_windows,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse

# Months out of the last twelve in which an account must buy a material to be a regular buyer.
REGULAR_BUYING_MONTHS = 4


def demand_coverage(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each material's accepted demand with the quantities covered by windows and credited more than once."""
    warehouse = Warehouse(spark, source, scope)
    windows = materialize_windows(warehouse)
    lines = get_sold_lines(warehouse).filter(F.col("material").isNotNull())
    quantity = F.col("cml_or_qty")
    match_count = F.col("claims")
    covered_demand = (
        _count_matching_windows(get_sales_by_level(lines, windows), windows, scope)
        .groupBy("material")
        .agg(
            F.sum(quantity).alias("covered_qty"),
            F.sum(F.when(match_count > 1, quantity)).alias("shared_qty"),
            F.sum(quantity * (match_count - 1)).alias("overcounted_qty"),
            F.max(match_count).alias("max_claims"),
        )
    )
    return (
        lines.groupBy("material")
        .agg(total(quantity).alias("demand_qty"))
        .join(covered_demand, "material", "left")
        .withColumns(
            {
                name: null_to_zero(name)
                for name in ("covered_qty", "shared_qty", "overcounted_qty")
            }
        )
        .withColumn("max_claims", null_to_zero("max_claims", "bigint"))
        .withColumn("covered_share", safe_ratio("covered_qty", "demand_qty"))
    )


def missed_sales_by_reason(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate missed sales by plant, month and rejection reason, in total and where stock was committed."""
    warehouse = Warehouse(spark, source, scope)
    windows = materialize_windows(warehouse)
    lines = attributable_lines(warehouse).filter(
        ~is_accepted() & F.col("doc_date").isNotNull()
    )
    sales = materialize(get_sales_by_level(lines, windows), "sales")
    keys = ["plant", "month_start", "reason_rej"]
    group_exprs = [
        "plant",
        F.trunc("doc_date", "month").alias("month_start"),
        "reason_rej",
    ]

    missed = lines.groupBy(*group_exprs).agg(total("cml_or_qty").alias("missed_qty"))
    committed = (
        _count_matching_windows(sales, windows, scope)
        .groupBy(*group_exprs)
        .agg(
            F.sum("cml_or_qty").alias("quantity"),
            F.count_distinct("s_ord_num").alias("orders"),
        )
    )
    # Each window has one match key, so counts are additive across keys. Days of a month are compared as bitmasks.
    sale_days = sales.groupBy(*MATCH_KEY, *group_exprs).agg(
        F.bit_or(_day_bitmask(F.col(DAY), F.col(DAY))).alias("sale_days")
    )
    window_days = _compute_monthly_coverage(windows, sales.select(F.max(DAY)).scalar())
    days_overlap = F.col("sale_days").bitwiseAND(F.col("window_days")) != 0
    window_counts = (
        lookup_join(
            sale_days, window_days, [*MATCH_KEY, "month_start"], "inner", days_overlap
        )
        .groupBy(*keys)
        .agg(F.sum("windows").alias("windows"))
    )
    return lookup_join(
        lookup_join(missed, committed, keys, nulls_match=True),
        window_counts,
        keys,
        nulls_match=True,
    ).select(
        *keys,
        "missed_qty",
        null_to_zero("quantity").alias("committed_missed_qty"),
        null_to_zero("orders", "bigint").alias("committed_orders"),
        null_to_zero("windows", "bigint").alias("commitment_count"),
    )


def commitment_candidates(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find accounts that bought a material regularly over the last twelve months with no matching window."""
    warehouse = Warehouse(spark, source, scope)
    windows = materialize_windows(warehouse)
    buyer_keys = ["material", "sold_to"]
    recent_lines = attributable_lines(warehouse).filter(
        F.col("doc_date").between(month_start(scope.as_of, -11), scope.as_of)
    )
    sales = aggregate_to_sale_grain(
        recent_lines.filter("material IS NOT NULL AND sold_to IS NOT NULL")
    ).filter(F.col("cml_or_qty") > 0)
    regular_buyers = (
        sales.groupBy(*buyer_keys)
        .agg(F.expr("bit_count(bit_or(1 << month(doc_date)))").alias("buying_months"))
        .filter(F.col("buying_months") >= REGULAR_BUYING_MONTHS)
    )
    purchases = materialize(
        lookup_join(sales, regular_buyers, buyer_keys, "inner"), "purchases"
    )

    covered_sales = range_join(
        get_candidate_sales(purchases, windows),
        split_overlapping_ranges(windows, MATCH_KEY),
        MATCH_KEY,
        scope.as_of,
    )
    main_plants = (
        purchases.filter(F.col("plant").isNotNull())
        .groupBy(*buyer_keys, "plant")
        .agg(F.sum("cml_or_qty").alias("quantity"))
        .groupBy(*buyer_keys)
        .agg(F.min(F.struct(-F.col("quantity"), "plant"))["plant"].alias("main_plant"))
    )
    return (
        purchases.groupBy(*buyer_keys)
        .agg(
            F.max("buying_months").alias("buying_months"),
            F.count_distinct("s_ord_num").alias("order_count"),
            *(
                total(quantity).alias(name)
                for name, quantity in sold_and_missed_columns().items()
            ),
        )
        .join(covered_sales.select(buyer_keys).distinct(), buyer_keys, "left_anti")
        .join(main_plants, buyer_keys, "left")
    )


def _count_matching_windows(
    sales: DataFrame, windows: DataFrame, scope: Scope
) -> DataFrame:
    """Return one row per matched sale, with the number of matching windows as ``claims``."""
    return (
        range_join(
            sales, split_overlapping_ranges(windows, MATCH_KEY), MATCH_KEY, scope.as_of
        )
        .groupBy(*SALE_GRAIN)
        .agg(
            F.max("cml_or_qty").alias("cml_or_qty"),
            F.sum("range_count").alias("claims"),
        )
    )


def _day_bitmask(start_date: Column, end_date: Column) -> Column:
    """Encode an inclusive date range within one month as a bitmask, with bit ``n`` set for day ``n``."""
    one = F.lit(1).cast("bigint")
    return F.call_function("shiftleft", one, F.day(end_date) + 1) - F.call_function(
        "shiftleft", one, F.day(start_date)
    )


def _compute_monthly_coverage(windows: DataFrame, last_sale_date: Column) -> DataFrame:
    """Count windows by match key, month and bitmask of covered days, up to the month of the last sale."""
    months = F.sequence(
        F.trunc("start_date", "month"), "last_day", F.expr("INTERVAL 1 MONTH")
    )
    day_mask = _day_bitmask(
        F.greatest("start_date", "month_start"),
        F.least("end_date", F.last_day("month_start")),
    )
    return (
        windows.filter(F.col("start_date") <= last_sale_date)
        .withColumn("last_day", F.least("end_date", last_sale_date))
        .withColumn("month_start", F.explode(months))
        .groupBy(*MATCH_KEY, "month_start", day_mask.alias("window_days"))
        .agg(F.count("*").alias("windows"))
    )
