"""Build the commitment report: each commitment's cost, sales and performance rank."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import UNITS_PER_MONTH, month_units_between
from earmark.functions.decimals import null_to_zero, safe_divide, extended_price
from earmark.operators.joins import force_shuffle_join, lookup_join
from earmark.plans.report.enrichment import (
    ATTRIBUTED_COLUMNS,
    attribute_sales,
    attribute_sales_with_lookup,
    fill_lookup_defaults,
)
from earmark.plans.report.materials import (
    classify_items,
    is_discontinued_early,
    get_latest_prices,
)
from earmark.plans.report.stock import excess_indicator, get_material_supply
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

GRACE_PERIOD = "GRACE PERIOD"
ZERO_SALES = "ZERO SALES"
UNDERPERFORMING = "UNDERPERFORMING"
PERFORMING = "PERFORMING"
OVERPERFORMING = "OVERPERFORMING"
UNRANKED = "UNRANKED"

# Grace period before a commitment is ranked, and the rank thresholds as fractions of expected sales.
GRACE_MONTHS = 2
PERFORMING_THRESHOLD = Decimal("0.7")
OVERPERFORMING_THRESHOLD = Decimal("1.4")

REPORT_SOURCES = (
    "commitments",
    "order_lines",
    "stock_balances",
    "material_weeks",
    "item_master",
    "customer_accounts",
    "seller_alignment",
    "employees",
    "plants",
)
REPORT_COLUMNS = [
    "report_date",
    *ATTRIBUTED_COLUMNS,
    "item_description",
    "item_description_fr",
    "mi_cost",
    "cogs",
    "mi_cogs",
    "commit_sold_percent",
    "purchase_group",
    "excess_indicator",
    "stocking_status",
    "block_status",
    "performance_rank",
]
_COMMITMENT_KEY = ["order_guid", "material", "plant", "sale_level_flag", "start_date"]


def commitment_report(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the full report: commitments with expected and actual sales, contacts, stock, value, item status and rank."""
    return build_report(Warehouse(spark, source, scope))


def commitment_valuation(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Value held and sold quantities at standard price, excluding unpriced and early-discontinued materials."""
    warehouse = Warehouse(spark, source, scope)
    return with_valuation(
        attribute_sales(warehouse), get_latest_prices(warehouse), scope
    ).select(
        *_COMMITMENT_KEY,
        "mi_qty",
        "actual_sold_qty",
        "standard_price",
        "valid_from",
        "sales_status",
        "mi_cost",
        "cogs",
        "mi_cogs",
    )


def commitment_performance(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each commitment's performance rank, based on its ordered-to-expected ratio and months active."""
    return with_rank(attribute_sales(Warehouse(spark, source, scope))).select(
        *_COMMITMENT_KEY,
        "end_date",
        "months_active",
        "total_expected_sale_qty",
        "actual_sold_qty",
        "missed_sale_qty",
        "commit_sold_percent",
        "performance_rank",
    )


def build_report(warehouse: Warehouse) -> DataFrame:
    """Build the report, pre-joining price, item and supply data so the wide rows join to them in one shuffle."""
    materials = lookup_join(
        get_latest_prices(warehouse),
        classify_items(warehouse.table("item_master")),
        "material",
    )
    materials = force_shuffle_join(
        fill_lookup_defaults(
            lookup_join(materials, get_material_supply(warehouse), "material")
        )
    )
    attributed = attribute_sales_with_lookup(
        warehouse, lambda df: _with_prices(df, materials, warehouse.scope)
    )
    return (
        with_rank(_with_costs(fill_lookup_defaults(attributed)))
        .withColumns(
            {
                "report_date": F.lit(warehouse.scope.as_of),
                "excess_indicator": excess_indicator(),
            }
        )
        .select(REPORT_COLUMNS)
    )


def with_valuation(attributed: DataFrame, prices: DataFrame, scope: Scope) -> DataFrame:
    """Value each commitment once per price row, excluding rows where early discontinuation is true or unknown.

    ``mi_cogs`` is the part of the held stock's cost that sales have recovered.
    """
    return _with_costs(_with_prices(attributed, prices, scope))


def with_rank(attributed: DataFrame) -> DataFrame:
    """Add the ratio of ordered quantity (including missed sales) to expected quantity, and the resulting rank."""
    demand = F.col("actual_sold_qty") + F.col("missed_sale_qty")
    ordered_ratio = F.col("commit_sold_percent")
    months_active = F.col("months_active")
    rank = (
        F.when(demand == 0, ZERO_SALES)
        .when(ordered_ratio > OVERPERFORMING_THRESHOLD, OVERPERFORMING)
        .when(
            (ordered_ratio >= PERFORMING_THRESHOLD)
            | _is_on_track(ordered_ratio, months_active),
            PERFORMING,
        )
        .when(ordered_ratio >= 0, UNDERPERFORMING)
    )
    return attributed.withColumn(
        "commit_sold_percent",
        null_to_zero(
            safe_divide(demand, F.col("total_expected_sale_qty"), 2), "decimal(38,2)"
        ),
    ).withColumn(
        "performance_rank",
        F.when(months_active <= GRACE_MONTHS, GRACE_PERIOD).when(
            months_active > GRACE_MONTHS, rank
        ),
    )


def rank_or_unranked() -> Column:
    return F.coalesce("performance_rank", F.lit(UNRANKED))


def _with_prices(commitments: DataFrame, prices: DataFrame, scope: Scope) -> DataFrame:
    return lookup_join(
        commitments, prices, "material", "inner", ~is_discontinued_early(scope)
    )


def _with_costs(df: DataFrame) -> DataFrame:
    exceeds_held_qty = F.col("actual_sold_qty") > F.col("mi_qty")
    return df.withColumns(
        {
            "mi_cost": extended_price("mi_qty", "standard_price"),
            "cogs": extended_price("actual_sold_qty", "standard_price"),
        }
    ).withColumn(
        "mi_cogs", F.when(exceeds_held_qty, F.col("mi_cost")).otherwise(F.col("cogs"))
    )


def _is_on_track(ordered_ratio: Column, months_active: Column) -> Column:
    """Check whether the ordered ratio is at least the elapsed fraction of the duration. Cross-multiplies to avoid division."""
    duration = month_units_between(F.col("start_date"), F.col("end_date"))
    progress_delta = ordered_ratio * duration - months_active * UNITS_PER_MONTH
    return (
        F.when(duration > 0, progress_delta >= 0)
        .when(duration < 0, progress_delta <= 0)
        .when(duration == 0, ordered_ratio >= 0)
    )
