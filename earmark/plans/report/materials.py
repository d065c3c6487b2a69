"""Material attributes: unit price, sales status and stocking status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import UNIT_PRICE_TYPE
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

# Stocking status by the first letter of an item's status code. Takes precedence over the supply route.
PHASE_OUT_STATUSES = {"D": "DISCONTINUED", "W": "WHILE STOCK LAST"}

# Stocking status by supply route, as (standard item, customer-specific item).
ROUTE_STATUSES = {
    "ED": ("CENTRAL ED", "CSI ED"),
    "RH": ("CENTRAL RH", "CSI RH"),
    "CR": ("REGIONAL STOCKED", "CSI REGIONAL STOCKED"),
    "SI": ("THIRD PARTY", "CSI THIRD PARTY"),
    "C4": ("PROCURE TO ORDER", "CSI PROCURE TO ORDER"),
}

# Either code makes an item customer-specific.
CUSTOMER_SPECIFIC_CATEGORY = "C11"
CUSTOMER_SPECIFIC_STATUS = "CS"

# Purchasing groups whose items are blocked for sale.
BLOCKED_PURCHASE_GROUPS = ("C44", "C81", "C82", "C83", "C84", "C97", "C99")


def latest_price_snapshot(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return unit price and sales status from the latest weekly snapshot. A material may have several rows, or none."""
    return get_latest_prices(Warehouse(spark, source, scope))


def material_stocking_status(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each item's stocking status and whether it is blocked for sale."""
    return classify_items(Warehouse(spark, source, scope).table("item_master"))


def unit_price() -> Column:
    """Return a snapshot row's price per unit, or 0 when the price is quoted for 0 units."""
    # Widen the dividend so the quotient has enough scale for the final cast to round it exactly.
    price = F.col("standard_price").cast("decimal(28,14)")
    units = F.col("std_price_unit")
    return F.when((units == 0) & price.isNotNull(), 0).otherwise(
        F.try_divide(price, units).cast(UNIT_PRICE_TYPE)
    )


def get_snapshots(warehouse: Warehouse) -> DataFrame:
    """Return all snapshot rows for the sales organisation in scope."""
    return warehouse.table("material_weeks").filter(
        F.col("sales_org") == warehouse.scope.sales_org
    )


def latest_snapshot_week(warehouse: Warehouse) -> Column:
    """Return the latest snapshot date across all sales organisations, as a scalar subquery."""
    return warehouse.table("material_weeks").select(F.max("week_of")).scalar()


def get_latest_snapshot(warehouse: Warehouse) -> DataFrame:
    return get_snapshots(warehouse).filter(
        F.col("week_of") == latest_snapshot_week(warehouse)
    )


def get_latest_prices(warehouse: Warehouse) -> DataFrame:
    return get_latest_snapshot(warehouse).select(
        "material",
        unit_price().alias("standard_price"),
        "valid_from",
        F.col("dchain_sales_status").alias("sales_status"),
    )


def get_max_latest_prices(warehouse: Warehouse) -> DataFrame:
    """Return the maximum ``unit_price`` per material in the latest snapshot."""
    return (
        get_latest_prices(warehouse)
        .groupBy("material")
        .agg(F.max("standard_price").alias("unit_price"))
    )


def is_discontinued(status_column: str, scope: Scope) -> Column:
    return F.col(status_column).isin(*scope.discontinued_statuses)


def is_soon_after_start(date_column: str, scope: Scope) -> Column:
    """Check whether the date is before ``start_date`` or at most ``early_discontinuation_days`` after it."""
    return F.datediff(date_column, "start_date") <= scope.early_discontinuation_days


def is_discontinued_early(scope: Scope) -> Column:
    """Check whether a price row marks the commitment's material as discontinued early; null when unknown."""
    return is_discontinued("sales_status", scope) & is_soon_after_start(
        "valid_from", scope
    )


def classify_items(items: DataFrame) -> DataFrame:
    status = F.col("ag_dchain_spec_status")
    purchase_group = F.col("ag_purchasing_group")
    is_customer_specific = (
        F.col("product_category_manager_code") == CUSTOMER_SPECIFIC_CATEGORY
    ) | (status == CUSTOMER_SPECIFIC_STATUS)
    phase_out_cases = [
        F.when(status.startswith(prefix), label)
        for prefix, label in PHASE_OUT_STATUSES.items()
    ]
    route_cases = [
        F.when(
            F.col("bod_code") == route,
            F.when(is_customer_specific, customer_label).otherwise(standard_label),
        )
        for route, (standard_label, customer_label) in ROUTE_STATUSES.items()
    ]
    return items.select(
        "material",
        "item_description",
        F.col("french_description").alias("item_description_fr"),
        purchase_group.alias("purchase_group"),
        F.coalesce(*phase_out_cases, *route_cases, status).alias("stocking_status"),
        F.when(purchase_group.isin(*BLOCKED_PURCHASE_GROUPS), "BLOCKED").alias(
            "block_status"
        ),
    )
