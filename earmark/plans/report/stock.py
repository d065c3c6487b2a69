"""Available-to-promise (ATP) stock and months of supply."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import clamp_non_negative, safe_divide, total
from earmark.plans.report.sales import get_material_demand
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

# Sentinel months-of-supply value for stock with no demand.
NO_DEMAND_MONTHS = 999999


def network_availability(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each material's ATP across the plants in scope. Negative rows are clamped to zero before summing."""
    return get_network_stock(Warehouse(spark, source, scope))


def months_of_supply(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each material's months of supply based on trailing demand, flagging stock with no demand as excess."""
    return get_material_supply(Warehouse(spark, source, scope)).withColumn(
        "excess_indicator", excess_indicator()
    )


def get_plant_stock(warehouse: Warehouse) -> DataFrame:
    """Return ATP per stock row for plants in scope: on-hand units minus open orders and deliveries, floored at zero."""
    available_qty = (
        F.col("un_restricted_units")
        - F.col("open_sales_order_qty")
        - F.col("open_delivery_qty")
    )
    return (
        warehouse.table("stock_balances")
        .filter(F.col("plant_no").startswith(warehouse.scope.plant_prefix))
        .select(
            F.col("material_no").alias("material"),
            F.col("plant_no").alias("plant"),
            clamp_non_negative(available_qty).alias("plant_atp"),
        )
    )


def get_network_stock(warehouse: Warehouse) -> DataFrame:
    return (
        get_plant_stock(warehouse)
        .groupBy("material")
        .agg(total("plant_atp").alias("network_atp"))
    )


def get_material_supply(warehouse: Warehouse) -> DataFrame:
    """Return network ATP, trailing demand and months of supply per material.

    Uses a union and aggregation instead of a join, so Spark knows the key is unique and can
    eliminate a lookup join whose columns are unused.
    """
    stock = F.col("network_atp")
    demand = F.col("r12_demand_qty")
    supply_months = (
        F.when(demand != 0, safe_divide(stock * 12, demand, 1))
        .when(stock > 0, NO_DEMAND_MONTHS)
        .otherwise(0)
    )
    return (
        get_network_stock(warehouse)
        .unionByName(get_material_demand(warehouse), allowMissingColumns=True)
        .filter(F.col("material").isNotNull())
        .groupBy("material")
        .agg(
            total("network_atp").alias("network_atp"),
            total("r12_demand_qty").alias("r12_demand_qty"),
            total("r12_invoice_count", "bigint").alias("r12_invoice_count"),
        )
        .withColumn("network_month_supply", supply_months)
    )


def is_excess() -> Column:
    return F.col("network_month_supply") == NO_DEMAND_MONTHS


def excess_indicator() -> Column:
    return F.when(is_excess(), "EXCESS").otherwise("HEALTHY")
