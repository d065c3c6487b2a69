"""Excess stock valuation and ABC classification of materials."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import (
    MONEY_TYPE,
    clamp_non_negative,
    null_to_zero,
    total,
    extended_price,
)
from earmark.operators.joins import lookup_join
from earmark.operators.running import running_totals
from earmark.plans.report.materials import get_max_latest_prices
from earmark.plans.report.sales import get_trailing_year_lines
from earmark.plans.report.stock import is_excess, get_material_supply
from earmark.plans.windows.base import current_windows, get_sold_lines, with_sold_qty
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse

# Thresholds for classes A and B, as cumulative percentages of total demand value.
CLASS_LIMITS = {"A": 80, "B": 95}


def excess_stock_value(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the value of stock with no demand, and the portion left unsold by ended commitments."""
    warehouse = Warehouse(spark, source, scope)
    excess_stock = materialize(
        get_material_supply(warehouse)
        .filter(is_excess())
        .select("material", "network_atp"),
        "excess",
    )
    ended_windows = lookup_join(
        current_windows(warehouse).filter(F.col("end_date") < scope.as_of),
        excess_stock,
        "material",
        "left_semi",
    )
    unsold_qty = F.least(
        clamp_non_negative(F.col("held_qty") - F.col("sold_qty")), "held_qty"
    )
    unsold_by_material = (
        with_sold_qty(materialize(ended_windows, "windows"), get_sold_lines(warehouse))
        .groupBy("material")
        .agg(
            F.count("*").alias("ended_commitments"),
            F.sum(unsold_qty).alias("unsold_qty"),
        )
    )
    leftover_qty = F.least(null_to_zero("unsold_qty"), "network_atp")
    return (
        excess_stock.join(get_max_latest_prices(warehouse), "material", "left")
        .join(unsold_by_material, "material", "left")
        .select(
            "material",
            "network_atp",
            "unit_price",
            extended_price("network_atp", "unit_price").alias("excess_value"),
            null_to_zero("ended_commitments", "bigint").alias("ended_commitments"),
            leftover_qty.alias("leftover_qty"),
            extended_price(leftover_qty, "unit_price").alias("leftover_value"),
        )
    )


def material_abc_classes(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank and ABC-classify materials by trailing-year demand value, including the quantity held for each."""
    warehouse = Warehouse(spark, source, scope)
    open_windows = (
        current_windows(warehouse).filter("is_open").select("material", "held_qty")
    )
    material_values = (
        get_trailing_year_lines(warehouse)
        .filter(F.col("material").isNotNull())
        .select("material", "cml_or_qty")
        .unionByName(open_windows, allowMissingColumns=True)
        .groupBy("material")
        .agg(
            F.sum("cml_or_qty").alias("demand_qty"),
            total("held_qty").alias("open_held_qty"),
        )
        .join(get_max_latest_prices(warehouse), "material", "left")
        .withColumn(
            "demand_value",
            clamp_non_negative(extended_price("demand_qty", "unit_price"), MONEY_TYPE),
        )
    )
    value = F.col("demand_value")
    ranked = running_totals(
        material_values,
        [],
        [value.desc(), "material"],
        value_rank=F.lit(1),
        cumulative_value=value,
    )
    preceding_total = F.col("cumulative_value") - value
    class_cases = [
        F.when(preceding_total * 100 < F.col("total_value") * limit, name)
        for name, limit in CLASS_LIMITS.items()
    ]
    return ranked.withColumn(
        "total_value", ranked.select(F.sum(value)).scalar()
    ).select(
        "material",
        "demand_value",
        "value_rank",
        "cumulative_value",
        F.coalesce(*class_cases, F.lit("C")).alias("abc_class"),
        "open_held_qty",
    )
