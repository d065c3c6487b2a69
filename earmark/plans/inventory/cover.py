"""Stock coverage of open commitments per plant, and transfer proposals to fill shortfalls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.functions.decimals import QUANTITY_TYPE, clamp_non_negative, total
from earmark.plans.report.stock import get_plant_stock
from earmark.plans.windows.base import current_windows
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse


def plant_stock_cover(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare the quantity committed by open windows with available stock, per material and plant."""
    warehouse = Warehouse(spark, source, scope)
    open_windows = (
        current_windows(warehouse)
        .filter("is_open")
        .select("material", "plant", "held_qty")
    )
    net_requirement = F.col("committed_qty") - F.col("available_qty")
    return (
        open_windows.unionByName(get_plant_stock(warehouse), allowMissingColumns=True)
        .groupBy("material", "plant")
        .agg(
            F.count("held_qty").alias("commitment_count"),
            total("held_qty").alias("committed_qty"),
            total("plant_atp").alias("available_qty"),
        )
        .withColumns(
            {
                "shortfall_qty": clamp_non_negative(net_requirement),
                "surplus_qty": clamp_non_negative(-net_requirement),
            }
        )
    )


def stock_transfer_proposals(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Propose transfers that fill each material's largest shortfalls from its largest surpluses.

    The running totals of shortfalls and surpluses define interval boundaries. Each interval between
    consecutive boundaries has one source and one destination plant, and its length is the transfer
    quantity. There is one row per material and plant, so the window partitions are small.
    """
    has_surplus = F.col("surplus_qty") > 0
    imbalance = F.col("shortfall_qty") + F.col("surplus_qty")
    by_material = Window.partitionBy("material")
    by_imbalance_desc = by_material.orderBy(imbalance.desc(), "plant")
    running_surplus, running_shortfall = (
        F.sum(name).over(by_imbalance_desc) for name in ("surplus_qty", "shortfall_qty")
    )
    by_end_desc = by_material.orderBy(F.desc("end"))
    return (
        plant_stock_cover(spark, source, scope)
        .filter(imbalance > 0)
        .withColumn(
            "end", F.when(has_surplus, running_surplus).otherwise(running_shortfall)
        )
        .select(
            "material",
            F.last(F.when(has_surplus, F.col("plant")), ignorenulls=True)
            .over(by_end_desc)
            .alias("from_plant"),
            F.last(F.when(~has_surplus, F.col("plant")), ignorenulls=True)
            .over(by_end_desc)
            .alias("to_plant"),
            (F.col("end") - F.lead("end", default=0).over(by_end_desc))
            .cast(QUANTITY_TYPE)
            .alias("transfer_qty"),
        )
        .filter("from_plant IS NOT NULL AND to_plant IS NOT NULL AND transfer_qty > 0")
    )
