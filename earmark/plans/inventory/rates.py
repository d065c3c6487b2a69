"""Planning rates: material margins and costs, and transfer costs between plants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.sources.warehouse import Warehouse

RATE_COLUMNS = ("unit_margin", "daily_holding_cost", "change_cost", "lead_time_days")


def material_rates(warehouse: Warehouse) -> DataFrame:
    """Return the maximum positive value of each of the ``RATE_COLUMNS`` per material, or null if there is none."""
    max_rates = (
        F.max(F.when(F.col(rate) > 0, F.col(rate))).alias(rate) for rate in RATE_COLUMNS
    )
    return warehouse.table("material_costs").groupBy("material").agg(*max_rates)


def lane_costs(warehouse: Warehouse) -> DataFrame:
    """Return the maximum positive cost per transfer lane as ``(from_plant, to_plant, unit_cost)``."""
    lanes = warehouse.table("transfer_lanes").filter(F.col("unit_cost") > 0)
    return lanes.groupBy("from_plant", "to_plant").agg(
        F.max("unit_cost").alias("unit_cost")
    )
