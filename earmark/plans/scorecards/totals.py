"""Commitment report totals by match level and performance rank, and by plant."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.functions.decimals import MONEY_TYPE, safe_ratio, total
from earmark.plans.report.commitments import is_active
from earmark.plans.report.contacts import FORMER_EMPLOYEE
from earmark.plans.report.performance import commitment_report, rank_or_unranked
from earmark.plans.report.stock import is_excess
from earmark.scope import DEFAULT_SCOPE, Scope


def performance_summary(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate quantities and costs by match level and performance rank, labelling subtotals ``ALL``."""
    dimensions = ["sale_level_flag", "performance_rank"]
    return (
        commitment_report(spark, source, scope)
        .withColumn("performance_rank", rank_or_unranked())
        .cube(*dimensions)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_guid").alias("commitment_count"),
            *(
                total(name).alias(name)
                for name in ("mi_qty", "actual_sold_qty", "missed_sale_qty")
            ),
            *(
                total(name, MONEY_TYPE).alias(name)
                for name in ("mi_cost", "cogs", "mi_cogs")
            ),
        )
        .fillna("ALL", dimensions)
        .withColumn("recovered_share", safe_ratio("mi_cogs", "mi_cost"))
    )


def plant_exposure(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum active commitment cost by plant and stocking status, in total and for each of four risk categories."""
    risk_conditions = {
        "excess_cost": is_excess(),
        "blocked_cost": F.col("block_status").isNotNull(),
        "ownerless_cost": F.col("requestor_name") == FORMER_EMPLOYEE,
        "overdue_cost": F.col("end_date") < scope.as_of,
    }
    province_cost = F.sum("active_cost").over(Window.partitionBy("plant_province"))
    return (
        commitment_report(spark, source, scope)
        .filter(is_active())
        .groupBy("plant_province", "plant", "stocking_status")
        .agg(
            F.count_distinct("order_guid").alias("commitment_count"),
            F.count_distinct("material").alias("material_count"),
            total("mi_cost", MONEY_TYPE).alias("active_cost"),
            *(
                total("mi_cost", MONEY_TYPE, condition).alias(name)
                for name, condition in risk_conditions.items()
            ),
        )
        .withColumn("province_share", safe_ratio("active_cost", province_cost))
    )
