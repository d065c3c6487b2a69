"""Load order lines into a table partitioned by fiscal year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import total
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import create_scratch_folder
from earmark.sources.tables import StoredTable
from earmark.sources.warehouse import Warehouse

LOADED = "LOADED"


def order_lines_load(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Write order lines partitioned by fiscal year, quarantine unattributable ones, and summarize both output tables."""
    output = output or create_scratch_folder(spark, "order-lines")
    warehouse = Warehouse(spark, source, scope)
    warehouse.check("order_lines")
    lines = warehouse.table("order_lines").withColumn("outcome", _load_status())
    is_valid = F.col("outcome") == LOADED

    target_table = StoredTable(spark, f"{output}/order_lines")
    quarantine_table = StoredTable(spark, f"{output}/quarantined_order_lines")
    commit_quarantine = quarantine_table.stage(lines.filter(~is_valid))
    target_table.replace(
        lines.filter(is_valid).drop("outcome"), partition_by=["fiscyear"]
    )
    commit_quarantine()
    return (
        target_table.read()
        .withColumn("outcome", F.lit(LOADED))
        .unionByName(quarantine_table.read())
        .groupBy("fiscyear", "outcome")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("s_ord_num").alias("order_count"),
            total("cml_or_qty").alias("total_qty"),
        )
    )


def _load_status() -> Column:
    return (
        F.when(F.col("material").isNull() | (F.trim("material") == ""), "NO_MATERIAL")
        .when(F.col("doc_date").isNull() | F.col("fiscyear").isNull(), "NO_DATE")
        .when(F.col("cml_or_qty").isNull(), "NO_QUANTITY")
        .otherwise(LOADED)
    )
