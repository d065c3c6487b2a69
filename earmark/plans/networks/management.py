"""The management hierarchy and commitment rollups by manager."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import total
from earmark.operators.graphs import ancestors
from earmark.operators.joins import lookup_join
from earmark.plans.windows.base import get_windows_with_sales
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse


def management_chain(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each employee's full management chain, flagging cycles and managers who are no longer employees."""
    managers = _get_manager_lookup(Warehouse(spark, source, scope))
    employees = managers.select(
        F.col("node").alias("ancestor"),
        F.col("parent").isNotNull().alias("has_manager"),
    )
    chains = lookup_join(ancestors(managers), employees, "ancestor")
    # A finite chain in which everyone has a manager must contain a cycle.
    cycle_flags = chains.groupBy("node").agg(
        F.every(F.col("has_manager").eqNullSafe(True)).alias("reaches_loop")
    )
    return lookup_join(chains, cycle_flags, "node", "inner").selectExpr(
        "node AS username",
        "ancestor AS ancestor_username",
        "distance",
        "has_manager IS NOT NULL AS ancestor_listed",
        "reaches_loop",
    )


def org_commitment_rollup(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Roll up the windows requested by each person and all of their direct and indirect reports."""
    warehouse = Warehouse(spark, source, scope)
    requestor_totals = (
        get_windows_with_sales(warehouse)
        .groupBy(F.col("requestor_racfid").alias("node"))
        .agg(
            F.count("*").alias("commitment_count"),
            F.count_if(F.col("order_count") == 0).alias("no_sale_count"),
            F.sum("held_qty").alias("held_qty"),
            F.sum("sold_qty").alias("sold_qty"),
        )
    )
    return (
        lookup_join(ancestors(_get_manager_lookup(warehouse)), requestor_totals, "node")
        .groupBy(F.col("ancestor").alias("username"))
        .agg(
            F.count("*").alias("org_size"),
            F.max("distance").alias("org_depth"),
            *(
                total(name, "bigint").alias(name)
                for name in ("commitment_count", "no_sale_count")
            ),
            *(total(name).alias(name) for name in ("held_qty", "sold_qty")),
        )
    )


def _get_manager_lookup(warehouse: Warehouse) -> DataFrame:
    """Return one manager per username, resolving conflicts by taking the minimum ``manager_username``."""
    return (
        warehouse.table("employees")
        .filter(F.col("username").isNotNull())
        .groupBy(F.col("username").alias("node"))
        .agg(F.min("manager_username").alias("parent"))
    )
