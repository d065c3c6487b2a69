"""Group accounts into families by shared current or historical track codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.operators.graphs import connected_components
from earmark.operators.joins import lookup_join
from earmark.plans.report.matching import get_customers
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse


def account_families(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Group accounts transitively linked by current or historical track codes, to trace recoded customer groups.

    The graph uses codes as vertices because there are far fewer codes than accounts. Each account adds
    an edge from each of its codes to its minimum code, and is assigned to that code's connected component.
    """
    account_codes = materialize(
        _get_account_code_edges(Warehouse(spark, source, scope)), "ties"
    )
    accounts = account_codes.groupBy("account").agg(F.min("code").alias("code"))
    edges = lookup_join(
        account_codes.toDF("account", "a"),
        accounts.toDF("account", "b"),
        "account",
        "inner",
    )
    components = connected_components(edges).toDF("code", "component")

    codes = account_codes.select("code").dropna().distinct()
    members = lookup_join(
        accounts.unionByName(codes, allowMissingColumns=True), components, "code"
    ).select("account", F.coalesce("component", "code").alias("family"))
    families = members.groupBy("family").agg(
        F.min("account").alias("smallest"),
        F.count("account").alias("accounts"),
        F.count_if(F.col("account").isNull()).alias("codes"),
    )
    return lookup_join(
        members.filter(F.col("account").isNotNull()), families, "family"
    ).selectExpr(
        "account",
        "coalesce(smallest, account) AS family_id",
        "coalesce(accounts, 1) AS family_accounts",
        "coalesce(codes, 0) AS family_track_codes",
    )


def _get_account_code_edges(warehouse: Warehouse) -> DataFrame:
    """Return distinct (account, code) pairs, with a null code where it is missing or empty."""
    customer_codes = get_customers(warehouse).select("sold_to", "track_code")
    order_lines = warehouse.table("order_lines").filter(
        F.col("salesorg") == warehouse.scope.sales_org
    )
    return (
        customer_codes.union(order_lines.select("sold_to", "zzna_cd"))
        .filter(F.col("sold_to").isNotNull())
        .selectExpr("sold_to AS account", "nullif(track_code, '') AS code")
        .distinct()
    )
