"""Contact lookups for commitments: the requestor and their managers, the inventory analyst and the sellers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.operators.joins import lookup_join
from earmark.plans.report.commitments import parse
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

# Default for a requestor who has no name in the employees table.
FORMER_EMPLOYEE = "EX-EMPLOYEE"

# Mappings from report column to source column.
_ANALYST_COLUMNS = {
    "inventory_analyst_name": "full_name",
    "inventory_analyst_email": "work_email",
}
_REQUESTOR_COLUMNS = {
    "requestor_name": "full_name",
    "requestor_email": "work_email",
    "requestor_manager_racfid": "manager_username",
    "requestor_manager_name": "manager_name",
    "requestor_senior_manager_racfid": "second_manager_username",
    "requestor_senior_manager_name": "second_manager_name",
}
_SELLER_COLUMNS = {
    "seller_name": "seller_name",
    "seller_racfid": "seller_username",
    "seller_email": "seller_email",
    "seller_manager_name": "manager_name",
    "seller_manager_racfid": "manager_username",
    "seller_manager_email": "manager_email",
}
CONTACT_COLUMNS = [*_ANALYST_COLUMNS, *_REQUESTOR_COLUMNS, *_SELLER_COLUMNS]


def account_sellers(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the distinct account managers assigned to each account, with their own managers."""
    return sellers(Warehouse(spark, source, scope)).withColumnRenamed(
        "sold_to", "account"
    )


def commitment_contacts(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each commitment's contacts, one row per combination of matching requestor, analyst and seller rows."""
    warehouse = Warehouse(spark, source, scope)
    df = parse(warehouse.table("commitments"), scope)
    df = lookup_join(df, get_analysts(warehouse), "inventory_analyst_racfid")
    df = lookup_join(df, get_requestors(warehouse), "requestor_racfid").withColumn(
        "requestor_name", requestor_name()
    )
    df = lookup_join(df, sellers(warehouse), "sold_to")
    return df.select(
        "order_guid",
        "sold_to",
        "requestor_racfid",
        "inventory_analyst_racfid",
        *CONTACT_COLUMNS
    )


def requestor_name() -> Column:
    return F.coalesce("requestor_name", F.lit(FORMER_EMPLOYEE))


def get_analysts(warehouse: Warehouse) -> DataFrame:
    return _select_with_aliases(
        warehouse.table("employees"),
        {"inventory_analyst_racfid": "username", **_ANALYST_COLUMNS},
    )


def get_requestors(warehouse: Warehouse) -> DataFrame:
    requestors = _select_with_aliases(
        warehouse.table("employees"),
        {"requestor_racfid": "username", **_REQUESTOR_COLUMNS},
    )
    return requestors.withColumn("requestor_name", requestor_name())


def sellers(warehouse: Warehouse) -> DataFrame:
    is_account_manager = F.col("csg_desc").startswith(
        warehouse.scope.seller_team_prefix
    )
    assignments = warehouse.table("seller_alignment").filter(is_account_manager)
    return _select_with_aliases(
        assignments, {"sold_to": "account", **_SELLER_COLUMNS}
    ).distinct()


def _select_with_aliases(df: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    return df.select(*column_mapping.values()).toDF(*column_mapping)
