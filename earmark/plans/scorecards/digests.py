"""Per-recipient digests of the report. No email is sent here: a downstream mailer reads the entries by address."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import MONEY_TYPE, null_to_zero, total
from earmark.operators.joins import lookup_join
from earmark.plans.report.commitments import is_active
from earmark.plans.report.errors import ERROR_SOURCES, build_error_report
from earmark.plans.report.performance import (
    REPORT_SOURCES,
    UNDERPERFORMING,
    ZERO_SALES,
    build_report,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize, create_scratch_folder
from earmark.sources.tables import StoredTable
from earmark.sources.warehouse import Warehouse

# Mapping from role to its email column in the report, sorted by role.
ROLES = {
    "ANALYST": "inventory_analyst_email",
    "REQUESTOR": "requestor_email",
    "SELLER": "seller_email",
    "SELLER_MANAGER": "seller_manager_email",
}


def recipient_digests(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Write each recipient's active commitments and return one digest per email address.

    A digest is a single row listing all of the recipient's commitments by descending unsold cost. For a
    recipient with too many to fit in one row, read the stored entries with ``digest_entries`` instead.
    """
    warehouse = Warehouse(spark, source, scope)
    warehouse.check(*sorted({*REPORT_SOURCES, *ERROR_SOURCES}))
    table = _get_entry_table(spark, output or create_scratch_folder(spark, "digests"))
    entries = materialize(_build_digest_entries(warehouse), "entries")
    # Sorting enables data skipping by address, while still spreading a skewed address across files.
    table.replace(entries.orderBy("recipient_email", "order_guid"), str(scope.as_of))

    roles = (F.when(F.bool_or(F.array_contains("roles", role)), role) for role in ROLES)
    sorted_commitments = F.sort_array(
        F.collect_list(F.struct(-F.col("unsold_cost"), "order_guid"))
    )
    return (
        table.read()
        .groupBy("recipient_email")
        .agg(
            F.array_compact(F.array(*roles)).alias("roles"),
            F.count("*").alias("commitment_count"),
            F.count_if("is_slow").alias("slow_count"),
            F.count_if("has_error").alias("error_count"),
            total("unsold_cost", MONEY_TYPE).alias("unsold_cost"),
            sorted_commitments["order_guid"].alias("order_guids"),
        )
    )


def digest_entries(spark: SparkSession, output: str, email: str) -> DataFrame:
    """Return the stored digest entries for an email address, one row per commitment."""
    return (
        _get_entry_table(spark, output)
        .read()
        .filter(F.col("recipient_email") == _normalise_email(F.lit(email)))
    )


def _get_entry_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/digest_entries")


def _build_digest_entries(warehouse: Warehouse) -> DataFrame:
    emails_by_role = F.create_map(
        *(
            expr
            for role, column in ROLES.items()
            for expr in (F.lit(role), F.col(column))
        )
    )
    entries = (
        build_report(warehouse)
        .filter(is_active())
        .select("*", F.explode(emails_by_role).alias("role", "address"))
        .withColumn("recipient_email", _normalise_email(F.col("address")))
        .filter(F.col("recipient_email") != "")
        .groupBy("recipient_email", "order_guid")
        .agg(
            F.sort_array(F.collect_set("role")).alias("roles"),
            null_to_zero(F.max(F.col("mi_cost") - F.col("mi_cogs")), MONEY_TYPE).alias(
                "unsold_cost"
            ),
            (
                F.count_if(F.col("performance_rank").isin(ZERO_SALES, UNDERPERFORMING))
                > 0
            ).alias("is_slow"),
        )
    )
    error_flags = (
        build_error_report(warehouse)
        .select("order_guid", F.lit(True).alias("has_error"))
        .distinct()
    )
    return lookup_join(entries, error_flags, "order_guid").fillna(False, "has_error")


def _normalise_email(email: Column) -> Column:
    return F.translate(F.trim(email), ascii_uppercase, ascii_lowercase)
