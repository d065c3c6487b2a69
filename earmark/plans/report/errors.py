"""The error report: commitments with a missing or unknown account, or a material discontinued too early."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.operators.joins import lookup_join
from earmark.operators.repeated_keys import flag_candidate_keys
from earmark.plans.report.commitments import NOTE, filter_commitments_in_scope
from earmark.plans.report.materials import (
    is_discontinued,
    is_soon_after_start,
    get_latest_prices,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

MISSING_ACCOUNT = "MISSING ACCOUNT NUMBER"
INVALID_ACCOUNT = "INVALID ACCOUNT NUMBER"
DISCONTINUED_EARLY = "DISCONTINUED EARLY"

ERROR_SOURCES = ("commitments", "material_weeks", "customer_master")
ERROR_COLUMNS = [
    "report_date",
    "error",
    "fixed_demand_indicator",
    "material",
    "plant",
    "order_guid",
    "account_number",
    "reason_code",
    "reason_code_descript",
    "quantity",
    "start_date",
    "end_date",
    "disco_date",
    "requestor_for_fixed",
    NOTE,
    "customer_name",
]


def missing_account_errors(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return commitments missing an account that their reason code requires. The commitment report excludes them."""
    return get_errors_by_type(Warehouse(spark, source, scope), MISSING_ACCOUNT)


def invalid_account_errors(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return commitments whose account is missing from the customer master or has a null name there."""
    return get_errors_by_type(Warehouse(spark, source, scope), INVALID_ACCOUNT)


def discontinued_early_errors(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return commitments whose material was discontinued before they started or in the early discontinuation window."""
    return get_errors_by_type(Warehouse(spark, source, scope), DISCONTINUED_EARLY)


def get_errors_by_type(warehouse: Warehouse, error_type: str) -> DataFrame:
    return build_error_report(warehouse).filter(F.col("error") == error_type)


def build_error_report(warehouse: Warehouse) -> DataFrame:
    """Return all distinct validation errors. Only commitments that may have an error are shuffled."""
    scope = warehouse.scope
    commitments = filter_commitments_in_scope(
        warehouse.table("commitments"),
        scope,
        scope.reported_reasons + scope.unreported_reasons,
    )
    valid_accounts = _get_named_accounts(warehouse)
    discontinued = _get_discontinuations(warehouse)
    candidates = lookup_join(
        _prefilter_error_candidates(commitments, valid_accounts, discontinued, scope),
        valid_accounts,
        "account_number",
    )
    candidates = lookup_join(
        candidates,
        discontinued,
        "material",
        where=is_soon_after_start("valid_from", scope),
    )

    account_error = F.when(F.col("account_number").isNull(), MISSING_ACCOUNT).when(
        F.col("is_named").isNull(), INVALID_ACCOUNT
    )
    errors = F.array(
        _error_struct(
            F.when(F.col("reason_code").isin(*scope.account_reasons), account_error),
            F.lit(None),
        ),
        _error_struct(
            F.when(F.col("valid_from").isNotNull(), DISCONTINUED_EARLY),
            F.col("valid_from"),
        ),
    )
    return (
        candidates.select("*", F.inline(errors))
        .filter(F.col("error").isNotNull())
        .withColumns(
            {
                "report_date": F.lit(scope.as_of),
                "customer_name": F.lit(None).cast("string"),
            }
        )
        .select(ERROR_COLUMNS)
        .distinct()
    )


def _prefilter_error_candidates(
    commitments: DataFrame,
    valid_accounts: DataFrame,
    discontinued: DataFrame,
    scope: Scope,
) -> DataFrame:
    """Filter to commitments that may have an account or material error. Some false positives may remain."""
    needs_account = F.col("reason_code").isin(*scope.account_reasons)
    required_accounts = (
        commitments.filter(needs_account).select("account_number").distinct()
    )
    flagged = flag_candidate_keys(
        commitments,
        required_accounts.join(valid_accounts, "account_number", "left_anti"),
        "_unnamed",
    )
    flagged = flag_candidate_keys(
        flagged, discontinued.select("material"), "_discontinued"
    )
    return flagged.filter(
        (needs_account & F.col("_unnamed")) | F.col("_discontinued")
    ).select(commitments.columns)


def _error_struct(error: Column, discontinuation_date: Column) -> Column:
    return F.struct(
        error.alias("error"), discontinuation_date.cast("date").alias("disco_date")
    )


def _get_named_accounts(warehouse: Warehouse) -> DataFrame:
    """Return accounts whose customer master rows all have a non-null name."""
    return (
        warehouse.table("customer_master")
        .groupBy(F.col("customer").alias("account_number"))
        .agg(F.every(F.col("customername").isNotNull()).alias("is_named"))
        .filter("is_named")
    )


def _get_discontinuations(warehouse: Warehouse) -> DataFrame:
    discontinued = get_latest_prices(warehouse).filter(
        is_discontinued("sales_status", warehouse.scope)
    )
    return discontinued.select("material", "valid_from").distinct()
