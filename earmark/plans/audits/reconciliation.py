"""Audits that explain why each commitment is included in or excluded from the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import MONEY_TYPE, null_to_zero
from earmark.operators.joins import lookup_join
from earmark.plans.report.commitments import note_is_well_formed, with_parsed_fields
from earmark.plans.report.errors import build_error_report
from earmark.plans.report.materials import (
    is_discontinued,
    is_soon_after_start,
    get_latest_prices,
)
from earmark.plans.report.performance import build_report
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse


def report_exclusions(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Label each commitment row with the first report filter it fails, or ``REPORTED`` if it passes them all."""
    warehouse = Warehouse(spark, source, scope)
    prices = (
        get_latest_prices(warehouse)
        .groupBy("material")
        .agg(
            F.max("valid_from").alias("last_valid_from"),
            F.bool_or(~is_discontinued("sales_status", scope)).alias("is_on_sale"),
            F.bool_or(
                F.col("valid_from").isNotNull() & F.col("sales_status").isNotNull()
            ).alias("has_dated_status"),
        )
    )
    reason = F.col("reason_code")
    passes_status_filter = F.col("is_on_sale") | ~is_soon_after_start(
        "last_valid_from", scope
    )
    inclusion_rules = {
        "REASON": reason.isin(*scope.reported_reasons),
        "PLANT": F.col("plant").startswith(scope.plant_prefix),
        "START_DATE": F.col("start_date").isNotNull(),
        "TOO_OLD": F.year("start_date") >= scope.first_year,
        "NOTE_SHAPE": note_is_well_formed(),
        "MISSING_ACCOUNT": F.col("account_number").isNotNull()
        | reason.isin(*scope.plant_reasons),
        "NO_PRICE": F.col("has_dated_status").isNotNull(),
        "UNKNOWN_STATUS": passes_status_filter | F.col("has_dated_status"),
        "DISCONTINUED_EARLY": passes_status_filter,
    }
    failures = [
        F.when(~predicate.eqNullSafe(True), outcome)
        for outcome, predicate in inclusion_rules.items()
    ]
    return lookup_join(
        with_parsed_fields(warehouse.table("commitments")), prices, "material"
    ).select(
        "order_guid",
        "loaded_at",
        "apo_product",
        "apo_location",
        "reason_code",
        "quantity",
        F.coalesce(*failures, F.lit("REPORTED")).alias("outcome"),
    )


def report_reconciliation(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each commitment's row counts in the source and both reports, and the cost overstated by duplicates."""
    warehouse = Warehouse(spark, source, scope)
    source_counts = (
        warehouse.table("commitments")
        .groupBy("order_guid")
        .agg(F.count("*").alias("source_rows"))
    )
    error_counts = (
        build_error_report(warehouse)
        .groupBy("order_guid")
        .agg(F.count("*").alias("error_rows"))
    )
    report_totals = (
        build_report(warehouse)
        .groupBy("order_guid")
        .agg(
            F.count("*").alias("report_rows"),
            F.sum("mi_cost").alias("cost"),
            F.max("mi_cost").alias("greatest_cost"),
        )
    )
    is_reported = F.col("report_rows").isNotNull()
    has_errors = F.col("error_rows").isNotNull()
    placement = (
        F.when(is_reported & has_errors, "BOTH")
        .when(is_reported, "REPORT_ONLY")
        .when(has_errors, "ERRORS_ONLY")
        .otherwise("NEITHER")
    )
    return (
        source_counts.join(report_totals, "order_guid", "left")
        .join(error_counts, "order_guid", "left")
        .select(
            "order_guid",
            "source_rows",
            null_to_zero("report_rows", "bigint").alias("report_rows"),
            null_to_zero("error_rows", "bigint").alias("error_rows"),
            placement.alias("placement"),
            null_to_zero("cost", MONEY_TYPE).alias("reported_cost"),
            null_to_zero(F.col("cost") - F.col("greatest_cost"), MONEY_TYPE).alias(
                "surplus_cost"
            ),
        )
    )
