"""Parse commitment dates and notes, and derive expected sales from the promised quantity.

A note has the format ``<free text>_<promised quantity>_<frequency>_<requestor username>``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import (
    UNITS_PER_MONTH,
    parse_compact_date,
    rounded_months_between,
    month_units_between,
)
from earmark.functions.decimals import INTEGRAL_TYPE, scale_integral, parse_integral
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

NOTE = "fixreq_comments_note"
NOTE_SEPARATOR = "_"
NOTE_PIECES = 4

# Maps each frequency code entered by requestors to the number of months the promised quantity covers.
FREQUENCY_MONTHS = {6: 6, 12: 12, 26: 6, 52: 12, 255: 9}

_COMMON_COLUMNS = [
    NOTE,
    "order_guid",
    "fixed_demand_indicator",
    "material",
    "plant",
    "mi_qty",
    "reason_code",
    "reason_description",
    "start_date",
    "end_date",
    "active_year",
    "inventory_analyst_racfid",
    "forecast_frequency",
]
PARSED_COLUMNS = [*_COMMON_COLUMNS, "sold_to", "forecast_sale", "requestor_racfid"]
EXPECTATION_COLUMNS = [
    *_COMMON_COLUMNS,
    "forecast_frequency_month",
    "months_active",
    "months_remain",
    "sold_to",
    "forecast_sale",
    "monthly_forecast_sale",
    "total_expected_sale_qty",
    "current_expected_sale_qty",
    "requestor_racfid",
]


def commitments_parsed(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return in-scope commitments with parsed dates and note fields, without deduplicating."""
    return parse(Warehouse(spark, source, scope).table("commitments"), scope)


def commitment_expectations(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each commitment's elapsed and remaining months, and its monthly, to-date and total expected sales."""
    return with_expectations(commitments_parsed(spark, source, scope), scope).select(
        EXPECTATION_COLUMNS
    )


def note_is_well_formed() -> Column:
    """Check that the note has exactly four fields. Evaluates to false for a null note."""
    return F.expr(
        f"octet_length({NOTE}) - octet_length(replace({NOTE}, '{NOTE_SEPARATOR}')) <=> {NOTE_PIECES - 1}"
    )


def note_piece(position: int) -> Column:
    """Extract a field of a well-formed note by 1-based position. Searches from the right, as free text comes first."""
    return F.substring_index(
        F.substring_index(NOTE, NOTE_SEPARATOR, position - NOTE_PIECES - 1),
        NOTE_SEPARATOR,
        1,
    )


def is_active() -> Column:
    return F.col("fixed_demand_indicator").eqNullSafe("Active")


def with_parsed_fields(commitments: DataFrame) -> DataFrame:
    """Add columns parsed from the raw commitment strings. Unparseable values become null."""
    return commitments.withColumns(
        {
            "material": F.col("apo_product"),
            "plant": F.col("apo_location"),
            "start_date": parse_compact_date(F.col("date_from")),
            "end_date": parse_compact_date(F.col("date_to")),
            "forecast_sale": parse_integral(note_piece(2)),
            "forecast_frequency": parse_integral(note_piece(3)),
            "requestor_racfid": note_piece(4),
        }
    )


def filter_commitments_in_scope(
    commitments: DataFrame, scope: Scope, reason_codes: tuple[int, ...]
) -> DataFrame:
    """Parse commitments and keep well-formed ones that match the scope's years and plants and the reason codes."""
    return with_parsed_fields(commitments).filter(
        F.col("reason_code").isin(*reason_codes)
        & F.col("plant").startswith(scope.plant_prefix)
        & note_is_well_formed()
        & (
            F.col("date_from") >= f"{scope.first_year:04d}"
        )  # Compare as strings to allow predicate pushdown.
        & F.col("start_date").isNotNull()
    )


def parse(commitments: DataFrame, scope: Scope) -> DataFrame:
    """Parse the reported commitments and apply the report's column names. Plant requests have a null ``sold_to``."""
    return (
        filter_commitments_in_scope(commitments, scope, scope.reported_reasons)
        .withColumnsRenamed(
            {
                "quantity": "mi_qty",
                "reason_code_descript": "reason_description",
                "requestor_for_fixed": "inventory_analyst_racfid",
            }
        )
        .withColumns(
            {
                "active_year": F.year("start_date"),
                "sold_to": F.when(
                    F.col("reason_code").isin(*scope.account_reasons),
                    F.col("account_number"),
                ),
            }
        )
        .select(PARSED_COLUMNS)
    )


def with_expectations(parsed: DataFrame, scope: Scope) -> DataFrame:
    """Add expected sales by prorating each promised quantity. Unknown frequencies give a monthly quantity of 0."""
    start = F.col("start_date")
    end = F.col("end_date")
    as_of = F.lit(scope.as_of)
    promised_qty = F.col("forecast_sale")
    period = F.col("forecast_frequency_month")
    monthly_qty = F.col("monthly_forecast_sale")
    period_exprs = [
        F.when(F.col("forecast_frequency") == code, months)
        for code, months in FREQUENCY_MONTHS.items()
    ]
    return (
        parsed.withColumns(
            {
                "forecast_frequency_month": F.coalesce(*period_exprs, F.lit(0)),
                "months_active": rounded_months_between(
                    start, F.when(is_active(), as_of).otherwise(end)
                ),
                "months_remain": F.when(
                    is_active(), rounded_months_between(as_of, end)
                ).otherwise(0),
            }
        )
        .withColumn(
            "monthly_forecast_sale",
            F.when(period > 0, scale_integral(promised_qty, F.lit(1), period)).when(
                promised_qty.isNotNull(), 0
            ),
        )
        .withColumns(
            {
                "total_expected_sale_qty": expected_qty_between(start, end),
                "current_expected_sale_qty": F.try_multiply(
                    monthly_qty, "months_active"
                ).cast(INTEGRAL_TYPE),
            }
        )
    )


def expected_qty_between(start: Column, end: Column) -> Column:
    """Return the expected quantity between two dates, in whole units, based on ``monthly_forecast_sale``."""
    return scale_integral(
        F.col("monthly_forecast_sale"),
        month_units_between(start, end),
        F.lit(UNITS_PER_MONTH),
    )
