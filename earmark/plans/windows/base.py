"""Build commitment windows: one validated row per current commitment.

The report includes every version of a commitment and fans out on duplicate lookup rows. A window is
deduplicated to the latest version, with one match key and a valid date range, so windows are safe to count.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import (
    LINE_QUANTITY_TYPE,
    QUANTITY_TYPE,
    clamp_non_negative,
)
from earmark.operators.joins import lookup_join
from earmark.operators.range_totals import LAST_DAY, range_totals
from earmark.operators.ranges import DAY
from earmark.operators.versions import get_latest_records
from earmark.plans.report.commitments import is_active, parse, with_expectations
from earmark.plans.report.matching import (
    LEVEL_COLUMNS,
    MATCH_KEY,
    get_current_track_codes,
    get_candidate_sales,
    with_match_level,
    with_sales,
)
from earmark.plans.report.sales import SALE_GRAIN, attributable_lines, is_accepted
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse

WINDOW_SOURCES = ("commitments", "customer_accounts")
WINDOW_COLUMNS = [
    "order_guid",
    "material",
    "plant",
    "sold_to",
    "reason_code",
    "requestor_racfid",
    "sale_level_flag",
    "match_key",
    "start_date",
    "end_date",
    "is_open",
    "held_qty",
    "monthly_forecast_sale",
    "total_expected_sale_qty",
]


def commitment_windows(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return one row per current commitment with its sold quantity, missed quantity and order counts."""
    return get_windows_with_sales(Warehouse(spark, source, scope))


def current_windows(warehouse: Warehouse) -> DataFrame:
    """Return the current commitment windows without sales metrics."""
    scope = warehouse.scope
    latest = get_latest_records(
        warehouse.table("commitments"), ["order_guid"], "loaded_at"
    )
    # Valid date strings sort chronologically, so comparing them directly avoids parsing both again.
    valid = parse(latest.filter("date_from <= date_to"), scope).filter(
        "material IS NOT NULL AND end_date IS NOT NULL"
    )
    is_open = is_active() & is_active_on(scope.as_of)
    return (
        with_match_level(
            lookup_join(
                with_expectations(valid, scope),
                get_current_track_codes(warehouse),
                "sold_to",
            ),
            scope,
        )
        .withColumns(
            {
                "is_open": is_open,
                "held_qty": clamp_non_negative("mi_qty", LINE_QUANTITY_TYPE),
            }
        )
        .select(WINDOW_COLUMNS)
    )


def is_active_on(day: date) -> Column:
    return F.lit(day).between(F.col("start_date"), F.col("end_date"))


def materialize_windows(warehouse: Warehouse) -> DataFrame:
    """Materialize ``current_windows`` to scratch storage for jobs that read it more than once."""
    return materialize(current_windows(warehouse), "windows")


def get_windows_with_sales(warehouse: Warehouse) -> DataFrame:
    return with_sales(materialize_windows(warehouse), attributable_lines(warehouse))


def get_sold_lines(warehouse: Warehouse) -> DataFrame:
    """Return the accepted order lines that can count towards a window's sold quantity."""
    return attributable_lines(warehouse).filter(is_accepted())


def with_quantities(
    ranges: DataFrame,
    lines: DataFrame,
    quantities: Mapping[str, Column],
    per: Sequence[str] = (),
    levels: Mapping[str, str] = LEVEL_COLUMNS,
) -> DataFrame:
    """Add the sums of ``quantities`` over each range's matching order lines. Cheaper than also counting orders.

    ``ranges`` must have one row per window and combination of ``per`` values. Any ``per`` column that
    also exists in ``lines`` is used as an additional join key.
    """
    sales = get_candidate_sales(lines, ranges, levels).withColumns(quantities)
    join_keys = [*MATCH_KEY, *(name for name in per if name in lines.columns)]
    totals = range_totals(
        ranges, ["order_guid", *per], sales, join_keys, list(quantities)
    )
    return totals.withColumns(
        {name: F.col(name).cast(QUANTITY_TYPE) for name in quantities}
    ).drop(LAST_DAY)


def with_sold_qty(
    ranges: DataFrame,
    lines: DataFrame,
    per: Sequence[str] = (),
    levels: Mapping[str, str] = LEVEL_COLUMNS,
) -> DataFrame:
    return with_quantities(
        ranges, lines, {"sold_qty": F.col("cml_or_qty")}, per, levels
    )


def get_sales_by_level(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate the windows' candidate sales to ``SALE_GRAIN``, with one row per candidate match level."""
    return (
        get_candidate_sales(lines, windows)
        .groupBy(*SALE_GRAIN, "sale_level_flag", "match_key", DAY)
        .agg(F.sum("cml_or_qty").alias("cml_or_qty"))
    )


def get_candidate_windows(
    windows: DataFrame, sales: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return windows that overlap their match key's sales date range, once per ``per`` value in those sales."""
    date_bounds = sales.groupBy(*MATCH_KEY, *per).agg(
        F.min(DAY).alias("first_sale"), F.max(DAY).alias("last_sale")
    )
    overlaps = F.expr("start_date <= last_sale AND first_sale <= end_date")
    return lookup_join(windows, date_bounds, MATCH_KEY, "inner", overlaps).drop(
        "first_sale", "last_sale"
    )
