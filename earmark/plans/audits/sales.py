"""Audits of discrepancies between a commitment window's reported sales and the source order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import QUANTITY_TYPE
from earmark.operators.range_totals import LAST_DAY, range_totals
from earmark.operators.ranges import DAY
from earmark.operators.versions import get_latest_records
from earmark.plans.report.matching import MATCH_KEY, get_candidate_sales
from earmark.plans.report.sales import (
    attributable_lines,
    is_in_reported_years,
    sale_predicates,
    sold_and_missed_columns,
)
from earmark.plans.windows.base import (
    materialize_windows,
    get_candidate_windows,
    with_quantities,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse


def uncounted_order_lines(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarize excluded order lines that match a window's key and dates, by first failing column and value.

    This explains why a requestor sees zero sales even though the customer placed orders.
    """
    warehouse = Warehouse(spark, source, scope)
    windows = materialize_windows(warehouse)
    failures = [
        F.when(
            ~predicate.eqNullSafe(True),
            F.struct(
                F.lit(name).alias("name"), F.col(name).cast("string").alias("value")
            ),
        )
        for name, predicate in {
            **sale_predicates(scope),
            "fiscyear": is_in_reported_years(scope),
        }.items()
    ]
    lines = warehouse.table("order_lines").withColumns(
        {"track_code": F.col("zzna_cd"), "fault": F.coalesce(*failures)}
    )
    daily_totals = materialize(
        get_candidate_sales(lines.filter(F.col("fault").isNotNull()), windows)
        .groupBy(*MATCH_KEY, "fault", DAY)
        .agg(F.count("*").alias("line_count"), F.sum("cml_or_qty").alias("quantity")),
        "uncounted",
    )
    candidate_windows = get_candidate_windows(windows, daily_totals, ["fault"])
    return (
        range_totals(
            candidate_windows,
            ["order_guid", "fault"],
            daily_totals,
            [*MATCH_KEY, "fault"],
            ["line_count", "quantity"],
        )
        .filter(F.col("line_count") > 0)
        .select(
            "order_guid",
            F.col("fault.name").alias("failed_column"),
            F.col("fault.value").alias("failed_value"),
            "line_count",
            F.col("quantity").cast(QUANTITY_TYPE).alias("uncounted_qty"),
            F.col(LAST_DAY).alias("last_date"),
        )
    )


def redelivery_inflation(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the windows whose sales change when order lines are deduplicated to their latest version.

    The report counts every loaded version of a line, so duplicates and corrections are double-counted.
    """
    warehouse = Warehouse(spark, source, scope)
    latest_versions = get_latest_records(
        warehouse.table("order_lines"), ["s_ord_num", "s_ord_item"], "loaded_at"
    )
    loaded_lines = attributable_lines(warehouse).withColumns(sold_and_missed_columns())
    current_lines = attributable_lines(
        warehouse.with_tables(order_lines=latest_versions)
    ).withColumns(
        {
            f"current_{name}": quantity
            for name, quantity in sold_and_missed_columns().items()
        }
    )
    quantities = {
        name: F.col(name)
        for name in ("sold_qty", "missed_qty", "current_sold_qty", "current_missed_qty")
    }
    return (
        with_quantities(
            materialize_windows(warehouse),
            loaded_lines.unionByName(current_lines, allowMissingColumns=True),
            quantities,
        )
        .filter("sold_qty != current_sold_qty OR missed_qty != current_missed_qty")
        .select("order_guid", "material", *quantities)
    )
