"""Filter order lines to qualifying sales and aggregate them.

A sale is *accepted* when it has no rejection reason, and *missed* when it was rejected with one of the
scope's missed-sale codes. Lines are not deduplicated: duplicate rows and later versions all count.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import QUANTITY_TYPE
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

SALE_GRAIN = [
    "material",
    "plant",
    "track_code",
    "sold_to",
    "doc_date",
    "s_ord_num",
    "reason_rej",
]


def sales_at_grain(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate sales attributable to commitments by order, date, material, plant, customer and rejection reason."""
    return aggregate_to_sale_grain(attributable_lines(Warehouse(spark, source, scope)))


def trailing_demand(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each material's accepted quantity and distinct order count since twelve months before the reporting date."""
    return get_material_demand(Warehouse(spark, source, scope))


def is_accepted() -> Column:
    return F.col("reason_rej").isNull()


def sale_predicates(scope: Scope) -> dict[str, Column]:
    """Return the predicates that define an in-scope accepted or missed sale, keyed by the column they test."""
    return {
        "salesorg": F.col("salesorg") == scope.sales_org,
        "doc_type": F.col("doc_type").isin(*scope.sales_doc_types),
        "ship_cond": F.col("ship_cond").isin(*scope.shipping_conditions),
        "reason_rej": is_accepted()
        | F.col("reason_rej").isin(*scope.missed_sale_codes),
    }


def is_sale(scope: Scope) -> Column:
    return reduce(and_, sale_predicates(scope).values())


def is_in_reported_years(scope: Scope) -> Column:
    return F.col("fiscyear") >= scope.first_year


def sold_and_missed_columns() -> dict[str, Column]:
    """Return expressions that assign a line's quantity to ``sold_qty`` or ``missed_qty``, leaving the other null."""
    quantity = F.col("cml_or_qty")
    return {
        "sold_qty": F.when(is_accepted(), quantity),
        "missed_qty": F.when(~is_accepted(), quantity),
    }


def sale_lines(warehouse: Warehouse) -> DataFrame:
    """Return accepted and missed order lines, with no date filter."""
    return (
        warehouse.table("order_lines")
        .filter(is_sale(warehouse.scope))
        .withColumnRenamed("zzna_cd", "track_code")
    )


def get_accepted_lines(warehouse: Warehouse) -> DataFrame:
    """Return accepted order lines, with no date filter."""
    return sale_lines(warehouse).filter(is_accepted())


def attributable_lines(warehouse: Warehouse) -> DataFrame:
    """Return accepted and missed order lines in the reported fiscal years."""
    return sale_lines(warehouse).filter(is_in_reported_years(warehouse.scope))


def get_trailing_year_lines(warehouse: Warehouse) -> DataFrame:
    """Return accepted order lines from the trailing twelve months, plus future-dated ones."""
    return get_accepted_lines(warehouse).filter(
        F.col("doc_date") >= F.add_months(F.lit(warehouse.scope.as_of), -12)
    )


def aggregate_to_sale_grain(order_lines: DataFrame) -> DataFrame:
    totals = order_lines.groupBy(*SALE_GRAIN).agg(
        F.sum("cml_or_qty").cast(QUANTITY_TYPE).alias("cml_or_qty")
    )
    return totals.select(*SALE_GRAIN[:-1], "cml_or_qty", "reason_rej")


def get_material_demand(warehouse: Warehouse) -> DataFrame:
    return (
        get_trailing_year_lines(warehouse)
        .groupBy("material")
        .agg(
            F.sum("cml_or_qty").cast(QUANTITY_TYPE).alias("r12_demand_qty"),
            F.count_distinct("s_ord_num").alias("r12_invoice_count"),
        )
    )
