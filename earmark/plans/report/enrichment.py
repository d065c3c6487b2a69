"""Enrich commitments with contact, plant, customer, stock, demand and matched sales data.

Lookup keys are not unique, and the report preserves the resulting join fan-out: a duplicate lookup row
duplicates the commitment, and identical rows are then merged, with sales counted once per duplicate.
The audits show where this happens, and ``commitment_windows`` provides a view without fan-out.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import QUANTITY_TYPE, null_to_zero
from earmark.operators.joins import force_shuffle_join, lookup_join
from earmark.operators.repeated_keys import DuplicateKeyBitmap
from earmark.plans.report.commitments import (
    EXPECTATION_COLUMNS,
    NOTE,
    parse,
    with_expectations,
)
from earmark.plans.report.contacts import (
    CONTACT_COLUMNS,
    get_analysts,
    requestor_name,
    get_requestors,
    sellers,
)
from earmark.plans.report.matching import get_customers, with_match_level, with_sales
from earmark.plans.report.sales import attributable_lines
from earmark.plans.report.stock import get_material_supply, get_plant_stock
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse

_STOCK_COLUMNS = {
    "plant_atp": QUANTITY_TYPE,
    "r12_demand_qty": QUANTITY_TYPE,
    "r12_invoice_count": "bigint",
    "network_atp": QUANTITY_TYPE,
    "network_month_supply": "decimal(38,1)",
}
ENRICHED_COLUMNS = [
    *EXPECTATION_COLUMNS,
    "sold_to_name",
    "plant_type",
    "plant_province",
    *CONTACT_COLUMNS,
    "track_code",
    "track_code_name",
    "sale_level_flag",
    *_STOCK_COLUMNS,
]
ATTRIBUTED_COLUMNS = [
    *ENRICHED_COLUMNS,
    "actual_sold_qty",
    "invoice_count",
    "missed_sale_qty",
]

_FREE_TEXT_COLUMNS = {
    NOTE,
    "reason_description",
    "sold_to_name",
    "track_code_name",
    "item_description",
    "item_description_fr",
}


def commitments_enriched(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return in-scope commitments with their contacts, plant, customer, stock, trailing demand and match level."""
    warehouse = Warehouse(spark, source, scope)
    expectations = with_expectations(
        parse(warehouse.table("commitments"), scope), scope
    )
    accounts = _with_sellers(get_customers(warehouse), warehouse)
    enriched = with_match_level(
        lookup_join(expectations, force_shuffle_join(accounts), "sold_to"), scope
    )
    for join_keys, lookup in _get_lookups_with_duplicates(warehouse):
        enriched = lookup_join(enriched, lookup, join_keys)
    return fill_lookup_defaults(
        lookup_join(enriched, get_material_supply(warehouse), "material")
    ).select(ENRICHED_COLUMNS)


def attributed_sales(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each distinct enriched commitment with the accepted and missed sales in its date range."""
    return attribute_sales(Warehouse(spark, source, scope))


def attribute_sales(warehouse: Warehouse) -> DataFrame:
    attributed = attribute_sales_with_lookup(
        warehouse,
        lambda df: lookup_join(df, get_material_supply(warehouse), "material"),
    )
    return fill_lookup_defaults(attributed).select(ATTRIBUTED_COLUMNS)


def attribute_sales_with_lookup(
    warehouse: Warehouse, material_lookup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``attributed_sales`` with a custom material lookup, applied to commitments joined to their customers.

    Duplicate rows are never produced. Each input is deduplicated and keeps an occurrence count per row.
    Joining these inputs yields distinct rows, and the product of the counts is the number of times a
    plain join would emit each row.

    Sales, stock and contacts are looked up using only row IDs and join keys. The results are joined back to
    the commitments in one final shuffle on row ID, which keeps the wide rows out of those lookups.
    """
    scope = warehouse.scope
    parsed = _deduplicate_commitments(parse(warehouse.table("commitments"), scope))
    accounts = force_shuffle_join(_deduplicate_with_counts(get_customers(warehouse)))
    enriched = with_match_level(
        _join_and_multiply_counts(_move_free_text_last(parsed), accounts, ["sold_to"]),
        scope,
    )
    with_row_ids = with_expectations(enriched, scope).withColumn(
        "row", F.monotonically_increasing_id()
    )
    commitments = materialize(
        _move_free_text_last(with_row_ids), "commitments", compression="zstd"
    )

    sales = with_sales(commitments, attributable_lines(warehouse), unique_key="row")
    lookup_results = commitments
    for join_keys, lookup in _get_lookups_with_duplicates(warehouse):
        lookup_results = _join_and_multiply_counts(
            lookup_results, _deduplicate_with_counts(lookup), join_keys
        )
    base_columns = [
        name for name in commitments.columns if name not in ("row", "copies")
    ]
    enriched = (
        _move_free_text_last(material_lookup(commitments.drop("copies")))
        .join(sales.drop(*base_columns, "copies"), "row")
        .join(
            lookup_join(commitments, sellers(warehouse), "sold_to").drop(
                *base_columns, "copies"
            ),
            "row",
        )
        .join(force_shuffle_join(lookup_results.drop(*base_columns)), "row")
    )
    return enriched.withColumns(
        {
            "actual_sold_qty": (F.col("sold_qty") * F.col("copies")).cast(
                QUANTITY_TYPE
            ),
            "invoice_count": F.col("order_count"),
            "missed_sale_qty": (F.col("missed_qty") * F.col("copies")).cast(
                QUANTITY_TYPE
            ),
        }
    )


def fill_lookup_defaults(df: DataFrame) -> DataFrame:
    """Replace nulls from unmatched lookups with defaults, skipping columns that are not in ``df``."""
    defaults = {"requestor_name": requestor_name()} | {
        name: null_to_zero(name, dtype) for name, dtype in _STOCK_COLUMNS.items()
    }
    return df.withColumns(
        {name: expr for name, expr in defaults.items() if name in df.columns}
    )


def plants(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("plants").withColumnRenamed("geo_region", "plant_province")


def _get_lookups_with_duplicates(
    warehouse: Warehouse,
) -> list[tuple[list[str], DataFrame]]:
    """Return the join keys and table for each lookup, other than customers, that may contain duplicate rows."""
    return [
        (["material", "plant"], get_plant_stock(warehouse)),
        (["plant"], plants(warehouse)),
        (["inventory_analyst_racfid"], get_analysts(warehouse)),
        (["requestor_racfid"], get_requestors(warehouse)),
    ]


def _with_sellers(customers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Combine customers and sellers into one lookup, so that commitments are shuffled by account only once."""
    accounts, assignments = (
        df.dropna(subset="sold_to") for df in (customers, sellers(warehouse))
    )
    return accounts.join(assignments, "sold_to", "full")


def _move_free_text_last(df: DataFrame) -> DataFrame:
    """Move free-text columns last: variable-length text shifts later values in a row and hurts shuffle compression."""
    dtypes = dict(df.dtypes)
    return df.select(
        sorted(
            dtypes,
            key=lambda name: (
                dtypes[name] == "string",
                name in _FREE_TEXT_COLUMNS,
                name == NOTE,
            ),
        )
    )


def _deduplicate_commitments(parsed: DataFrame) -> DataFrame:
    """Deduplicate rows, counting occurrences in ``copies``. Only rows that may share an ``order_guid`` are compared."""
    unique_rows, possible_duplicates = DuplicateKeyBitmap(
        parsed.select("order_guid")
    ).split(parsed, "order_guid")
    return unique_rows.withColumn("copies", F.lit(1).cast("long")).unionByName(
        _deduplicate_with_counts(possible_duplicates, "copies")
    )


def _deduplicate_with_counts(
    df: DataFrame, count_column: str = "partner_copies"
) -> DataFrame:
    return df.groupBy(df.columns).agg(F.count("*").alias(count_column))


def _join_and_multiply_counts(
    df: DataFrame, lookup: DataFrame, join_keys: list[str]
) -> DataFrame:
    joined = lookup_join(df, lookup, join_keys)
    copies = F.col("copies") * F.coalesce("partner_copies", F.lit(1))
    return joined.withColumn("copies", copies).drop("partner_copies")
