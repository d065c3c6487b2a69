"""Match sales to commitments.

A commitment is matched at one of three levels: by its plant, by the track code (customer group) of
its account, or by the account itself. The match level and key are columns on both sides of the join,
so a single pass over the order lines covers all three levels.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import QUANTITY_TYPE
from earmark.operators.joins import lookup_join
from earmark.operators.range_totals import LAST_DAY, DistinctCount, range_totals
from earmark.operators.ranges import DAY, prefilter_events
from earmark.plans.report.commitments import parse
from earmark.plans.report.sales import sold_and_missed_columns
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

ACCOUNT_LEVEL = "SOLD_TO"
TRACK_LEVEL = "TRACK_CODE"
PLANT_LEVEL = "MAT_PLANT"

# Join key column for each match level, from the narrowest level to the widest.
LEVEL_COLUMNS = {
    ACCOUNT_LEVEL: "sold_to",
    TRACK_LEVEL: "track_code",
    PLANT_LEVEL: "plant",
}

# Commitments are never matched on material alone, but analyses use this level as a baseline.
MATERIAL_LEVEL = "MATERIAL"
ALL_LEVELS = {**LEVEL_COLUMNS, MATERIAL_LEVEL: "material"}

MATCH_KEY = ["material", "sale_level_flag", "match_key"]


def scoped_customers(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the customer organisation's accounts with their names and track codes, including duplicates."""
    return get_customers(Warehouse(spark, source, scope))


def commitment_match_levels(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each commitment's sales match level and key, once per matching customer row."""
    warehouse = Warehouse(spark, source, scope)
    with_customer = lookup_join(
        parse(warehouse.table("commitments"), scope),
        get_customers(warehouse),
        "sold_to",
    )
    return with_match_level(with_customer, scope).select(
        "order_guid",
        "material",
        "plant",
        "reason_code",
        "start_date",
        "end_date",
        "sold_to",
        "sold_to_name",
        "track_code",
        "track_code_name",
        "sale_level_flag",
        "match_key",
    )


def get_customers(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.table("customer_accounts")
        .filter(F.col("salesorg") == warehouse.scope.customer_org)
        .selectExpr(
            "customer AS sold_to",
            "customer_desc AS sold_to_name",
            "zzna_cd AS track_code",
            "zzna_cd_desc AS track_code_name",
        )
    )


def get_current_track_codes(warehouse: Warehouse) -> DataFrame:
    """Return one track code per account, taking the minimum when its rows conflict."""
    return (
        get_customers(warehouse)
        .groupBy("sold_to")
        .agg(F.min("track_code").alias("track_code"))
    )


def with_match_level(commitments: DataFrame, scope: Scope) -> DataFrame:
    """Add the match level and key, and drop commitments that are missing a required account."""
    is_plant_level = F.col("reason_code").isin(*scope.plant_reasons)
    level = (
        F.when(is_plant_level, PLANT_LEVEL)
        .when(F.col("track_code").isNotNull(), TRACK_LEVEL)
        .otherwise(ACCOUNT_LEVEL)
    )
    key = F.when(is_plant_level, F.col("plant")).otherwise(
        F.coalesce("track_code", "sold_to")
    )
    return commitments.filter(
        is_plant_level | F.col("sold_to").isNotNull()
    ).withColumns({"sale_level_flag": level, "match_key": key})


def explode_match_keys(level_columns: Mapping[str, str]) -> Column:
    """Return a generator column that emits one ``(sale_level_flag, match_key)`` row per level from its key column."""
    pairs = ", ".join(f"'{level}', {column}" for level, column in level_columns.items())
    return F.expr(
        f"stack({len(level_columns)}, {pairs}) AS (sale_level_flag, match_key)"
    )


def get_candidate_sales(
    order_lines: DataFrame,
    commitments: DataFrame,
    level_columns: Mapping[str, str] = LEVEL_COLUMNS,
) -> DataFrame:
    """Explode order lines into one dated event per level, and filter out most events that match no commitment."""
    events = order_lines.filter(F.col("material").isNotNull()).withColumn(
        DAY, F.col("doc_date")
    )
    candidates = prefilter_events(
        events,
        commitments,
        ["material", "match_key"],
        explode_match_keys(level_columns),
    )
    return candidates.filter(F.col("match_key").isNotNull())


def with_sales(
    commitments: DataFrame, order_lines: DataFrame, unique_key: str = "order_guid"
) -> DataFrame:
    """Add ``sold_qty``, ``missed_qty`` and the exact ``order_count`` of matching sales to materialized commitments."""
    quantities = sold_and_missed_columns()
    order_count = DistinctCount("s_ord_num", "order_count")
    sales = get_candidate_sales(order_lines, commitments).withColumns(quantities)
    totals = range_totals(
        commitments, [unique_key], sales, MATCH_KEY, list(quantities), order_count
    )
    return totals.withColumns(
        {name: F.col(name).cast(QUANTITY_TYPE) for name in quantities}
    ).drop(LAST_DAY)
