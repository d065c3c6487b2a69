"""Audits for duplicate lookup keys and orphaned foreign keys."""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import total
from earmark.operators.joins import lookup_join
from earmark.operators.repeated_keys import DuplicateKeyBitmap
from earmark.plans.report.materials import get_latest_snapshot
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

# The primary key of each master table, and the foreign keys that reference them, by child table.
MASTER_KEYS = {
    "item_master": "material",
    "plants": "plant",
    "customer_master": "customer",
    "employees": "username",
}
FOREIGN_KEYS = {
    "commitments": {
        "apo_product": "item_master",
        "apo_location": "plants",
        "account_number": "customer_master",
        "requestor_for_fixed": "employees",
    },
    "order_lines": {
        "material": "item_master",
        "plant": "plants",
        "sold_to": "customer_master",
    },
    "customer_accounts": {"customer": "customer_master"},
}


def repeated_key_audit(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find duplicate lookup keys that fan out report rows. A ``variant_count`` of 1 means exact duplicates."""
    warehouse = Warehouse(spark, source, scope)
    keys_by_table = {
        "commitments": ["order_guid"],
        "stock_balances": ["material_no", "plant_no"],
        "material_weeks": ["material"],
        "customer_accounts": ["customer"],
        "seller_alignment": ["account"],
        **{table: [key] for table, key in MASTER_KEYS.items()},
    }
    scoped_warehouse = warehouse.with_tables(
        material_weeks=get_latest_snapshot(warehouse),
        customer_accounts=warehouse.table("customer_accounts").filter(
            F.col("salesorg") == scope.customer_org
        ),
        seller_alignment=warehouse.table("seller_alignment").filter(
            F.col("csg_desc").startswith(scope.seller_team_prefix)
        ),
    )
    keyed_tables = [
        (scoped_warehouse.table(table), _audit_key_columns(table, *keys))
        for table, keys in keys_by_table.items()
    ]
    all_keys = reduce(
        DataFrame.unionByName, (df.select(key_cols) for df, key_cols in keyed_tables)
    )
    duplicate_bitmap = DuplicateKeyBitmap(all_keys.dropna(subset="key_value"))
    variants = [
        _count_row_variants(df, key_cols, duplicate_bitmap)
        for df, key_cols in keyed_tables
    ]
    return (
        reduce(DataFrame.unionByName, variants)
        .groupBy("source_table", "key_value", "key_plant")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("variant_count"))
        .filter(F.col("key_value").isNotNull() & (F.col("row_count") > 1))
    )


def orphan_key_audit(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count orphaned rows per foreign key column, and how many would match after key normalisation."""
    warehouse = Warehouse(spark, source, scope)
    master_values = reduce(
        DataFrame.unionByName,
        (_master_values(warehouse, table) for table in MASTER_KEYS),
    )
    exact_keys = master_values.distinct().withColumn("is_known", F.lit(True))
    normalised_keys = (
        master_values.select("master", _normalise_key("value"))
        .distinct()
        .withColumn("is_repairable", F.lit(True))
    )

    foreign_key_counts = reduce(
        DataFrame.unionByName,
        (_value_counts(warehouse, table) for table in FOREIGN_KEYS),
    )
    joined = lookup_join(foreign_key_counts, exact_keys, ["master", "value"]).select(
        "*", _normalise_key("value")
    )
    is_orphan = F.col("value").isNotNull() & F.col("is_known").isNull()
    return (
        lookup_join(joined, normalised_keys, ["master", "tidied"])
        .groupBy("child_column")
        .agg(
            total("rows", "bigint").alias("row_count"),
            total("rows", "bigint", F.col("value").isNull()).alias("null_rows"),
            total("rows", "bigint", is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            total("rows", "bigint", is_orphan & F.col("is_repairable")).alias(
                "repairable_rows"
            ),
        )
    )


def _audit_key_columns(
    table: str, key_col: str, plant_col: str | None = None
) -> list[Column]:
    return [
        F.lit(table).alias("source_table"),
        F.col(key_col).alias("key_value"),
        (F.col(plant_col) if plant_col else F.lit("")).alias("key_plant"),
    ]


def _count_row_variants(
    df: DataFrame, key_cols: list[Column], duplicate_bitmap: DuplicateKeyBitmap
) -> DataFrame:
    """Return the key and occurrence count of each distinct row whose key may be duplicated."""
    _, candidates = duplicate_bitmap.split(df, *key_cols)
    return (
        candidates.groupBy(df.columns)
        .agg(F.count("*").alias("copies"))
        .select(*key_cols, "copies")
    )


def _master_values(warehouse: Warehouse, table: str) -> DataFrame:
    return warehouse.table(table).select(
        F.lit(table).alias("master"), F.col(MASTER_KEYS[table]).alias("value")
    )


def _value_counts(warehouse: Warehouse, table: str) -> DataFrame:
    """Count the occurrences of each value in each of the table's foreign key columns, in a single scan."""
    foreign_keys = FOREIGN_KEYS[table]
    df = warehouse.table(table).select(*foreign_keys, F.lit(1).alias("rows"))
    # A zero-count placeholder row ensures the columns of an empty table still appear in the audit.
    placeholder = warehouse.spark.sql("SELECT 0 AS rows")
    stack_args = ", ".join(
        f"'{table}.{column}', '{master}', {column}"
        for column, master in foreign_keys.items()
    )
    return (
        df.unionByName(placeholder, allowMissingColumns=True)
        .selectExpr(
            f"stack({len(foreign_keys)}, {stack_args}) AS (child_column, master, value)",
            "rows",
        )
        .groupBy("child_column", "master", "value")
        .agg(F.sum("rows").alias("rows"))
    )


def _normalise_key(column: str) -> Column:
    return F.translate(
        F.trim(column), string.ascii_lowercase, string.ascii_uppercase
    ).alias("tidied")
