"""Commitment loads: extract ingestion, upserts of current versions, and data quality quarantine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import utc_date
from earmark.operators.versions import get_latest_records
from earmark.plans.report.commitments import (
    FREQUENCY_MONTHS,
    note_is_well_formed,
    with_parsed_fields,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.extracts import read_extract
from earmark.sources.schemas import SCHEMAS
from earmark.sources.scratch import create_scratch_folder
from earmark.sources.tables import MergedTable, StoredTable
from earmark.sources.warehouse import Warehouse


def commitments_upsert(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Upsert commitments into a table of current versions, in one batch per load year.

    Each batch is identified by a fingerprint of its rows, so it is skipped only if identical rows were already merged.
    """
    warehouse = Warehouse(spark, source, scope)
    warehouse.check("commitments")
    commitments = warehouse.table("commitments")
    table = current_commitments(
        spark, output or create_scratch_folder(spark, "commitments")
    )
    loaded_micros = F.unix_micros("loaded_at")
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        *commitments.columns, *map(F.isnull, commitments.columns)
    ).cast("decimal(28,0)")
    yearly_stats = commitments.groupBy(F.year(utc_date("loaded_at"))).agg(
        F.min(loaded_micros), F.max(loaded_micros), F.sum(row_hash)
    )
    for year, min_micros, max_micros, fingerprint in sorted(
        yearly_stats.collect()
    ):  # one row per year
        batch = commitments.filter(
            F.col("loaded_at").between(
                *(F.timestamp_micros(F.lit(t)) for t in (min_micros, max_micros))
            )
        )
        upsert_commitments(table, batch, f"{year}-{int(fingerprint) % 2**64:016x}")
    if not table.exists():
        upsert_commitments(table, commitments, "empty")
    return table.read()


def current_commitments(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(spark, f"{output}/current_commitments", _get_latest_versions)


def upsert_commitments(table: MergedTable, batch: DataFrame, label: str) -> None:
    """Upsert commitment rows. Batches may overlap or arrive out of order; the latest version is always kept."""
    table.merge(
        _get_latest_versions(batch.withColumn("first_loaded_at", F.col("loaded_at"))),
        label,
    )


def load_commitment_extract(
    spark: SparkSession, extract_path: str, output: str
) -> DataFrame:
    """Load a CSV extract into a typed table, overwriting the previous one, and return its contents."""
    table = StoredTable(spark, f"{output}/commitments")
    table.replace(read_extract(spark, extract_path, SCHEMAS["commitments"]))
    return table.read()


def commitment_quarantine(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Quarantine commitments with invalid notes or dates, and return row counts per commitment and defect.

    Both reports silently drop or misinterpret these rows.
    """
    output = output or create_scratch_folder(spark, "quarantine")
    warehouse = Warehouse(spark, source, scope)
    warehouse.check("commitments")
    commitments = warehouse.table("commitments")
    validated = with_parsed_fields(commitments).select(
        *commitments.columns, _validation_errors().alias("defects")
    )
    is_valid = F.size("defects") == 0

    quarantine = StoredTable(spark, f"{output}/quarantined_commitments")
    commit_quarantine = quarantine.stage(validated.filter(~is_valid))
    StoredTable(spark, f"{output}/clean_commitments").replace(
        validated.filter(is_valid).drop("defects")
    )
    commit_quarantine()
    return (
        quarantine.read()
        .withColumn("defect", F.explode("defects"))
        .groupBy("order_guid", "defect")
        .agg(
            F.count("*").alias("row_count"), F.max("loaded_at").alias("last_loaded_at")
        )
    )


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    return get_latest_records(
        rows, ["order_guid"], "loaded_at", first_loaded_at=F.min("first_loaded_at")
    )


def _validation_errors() -> Column:
    is_well_formed = note_is_well_formed()
    frequency = F.col("forecast_frequency")
    defect_conditions = {
        "NOTE_SHAPE": ~is_well_formed,
        "FORECAST_SALE": is_well_formed & F.col("forecast_sale").isNull(),
        "FREQUENCY": is_well_formed
        & (frequency.isNull() | ~frequency.isin(*FREQUENCY_MONTHS)),
        "START_DATE": F.col("start_date").isNull(),
        "END_DATE": F.col("end_date").isNull(),
        "REVERSED_DATES": F.col("end_date") < F.col("start_date"),
    }
    return F.array_compact(
        F.array(
            *(
                F.when(condition, defect)
                for defect, condition in defect_conditions.items()
            )
        )
    )
