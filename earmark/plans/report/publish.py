"""Publish the commitment and error reports under stable names."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import total
from earmark.plans.report.errors import ERROR_SOURCES, build_error_report
from earmark.plans.report.performance import (
    REPORT_SOURCES,
    build_report,
    rank_or_unranked,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.publications import PublicationStore
from earmark.sources.scratch import create_scratch_folder
from earmark.sources.warehouse import Warehouse

REPORT = "commitment_report"
ERROR_REPORT = "commitment_error_report"

_BUILDERS = {REPORT: build_report, ERROR_REPORT: build_error_report}
_SOURCES = {REPORT: REPORT_SOURCES, ERROR_REPORT: ERROR_SOURCES}


def publish_reports(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Publish both reports for one date and return control totals computed from the published data."""
    publications = publish(
        Warehouse(spark, source, scope), output, [REPORT, ERROR_REPORT]
    )
    return _compute_control_totals(
        publications, REPORT, rank_or_unranked(), "mi_qty"
    ).unionByName(
        _compute_control_totals(publications, ERROR_REPORT, F.col("error"), "quantity")
    )


def commitment_error_report(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Publish the commitments with a missing or unknown account or an early discontinued material."""
    return publish(Warehouse(spark, source, scope), output, [ERROR_REPORT]).read(
        ERROR_REPORT
    )


def report_catalog(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Publish both reports for two consecutive days, then profile every column from a new SQL session.

    This shows that the reports are readable by name outside the publishing session, and that day two fully replaces day one.
    """
    warehouse = Warehouse(spark, source, scope)
    report_names = [REPORT, ERROR_REPORT]
    publications = publish(
        replace(warehouse, scope=scope.on(scope.as_of - timedelta(days=1))),
        output,
        report_names,
    )
    publications.publish({name: _BUILDERS[name](warehouse) for name in report_names})
    reader_session = spark.newSession()
    for name in report_names:
        open_report(reader_session, publications.output, name)
    return reduce(
        DataFrame.union,
        (
            _profile_columns(reader_session.sql(f"SELECT * FROM {name}"), name)
            for name in report_names
        ),
    )


def publish(
    warehouse: Warehouse, output: str | None, report_names: Sequence[str]
) -> PublicationStore:
    """Atomically replace the given reports under ``output`` and create a view for each in the current schema.

    Source tables are validated before anything is written, and an interrupted run is safe to retry.
    Without ``output``, the reports are written to scratch space and registered as temporary views.
    """
    warehouse.check(
        *sorted({table for name in report_names for table in _SOURCES[name]})
    )
    publications = PublicationStore(
        warehouse.spark, output or create_scratch_folder(warehouse.spark, "reports")
    )
    publications.publish({name: _BUILDERS[name](warehouse) for name in report_names})
    for name in report_names:
        publications.create_view(name, temporary=not output)
    return publications


def open_report(spark: SparkSession, output: str, report_name: str) -> DataFrame:
    """Register a report as a temporary view and return it, for sessions that do not share the publisher's catalog."""
    publications = PublicationStore(spark, output)
    publications.create_view(report_name, temporary=True)
    return publications.read(report_name)


def _profile_columns(report: DataFrame, report_name: str) -> DataFrame:
    """Return one profile row per column, even for an empty report. Value counts are pre-aggregated before the shuffle."""
    values = F.posexplode(
        F.array(*(F.col(column).cast("string") for column in report.columns))
    )
    value_counts = (
        report.select("report_date", values.alias("position", "value"))
        .groupBy("position", "value")
        .agg(F.count("*").alias("rows"), F.max("report_date").alias("report_date"))
    )
    positions = report.sparkSession.range(len(report.columns)).select(
        F.col("id").cast("int").alias("position")
    )
    position = F.col("position")
    return (
        value_counts.unionByName(positions, allowMissingColumns=True)
        .groupBy(
            F.lit(report_name).alias("report_name"),
            F.lit(report.columns)[position].alias("column_name"),
            (position + 1).alias("column_position"),
            F.lit([dtype for _, dtype in report.dtypes])[position].alias("data_type"),
        )
        .agg(
            F.max("report_date").alias("report_date"),
            total("rows", "bigint").alias("row_count"),
            total("rows", "bigint", where=F.col("value").isNull()).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )


def _compute_control_totals(
    publications: PublicationStore,
    report_name: str,
    category: Column,
    quantity_column: str,
) -> DataFrame:
    return (
        publications.read(report_name)
        .groupBy(
            F.lit(report_name).alias("report_name"),
            category.alias("category"),
            "report_date",
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_guid").alias("commitment_count"),
            total(quantity_column).alias("total_qty"),
        )
    )
