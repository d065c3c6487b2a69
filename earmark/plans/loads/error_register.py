"""A persistent register that tracks commitment errors across runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import recent_quarter_ends
from earmark.operators.versions import get_latest_records
from earmark.plans.loads.history import BACKFILL_QUARTERS
from earmark.plans.report.errors import ERROR_SOURCES, build_error_report
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import create_scratch_folder
from earmark.sources.tables import MergedTable
from earmark.sources.warehouse import Warehouse

_KEY = ["order_guid", "error"]


def error_register_merge(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Backfill recent quarter ends in order, and return when each error was seen and whether it is still open."""
    warehouse = Warehouse(spark, source, scope)
    warehouse.check(*ERROR_SOURCES)
    register = error_register(spark, output or create_scratch_folder(spark, "register"))
    last_run = max(register.labels(), default="")
    for run_date in recent_quarter_ends(scope.as_of, BACKFILL_QUARTERS):
        if str(run_date) > last_run:
            update_error_register(register, warehouse, run_date)
    return register.read().drop("changed_on")


def error_register(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(spark, f"{output}/error_register", _aggregate_error_entries)


def update_error_register(
    register: MergedTable, warehouse: Warehouse, run_date: date
) -> None:
    """Merge errors for the latest commitment versions as of ``run_date``, and close errors that no longer occur."""
    label = str(run_date)
    if register.has(label):
        return
    if any(existing_label > label for existing_label in register.labels()):
        raise ValueError(f"the register already holds a run later than {run_date}")

    snapshot = warehouse.known_on(run_date)
    deduplicated_snapshot = snapshot.with_tables(
        commitments=get_latest_records(
            snapshot.table("commitments"), ["order_guid"], "loaded_at"
        )
    )
    errors = build_error_report(deduplicated_snapshot).select(
        *_KEY, F.lit(run_date).alias("seen_on")
    )
    if register.exists():
        open_errors = register.read().filter(F.col("status") == "OPEN").select(_KEY)
        errors = errors.unionByName(open_errors, allowMissingColumns=True)

    is_detected = F.count("seen_on") > 0
    changes = errors.groupBy(*_KEY).agg(
        F.min("seen_on").alias("first_seen"),
        F.max("seen_on").alias("last_seen"),
        is_detected.cast("int").alias("runs_seen"),
        F.when(is_detected, "OPEN").otherwise("CLOSED").alias("status"),
        F.lit(run_date).alias("changed_on"),
    )
    register.merge(changes, label)


def _aggregate_error_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("runs_seen").cast("int").alias("runs_seen"),
        F.max_by("status", "changed_on").alias("status"),
        F.max("changed_on").alias("changed_on"),
    )
