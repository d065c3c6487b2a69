"""Derive price history and changes from full weekly price snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.operators.versions import get_latest_records
from earmark.plans.report.materials import (
    is_discontinued,
    latest_snapshot_week,
    get_snapshots,
    unit_price,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import create_scratch_folder
from earmark.sources.tables import MergedTable
from earmark.sources.warehouse import Warehouse

_TRACKED_COLUMNS = [
    "standard_price",
    "std_price_unit",
    "dchain_sales_status",
    "valid_from",
]


def price_history_merge(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history with one row per material and interval of unchanged price and status.

    Older snapshots are loaded first, then the latest is merged incrementally, as in a weekly run.
    """
    warehouse = Warehouse(spark, source, scope)
    warehouse.check("material_weeks")
    history = price_history(spark, output or create_scratch_folder(spark, "prices"))
    snapshot_dates = warehouse.table("material_weeks").select("week_of").distinct()
    weeks = sorted(week for (week,) in snapshot_dates.collect())
    merge_snapshots(history, warehouse, weeks[:-1])
    merge_snapshots(history, warehouse, weeks)
    return history.read()


def price_week_changes(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return materials whose price or status changed in the latest snapshot, which silently restates the report."""
    warehouse = Warehouse(spark, source, scope)
    week = F.col("week_of")
    new_week = latest_snapshot_week(warehouse)
    old_week = (
        warehouse.table("material_weeks")
        .filter(week < new_week)
        .select(F.max(week))
        .scalar()
    )
    # Null-safe, so a null flag after aggregation means the material is missing from that week.
    discontinued = is_discontinued("dchain_sales_status", scope).eqNullSafe(True)
    old_discontinued = F.col("old_discontinued")
    new_discontinued = F.col("new_discontinued")
    change_type = (
        F.when(old_discontinued.isNull(), "ADDED")
        .when(new_discontinued.isNull(), "REMOVED")
        .when(new_discontinued & ~old_discontinued, "DISCONTINUED")
        .when(old_discontinued & ~new_discontinued, "REVIVED")
        .when(~F.col("old_price").eqNullSafe(F.col("new_price")), "REPRICED")
    )
    is_new = F.col("is_new")
    return (
        get_snapshots(warehouse)
        .filter((week == new_week) | (week == old_week))
        .withColumn("is_new", week == new_week)
        .groupBy("material")
        .agg(
            F.max(F.when(~is_new, unit_price())).alias("old_price"),
            F.max(F.when(is_new, unit_price())).alias("new_price"),
            F.max(F.when(~is_new, discontinued)).alias("old_discontinued"),
            F.max(F.when(is_new, discontinued)).alias("new_discontinued"),
        )
        .select("material", change_type.alias("change_type"), "old_price", "new_price")
        .filter(F.col("change_type").isNotNull())
    )


def price_history(spark: SparkSession, output: str) -> MergedTable:
    # A version is only updated when it is closed, and a non-null until_week takes precedence over null.
    return MergedTable(
        spark,
        f"{output}/price_history",
        lambda df: get_latest_records(df, ["material", "from_week"], "until_week"),
    )


def merge_snapshots(
    history: MergedTable, warehouse: Warehouse, weeks: list[date]
) -> None:
    """Merge the given weekly snapshots into the history, skipping those already merged.

    Weeks after the latest merged week upsert only the versions they open or close. A late-arriving week
    can split and renumber any later version, so it triggers a full rewrite.
    """
    merged_weeks = sorted(map(date.fromisoformat, history.note().split()))
    new_weeks = sorted(set(weeks) - set(merged_weeks))
    all_weeks = sorted(merged_weeks + new_weeks)
    label = f"{max(all_weeks, default=date.min)}-of-{len(all_weeks)}"
    note = " ".join(map(str, all_weeks))
    intervals = _build_weekly_intervals(
        _get_weekly_snapshots(warehouse, new_weeks), all_weeks
    )
    if history.exists() and not new_weeks:
        return
    if not merged_weeks:
        history.replace(_merge_adjacent_intervals(intervals), label, note=note)
    elif new_weeks[0] < merged_weeks[-1]:
        existing_intervals = _split_versions_for_late_week(
            history.read(), merged_weeks, all_weeks, new_weeks[0]
        )
        history.replace(
            _merge_adjacent_intervals(intervals.unionByName(existing_intervals)),
            label,
            note=note,
        )
    else:
        # Include the latest version even if it is closed, so a material that reappears continues its numbering.
        first_week = F.lit(new_weeks[0])
        latest_versions = get_latest_records(history.read(), ["material"], "version_no")
        versions = _merge_adjacent_intervals(
            intervals.unionByName(
                latest_versions.withColumn(
                    "until_week", F.coalesce("until_week", first_week)
                )
            )
        )
        has_changed = F.coalesce("until_week", "from_week") >= first_week
        history.merge(versions.filter(has_changed), label, note)


def _get_weekly_snapshots(warehouse: Warehouse, weeks: list[date]) -> DataFrame:
    df = get_snapshots(warehouse).select(
        "material", F.col("week_of").alias("from_week"), *_TRACKED_COLUMNS
    )
    return get_latest_records(
        df.filter(F.col("from_week").isin(weeks)),
        ["material", "from_week"],
        _TRACKED_COLUMNS[0],
    )


def _build_weekly_intervals(snapshots: DataFrame, weeks: list[date]) -> DataFrame:
    """Convert each snapshot row to an unnumbered version that is valid until the next date in ``weeks``."""
    starts, ends = (F.lit(dates).cast("array<date>") for dates in (weeks, weeks[1:]))
    calendar = snapshots.sparkSession.tvf.inline(F.arrays_zip(starts, ends)).toDF(
        "from_week", "until_week"
    )
    intervals = snapshots.join(
        F.broadcast(calendar), "from_week"
    )  # The calendar has one row per snapshot date.
    return intervals.withColumn("version_no", F.lit(None).cast("int"))


def _split_versions_for_late_week(
    versions: DataFrame,
    merged_weeks: list[date],
    all_weeks: list[date],
    late_week: date,
) -> DataFrame:
    """Clear version numbers, keeping versions that end before ``late_week`` and splitting those ending after it by week."""
    start = F.col("from_week")
    end = F.coalesce("until_week", F.lit(date.max))
    covered_weeks = F.explode(
        F.filter(F.lit(merged_weeks), lambda week: (start <= week) & (week < end))
    )
    snapshots = versions.filter(end > late_week).select(
        "material", covered_weeks.alias("from_week"), *_TRACKED_COLUMNS
    )
    unaffected = versions.filter(end < late_week).withColumn(
        "version_no", F.lit(None).cast("int")
    )
    return _build_weekly_intervals(snapshots, all_weeks).unionByName(unaffected)


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each material's adjacent intervals with equal values, continuing from any existing version number."""
    by_week = Window.partitionBy("material").orderBy("from_week")
    values = F.struct(*_TRACKED_COLUMNS)
    is_same_version = (F.lag("until_week").over(by_week) == F.col("from_week")) & (
        F.lag(values).over(by_week) == values
    )
    return (
        intervals.withColumn(
            "step", F.coalesce("version_no", F.when(is_same_version, 0).otherwise(1))
        )
        .withColumn("version_no", F.sum("step").over(by_week).cast("int"))
        .groupBy("material", "version_no", *_TRACKED_COLUMNS)
        .agg(
            F.min("from_week").alias("from_week"),
            F.max_by("until_week", "from_week").alias("until_week"),
        )
        .select("material", "from_week", "until_week", "version_no", *_TRACKED_COLUMNS)
    )
