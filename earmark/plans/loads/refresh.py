"""Incremental refresh of the stored commitment windows and their attributed sales."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import month_start, utc_midnight
from earmark.operators.joins import semi_join_keys
from earmark.operators.versions import get_latest_records
from earmark.plans.report.matching import get_candidate_sales, with_sales
from earmark.plans.report.sales import attributable_lines
from earmark.plans.windows.base import (
    WINDOW_COLUMNS,
    WINDOW_SOURCES,
    current_windows,
    is_active_on,
    get_candidate_windows,
    get_windows_with_sales,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize, create_scratch_folder
from earmark.sources.tables import MergedTable, StoredTable
from earmark.sources.warehouse import Warehouse

_SALES_COLUMNS = ["sold_qty", "missed_qty", "order_count"]
_STATE_COLUMNS = [*WINDOW_COLUMNS, *_SALES_COLUMNS]


def attribution_refresh(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored windows with newly loaded records and return each window's change type and sales.

    If the table does not exist, it is first initialized with the state at the start of the reporting month.
    """
    warehouse = Warehouse(spark, source, scope)
    store = WindowStore(spark, output or create_scratch_folder(spark, "refresh"))
    if not store.exists():
        store.build(warehouse, loaded_before=month_start(scope.as_of))
    previous_state = store.read()
    store.refresh(warehouse)
    return _detect_changes(previous_state, store.read()).select(
        "order_guid",
        "change_type",
        F.col("old.sold_qty").alias("old_sold_qty"),
        *(f"new.{name}" for name in _SALES_COLUMNS),
    )


class _Revision(NamedTuple):
    """A table revision with its reporting date and watermark: the UTC date before which all loads are included."""

    number: int
    as_of: date
    complete_before: date

    @property
    def label(self) -> str:
        return f"revision-{self.number}_{self.as_of}_{self.complete_before}"

    @classmethod
    def parse(cls, label: str) -> "_Revision":
        number, *dates = label.removeprefix("revision-").split("_")
        return cls(int(number), *map(date.fromisoformat, dates))


class WindowStore:
    """``commitment_windows`` as a stored table, which remembers how far it is up to date."""

    def __init__(self, spark: SparkSession, output: str):
        self._table = MergedTable(
            spark,
            f"{output}/commitment_windows",
            lambda df: get_latest_records(df, ["order_guid"], "revision"),
        )
        self._log = StoredTable(spark, f"{output}/commitment_window_changes")

    def exists(self) -> bool:
        return self._table.exists()

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        return (
            self._table.read(keys).filter(~F.col("is_deleted")).select(_STATE_COLUMNS)
        )

    def changes(self) -> DataFrame:
        """Return the change log: the ``old`` and ``new`` row of each window changed by a refresh, per ``revision``."""
        return self._log.read().filter(
            F.col("revision") <= self._last_revision().number
        )

    def build(self, warehouse: Warehouse, loaded_before: date) -> None:
        """Rebuild all windows. Required after business codes or customer accounts change."""
        warehouse.check(*WINDOW_SOURCES, "order_lines")
        windows = get_windows_with_sales(
            warehouse.loaded_before(loaded_before)
        ).withColumn("is_deleted", F.lit(False))
        self._table.replace(
            *self._next_revision(windows, warehouse.scope.as_of, loaded_before)
        )

    def refresh(self, warehouse: Warehouse) -> None:
        """Merge changes caused by newly loaded commitments and order lines, or by a new reporting date.

        New records only determine which windows to recompute. Totals are recalculated from the sources
        rather than added to stored values, so reprocessing the same records is idempotent.
        """
        warehouse.check(*WINDOW_SOURCES, "order_lines")
        as_of = warehouse.scope.as_of
        if self._last_revision().as_of.year != as_of.year:
            # The range of reported years has changed, which can affect any window.
            self.build(warehouse, loaded_before=as_of)
        last_revision = self._last_revision()
        is_new = F.col("loaded_at") >= F.lit(
            utc_midnight(last_revision.complete_before)
        )
        commitments = warehouse.table("commitments")
        lines = attributable_lines(warehouse)
        stored = self.read()

        revised_keys = commitments.filter(is_new).select("order_guid")
        new_sale_keys = get_candidate_windows(
            stored, get_candidate_sales(lines.filter(is_new), stored)
        ).select("order_guid")
        status_change_keys = stored.filter(
            is_active_on(last_revision.as_of) != is_active_on(as_of)
        ).select("order_guid")
        affected_keys = materialize(
            revised_keys.union(new_sale_keys).union(status_change_keys).distinct(),
            "affected",
        )
        versions = semi_join_keys(commitments, affected_keys)
        windows = materialize(
            current_windows(warehouse.with_tables(commitments=versions)), "windows"
        )
        # Collect the date as a literal so predicate pushdown can skip files with older sales.
        min_start_date = windows.agg(F.min("start_date")).first()[0]
        recomputed = with_sales(
            windows, lines.filter(F.col("doc_date") >= min_start_date)
        )

        # Write the change log first, since it cannot be reconstructed once the merge is committed.
        revision_number = last_revision.number + 1
        diff = _detect_changes(self.read(affected_keys), recomputed).filter(
            F.col("change_type") != "UNCHANGED"
        )
        self._log.put(
            diff.withColumn("revision", F.lit(revision_number)),
            f"changes-{revision_number}",
        )
        changes = (
            self._log.read()
            .filter(F.col("revision") == revision_number)
            .select(
                F.coalesce("new", "old").alias("row"),
                F.col("new").isNull().alias("is_deleted"),
            )
            .select("row.*", "is_deleted")
        )
        self._table.merge(*self._next_revision(changes, as_of, complete_before=as_of))

    def _last_revision(self) -> _Revision:
        return _Revision.parse(self._table.labels()[-1])

    def _next_revision(
        self, df: DataFrame, as_of: date, complete_before: date
    ) -> tuple[DataFrame, str]:
        number = self._last_revision().number + 1 if self.exists() else 1
        return (
            df.withColumn("revision", F.lit(number)),
            _Revision(number, as_of, complete_before).label,
        )


def _detect_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    change_type = (
        F.when(F.col("old").isNull(), "INSERTED")
        .when(F.col("new").isNull(), "DELETED")
        .when(F.col("old") == F.col("new"), "UNCHANGED")
        .otherwise("UPDATED")
    )
    row_struct = F.struct(*_STATE_COLUMNS)
    joined = old_df.select("order_guid", row_struct.alias("old")).join(
        new_df.select("order_guid", row_struct.alias("new")), "order_guid", "full"
    )
    return joined.withColumn("change_type", change_type)
