"""Access to the source tables and scope of a run."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import utc_midnight
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.schemas import SCHEMAS, SchemaMismatchError, find_schema_mismatches

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Warehouse:
    """Reads the source tables with their declared schemas.

    ``source`` is a folder containing ``<table>.parquet`` for each table, or ``catalog:<namespace>``
    for tables in a Spark catalog. ``overrides`` replaces individual tables with DataFrames.
    """

    spark: SparkSession
    source: str
    scope: Scope = DEFAULT_SCOPE
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides or self.source.startswith(CATALOG_PREFIX):
            return self._as_stored(name).select(SCHEMAS[name].names)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def check(self, *names: str) -> None:
        """Validate the named tables against their declared schemas, raising ``SchemaMismatchError`` on a mismatch.

        Missing Parquet columns are silently read as null, so jobs call this before writing output.
        """
        errors = [
            error
            for name in names
            for error in find_schema_mismatches(name, self._as_stored(name).schema)
        ]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def with_tables(self, **tables: DataFrame) -> "Warehouse":
        return replace(self, overrides={**self.overrides, **tables})

    def loaded_before(self, cutoff_date: date) -> "Warehouse":
        """Return a copy that excludes commitments and order lines loaded on or after ``cutoff_date`` (UTC)."""
        is_before_cutoff = F.col("loaded_at") < F.lit(utc_midnight(cutoff_date))
        return self.with_tables(
            commitments=self.table("commitments").filter(is_before_cutoff),
            order_lines=self.table("order_lines").filter(is_before_cutoff),
        )

    def known_on(self, as_of: date) -> "Warehouse":
        """Return a point-in-time view at the end of ``as_of``. Tables without history are not filtered."""
        snapshots = self.table("material_weeks").filter(F.col("week_of") <= as_of)
        as_of_warehouse = self.loaded_before(as_of + timedelta(days=1)).with_tables(
            material_weeks=snapshots
        )
        return replace(as_of_warehouse, scope=self.scope.on(as_of))

    def _path(self, name: str) -> str:
        return f"{self.source}/{name}.parquet"

    def _as_stored(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.source.startswith(CATALOG_PREFIX):
            return self.spark.table(
                f"{self.source.removeprefix(CATALOG_PREFIX)}.{name}"
            )
        return self.spark.read.parquet(self._path(name))
