"""Parquet output tables with atomic commits, so a failed job never exposes a partial write.

Every write goes to a new versioned folder and becomes visible only once its commit marker exists::

    <table>/00000001-full-2025-06-30/part-*.parquet
    <table>/00000001-full-2025-06-30/_committed.json     commit marker, which stores the schema
    <table>/00000002-part-batch-7/...
    <table>/00000019-since2-batch-24/...                 supersedes writes 2 to 18

Nothing is overwritten or deleted, so readers are isolated from writers. Concurrent writers are
not supported. ``superseded`` lists the folders that a retention policy may remove.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earmark.operators.joins import semi_join_keys
from earmark.sources.files import HadoopFileSystem

_COMMIT_MARKER = "_committed.json"


@dataclass(frozen=True)
class Write:
    """Metadata for one write. It supersedes earlier writes with the same label or numbered ``since`` or higher."""

    folder: str
    number: int
    since: int
    label: str

    @classmethod
    def at(cls, folder: str) -> "Write":
        version, kind, label = folder.rsplit("/", 1)[1].split("-", 2)
        since = {"full": "0", "part": version}.get(kind, kind.removeprefix("since"))
        return cls(folder, int(version), int(since), label)


class StoredTable:
    """A table that supports full replacement as well as appending or replacing labelled parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark)

    def exists(self) -> bool:
        return bool(self._committed())

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [write.label for write in self._committed()]

    def has(self, label: str) -> bool:
        return label in self.labels()

    def read(self) -> DataFrame:
        return self._scan(self._current())

    def note(self) -> str:
        """Return the note stored in the latest commit marker."""
        return (
            self._marker(self._committed()[-1]).get("note", "") if self.exists() else ""
        )

    def replace(
        self,
        df: DataFrame,
        label: str = "all",
        partition_by: Sequence[str] = (),
        note: str = "",
    ) -> None:
        self.stage(df, label, partition_by, "full", note)()

    def put(self, df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> None:
        """Append the rows, replacing any previously written under the same label."""
        self.stage(df, label, partition_by, "part")()

    def stage(
        self,
        df: DataFrame,
        label: str = "all",
        partition_by: Sequence[str] = (),
        kind: str = "full",
        note: str = "",
    ) -> Callable[[], None]:
        """Write the rows without making them visible, and return a callback that commits them."""
        existing_versions = [
            Write.at(folder).number
            for folder in self._files.glob(f"{self.path}/[0-9]*-*-*")
        ]
        folder = (
            f"{self.path}/{max(existing_versions, default=0) + 1:08d}-{kind}-{label}"
        )
        df.write.partitionBy(*partition_by).parquet(folder)
        marker = json.dumps(
            {
                "schema": df.schema.jsonValue(),
                "partition_by": list(partition_by),
                "note": note,
            }
        )
        return lambda: self._files.create_text(f"{folder}/{_COMMIT_MARKER}", marker)

    def superseded(self) -> list[str]:
        """Return the folders of committed writes that no longer contribute rows."""
        current_writes = self._current()
        return [
            write.folder for write in self._committed() if write not in current_writes
        ]

    def _committed(self) -> list[Write]:
        markers = self._files.glob(f"{self.path}/*/{_COMMIT_MARKER}")
        return [
            Write.at(marker.removesuffix(f"/{_COMMIT_MARKER}")) for marker in markers
        ]

    def _current(self) -> list[Write]:
        by_label: dict[str, Write] = {}
        for write in self._committed():
            by_label = {
                label: previous
                for label, previous in by_label.items()
                if previous.number < write.since
            }
            by_label[write.label] = write
        return list(by_label.values())

    def _marker(self, write: Write) -> dict:
        return json.loads(self._files.read_text(f"{write.folder}/{_COMMIT_MARKER}"))

    def _scan(self, writes: list[Write]) -> DataFrame:
        if not writes:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        marker = self._marker(writes[-1])
        schema = StructType.fromJson(marker["schema"])
        reader = self.spark.read.schema(schema)
        folders = [write.folder for write in writes]
        if not marker["partition_by"]:
            return reader.parquet(*folders)
        # Spark's partition discovery supports only one root path per read.
        return reduce(DataFrame.unionByName, map(reader.parquet, folders)).select(
            schema.names
        )


class MergedTable(StoredTable):
    """A keyed merge-on-read table whose merge cost scales with the size of the change, not of the table.

    ``combine`` reduces rows to one per key, and must accept its own output as input. Changes are
    stored as parts and combined on read. Once there are more than ``fold_after`` parts, a merge compacts
    the newest ones. An older part is included only when the parts after it add up to at least its size,
    so each row is rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        fold_after: int = 16,
    ):
        super().__init__(spark, path)
        self.combine = combine
        self.fold_after = fold_after

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtering to ``keys`` first so that no other rows are shuffled or combined."""
        writes = self._current()
        df = (
            self._scan(writes)
            if keys is None
            else semi_join_keys(self._scan(writes), keys)
        )
        return self.combine(df) if len(writes) > 1 else df

    def merge(self, changes: DataFrame, label: str, note: str = "") -> None:
        """Merge ``changes``, which must have one row per key. This is a no-op if the label is already committed."""
        if self.has(label):
            return
        kind = "part"
        if to_compact := self._due_for_folding():
            changes = self.combine(self._scan(to_compact).unionByName(changes))
            kind = f"since{to_compact[0].number}"
        self.stage(changes, label, kind=kind, note=note)()

    def _due_for_folding(self) -> list[Write]:
        writes = self._current()
        if len(writes) <= self.fold_after:
            return []
        sizes = [self._files.size(write.folder) for write in writes]
        return next(
            (
                writes[start:]
                for start, size in enumerate(sizes)
                if size <= sum(sizes[start + 1 :])
            ),
            [],
        )


class AppendOnlyTable(MergedTable):
    """A table whose merges only append rows. Compaction keeps small batch folders from accumulating."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, combine=lambda df: df)
