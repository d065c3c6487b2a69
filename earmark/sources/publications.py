"""Versioned tables that are published together atomically and read by name.

::

    <output>/versions/<name>/publication=7/part-*.parquet
    <output>/published/00000007.json      commit marker that makes all tables of publication 7 current
    <output>/views/<name>.sql             view definition for SQL sessions without the publisher's catalog

Views resolve the latest marker on every read. Their definitions do not change between publications, so
all tables switch to a new version at once. Nothing is overwritten or deleted.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from earmark.sources.files import HadoopFileSystem


class PublicationStore:
    """Manages the publications under one folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.output = self._files.qualified(output)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        version_folders = self._files.glob(f"{self.output}/versions/*/publication=*")
        version = (
            max(
                (int(folder.rsplit("=", 1)[1]) for folder in version_folders), default=0
            )
            + 1
        )
        for name, df in tables.items():
            df.write.parquet(
                f"{self.output}/versions/{name}/publication={version}",
                compression="zstd",
            )
            script_path = f"{self.output}/views/{name}.sql"
            if not self._files.glob(script_path):
                self._files.create_text(
                    script_path, f"{self._definition(name, temporary=True)};\n"
                )
        marker = json.dumps({"publication": version, "names": list(tables)})
        self._files.create_text(f"{self.output}/published/{version:08d}.json", marker)

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table's current version. Later publications do not affect it."""
        return self.spark.sql(self._query(name))

    def create_view(self, name: str, temporary: bool = False) -> None:
        # A temporary view with the same name would shadow the catalog view.
        self.spark.catalog.dropTempView(name)
        self.spark.sql(self._definition(name, temporary))

    def _definition(self, name: str, temporary: bool) -> str:
        return f"CREATE OR REPLACE {'TEMPORARY VIEW' if temporary else 'VIEW'} {name} AS\n{self._query(name)}"

    def _query(self, name: str) -> str:
        folder = self.output.replace("`", "``")
        # List the markers before the versions, so the version they reference is guaranteed to be in the file listing.
        return (
            f"WITH markers AS (SELECT publication FROM json.`{folder}/published` WHERE array_contains(names, '{name}'))"
            f"\nSELECT * EXCEPT (publication) FROM parquet.`{folder}/versions/{name}`"
            "\nWHERE publication = (SELECT max(publication) FROM markers)"
        )
