"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from earmark.session import setting
from earmark.sources.files import HadoopFileSystem

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders created inside this thread's innermost ``short_lived_scratch`` block.
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("short_lived")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = f"{_get_scratch_root(spark).rstrip('/')}/earmark-{label}-{uuid4().hex}"
    HadoopFileSystem(spark).create_temporary_folder(folder)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            HadoopFileSystem(spark).remove_temporary_folder(folder)


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to scratch space and read it back.

    This truncates the lineage, lets several branches share one computation, and gives the planner
    accurate size statistics for broadcast decisions. The upstream shuffle files are no longer
    needed, so they are cleaned up immediately.
    """
    return _write_and_read_back(
        df, create_scratch_folder(df.sparkSession, label), compression
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate scratch folders it created."""
    folder = create_scratch_folder(spark, label)
    with short_lived_scratch(spark):
        return _write_and_read_back(build_df(), folder)


def _write_and_read_back(
    df: DataFrame, scratch_folder: str, compression: str | None = None
) -> DataFrame:
    spark = df.sparkSession
    folder = f"{scratch_folder}/rows"
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
