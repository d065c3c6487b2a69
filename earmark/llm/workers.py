"""Helpers for applying Python functions to texts on the executors in size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from earmark.llm.columns import text_or_empty, with_struct_fields
from earmark.sources.files import HadoopFileSystem
from earmark.sources.scratch import create_scratch_folder

# Sized so that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 128 << 10

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors, and set a small Arrow batch size unless one is configured."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "4m")
    # A package imported from an archive was submitted with --py-files, so the executors already have it.
    if spark.sparkContext in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    zip_path = f"{create_scratch_folder(spark, 'code')}/earmark-{uuid4().hex}.zip"
    filesystem = HadoopFileSystem(spark)
    filesystem.create(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualified(zip_path))
    _prepared_contexts.add(spark.sparkContext)


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def annotate(
    docs: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func``, which returns one tuple per text.

    ``func`` receives a chunk of texts as a list of UTF-8 bytes, followed by an Arrow array for
    each of ``extra_cols``. The remaining columns never leave the JVM.
    """
    prepare_workers(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def annotate_batch(texts: pa.Array, *arrays: pa.Array) -> pa.Array:
        rows = []
        for chunk in iter_chunks(texts):
            rows.extend(
                func(as_list(texts[chunk]), *(array[chunk] for array in arrays))
            )
        return pa.array(rows, arrow_type)

    return with_struct_fields(
        docs, F.arrow_udf(annotate_batch, return_type)(text_bytes(), *extra_cols)
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes. Texts are never split, so a chunk may exceed this by one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)]))


def as_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a flat Arrow array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
