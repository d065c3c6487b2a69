"""Read and write a corpus as flat binary files of token ids that a training job can memory-map.

::

    <folder>/<shard>.tokens     concatenated token ids of the shard's documents: little-endian uint16 or uint32
    <folder>/<shard>.offsets    uint64: start offset of each document in the shard, then the final end offset
    <folder>/<shard>.docs       int64: document ids
    <folder>/manifest/          Parquet: each shard's counts and its global document and token offsets

Each task attempt writes uniquely named files, which become part of the corpus only when the manifest
is committed at the end. At worst, a lost executor leaves orphaned files that are never read.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.arrays import run_start_mask
from earmark.llm.tokenizing import Encoder
from earmark.llm.workers import (
    as_list,
    iter_chunks,
    prepare_workers,
    get_shuffle_partitions,
    text_bytes,
)
from earmark.operators.running import running_totals
from earmark.sources.files import HadoopFileSystem
from earmark.sources.scratch import materialize
from earmark.sources.tables import StoredTable

_MANIFEST_SCHEMA = "shard string, dtype string, n_docs long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_BYTES_PER_CALL = 5 << 20
_TOKENS_PER_BATCH = 1 << 20


class TokenShard:
    """The arrays of one shard, memory-mapped on a local file system and read into memory otherwise."""

    def __init__(self, folder: str, shard: str, dtype: str):
        filesystem, path = fs.FileSystem.from_uri(f"{folder}/{shard}")
        open_file = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )

        def read_array(extension: str, item_type: str) -> np.ndarray:
            with open_file(f"{path}.{extension}") as file:
                return np.frombuffer(file.read_buffer(), item_type)

        self.tokens = read_array("tokens", dtype)
        self.offsets = read_array("offsets", "<u8")
        self.doc_ids = read_array("docs", "<i8")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, position: int) -> np.ndarray:
        return self.tokens[self.offsets[position] : self.offsets[position + 1]]


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, shard_tokens: int = 1 << 26
) -> DataFrame:
    """Tokenize the documents, write them to ``folder`` in ascending ``doc_id`` order, and return the manifest.

    A null or empty text is encoded as just the EOS token. Every row is written: rows with the same id are
    ordered by text, and rows with a null id come last and have no entry in ``.docs``. Empty input
    produces an empty manifest. Other columns are not stored. A shard is closed after the document that brings
    it to ``shard_tokens``. Writing to the same folder again replaces the corpus without deleting old files.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = HadoopFileSystem(spark).qualified(folder)
    sort_keys = [F.asc_nulls_last("doc_id"), "text"]
    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    # A text prefix spreads a skewed id across partitions while keeping the range partitioner's sample small.
    sorted_df = texts_df.repartitionByRange(
        sort_keys[0], F.substring("text", 1, 32)
    ).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_shards, spark.sparkContext.broadcast(encoder), folder, shard_tokens
    )
    shards_df = materialize(
        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA), "shards"
    )
    totals_df = running_totals(
        shards_df, [], ["shard"], docs=F.col("n_docs"), tokens=F.col("n_tokens")
    )
    manifest = _get_manifest_table(spark, folder)
    manifest.replace(
        totals_df.selectExpr(
            *shards_df.columns,
            "docs - n_docs AS doc_base",
            "tokens - n_tokens AS token_base",
        )
    )
    return manifest.read()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is packed as little-endian uint32, regardless of the stored dtype.
    """
    prepare_workers(spark)
    folder = HadoopFileSystem(spark).qualified(folder)
    shards_df = (
        _get_manifest_table(spark, folder)
        .read()
        .repartitionByRange(get_shuffle_partitions(spark), "shard")
    )
    return shards_df.mapInArrow(partial(_read_shards, folder), _DOCUMENTS_SCHEMA)


def _get_manifest_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/manifest")


def _write_shards(
    encoder: Broadcast,
    folder: str,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    dtype = encoder.value.dtype
    encoded_docs = chain.from_iterable(
        zip(
            batch["doc_id"][chunk].to_pylist(),
            encoder.value.encode(as_list(batch["text"][chunk])),
        )
        for batch in batches
        for chunk in iter_chunks(batch["text"], _BYTES_PER_CALL)
    )
    for shard_index, first_doc in enumerate(encoded_docs):
        shard = f"{TaskContext.get().partitionId():08d}-{shard_index:05d}-{uuid4().hex[:12]}"
        doc_ids, offsets = [], [0]
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{shard}.tokens", buffer_size=1 << 20
        ) as file:
            for doc_id, token_ids in chain([first_doc], encoded_docs):
                file.write(token_ids)
                offsets.append(offsets[-1] + len(token_ids) // dtype.itemsize)
                if doc_id is not None:
                    doc_ids.append(doc_id)
                if offsets[-1] >= shard_tokens:
                    break
        for extension, values in (
            ("offsets", np.array(offsets, "<u8")),
            ("docs", np.array(doc_ids, "<i8")),
        ):
            with filesystem.open_output_stream(f"{path}/{shard}.{extension}") as file:
                file.write(values.tobytes())
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard,
                    "dtype": dtype.str,
                    "n_docs": len(offsets) - 1,
                    "n_tokens": offsets[-1],
                }
            ]
        )
    # The Python worker is reused, so release Arrow's unused pool memory for later jobs.
    pa.default_memory_pool().release_unused()


def _read_shards(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(folder, entry["shard"], entry["dtype"])
        if (len(shard), len(shard.tokens)) != (entry["n_docs"], entry["n_tokens"]):
            raise OSError(
                f"the files of {folder}/{entry['shard']} do not match the manifest"
            )
        offsets = shard.offsets.astype(np.int64)
        doc_ids = pa.concat_arrays(
            [
                pa.array(shard.doc_ids),
                pa.nulls(len(shard) - len(shard.doc_ids), pa.int64()),
            ]
        )
        batch_starts = np.flatnonzero(run_start_mask(offsets[:-1] // _TOKENS_PER_BATCH))
        for start, end in pairwise([*batch_starts.tolist(), len(shard)]):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": offsets[start:end] + entry["token_base"],
                    "n_tokens": np.diff(offsets[start : end + 1]),
                    "ids": [
                        shard[position].astype("<u4").tobytes()
                        for position in range(start, end)
                    ],
                }
            )
