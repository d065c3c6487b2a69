"""Find anchors (short fingerprinted text spans) that occur more than once in a corpus.

There is about one anchor per word, too many to shuffle as individual rows. Each task packs the anchors from a
block of text into one row per shard. An anchor's key is its shard id followed by 32 more bits of its hash.
Key collisions cause extra work downstream but never affect the result.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.llm.arrays import run_start_mask, runs, mix64
from earmark.llm.workers import as_list, iter_chunks, get_shuffle_partitions

ANCHORS_PER_BLOCK = 1 << 20
# A key with at least this many occurrences in a block is marked shared, indexed or not, so hot keys cannot skew a shard.
FREQUENT = 8

_INDEXED, _SHARED = 1, 2
_PACKED_DTYPES = {
    "high": np.uint32,
    "low": np.uint32,
    "doc_id": np.int64,
    "flags": np.uint8,
}


class Anchors(NamedTuple):
    """Anchors extracted from a chunk of texts. A hash counts as shared only if at least one occurrence is indexed."""

    rows: np.ndarray
    hashes: np.ndarray
    indexed: np.ndarray


@dataclass(frozen=True)
class AnchorIndex:
    """A sharded anchor index, sized so that each shard holds at most about ``ANCHORS_PER_BLOCK`` anchors."""

    n_shards: int

    @classmethod
    def sized_for(cls, docs: DataFrame, bytes_per_anchor: float) -> "AnchorIndex":
        n_anchors = (
            docs.agg(F.sum(F.length("text"))).first()[0] or 0
        ) / bytes_per_anchor
        return cls(
            max(
                3 * get_shuffle_partitions(docs.sparkSession),
                math.ceil(n_anchors / ANCHORS_PER_BLOCK),
            )
        )

    def shared(
        self, docs: DataFrame, extract_anchors: Callable[[list[bytes]], Anchors]
    ) -> DataFrame:
        """Map ``(doc_id, text)`` to ``(doc_id, shared)``, listing each document's keys that repeat in the corpus."""
        schema = ", ".join(
            ["shard long", *(f"{name} binary" for name in _PACKED_DTYPES)]
        )
        packed = docs.mapInArrow(partial(self._scatter, extract_anchors), schema)
        shared_keys = packed.groupBy("shard").applyInArrow(
            _find_shared_keys_in_shard, "doc_id long, keys array<long>"
        )
        return shared_keys.groupBy("doc_id").agg(
            F.flatten(F.collect_list("keys")).alias("shared")
        )

    def contains(self, shared_keys: pa.ListArray, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes whose key is in ``shared_keys``, a batch of the ``shared`` column."""
        return pc.is_in(pa.array(self._keys(hashes)), shared_keys.flatten()).to_numpy(
            zero_copy_only=False
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.n_shards << 32)).view(np.int64)

    def _scatter(
        self, extract_anchors: Callable, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block, n_anchors = [], 0
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                rows, hashes, indexed = extract_anchors(as_list(batch["text"][chunk]))
                block.append(
                    (
                        self._keys(hashes),
                        batch["doc_id"][chunk].to_numpy()[rows],
                        indexed.view(np.uint8),
                    )
                )
                n_anchors += len(rows)
                if n_anchors >= ANCHORS_PER_BLOCK:
                    yield self._pack(*map(np.concatenate, zip(*block)))
                    block, n_anchors = [], 0
        if n_anchors:
            yield self._pack(*map(np.concatenate, zip(*block)))

    def _pack(
        self, keys: np.ndarray, doc_ids: np.ndarray, flags: np.ndarray
    ) -> pa.RecordBatch:
        """Pack a block into one row per shard. If a key is shared within the block, one occurrence goes to the
        key's shard to mark it as shared. The rest need no lookup, so they are partitioned by document id.
        """
        is_shared, representatives = _find_shared_keys(keys, flags)
        shards = keys >> 32
        shards[is_shared] = mix64(doc_ids[is_shared].view(np.uint64)) % np.uint64(
            self.n_shards
        )
        shards[representatives] = keys[representatives] >> 32
        flags[is_shared] = _SHARED

        order = np.argsort(
            shards.astype(np.min_scalar_type(self.n_shards)), kind="stable"
        )
        shards, keys = shards[order], keys[order]
        starts, _ = runs(run_start_mask(shards))
        columns = {"shard": shards[starts]}
        for (name, dtype), values in zip(
            _PACKED_DTYPES.items(), (keys >> 32, keys, doc_ids[order], flags[order])
        ):
            values = values.astype(dtype, copy=False)
            byte_offsets = (np.append(starts, len(values)) * values.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
            columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        return pa.record_batch(columns)


def _find_shared_keys(
    keys: np.ndarray, flags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of occurrences with a shared key, and the index of one representative per shared key."""
    order = np.argsort(keys)
    starts, counts = runs(run_start_mask(keys[order]))
    max_flags = np.maximum.reduceat(flags[order], starts)
    is_shared_key = (
        (max_flags == _SHARED)
        | ((max_flags == _INDEXED) & (counts > 1))
        | (counts >= FREQUENT)
    )
    is_shared = np.zeros(len(keys), bool)
    is_shared[order[np.repeat(is_shared_key, counts)]] = True
    return is_shared, order[starts[is_shared_key]]


def _find_shared_keys_in_shard(packed: pa.Table) -> pa.Table:
    high, low, doc_ids, flags = (
        np.frombuffer(b"".join(as_list(packed[name])), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    )
    keys = high.astype(np.int64) << 32 | low
    is_shared, _ = _find_shared_keys(keys, flags)
    shared_keys = pa.table({"doc_id": doc_ids[is_shared], "key": keys[is_shared]})
    keys_by_doc = shared_keys.group_by("doc_id", use_threads=False).aggregate(
        [("key", "distinct")]
    )
    return keys_by_doc.rename_columns({"key_distinct": "keys"})
