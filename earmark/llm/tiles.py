"""Pairwise comparison of the nodes in a tile (two parts of a MinHash bucket) within a single task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from earmark.llm.minhash import MinHash
from earmark.llm.workers import as_list

# Fields of each tile member. ``shingles`` is null for small buckets.
MEMBER_COLUMNS = ("node", "component", "part", "n_shingles", "signature", "shingles")

_PAIRS_PER_BATCH = 8192
_SHINGLES_PER_BATCH = 8192


def compare_tiles(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map ``(band, low, high, members)`` tiles to candidate node pairs ``(a, b)`` that may connect two components.

    In a large bucket, most pairs may pass pruning. They are verified against their hashed shingle
    sets within the task, and only a spanning forest over the tile's components is emitted.
    """
    for batch in batches:
        *fields, packed_signatures, shingles = batch["members"].flatten().flatten()
        nodes, components, parts, sizes = (field.to_numpy() for field in fields)
        signatures = minhash.unpack(as_list(packed_signatures))
        bounds = pairwise(
            [0, *np.cumsum(batch["members"].value_lengths().to_numpy()).tolist()]
        )
        for (start, end), band, low, high in zip(
            bounds, *(as_list(batch[name]) for name in ("band", "low", "high"))
        ):
            rows = start + np.flatnonzero(parts[start:end] == low)[:, None]
            columns = start + np.flatnonzero(parts[start:end] == high)
            is_candidate = (
                components[rows] != components[columns]
            ) & minhash.sizes_allow(sizes[rows], sizes[columns])
            left, right = np.nonzero(
                is_candidate & (rows < columns) if low == high else is_candidate
            )
            pairs = _prune_pairs(
                minhash, signatures, np.stack([rows[left, 0], columns[right]]), band
            )
            if pairs.size and shingles[start].is_valid:
                pairs = pairs[
                    :,
                    minhash.is_enough(
                        _count_shared_shingles(shingles, pairs), *sizes[pairs]
                    ),
                ]
                pairs = pairs[:, _spanning_forest(components[pairs])]
            if pairs.size:
                yield pa.record_batch(list(nodes[pairs]), names=["a", "b"])


def _prune_pairs(
    minhash: MinHash, signatures: np.ndarray, pairs: np.ndarray, band: int
) -> np.ndarray:
    """Filter candidate pairs by signature. A pair that collides in several bands is kept only in the first."""
    filtered_batches = [pairs[:, :0]]
    for start in range(0, pairs.shape[1], _PAIRS_PER_BATCH):
        batch = pairs[:, start : start + _PAIRS_PER_BATCH]
        batch = batch[:, minhash.survivors(signatures, *batch)]
        band_matches = (
            np.equal(*signatures[batch])
            .reshape(-1, minhash.bands, minhash.band_size)
            .all(axis=2)
        )
        filtered_batches.append(batch[:, band_matches.argmax(axis=1) == band])
    return np.concatenate(filtered_batches, axis=1)


def _count_shared_shingles(shingles: pa.ListArray, pairs: np.ndarray) -> np.ndarray:
    """Count the shingles each pair shares by multiplying the incidence matrix by its transpose."""
    members, (left, right) = np.unique(pairs, return_inverse=True)
    shingle_sets = shingles.take(members)
    _, shingle_ids, counts = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = np.repeat(np.arange(len(members)), shingle_sets.value_lengths().to_numpy())[
        is_shared
    ]
    batch_ids, columns = np.divmod(
        (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]], _SHINGLES_PER_BATCH
    )
    shared_counts = np.zeros(len(left), np.int64)
    for batch_id in np.unique(batch_ids):
        incidence = np.zeros((len(members), columns.max() + 1), np.float32)
        incidence[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        shared_counts += (incidence @ incidence.T)[left, right].astype(np.int64)
    return shared_counts


def _spanning_forest(edges: np.ndarray) -> list[int]:
    """Return the indices of edges that form a spanning forest, using union-find."""
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while (parent := parents.get(component, component)) != component:
            parents[component] = parents.get(parent, parent)
            component = parent
        return component

    edge_indices = []
    for index, endpoints in enumerate(edges.T.tolist()):
        left_root, right_root = map(find_root, endpoints)
        if left_root != right_root:
            parents[left_root] = right_root
            edge_indices.append(index)
    return edge_indices
