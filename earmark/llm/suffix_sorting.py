"""Two-stage suffix sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003) and longest common prefix (LCP) arrays."""

import numpy as np

from earmark.llm.arrays import run_start_mask, runs

_BYTE_LIMITS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def build_suffix_array(
    text: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the sorted start offsets and the LCP array: the length of the prefix each suffix shares
    with the previous one, capped at ``depth``. Only S-type suffixes (smaller than their successor) are
    sorted by comparing bytes. The order of the remaining, L-type suffixes is induced from them.
    """
    # The 0x00 0xff sentinel ensures that every chain of L-type suffixes ends within the array.
    data = np.frombuffer(text + b"\x00\xff" + bytes(depth + 8), np.uint8)
    is_s_type = _s_type_mask(data)
    is_requested = np.zeros(len(data), bool)
    is_requested[starts] = True

    # An L-type suffix is induced from its successor, so the successor must be sorted too.
    is_included = is_requested.copy()
    frontier = starts
    while len(
        frontier := frontier[~is_s_type[frontier] & ~is_included[frontier + 1]] + 1
    ):
        is_included[frontier] = True

    s_suffixes = _radix_sort(data, np.flatnonzero(is_included & is_s_type), depth)
    suffix_array = _induced_sort(data, s_suffixes, is_included & ~is_s_type)
    suffix_array = suffix_array[is_requested[suffix_array]]
    return suffix_array, _compute_lcp_array(data, suffix_array, depth)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a big-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=(1,))


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag the S-type suffixes: those whose first byte is less than the next byte that differs from it."""
    starts, lengths = runs(run_start_mask(data))
    values = data[starts]
    return np.repeat(np.append(values[:-1] < values[1:], False), lengths)


def _radix_sort(data: np.ndarray, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Sort by 64-bit keys packing a tie group id and the next bytes, until no ties remain or ``depth`` is reached."""
    words = sliding_uint64_view(data)
    tied_indices = np.arange(len(suffix_array))
    group_ids = np.zeros(len(suffix_array), np.uint64)
    offset = 0
    while len(tied_indices) and offset < depth:
        bits = (64 - int(group_ids[-1]).bit_length()) // 8 * 8
        suffixes = suffix_array[tied_indices]
        keys = group_ids << np.uint64(bits) | words[suffixes + offset] >> np.uint64(
            64 - bits
        )
        sort_order = np.argsort(keys)
        suffix_array[tied_indices] = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied_indices = tied_indices[is_tied]
        group_ids = np.cumsum(is_run_start[is_tied], dtype=np.uint64)
        offset += bits // 8
    return suffix_array


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Scan first-byte buckets in ascending order, queueing each L-type predecessor in its own bucket."""
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    sorted_chunks = [s_suffixes[:0]]

    def scan(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        predecessors = suffixes[is_l_type[suffixes - 1]] - 1
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        starts, lengths = runs(run_start_mask(data[predecessors]))
        for byte, start, length in zip(
            data[predecessors[starts]].tolist(), starts.tolist(), lengths.tolist()
        ):
            queues[byte].append(predecessors[start : start + length])

    bounds = np.searchsorted(data[s_suffixes], np.arange(257)).tolist()
    for byte in range(256):
        # Within a bucket, L-type suffixes sort before S-type suffixes.
        while pending := queues[byte]:
            queues[byte] = []
            scan(np.concatenate(pending))
        if bounds[byte] < bounds[byte + 1]:
            scan(s_suffixes[bounds[byte] : bounds[byte + 1]])
    return np.concatenate(sorted_chunks)


def _compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    words = sliding_uint64_view(data)
    lcp = np.zeros(len(suffix_array), np.int64)
    tied_indices = np.arange(1, len(suffix_array))
    for offset in range(0, depth, 8):
        diff_bits = (
            words[suffix_array[tied_indices] + offset]
            ^ words[suffix_array[tied_indices - 1] + offset]
        )
        lcp[tied_indices] = (
            offset + 8 - np.searchsorted(_BYTE_LIMITS, diff_bits, side="right")
        )
        tied_indices = tied_indices[diff_bits == 0]
    return np.minimum(lcp, depth)
