"""NumPy helpers for rolling hashes and runs of equal values."""

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio.
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def rolling_hashes(
    values: np.ndarray, window_size: int, covered: int = 1
) -> np.ndarray:
    """Return a 64-bit hash of each sliding window, where each input value already spans ``covered`` positions."""
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = mix64(values[:-step]) + values[step:]
        covered += step
    return mix64(values)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(starts - offsets(lengths), lengths)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset, the exclusive prefix sum of ``lengths``."""
    return np.cumsum(lengths) - lengths
