"""MinHash signatures and their sequential Bayesian comparison (Satuluri and Parthasarathy, 2012)."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from earmark.llm.arrays import run_start_mask, rolling_hashes, hash_words

Counts = int | np.ndarray | Column

_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``percent`` percent, ignoring ASCII case. A pair exactly at the threshold shares no band with
    probability ``band_miss_probability``; more similar pairs are missed far less often. A candidate pair is
    pruned only when its posterior probability of meeting the threshold falls below ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_size: int = 4
    batch_size: int = 32
    miss_probability: float = 1e-6

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_size

    @property
    def band_miss_probability(self) -> float:
        return (1 - (self.percent / 100) ** self.band_size) ** self.bands

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum number of matching hashes a pair needs after each batch to avoid being pruned.

        Under a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1) posterior.
        Its mass above the threshold t equals the Binomial(n + 1, t) CDF at m.
        The miss probability is split evenly across the batches.
        """
        threshold = self.percent / 100
        sample_sizes = [
            *range(self.batch_size, self.n_hashes, self.batch_size),
            self.n_hashes,
        ]
        min_matches = {}
        for n in sample_sizes:
            cdf = accumulate(
                math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
                for m in range(n)
            )
            min_matches[n] = sum(
                mass < self.miss_probability / len(sample_sizes) for mass in cdf
            )
        return min_matches

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes."""
        words = text.lower().split()
        hashes = np.sort(
            rolling_hashes(hash_words(words), min(self.shingle_words, len(words)))
        )
        return hashes[run_start_mask(hashes)].view(np.int64)

    def sketch(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the size, digest and MinHash signature (packed uint32) of the text's shingle set."""
        shingles = self.shingle_hashes(text)
        if not len(shingles):
            return 0, None, None
        values = shingles.astype(np.uint32) | np.uint32(1)
        offsets = range(0, len(values), _SHINGLES_PER_BATCH)
        minima = [
            (self._multipliers * values[offset : offset + _SHINGLES_PER_BATCH]).min(
                axis=1
            )
            for offset in offsets
        ]
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            np.min(minima, axis=0).tobytes(),
        )

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, self.n_hashes)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the signature row pairs that pass every batch. Pruned pairs skip later batches."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        n_compared = 0
        for n, min_matches in self.least_matches.items():
            batch = signatures[:, n_compared:n]
            matches += (batch[left[active]] == batch[right[active]]).sum(axis=1)
            keep_mask = matches >= min_matches
            active = active[keep_mask]
            matches = matches[keep_mask]
            n_compared = n
        return active

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def is_link(self, left: set, right: set) -> bool:
        return self.is_enough(len(left & right), len(left), len(right))

    def is_enough(
        self, n_common: Counts, left_size: Counts, right_size: Counts
    ) -> Counts:
        """Check whether sets of these sizes with ``n_common`` shared shingles meet the Jaccard threshold."""
        return 100 * n_common >= self.percent * (left_size + right_size - n_common)

    def sizes_allow(self, left_size: Counts, right_size: Counts) -> Counts:
        """Check whether the size ratio, an upper bound on Jaccard similarity, meets the threshold."""
        return self.is_enough(left_size, left_size, right_size) & self.is_enough(
            right_size, left_size, right_size
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per hash function. Multiplying by an odd number permutes the odd 32-bit integers."""
        seeds = hash_words(b"%d" % i for i in range(self.n_hashes))
        return (seeds.astype(np.uint32) | np.uint32(1))[:, None]
