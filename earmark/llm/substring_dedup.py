"""Word-level substring deduplication using fixed blocks (after Bentley and McIlroy, 1999).

Each text is split into blocks of half a window, so that every window contains a whole block. These blocks
are indexed, and probed with the rolling hash at every word of the corpus. A window without a hit is unique.
The hits are then extended word by word in both directions. All hits of a block are extended together, as
equivalence classes that are refined where their words differ, so the work is linear however often the block occurs.
Extensions from neighbouring hits overlap and are merged into maximal duplicate spans.
"""

from collections.abc import Callable
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.anchors import Anchors
from earmark.llm.arrays import (
    offsets,
    ranges,
    run_start_mask,
    runs,
    rolling_hashes,
    rolling_min,
    hash_words,
)
from earmark.llm.columns import bind_once
from earmark.llm.cutting import (
    SPANS_SCHEMA,
    Span,
    to_byte_spans,
    remove_spans,
    total_length,
)
from earmark.llm.repeats import (
    SEGMENTS_PER_SHARD,
    TextSegments,
    DedupStrategy,
    remove_repeats,
)

_NO_HIT = np.iinfo(np.uint64).max


def remove_repeated_words(
    docs: DataFrame, min_words: int = 20, segments_per_shard: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same id and a smaller position. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (the maximal duplicate spans, as word offsets) and ``kept_text``, which
    preserves the whitespace of the remaining text. Windows are matched against the original input and
    compared word by word, ignoring whitespace differences.

    A null, empty or shorter text is copied to ``kept_text`` unchanged. Identical rows are not deduplicated
    against each other, since neither is earlier. Rows with a null id are excluded from matching and left unchanged.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    result = remove_repeats(docs, _FixedBlockStrategy(min_words), segments_per_shard)
    return result.withColumn(
        "kept_text", F.coalesce(F.col("kept_text").cast("string"), "text")
    )


class _WordSequence:
    """The flattened words of a chunk of texts, with the rolling hash of the block starting at each word."""

    def __init__(self, texts: list[bytes], block_size: int):
        documents = [text.split() for text in texts]
        self.words = list(chain.from_iterable(documents))
        self.counts = np.fromiter(map(len, documents), np.int64)
        self.begins = offsets(self.counts)
        self.hashes = rolling_hashes(hash_words(self.words), block_size)

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and start position of every sequence of ``width`` consecutive words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), ranges(self.begins, counts)


class _FixedBlockStrategy(DedupStrategy):
    within_document = True
    bytes_per_anchor = 6
    result_schema = (
        f"n_words long, n_removed long, removed_spans {SPANS_SCHEMA}, kept_text binary"
    )

    def __init__(self, window: int):
        self.window = window
        self._block = (window + 1) // 2
        self._reach = window - self._block

    def anchors(self, texts: list[bytes]) -> Anchors:
        chunk = _WordSequence(texts, self._block)
        rows, starts = chunk.starts(self._block)
        return Anchors(
            rows, chunk.hashes[starts], (starts - chunk.begins[rows]) % self._block == 0
        )

    def pieces(
        self, texts: list[bytes], is_shared: Callable[[np.ndarray], np.ndarray]
    ) -> TextSegments:
        """Group windows into segments by their minimum-hash hit, which is the same in every occurrence of a window."""
        chunk = _WordSequence(texts, self._block)
        ranks = np.where(is_shared(chunk.hashes), chunk.hashes >> np.uint64(1), _NO_HIT)
        rows, starts = chunk.starts(self.window)
        has_hit = rolling_min(ranks, self._reach + 1)[starts] != _NO_HIT
        rows, starts = rows[has_hit], starts[has_hit]
        hits = starts + ranks[starts[:, None] + np.arange(self._reach + 1)].argmin(
            axis=1
        )

        run_starts, n_windows = runs(run_start_mask(hits))
        rows, starts, hits = rows[run_starts], starts[run_starts], hits[run_starts]
        ends = starts + n_windows + self.window - 1
        contents = [
            b" ".join(chunk.words[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return TextSegments(
            rows,
            starts - chunk.begins[rows],
            n_windows,
            chunk.hashes[hits],
            hits - starts,
            contents,
        )

    def repeated_windows(self, segments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        max_extension = self._reach
        anchor_offsets = segments["lead"].to_numpy()
        word_ids = self._aligned_words(
            segments["piece"].combine_chunks(), anchor_offsets
        )
        *_, block_classes = accumulate(
            word_ids[max_extension : self.window], _refine_classes
        )
        left_classes = list(
            accumulate(
                word_ids[:max_extension][::-1], _refine_classes, initial=block_classes
            )
        )
        right_classes = list(
            accumulate(word_ids[self.window :], _refine_classes, initial=block_classes)
        )

        _, doc_ranks = np.unique(segments["doc_id"].to_numpy(), return_inverse=True)
        positions = doc_ranks << 32 | (segments["start"].to_numpy() + anchor_offsets)
        is_duplicate = np.zeros((len(anchor_offsets), max_extension + 1), bool)
        for start in range(max_extension + 1):
            hits = np.flatnonzero(
                (word_ids[start] > 0) & (word_ids[start + self.window - 1] > 0)
            )
            classes = _refine_classes(
                left_classes[max_extension - start][hits], right_classes[start][hits]
            )
            earliest = np.full(len(hits), np.iinfo(np.int64).max)
            np.minimum.at(earliest, classes, positions[hits])
            is_duplicate[hits, start] = positions[hits] > earliest[classes]
        rows, starts = np.nonzero(is_duplicate)
        return rows, starts - (max_extension - anchor_offsets[rows])

    def windows(self, segment: Column) -> Column:
        def build_windows(words: Column) -> Column:
            starts = F.sequence(F.lit(1), F.size(words) - self.window + 1)
            return F.transform(
                starts,
                lambda start: F.array_join(F.slice(words, start, self.window), " "),
            )

        return bind_once(F.split(F.decode(segment, "ISO-8859-1"), " "), build_windows)

    def result(self, text: bytes, spans: list[Span]) -> tuple:
        kept_text = remove_spans(text, to_byte_spans(text, spans)) if spans else None
        return len(text.split()), total_length(spans), spans, kept_text

    def _aligned_words(
        self, contents: pa.Array, anchor_offsets: np.ndarray
    ) -> np.ndarray:
        """Return word ids indexed by position and segment, aligned on the hits and padded with 0."""
        word_lists = pc.split_pattern(contents, b" ")
        counts = word_lists.value_lengths().to_numpy()
        aligned = np.zeros((self.window + self._reach, len(anchor_offsets)), np.int32)
        word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy() + 1
        aligned[
            ranges(self._reach - anchor_offsets, counts),
            np.repeat(np.arange(len(anchor_offsets)), counts),
        ] = word_ids
        return aligned


def _refine_classes(classes: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Assign a dense, zero-based class id to each distinct ``(classes, by)`` pair."""
    return (
        pa.array(classes.astype(np.int64) << 32 | by)
        .dictionary_encode()
        .indices.to_numpy()
    )
