"""Exact substring deduplication across documents using suffix arrays.

No global suffix array is built. Suffixes are sharded by the minimum hash within their first
``min_bytes`` bytes (winnowing: Schleimer, Wilkerson and Aiken, 2003), so suffixes that share that prefix
land in the same shard and sort next to each other.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.anchors import Anchors
from earmark.llm.arrays import (
    offsets,
    ranges,
    run_start_mask,
    runs,
    mix64,
    rolling_hashes,
    rolling_min,
)
from earmark.llm.cutting import SPANS_SCHEMA, Span, remove_spans, total_length
from earmark.llm.repeats import (
    SEGMENTS_PER_SHARD,
    TextSegments,
    DedupStrategy,
    remove_repeats,
)
from earmark.llm.suffix_sorting import sliding_uint64_view, build_suffix_array
from earmark.llm.workers import as_list, text_bytes


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, segments_per_shard: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges), ``kept_bytes``, and ``kept_text``,
    where U+FFFD replaces any partially removed character. Substrings are matched byte by byte against
    the original input and never cross document boundaries.

    Null, empty and shorter texts are left intact. Duplicates within one text, or between rows with
    the same id, are not removed. Rows with a null id are excluded from matching and left intact.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    deduped_df = remove_repeats(
        docs, _SuffixArrayStrategy(min_bytes), segments_per_shard
    )
    kept_bytes = F.coalesce("kept_bytes", text_bytes())
    return deduped_df.withColumns(
        {
            "kept_bytes": kept_bytes,
            "kept_text": F.make_valid_utf8(kept_bytes.cast("string")),
        }
    )


class _SuffixArrayStrategy(DedupStrategy):
    within_document = False
    result_schema = (
        f"n_bytes long, n_removed long, removed_spans {SPANS_SCHEMA}, kept_bytes binary"
    )

    def __init__(self, window: int):
        self.window = window
        self._anchor_bytes = max(8, window // 2)
        self._choices = window - self._anchor_bytes + 1
        self.bytes_per_anchor = (self._choices + 1) / 2

    def anchors(self, texts: list[bytes]) -> Anchors:
        rows, _, _, hashes = self._winnow(texts)
        return Anchors(rows, hashes, np.ones(len(rows), bool))

    def pieces(
        self, texts: list[bytes], is_shared: Callable[[np.ndarray], np.ndarray]
    ) -> TextSegments:
        rows, starts, lengths, hashes = self._winnow(texts)
        # Periodic text can have the same anchor indefinitely, so a run may be split into several segments.
        n_segments = np.where(is_shared(hashes), -(-lengths // self.window), 0)
        run_ids = np.repeat(np.arange(len(rows)), n_segments)
        run_offsets = ranges(np.zeros_like(n_segments), n_segments) * self.window
        rows, starts, n_windows = (
            rows[run_ids],
            starts[run_ids] + run_offsets,
            np.minimum(lengths[run_ids] - run_offsets, self.window),
        )
        ends = starts + n_windows + self.window - 1
        contents = [
            texts[row][start:end]
            for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist())
        ]
        return TextSegments(
            rows, starts, n_windows, hashes[run_ids], np.zeros_like(rows), contents
        )

    def repeated_windows(self, segments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        contents = as_list(segments["piece"])
        sizes = np.fromiter(map(len, contents), np.int64)
        segment_starts = offsets(sizes)
        suffix_array, lcp = build_suffix_array(
            b"".join(contents),
            ranges(segment_starts, sizes - self.window + 1),
            self.window,
        )

        segment_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        doc_ids = segments["doc_id"].to_numpy()[segment_ids[suffix_array]]
        starts, counts = runs(lcp < self.window)
        duplicates = np.sort(
            suffix_array[
                doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), counts)
            ]
        )
        return (
            segment_ids[duplicates],
            duplicates - segment_starts[segment_ids[duplicates]],
        )

    def windows(self, segment: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(segment) - self.window + 1)
        return F.transform(
            starts, lambda start: F.substring(segment, start, self.window)
        )

    def result(self, text: bytes, spans: list[Span]) -> tuple:
        return (
            len(text),
            total_length(spans),
            spans,
            remove_spans(text, spans) if spans else None,
        )

    def _winnow(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start, length and anchor hash of each run of windows with the same minimum hash."""
        sizes = np.fromiter(map(len, texts), np.int64)
        text_starts = offsets(sizes)
        start_limits = text_starts + np.maximum(sizes - self.window + 1, 0)
        data = np.frombuffer(b"".join([*texts, bytes(self.window)]), np.uint8)
        hashes = rolling_hashes(
            mix64(sliding_uint64_view(data).astype(np.uint64)),
            self._anchor_bytes,
            covered=8,
        )
        min_hashes = rolling_min(hashes, self._choices)

        is_run_start = run_start_mask(min_hashes)
        is_run_start[text_starts] = is_run_start[start_limits] = True
        starts, lengths = runs(is_run_start)
        rows = np.searchsorted(text_starts, starts, side="right") - 1
        in_bounds = starts < start_limits[rows]
        rows, starts = rows[in_bounds], starts[in_bounds]
        return (
            rows,
            starts - text_starts[rows],
            lengths[in_bounds],
            mix64(min_hashes[starts]),
        )
