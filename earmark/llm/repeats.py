"""The Spark plan shared by the byte-level and word-level substring deduplication operators.

A window's anchor is chosen from its content alone, so identical windows always share the same anchor key.
Consecutive windows with the same anchor are combined into one text *segment* (the ``piece`` column).

1. Shuffle only the anchors. A window whose anchor occurs once is unique and needs no further processing.
2. Extract the remaining windows as segments, and deduplicate identical segments to their earliest occurrence
   before the shuffle. A passage with a billion copies is therefore compared only once.
3. Compare the distinct segments in each shard of anchors by content, using the operator's strategy.
4. Join each segment's match result to its earliest occurrence only. All other occurrences are full duplicates.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from earmark.llm.anchors import AnchorIndex, Anchors
from earmark.llm.arrays import run_start_mask, runs
from earmark.llm.cutting import Span, merge_spans
from earmark.llm.workers import (
    annotate,
    as_list,
    iter_chunks,
    prepare_workers,
    get_shuffle_partitions,
    text_bytes,
)
from earmark.operators.joins import lookup_join, unique_column_name
from earmark.sources.scratch import materialize, materialize_with_cleanup

SEGMENTS_PER_SHARD = 20_000
# Segments overlap, so their shuffle is the largest. Processing the anchors in passes reduces peak disk usage.
NUM_PASSES = 2

_SEGMENTS_SCHEMA = "anchor int, lead int, piece binary, doc_id long, start int"
# The segment's first and last duplicate window; ``last`` is -1 if it has none.
_MATCH_RESULTS_SCHEMA = "doc_id long, start int, digest long, first int, last int"
# With this seed, XXH64 of a byte string equals Spark's ``xxhash64``.
_SPARK_SEED = 42


class TextSegments(NamedTuple):
    """The segments of a chunk of texts. ``leads`` holds the offset of the anchor within each segment."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    leads: np.ndarray
    contents: list[bytes]


class DedupStrategy(ABC):
    """Defines how an operator anchors, compares and removes windows. Positions use its unit, bytes or words."""

    window: int
    bytes_per_anchor: float
    # Whether a window also counts as a duplicate of an earlier one with the same ``doc_id``.
    within_document: bool
    result_schema: str

    @abstractmethod
    def anchors(self, texts: list[bytes]) -> Anchors:
        """Return all candidate anchors in the texts."""

    @abstractmethod
    def pieces(
        self, texts: list[bytes], is_shared: Callable[[np.ndarray], np.ndarray]
    ) -> TextSegments:
        """Group windows with a shared anchor into segments short enough that any two windows in a segment overlap."""

    @abstractmethod
    def repeated_windows(self, segments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and offset, sorted in that order, of each window that also occurs earlier in ``segments``."""

    @abstractmethod
    def windows(self, segment: Column) -> Column:
        """Return the windows of a segment as an array."""

    @abstractmethod
    def result(self, text: bytes, spans: list[Span]) -> tuple:
        """Return the result column values for ``text`` with ``spans`` removed."""


def remove_repeats(
    docs: DataFrame, method: DedupStrategy, pieces_per_shard: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Deduplicate windows and add the strategy's result columns. Rows with a null ``doc_id`` are never matched."""
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).filter("doc_id IS NOT NULL")
    index = AnchorIndex.sized_for(texts, method.bytes_per_anchor)
    matches = materialize_with_cleanup(
        docs.sparkSession,
        partial(_marks, texts, method, index, pieces_per_shard),
        "marks",
    )
    join_key = unique_column_name(docs, "_marked_id")
    matches_col = unique_column_name(docs, "_marks")
    matches = matches.select("doc_id", F.struct("shared", "verdicts")).toDF(
        join_key, matches_col
    )
    joined = docs.join(
        matches.hint("merge"), F.col("doc_id") == F.col(join_key), "left"
    )
    columns = F.col(matches_col)["shared"], F.col(matches_col)["verdicts"]
    return annotate(
        joined,
        partial(_apply_match_results, method, index),
        method.result_schema,
        *columns,
    ).drop(join_key, matches_col)


def _marks(
    texts: DataFrame, method: DedupStrategy, index: AnchorIndex, pieces_per_shard: int
) -> DataFrame:
    """Return one row per document that has ``shared`` anchors.

    ``verdicts`` holds the match results for the segments whose earliest occurrence is in that document.
    """
    shared = materialize(index.shared(texts, method.anchors), "anchors")
    occurrences = texts.join(shared.hint("merge"), "doc_id").mapInArrow(
        partial(_extract_segments, method, index), _SEGMENTS_SCHEMA
    )
    # In text order the segments overlap and compress well. Materializing them frees the shuffled texts
    # before the segment shuffle begins.
    occurrences = materialize(occurrences, "occurrences", "zstd")

    def run_pass(pass_index: int) -> DataFrame:
        pass_occurrences = occurrences.filter(
            F.pmod("anchor", F.lit(NUM_PASSES)) == pass_index
        )
        earliest = pass_occurrences.groupBy("anchor", "lead", "piece").agg(
            F.min(F.struct("doc_id", "start")).alias("at")
        )
        segments = materialize(
            earliest.select("anchor", "lead", "piece", "at.*"), "pieces", "zstd"
        )
        match_results = _match_segments(
            segments.withColumn("digest", F.xxhash64("piece")), method, pieces_per_shard
        )
        return match_results.groupBy("doc_id").agg(
            F.collect_list(F.struct(*match_results.columns[1:])).alias("verdicts")
        )

    pass_results = (
        materialize_with_cleanup(texts.sparkSession, partial(run_pass, n), "verdicts")
        for n in range(NUM_PASSES)
    )
    merged_results = F.flatten(F.collect_list("verdicts")).alias("verdicts")
    return shared.join(
        reduce(DataFrame.union, pass_results)
        .groupBy("doc_id")
        .agg(merged_results)
        .hint("merge"),
        "doc_id",
        "left",
    )


def _extract_segments(
    method: DedupStrategy, index: AnchorIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            segments = method.pieces(
                as_list(batch["text"][chunk]),
                partial(index.contains, batch["shared"][chunk]),
            )
            yield pa.record_batch(
                {
                    "anchor": segments.anchors.astype(np.int32),
                    "lead": segments.leads.astype(np.int32),
                    "piece": pa.array(segments.contents, pa.binary()),
                    "doc_id": batch["doc_id"][chunk].take(segments.rows),
                    "start": segments.starts.astype(np.int32),
                }
            )


def _match_segments(
    segments: DataFrame, method: DedupStrategy, pieces_per_shard: int
) -> DataFrame:
    """Return one match result per distinct segment. Skewed anchors that exceed the shard size are split by window."""
    n_shards = max(
        2 * get_shuffle_partitions(segments.sparkSession),
        math.ceil(segments.count() / pieces_per_shard),
    )

    def match_shard(shard: pa.Table) -> pa.Table:
        rows, offsets = method.repeated_windows(shard)
        starts, counts = runs(run_start_mask(rows))
        first = np.zeros(len(shard), np.int32)
        last = np.full(len(shard), -1, np.int32)
        first[rows[starts]], last[rows[starts]] = (
            offsets[starts],
            offsets[starts + counts - 1],
        )
        return pa.table(
            {
                **{name: shard[name] for name in ("doc_id", "start", "digest")},
                "first": first,
                "last": last,
            }
        )

    def shard_and_match(df: DataFrame) -> DataFrame:
        sharded = df.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards)))
        return sharded.groupBy("shard").applyInArrow(match_shard, _MATCH_RESULTS_SCHEMA)

    skewed_anchors = (
        segments.groupBy("anchor")
        .count()
        .filter(F.col("count") > pieces_per_shard)
        .select("anchor")
    )
    skewed_anchors = materialize(skewed_anchors, "crowded")
    if skewed_anchors.isEmpty():
        return shard_and_match(segments)
    skewed_results = _match_segments_by_window(
        lookup_join(segments, skewed_anchors, "anchor", "left_semi"), method
    )
    return shard_and_match(
        lookup_join(segments, skewed_anchors, "anchor", "left_anti")
    ).unionByName(skewed_results)


def _match_segments_by_window(segments: DataFrame, method: DedupStrategy) -> DataFrame:
    segment_key = ["doc_id", "start", "digest"]
    position = F.col("start") + F.col("offset") if method.within_document else F.lit(0)
    windows = segments.select(
        *segment_key,
        F.posexplode(method.windows(F.col("piece"))).alias("offset", "content"),
    )
    windows = windows.withColumn(
        "place", F.struct("doc_id", position.alias("position"))
    )
    earliest = windows.groupBy("content").agg(F.min("place").alias("earliest"))
    duplicate_offset = F.when(F.col("place") > F.col("earliest"), F.col("offset"))
    bounds = F.coalesce(F.min(duplicate_offset), F.lit(0)).alias("first"), F.coalesce(
        F.max(duplicate_offset), F.lit(-1)
    ).alias("last")
    return (
        lookup_join(windows, earliest, "content", "inner")
        .groupBy(*segment_key)
        .agg(*bounds)
    )


def _apply_match_results(
    method: DedupStrategy,
    index: AnchorIndex,
    texts: list[bytes],
    shared: pa.ListArray,
    verdicts: pa.ListArray,
) -> Iterator[tuple]:
    def build_lookup_keys(
        rows: np.ndarray, digests: Iterable[int], starts: np.ndarray
    ) -> Iterator[tuple]:
        """Build one key per segment. Without ``within_document``, identical segments in a document share a result."""
        return zip(rows.tolist(), digests, (starts * method.within_document).tolist())

    start, digest, first, last = (
        field.to_numpy() for field in verdicts.flatten().flatten()
    )
    result_rows = np.repeat(
        np.arange(len(texts)), verdicts.value_lengths().fill_null(0).to_numpy()
    )
    bounds_by_key = dict(
        zip(
            build_lookup_keys(result_rows, digest.view(np.uint64).tolist(), start),
            zip(first.tolist(), last.tolist()),
        )
    )

    anchored_texts = [
        text if has_anchors else b""
        for text, has_anchors in zip(texts, as_list(shared.is_valid()))
    ]
    segments = method.pieces(anchored_texts, partial(index.contains, shared))
    keys = build_lookup_keys(
        segments.rows,
        (xxh64_intdigest(segment, _SPARK_SEED) for segment in segments.contents),
        segments.starts,
    )
    spans: list[list[Span]] = [[] for _ in texts]
    for key, position, n_windows in zip(
        keys, segments.starts.tolist(), segments.n_windows.tolist()
    ):
        low, high = bounds_by_key.get(key, (0, n_windows - 1))
        if low <= high:
            spans[key[0]].append((position + low, position + high + method.window))
    return (
        method.result(text, merge_spans(text_spans))
        for text, text_spans in zip(texts, spans)
    )
