"""Detect and remove passages that overlap with benchmark test items.

The normalised items are compiled into a suffix automaton, which scans each document's words in a
single pass. The corpus is not shuffled as long as the benchmark fits in one automaton.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.llm.columns import make_struct
from earmark.llm.cutting import (
    SPANS_SCHEMA,
    to_byte_spans,
    remove_spans,
    merge_spans,
    total_length,
)
from earmark.llm.suffix_automaton import SuffixAutomaton
from earmark.llm.workers import annotate, text_bytes
from earmark.operators.joins import lookup_join, unique_column_name
from earmark.operators.running import running_totals
from earmark.sources.scratch import materialize

_RESULT_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, item_ids array<string>, clean_text binary"
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove passages from each document that also appear in a benchmark of ``(item_id, text)`` rows.

    A passage is removed if it has at least ``min_words`` words or covers at least ``min_coverage`` of an item.
    Matching ignores ASCII case and punctuation. Adds the columns ``n_words``, ``n_hit``, ``hit_spans`` (word
    offsets), ``item_ids`` (sorted strings), ``clean_text`` and ``kept``, which is false if the fraction of
    matched words exceeds ``max_hit_share``.

    Text with no matches, including null, is returned unchanged in ``clean_text``. Items with no words never match.
    Matches of items with a null id are removed but not listed in ``item_ids``, and duplicate ids are listed once.

    Each automaton holds at most ``block_bytes`` of item text plus one item. A larger benchmark requires
    one corpus scan per block.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )

    def broadcast_automaton(block: DataFrame) -> Broadcast:
        items = [
            (item.item_id, bytes(item.text).translate(_NORMALISATION_TABLE).split())
            for item in block.collect()
        ]
        patterns = (
            (item_id, words, min(min_words, math.ceil(min_coverage * len(words))))
            for item_id, words in items
        )
        return docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(patterns))

    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    if earlier_blocks:
        join_key = unique_column_name(docs, "_digest")
        prior_hits_col = unique_column_name(docs, "_carried")
        hits = reduce(
            DataFrame.union,
            (
                _materialise_hits(docs, broadcast_automaton(block))
                for block in earlier_blocks
            ),
        )
        hits_by_digest = (
            hits.groupBy("digest")
            .agg(F.collect_list("hits"))
            .toDF(join_key, prior_hits_col)
        )
        joined_df = lookup_join(
            docs.withColumn(join_key, F.sha2(text_bytes(), 256)),
            hits_by_digest,
            join_key,
        )
        scanned_df = annotate(
            joined_df,
            partial(_scan, broadcast_automaton(last_block)),
            _RESULT_SCHEMA,
            F.col(prior_hits_col),
        ).drop(join_key, prior_hits_col)
    else:
        scanned_df = annotate(
            docs, partial(_scan, broadcast_automaton(last_block)), _RESULT_SCHEMA
        )
    return scanned_df.withColumns(
        {
            "clean_text": F.coalesce(F.col("clean_text").cast("string"), "text"),
            "kept": F.col("n_hit") <= max_hit_share * F.col("n_words"),
        }
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).filter("length(text) > 0")
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    offsets_df = running_totals(
        items.distinct(), [], ["item_id", "text"], end=F.length("text")
    )
    blocks_df = materialize(
        offsets_df.withColumn("block", F.expr(f"(end - 1) DIV {block_bytes}")), "items"
    )
    return [
        blocks_df.filter(F.col("block") == block_id)
        for (block_id,) in blocks_df.select("block").distinct().collect()
    ]


def _materialise_hits(docs: DataFrame, automaton: Broadcast) -> DataFrame:
    """Materialise one block's matches for each distinct text, then destroy its broadcast automaton."""
    matched_df = annotate(
        docs.select("text"), partial(_scan, automaton), _RESULT_SCHEMA
    ).filter("n_hit > 0")
    hits = make_struct(spans=F.col("hit_spans"), item_ids=F.col("item_ids"))
    hits_df = materialize(
        matched_df.select(F.sha2(text_bytes(), 256), hits)
        .toDF("digest", "hits")
        .distinct(),
        "hits",
    )
    automaton.destroy()
    return hits_df


def _scan(
    automaton: Broadcast, texts: list[bytes], carried: pa.Array | None = None
) -> Iterator[tuple]:
    for text, prior_hits in zip(
        texts, [None] * len(texts) if carried is None else carried.to_pylist()
    ):
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        spans, item_ids = automaton.value.scan(words)
        for hits in prior_hits or ():
            spans = merge_spans(
                [*spans, *((span["start"], span["end"]) for span in hits["spans"])]
            )
            item_ids.update(hits["item_ids"])
        clean_text = (
            remove_spans(text, to_byte_spans(normalised, spans)) if spans else None
        )
        yield len(words), total_length(spans), spans, sorted(
            item_ids - {None}
        ), clean_text
