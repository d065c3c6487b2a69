import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earmark.llm.anchors import FREQUENT, AnchorIndex
from earmark.llm.queries import repeated_bytes_report, repeated_words_report
from earmark.llm.substring_dedup import remove_repeated_words
from earmark.llm.suffix_dedup import remove_repeated_bytes
from earmark.llm.suffix_sorting import build_suffix_array
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_overlapping_texts,
    with_conflicting_columns,
)


def make_edge_case_rows(texts: list[str]) -> list[tuple]:
    longest = max(texts, key=len)
    duplicate_id_rows = [(-5, longest), (-5, longest), (-5, longest[4:])]
    return [
        *enumerate(texts + EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (None, longest),
        (2**62, longest),
    ]


@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=120).map(bytes),
    st.integers(1, 30),
    st.integers(1, 3),
)
def test_two_stage_suffix_sort_matches_naive_sort(text, depth, stride):
    starts = np.arange(0, len(text) - depth + 1, stride)
    suffix_array, lcp_array = build_suffix_array(text, starts, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and prefixes == sorted(prefixes)
    for previous, current, length in zip(prefixes, prefixes[1:], lcp_array[1:]):
        assert length == max(n for n in range(depth + 1) if previous[:n] == current[:n])


def test_byte_report_matches_brute_force(spark, sample_corpus, sample_rows):
    assert to_multiset(repeated_bytes_report(spark, sample_corpus)) == to_multiset(
        brute_force.find_repeated_bytes(sample_rows)
    )


def test_word_report_matches_brute_force(spark, sample_corpus, sample_rows):
    assert to_multiset(repeated_words_report(spark, sample_corpus)) == to_multiset(
        brute_force.find_repeated_words(sample_rows)
    )


@pytest.mark.parametrize(
    ("width", "pieces_per_shard"), [(50, 1000), (50, 2), (13, 1000), (8, 3)]
)
def test_byte_dedup_handles_overlapping_and_periodic_texts(
    cluster_like, width, pieces_per_shard
):
    rows = make_edge_case_rows(
        [
            *generate_overlapping_texts(width, 80, "abé", "", 70),
            "a" * 400,
            "ab" * 200,
            "a" * 55,
            "b" + "ab" * 30,
        ]
    )
    result_df = remove_repeated_bytes(
        documents(cluster_like, rows), width, pieces_per_shard
    )
    actual_df = result_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans"),
        F.sha2("kept_bytes", 256),
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force.find_repeated_bytes(rows, width)
    )


@pytest.mark.parametrize(
    ("width", "pieces_per_shard"), [(20, 1000), (20, 2), (7, 1000), (1, 1000)]
)
def test_word_dedup_handles_overlapping_and_periodic_texts(
    cluster_like, width, pieces_per_shard
):
    rows = make_edge_case_rows(
        [
            *generate_overlapping_texts(width, 80, ["a", "é\n"], " ", 35),
            "a " * 90,
            "a b c " * 40,
            "c " + "a\tb c " * 8,
        ]
    )
    result = remove_repeated_words(
        documents(cluster_like, rows), width, pieces_per_shard
    ).collect()
    digests = (
        brute_force.digest(" ".join(brute_force.split_words(row.kept_text)))
        for row in result
    )
    actual = (
        (row.doc_id, row.n_words, row.n_removed, digest)
        for row, digest in zip(result, digests)
    )
    assert to_multiset(actual) == to_multiset(
        brute_force.find_repeated_words(rows, width)
    )


def test_dedup_preserves_remaining_text_and_other_columns(spark):
    rows = [(1, "one two threeé"), (2, "Keep\n\nthis: one two threeè and  that")]
    docs = with_conflicting_columns(documents(spark, rows))
    word_result = remove_repeated_words(docs, min_words=2).filter("doc_id = 2").first()
    assert (word_result.kept_text, word_result.removed_spans) == (
        "Keep\n\nthis: threeè and  that",
        [(2, 4)],
    )
    byte_result = remove_repeated_bytes(docs, min_bytes=10).filter("doc_id = 2").first()
    assert byte_result.kept_text == "Keep\n\nthis: \ufffd and  that"
    assert word_result["a.b c"] == byte_result["_fields"] == "extra"


@pytest.mark.parametrize("indexed", [0, 1])
def test_hot_anchor_is_distributed_across_shards(indexed):
    n = 1000 * FREQUENT
    packed = AnchorIndex(16)._pack(
        np.full(n, 3 << 32 | 7), np.arange(n), np.full(n, indexed, np.uint8)
    )
    assert max(map(len, packed["flags"].to_pylist())) < n / 10
