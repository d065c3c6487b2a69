from hypothesis import given
from hypothesis import strategies as st

from earmark.llm.decontamination import decontaminate
from earmark.llm.queries import contamination_report
from earmark.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    documents,
    generate_overlapping_texts,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)

ITEM_SCHEMA = "item_id long, text string"
WORD_LIST_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@given(
    st.lists(st.tuples(WORD_LIST_STRATEGY, st.integers(1, 5)), max_size=5),
    WORD_LIST_STRATEGY,
)
def test_suffix_automaton_matches_brute_force_ngram_search(items, words):
    patterns = [
        (str(i), item, min(width, len(item)))
        for i, (item, width) in enumerate(items)
        if item
    ]
    occurrences = [
        (item_id, range(start, start + width))
        for item_id, item, width in patterns
        for start, ngram in enumerate(brute_force.windows(words, width))
        if ngram in brute_force.windows(item, width)
    ]
    spans, item_ids = SuffixAutomaton(patterns).scan(words)
    assert item_ids == {item_id for item_id, _ in occurrences}
    assert [i for span in spans for i in range(*span)] == sorted(
        {i for _, span in occurrences for i in span}
    )


def test_report_matches_brute_force(spark, sample_corpus, sample_rows):
    expected = list(
        brute_force.find_contamination(
            sample_rows, read_rows(sample_corpus, "benchmark", "item_id", "text")
        )
    )
    assert any(row[-1] for row in expected)
    assert to_multiset(contamination_report(spark, sample_corpus)) == to_multiset(
        expected
    )


def test_report_handles_short_texts_nulls_and_duplicates(spark, tmp_path):
    texts = generate_overlapping_texts(1, 60, ["Ab", "cd,", "é", "É", "x-y"], " ", 14)
    items = [
        *enumerate(texts[:12]),
        (3, texts[3]),
        (3, "é É cd"),
        (None, "x y x y"),
        (90, None),
        (91, "?!"),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (99, None)]
    report = contamination_report(spark, write_corpus(tmp_path, rows, benchmark=items))
    assert to_multiset(report) == to_multiset(
        brute_force.find_contamination(rows, items)
    )


def test_result_is_independent_of_benchmark_block_size(spark):
    texts = generate_overlapping_texts(2, 50, "abcdef", " ", 16)
    docs = documents(
        spark, [*enumerate(texts), (None, texts[3]), (4, texts[4]), (77, None)]
    )
    benchmark = spark.createDataFrame(list(enumerate(texts[:12])), ITEM_SCHEMA)
    single_block, multi_block = (
        decontaminate(docs, benchmark, block_bytes=size).collect()
        for size in (1 << 20, 300)
    )
    assert sorted(map(repr, single_block)) == sorted(map(repr, multi_block))


def test_removes_spans_meeting_length_or_coverage_threshold(spark):
    benchmark = spark.createDataFrame(
        [(1, "What is the tallest tree?"), (2, "a b c d e f g h i j k l m n o p")],
        ITEM_SCHEMA,
    )
    rows = [
        (1, "Quiz time now,\nWHAT is the tallest... we wonder"),
        (2, "x c d e f g h"),
        (3, "d e f g h"),
        (4, None),
    ]
    result = decontaminate(
        with_conflicting_columns(documents(spark, rows)),
        benchmark,
        min_words=6,
        min_coverage=0.8,
    )
    assert result.orderBy("doc_id").select(
        "clean_text", "item_ids", "kept", "size"
    ).collect() == [
        ("Quiz time now,\nwe wonder", ["1"], True, "extra"),
        ("x ", ["2"], False, "extra"),
        ("d e f g h", [], True, "extra"),
        (None, [], True, "extra"),
    ]
