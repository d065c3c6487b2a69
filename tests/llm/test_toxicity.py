"""The abusive sentences in this module are synthetic test data."""

import zlib
from functools import cache

from hypothesis import given
from hypothesis import strategies as st

from earmark.llm.lexicon import LexiconAutomaton, max_edit_distance
from earmark.llm.queries import toxicity_report
from earmark.llm.toxicity import ToxicityModel, score_toxicity
from earmark.llm.toxicity_training import train_toxicity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)

LABEL_SCHEMA = "doc_id long, toxic int"
TERM_STRATEGY = st.builds(
    str.__add__, st.text("ab", min_size=3, max_size=10), st.sampled_from(["", "*"])
)


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@given(
    st.lists(TERM_STRATEGY, max_size=5),
    st.lists(st.text("abc", max_size=12), max_size=10),
)
def test_automaton_finds_nearest_term_by_edit_distance(terms, words):
    automaton = LexiconAutomaton(terms)
    for word in words:
        prefixes = [word[:end] for end in range(len(word) + 1)]
        distances = {
            t: min(
                edit_distance(t.rstrip("*"), w)
                for w in (prefixes if "*" in t else [word])
            )
            for t in terms
        }
        candidates = {
            term: n for term, n in distances.items() if n <= max_edit_distance(term)
        }
        assert automaton.match(word) in (
            [
                match
                for match in candidates.items()
                if match[1] == min(candidates.values())
            ]
            or [None]
        )


def test_flags_misspelled_abuse_but_not_quotation_or_negation(spark):
    abusive = ["You are a stup1d id*ot.", "what a wortless morron"]
    harmless = [
        'The guide lists the word "stupid" and the insult "idiot".',
        "He is not stupid and never a loser.",
    ]
    texts = [
        f"{generate_text(1, 40)} {sentence} {generate_text(2, 40)}"
        for sentence in abusive + harmless
    ]
    scored_rows = (
        score_toxicity(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.toxic for row in scored_rows] == [True, True, False, False]
    assert [hit[:3] for hit in scored_rows[0].hits] == [
        ("stup1d", "stupid", 1),
        ("id*ot", "idiot", 1),
    ]


def test_training_learns_new_stems_without_overfitting_to_near_duplicates(spark):
    abusive = [
        f"{generate_text(n, 60)} grumpf{n % 7} grumpfel grumpfs" for n in range(12)
    ]
    near_duplicates = [
        f"{generate_text(0, 60)} bystander grumpfel grumpfs grumpf{n}" for n in range(8)
    ]
    texts = abusive + near_duplicates + [generate_text(n, 60) for n in range(100, 300)]
    labels_df = spark.createDataFrame(
        [*((n, int(n < 20)) for n in range(len(texts))), (None, 1), (3, None)],
        LABEL_SCHEMA,
    )
    model = train_toxicity(documents(spark, enumerate(texts)), labels_df)
    unseen_rows = [
        (1, f"{generate_text(999, 60)} grumpfing grumpfer grumpfed"),
        (2, f"{generate_text(0, 60)} bystander"),
    ]
    scored_df = score_toxicity(documents(spark, unseen_rows), model)
    assert to_multiset(scored_df.select("doc_id", "toxic")) == to_multiset(
        [(1, True), (2, False)]
    )


def test_held_out_f1_score_meets_threshold(spark, data_dir):
    labels = dict(read_rows(f"{data_dir}/sf0.1", "labels", "doc_id", "toxic"))
    held_out = [
        row
        for row in toxicity_report(spark, f"{data_dir}/sf0.1").collect()
        if row.held_out
    ]
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.95


def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_corpus, sample_rows, tmp_path
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    flipped_labels = [
        (n, toxic ^ is_held_out(n))
        for n, toxic in read_rows(sample_corpus, "labels", "doc_id", "toxic")
    ]
    report = toxicity_report(spark, sample_corpus).collect()
    assert to_multiset(
        toxicity_report(spark, write_corpus(tmp_path, sample_rows, flipped_labels))
    ) == to_multiset(report)
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in report
    )


def test_edge_case_rows_score_low_and_training_without_labels_returns_prior(spark):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "fine")])
    )
    assert (
        train_toxicity(docs, spark.createDataFrame([], LABEL_SCHEMA)) == ToxicityModel()
    )
    scores = [row.score for row in score_toxicity(docs).collect()]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 < score < 0.05 for score in scores
    )
