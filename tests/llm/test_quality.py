from earmark.llm.quality import (
    MINIMAL_POLICY,
    RULES,
    STANDARD_POLICY,
    QualityPolicy,
    compute_ablations,
    apply_policy,
    evaluate_rules,
    write_rule_results,
)
from earmark.llm.queries import quality_report
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

CLEAN_TEXT = generate_text(1, 80)
FAILING_TEXTS = {
    "too_short": generate_text(2, 49),
    "repetitive": " ".join([generate_text(3, 30)] * 2),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "duplicate_lines": "\n".join([CLEAN_TEXT, *[generate_text(4, 12)] * 4]),
    "shouting": CLEAN_TEXT.upper(),
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "mostly_digits": " ".join(map(str, range(1000, 1060))),
    "cut_off_lines": "\n".join(f"{generate_text(line, 20)}..." for line in range(4)),
}


def test_report_matches_brute_force_and_keeps_high_quality_documents(
    spark, sample_corpus, sample_rows, data_dir
):
    report = quality_report(spark, sample_corpus).collect()
    assert to_multiset(row[:7] for row in report) == to_multiset(
        brute_force.quality(sample_rows)
    )
    assert not any(row.kept for row in report if row.base_failed)
    quality_labels = dict(
        read_rows(f"{data_dir}/sf0.01", "labels", "doc_id", "quality")
    )
    labeled_rows = [
        row for row in report if row.doc_id in quality_labels and not row.base_failed
    ]
    assert sum(
        row.kept == quality_labels[row.doc_id] for row in labeled_rows
    ) >= 0.98 * len(labeled_rows)


def test_each_rule_sets_a_distinct_failure_bit(spark):
    result_df = apply_policy(
        evaluate_rules(
            documents(spark, enumerate([CLEAN_TEXT, *FAILING_TEXTS.values()]))
        )
    ).orderBy("doc_id")
    assert [row.failed_rules for row in result_df.collect()] == [
        [],
        *([rule] for rule in RULES),
    ]


def test_ablations_match_toggling_each_rule(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        *FAILING_TEXTS.values(),
        *(text.upper() for text in FAILING_TEXTS.values()),
        None,
    ]
    rule_results_df = write_rule_results(
        documents(spark, enumerate(texts)), str(tmp_path)
    )
    policies = {policy.version: policy for policy in (MINIMAL_POLICY, STANDARD_POLICY)}
    for row in compute_ablations(rule_results_df).collect():
        toggled_policy = QualityPolicy(
            "switched", tuple(set(policies[row.policy].rules) ^ {row.rule})
        )
        kept_delta = (
            apply_policy(rule_results_df, toggled_policy).filter("kept").count()
            - row.kept_docs
        )
        assert kept_delta == (row.decided_docs if row.enforced else -row.decided_docs)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, None)])
    )
    result_df = apply_policy(evaluate_rules(docs)).select(
        "doc_id", "n_words", "failure_bits", "kept"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 80, 0, True), (1, 80, 0, True), (None, 0, 1, False)]
    )
