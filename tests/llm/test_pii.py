"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from earmark.llm.boosting import BoostedTrees
from earmark.llm.pii import find_personal_data, train_span_model
from earmark.llm.pii_examples import generate_example_documents
from earmark.llm.queries import personal_data_report
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    documents,
    with_conflicting_columns,
    write_corpus,
)

FRAGMENTS = [
    *"a@b.c _x @ . -".split(),
    " ",
    *"+1 (20) 255 256 007 1.2.3.4".split(),
    "4111 1111 1111 1111",
    "😀",
    "\n",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_example_documents(spark))


def test_strict_formats_match_brute_force(spark, sample_rows, tmp_path):
    rng = random.Random(1)
    rows = sample_rows + [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))))
        for n in range(5000, 6500)
    ]
    report = personal_data_report(spark, write_corpus(tmp_path, rows)).collect()
    assert to_multiset(row[:6] for row in report) == to_multiset(
        brute_force.find_pii(rows)
    )
    assert not any(
        row.spans for row in report if row.doc_id < 5000 and not any(row[1:5])
    )


def test_boosted_trees_column_expression_matches_numpy_margins(spark):
    features = np.random.default_rng(1).integers(0, 8, (400, 3))
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 5)
    trees = BoostedTrees.fit(features, labels, n_trees=10, depth=3)
    df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<int>"
    )
    margins = [row[0] for row in df.select(trees.margin(F.col("features"))).collect()]
    assert margins == pytest.approx(trees.margins(features)) and np.array_equal(
        np.array(margins) > 0, labels
    )


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_example_documents(spark, 1500, seed=9).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(examples, model).collect()
    true_spans = {(n, *span) for n, row in enumerate(rows) for span in row.truth}
    detected_spans = {
        (n, *span[:3]): span.is_strict
        for n, row in enumerate(rows)
        for span in row.spans
    }
    model_spans = {span for span, is_strict in detected_spans.items() if not is_strict}
    assert len(true_spans & detected_spans.keys()) >= 0.95 * len(true_spans) and len(
        true_spans & model_spans
    ) >= 0.95 * len(model_spans)


def test_redaction_depends_on_context(spark, model):
    cases = {
        "😀 Mail jo@example.org or jo [at] example [dot] org.": "😀 Mail [EMAIL] or [EMAIL].",
        "Please call 555-0142 today": "Please call [PHONE] today",
        "Your order 555-0142 has shipped": "Your order 555-0142 has shipped",
        "Born on 1984-03-12, released 2019-05-14.": "Born on [BIRTH_DATE], released 2019-05-14.",
        "\ufeffSSN: 000-12-3456": "\ufeffSSN: [NATIONAL_ID]",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in cases] * 2)
    )
    assert to_multiset(
        find_personal_data(docs, model).select("text", "redacted_text")
    ) == to_multiset(list(cases.items()) * 2)


def test_handles_long_repetitive_texts_and_many_spans(spark, model):
    texts = [
        "a" * 300_000,
        "1" * 100_000,
        "1 " * 50_000,
        "x@" + "a." * 50_000 + "b",
        "é a@b.co " * 20_000,
    ]
    result = (
        find_personal_data(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.spans) for row in result] == [0, 0, 0, 1, 20_000]
    assert result[-1].redacted_text == "é [EMAIL] " * 20_000
