"""The insults and the benchmark item in this module are synthetic test data."""

import inspect
import os
import re

import pytest

import corpus_pipeline
from earmark.llm import queries
from earmark.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

REPORTS = [
    function
    for name, function in inspect.getmembers(queries)
    if name.endswith("_report")
]
QUESTION = generate_text(50, 15)
CLEAN_DOCS = [(n, generate_text(n, 80), "ab"[n % 2]) for n in range(20)]
EDGE_CASE_DOCS = [
    (30, None, None),
    (31, "", "a"),
    (None, generate_text(32, 80), "a"),
    (33, generate_text(33, 30_000), None),
]
TOXIC_DOCS = [(40, f"{generate_text(40, 60)} you stupid worthless idiot", "a")]
DUPLICATE_DOCS = [
    (41, CLEAN_DOCS[0][1], "b"),
    (42, replace_words(CLEAN_DOCS[1][1], 40), "a"),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOCS = [(43, f"{generate_text(43, 70)} {QUESTION}", "b")]


def test_each_stage_applies_its_transform_and_preserves_other_rows(spark, tmp_path):
    rows = CLEAN_DOCS + EDGE_CASE_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    source = write_corpus(
        tmp_path, rows, [(40, 1), *((n, 0) for n in range(20))], [(1, QUESTION)]
    )
    outputs = [with_conflicting_columns(documents(spark, rows))]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], source), name))
    *stage_dfs, encoded_df = outputs
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs)

    _, non_toxic, deduplicated, decontaminated, mixed = (
        to_multiset(df.select("doc_id", "text", "source")) for df in stage_dfs
    )
    assert (non_toxic, deduplicated, decontaminated) == (
        to_multiset(CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS),
        to_multiset(CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS),
        to_multiset(CLEAN_DOCS + EDGE_CASE_DOCS),
    )
    assert mixed.keys() <= decontaminated.keys() and all(
        mixed[row] == 2 for row in CLEAN_DOCS
    )
    vocabulary_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert to_multiset(encoded_df) == to_multiset(
        brute_force.tokens([row[:2] for row in mixed.elements()], vocabulary_path)
    )
    assert to_multiset(
        corpus_pipeline.run(spark, source, str(tmp_path / "tokens"))
    ) == to_multiset(encoded_df)


@pytest.mark.parametrize("query", [*REPORTS, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "query", [queries.personal_data_report, queries.secrets_report]
)
def test_scans_read_two_columns_without_shuffle_or_python_udfs(
    spark, sample_corpus, query, capsys
):
    query(spark, sample_corpus).explain("formatted")
    plan = capsys.readouterr().out
    assert "struct<doc_id:bigint,text:string>" in plan and not re.search(
        "Exchange|Python|Arrow", plan
    )
