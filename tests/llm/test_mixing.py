import math
import random
from collections import defaultdict

import pytest

from earmark.llm.corpus import build_weighted_plan
from earmark.llm.mixing import (
    apply_mix,
    compute_document_sizes,
    plan_mix,
    compute_source_targets,
)
from earmark.llm.queries import mix_report
from tests.llm.brute_force import split_words
from tests.llm.samples import (
    to_multiset,
    documents,
    read_rows,
    with_conflicting_columns,
)


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 2 * size
            for s, size in sizes.items()
            if s not in capped and weights[s] * size_per_weight > 2 * size
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * size_per_weight)
                for source in sizes
            }
        capped |= newly_capped


def test_sampled_source_sizes_approximate_redistributed_targets(spark, sample_corpus):
    docs = {
        row[0]: row
        for row in read_rows(sample_corpus, "documents", "doc_id", "text", "source")
    }
    rows_by_source = defaultdict(list)
    for row in mix_report(spark, sample_corpus).collect():
        assert (
            row.size == len(split_words(docs[row.doc_id][1]))
            and row.taken == row.size * row.copies
        )
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
        rows_by_source[docs.pop(row.doc_id)[2]].append(row)
    assert not docs
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_length_reweighting_preserves_mean_log_length_when_short_source_is_upweighted(
    spark,
):
    rng = random.Random(1)
    log_means = {"short": 3.0, "long": 4.0}
    rows = [
        (n, "w " * int(1 + rng.lognormvariate(log_means[s], 0.8)), s)
        for n, s in enumerate(list(log_means) * 300)
    ]
    sizes = compute_document_sizes(documents(spark, rows))
    weights = spark.createDataFrame(
        [("short", 1), ("long", 1)], "source string, weight int"
    )
    plan = plan_mix(
        sizes,
        compute_source_targets(sizes, weights, budget=0.6, max_copies=3),
        max_copies=3,
    ).collect()

    def mean_log_length(rate_fn) -> float:
        return sum(rate_fn(r) * r.size * math.log(r.size) for r in plan) / sum(
            rate_fn(r) * r.size for r in plan
        )

    original_mean = mean_log_length(lambda row: 1)
    uncorrected_shift = abs(
        mean_log_length(lambda row: row.target / row.source_size) - original_mean
    )
    assert (
        abs(mean_log_length(lambda row: row.rate) - original_mean)
        < uncorrected_shift / 5
    )
    for source in log_means:
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-5
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.01
        )


def test_plan_is_independent_of_partitioning(spark, cluster_like):
    rows = [(n, "w " * (1 + n % 37), f"s{n % 4 if n % 3 else 0}") for n in range(300)]
    plans = (
        build_weighted_plan(documents(session, input_rows))
        for session, input_rows in ((spark, rows), (cluster_like, rows[::-1]))
    )
    expected, actual = (
        to_multiset(plan.select("row.doc_id", "copies")) for plan in plans
    )
    assert expected == actual


def test_plan_handles_capped_unweighted_and_empty_sources(spark):
    sizes = compute_document_sizes(
        documents(
            spark, [(1, "a b", "full"), (2, "a b c", "unlisted"), (3, None, "empty")]
        )
    )
    weights = spark.createDataFrame(
        [("full", 1), ("empty", 1), ("absent", 9)], "source string, weight int"
    )
    plan = plan_mix(sizes, compute_source_targets(sizes, weights, budget=10))
    assert to_multiset(plan.select("row.doc_id", "target", "copies")) == to_multiset(
        [(1, 4.0, 2), (2, 0.0, 0), (3, 0.0, 0)]
    )


def test_plan_meets_target_for_source_far_from_mean_length(spark):
    rows = [
        *((n, "w " * (2 + n % 2), "short") for n in range(100)),
        (100, "w " * 20_000, "long"),
    ]
    sizes = compute_document_sizes(documents(spark, rows))
    weights = spark.createDataFrame([("short", 1)], "source string, weight int")
    plan = (
        plan_mix(sizes, compute_source_targets(sizes, weights, budget=0.01))
        .filter("source = 'short'")
        .collect()
    )
    assert sum(row.rate * row.size for row in plan) == pytest.approx(202.5, rel=1e-4)


def test_mix_upsamples_rows_with_null_or_duplicate_ids_and_conflicting_columns(spark):
    rows = [(1, "a b", "A"), (1, "a b", "A"), (None, "c d", "A"), (2, None, "A")]
    rows += [(n, "w " * 9, None) for n in range(3, 9)]
    docs = with_conflicting_columns(documents(spark, rows))
    mix = apply_mix(docs, build_weighted_plan(docs))
    assert mix.columns == docs.columns
    assert to_multiset(mix.filter("source = 'A'").select("doc_id")) == {
        (1,): 4,
        (None,): 2,
    }
    assert mix.filter("source IS NULL").count() == 9
