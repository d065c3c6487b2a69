"""Test the query plan properties that keep the core jobs fast on large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from earmark import Warehouse
from earmark.plans.report.enrichment import commitments_enriched
from earmark.plans.report.performance import commitment_report
from earmark.plans.report.sales import attributable_lines, trailing_demand
from earmark.plans.scorecards.people import analyst_review_list
from earmark.plans.scorecards.totals import performance_summary
from earmark.plans.windows.base import (
    commitment_windows,
    current_windows,
    get_windows_with_sales,
)
from earmark.sources.scratch import materialize
from tests.support.results import assert_same_rows, run_reference_sql
from tests.support.tables import commitment, line

JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def sample(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def beyond_size_limits(monkeypatch):
    monkeypatch.setattr("earmark.operators.ranges.MAX_BROADCAST_REACH", 10)
    monkeypatch.setattr("earmark.operators.range_totals.MAX_BROADCAST_RANGES", 10)


def get_shuffle_metrics(df) -> list[tuple]:
    """Return (records written, plan node) for each shuffle exchange of an already collected DataFrame."""
    metrics = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            metrics.append(
                (node.metrics().apply("shuffleRecordsWritten").value(), node)
            )
        children = node.children()
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return metrics


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, explain):
    plan = explain(trailing_demand(spark, sample))
    assert (
        "GreaterThanOrEqual(doc_date,2024-06-30)" in plan
        and "EqualTo(salesorg,2900)" in plan
    )
    assert "sold_to" not in plan and "loaded_at" not in plan


def test_all_attribution_levels_share_one_order_lines_scan(
    cluster_like, sample, explain
):
    assert (
        explain(commitment_windows(cluster_like, sample)).count("order_lines.parquet")
        == 1
    )


def test_summary_prunes_unused_report_scans_and_columns(cluster_like, sample, explain):
    plan = explain(performance_summary(cluster_like, sample))
    assert plan.count("order_lines.parquet") == 1 and "s_ord_num" not in plan


def test_both_attribution_joins_use_skew_optimization(
    skew_sensitive, make_source, beyond_size_limits
):
    source = make_source(
        commitments=[commitment(f"M{i}") for i in range(40)], order_lines=[line("M", 1)]
    )
    warehouse = Warehouse(skew_sensitive, source)
    lines_df = (
        warehouse.table("order_lines")
        .withColumn("n", F.expr("explode(sequence(1, 90000))"))
        .withColumns(
            {
                "material": F.expr("'M' || if(n % 3 = 0, 0, 1 + n % 37)"),
                "s_ord_num": F.expr("md5(string(n))"),
            }
        )
    )
    windows_df = get_windows_with_sales(
        warehouse.with_tables(
            order_lines=materialize(lines_df.repartition(8), "test-input")
        )
    )
    assert {row.order_guid: row.order_count for row in windows_df.collect()}[
        "M0"
    ] == 30_000
    assert (
        windows_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("SortMergeJoin(skew=true)")
        == 2
    )


def test_report_does_not_broadcast_above_size_limits(
    cluster_like, sample, explain, beyond_size_limits
):
    report_df = commitment_report(cluster_like, sample)
    assert "Broadcast" not in explain(report_df)
    assert_same_rows(report_df, run_reference_sql(sample, "commitment_report"))


def test_order_lines_are_shuffled_once_above_size_limits(
    cluster_like, data_dir, beyond_size_limits
):
    warehouse = Warehouse(cluster_like, f"{data_dir}/sf0.1")
    windows_df = get_windows_with_sales(warehouse)
    line_count = attributable_lines(warehouse).count()
    assert_same_rows(
        windows_df, run_reference_sql(warehouse.source, "commitment_windows")
    )
    *other_shuffle_rows, largest_shuffle_rows = sorted(
        row_count for row_count, _ in get_shuffle_metrics(windows_df)
    )
    assert (
        largest_shuffle_rows <= line_count and max(other_shuffle_rows) < line_count / 3
    )


def test_wide_report_rows_are_shuffled_once_by_material_and_never_by_account(
    cluster_like, sample
):
    report_df = commitment_report(cluster_like, sample)
    report_df.collect()
    partitionings = [
        node.outputPartitioning().toString()
        for _, node in get_shuffle_metrics(report_df)
        if "order_guid" in str(node.output())
    ]
    shuffle_keys = [
        re.findall(r"\b([a-z]\w*)#", partitioning) for partitioning in partitionings
    ]
    assert (
        len(shuffle_keys) <= 6
        and shuffle_keys.count(["material"]) == 1
        and ["sold_to"] not in shuffle_keys
    )


def test_sales_stock_and_people_lookups_do_not_shuffle_full_commitment_rows(
    cluster_like, sample, beyond_size_limits
):
    report_df = commitment_report(cluster_like, sample)
    report_df.collect()
    assert (
        sum(
            "fixreq_comments_note" in str(node.output())
            for _, node in get_shuffle_metrics(report_df)
        )
        == 2
    )


def test_review_list_applies_group_limit_before_shuffle(cluster_like, sample, explain):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        explain(analyst_review_list(cluster_like, sample), "simple"),
    )


def test_generated_methods_stay_within_jit_size_limit(spark, sample, explain):
    result_dfs = [
        current_windows(Warehouse(spark, sample)),
        commitments_enriched(spark, sample),
    ]
    for df in [*result_dfs, commitment_report(spark, sample)]:
        df.collect()
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT
