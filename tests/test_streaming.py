"""Tests for streaming jobs that read landing folders, including restarts and crash recovery."""

import re
from datetime import UTC, date, datetime

import pytest

from earmark import Warehouse
from earmark.session import setting
from earmark.sources.files import HadoopFileSystem
from earmark.sources.schemas import SchemaMismatchError
from earmark.sources.scratch import materialize, create_scratch_folder
from earmark.sources.tables import StoredTable
from earmark.streaming.live import LIVE_JOBS, process_new_files
from tests.support.crashes import crash_before_commit
from tests.support.results import get_values, collect_rows
from tests.support.tables import commitment, line, price, write_rows
from tests.support.usage import collect_stage_metrics


class StreamingJobHarness:
    """Writes rows to a streaming job's landing folders and runs the job on the new files."""

    def __init__(self, job, warehouse, folder):
        self.job = job
        self.warehouse = warehouse
        self.folder = folder
        self.deliveries = 0
        self.output = folder / "output" / job

    def deliver(self, *columns, **tables):
        self.deliveries += 1
        for table in LIVE_JOBS[self.job][1]:
            write_rows(
                self.folder / "landing" / table / f"{self.deliveries}.parquet",
                table,
                tables.get(table, []),
            )
        result_df = process_new_files(
            self.job, self.warehouse, f"{self.folder}/landing", f"{self.folder}/output"
        )
        return sorted(get_values(row, *columns) for row in collect_rows(result_df))

    def forget_last_batch(self):
        """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = self.output / "checkpoint" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, make_source, tmp_path):
    warehouse = Warehouse(
        spark, make_source(commitments=[commitment("M", quantity=10)])
    )
    return lambda job: StreamingJobHarness(job, warehouse, tmp_path)


def test_order_spanning_batches_is_counted_once(feed):
    harness = feed("attributed_sales")
    columns = ("sold_qty", "missed_qty", "order_count", "last_sale_date")
    first_batch = [
        line("M", 1),
        line("M", 100, "2023-12-01", s_ord_num="begun earlier"),
    ]
    assert harness.deliver(*columns, order_lines=first_batch) == [
        (1, 0, 1, date(2024, 3, 1))
    ]
    second_batch = [
        line("M", 2, "2024-05-01", reason_rej="30"),
        line("M", 4, s_ord_num="begun earlier"),
    ]
    with crash_before_commit("window_sales/"):
        harness.deliver(order_lines=second_batch)
    assert harness.deliver(*columns) == [(5, 2, 2, date(2024, 5, 1))]


def test_sell_through_alerts_only_on_first_threshold_crossing(feed):
    harness = feed("sell_through_alerts")
    assert harness.deliver(order_lines=[line("M", 12), line("M", -6)]) == []
    with crash_before_commit("running_totals/"):
        harness.deliver(
            order_lines=[line("M", 5, "2024-03-02"), line("M", -9, "2024-03-03")]
        )
    assert harness.deliver(
        "alerted_at", "qty_at_alert", order_lines=[line("M", 50, "2024-04-01")]
    ) == [(datetime(2024, 3, 2, tzinfo=UTC), 11)]


def test_late_lines_are_written_to_late_table_exactly_once(feed, spark):
    harness = feed("daily_plant_sales")
    harness.deliver(
        order_lines=[
            line("M", 1, loaded_at="2024-03-15 23:59:59"),
            line("M", 2, loaded_at="2024-03-16"),
        ]
    )
    harness.forget_last_batch()
    assert harness.deliver(
        "line_count", "sold_qty", "late_count", order_lines=[line("M", 4)]
    ) == [(2, 5, 1)]
    assert [
        row.cml_or_qty
        for row in StoredTable(spark, f"{harness.output}/late_order_lines")
        .read()
        .collect()
    ] == [2]


def test_older_line_version_does_not_overwrite_newer_version(feed):
    harness = feed("order_line_versions")
    harness.deliver(order_lines=[line("M", None, loaded_at="2024-03-09")])
    second_batch = [line("M", 5), line("M", 6, s_ord_item=20)]
    assert harness.deliver("s_ord_item", "cml_or_qty", order_lines=second_batch) == [
        (10, None),
        (20, 6),
    ]


def test_last_material_status_persists_across_restarts(feed):
    def make_snapshot(week_of, status):
        return price("M", week_of=week_of, dchain_sales_status=status)

    harness = feed("discontinuation_alerts")
    assert (
        harness.deliver(
            material_weeks=[
                make_snapshot("2024-01-01", "DV"),
                make_snapshot("2024-01-08", "AC"),
            ]
        )
        == []
    )
    with crash_before_commit("last_statuses/"):
        harness.deliver(material_weeks=[make_snapshot("2024-02-05", "DG")])
    later_snapshots = [
        make_snapshot("2024-02-12", "DV"),
        make_snapshot("2025-01-06", "AC"),
        make_snapshot("2025-01-13", "DV"),
    ]
    assert harness.deliver("week_of", "is_early", material_weeks=later_snapshots) == [
        (date(2024, 2, 5), True)
    ]


def test_commitment_errors_are_deduplicated_regardless_of_arrival_time(feed):
    harness = feed("commitment_errors")
    harness.deliver(commitments=[commitment("G", account_number=None)])
    harness.forget_last_batch()
    second_batch = [
        commitment("G", account_number=None, loaded_at="2025-06-01"),
        commitment("G", account_number="?"),
    ]
    assert harness.deliver("error", commitments=second_batch) == [
        ("INVALID ACCOUNT NUMBER",),
        ("MISSING ACCOUNT NUMBER",),
    ]


def test_early_orders_join_handles_out_of_order_streams_and_late_rows(feed):
    arrival_times = {
        "before": "2024-02-29 23:59:59.999999",
        "at once": "2024-03-01",
        "last moment": "2024-03-31",
        "too late": "2024-03-31 00:00:00.000001",
        "far ahead": "2024-06-01",
    }
    harness = feed("early_orders")
    lines = [
        line("M", 1, s_ord_num=name, loaded_at=timestamp)
        for name, timestamp in arrival_times.items()
    ]
    assert harness.deliver(order_lines=lines * 2) == []
    versions = [
        commitment("M", loaded_at=day)
        for day in ("2024-03-01", "2024-07-01", "2024-07-02", "2025-01-01")
    ]
    harness.deliver(commitments=versions)
    assert harness.deliver(
        "s_ord_num",
        order_lines=[line("M", 1, s_ord_num="behind", loaded_at="2024-07-10")],
    ) == [
        ("at once",),
        ("behind",),
        ("last moment",),
    ]

    late_line = line("M", 1, s_ord_num="months late", loaded_at="2024-03-05")
    assert ("months late",) in harness.deliver(
        "s_ord_num", commitments=versions[-1:], order_lines=[late_line]
    )
    harness.forget_last_batch()
    assert (
        len(
            harness.deliver(
                "s_ord_num", commitments=[commitment("M", loaded_at="2024-03-02")]
            )
        )
        == 5
    )
    assert not (harness.output / "checkpoint" / "state").exists()


def test_skewed_key_in_later_batch_triggers_skew_join(
    skew_sensitive, make_source, tmp_path, monkeypatch
):
    plans = []

    def record_plan_and_materialize(df, purpose):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, purpose)

    harness = StreamingJobHarness(
        "early_orders", Warehouse(skew_sensitive, make_source()), tmp_path
    )
    harness.deliver(
        commitments=[commitment(f"M{i}", loaded_at="2024-03-01") for i in range(40)]
    )
    for file_index in range(8):
        lines = [
            line(f"M{n % 40 if n % 2 else 0}", 1, s_ord_num=f"{file_index}-{n}")
            for n in range(4000)
        ]
        write_rows(
            tmp_path / "landing" / "order_lines" / f"hot-{file_index}.parquet",
            "order_lines",
            lines,
        )
    monkeypatch.setattr(
        "earmark.streaming.commitments.materialize", record_plan_and_materialize
    )
    # AQE splits a skewed partition by map task, so even this small batch must be written by multiple tasks.
    with setting(
        skew_sensitive, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert len(harness.deliver()) == 32_000
    assert re.search(r"SortMergeJoin\(skew=true\).*slot.*Inner", plans[0])


def test_unmatched_lines_are_shuffled_only_for_storage(feed, spark):
    lines = [line(f"M{i}", 1) for i in range(5000)]
    tables = {
        "commitments": [commitment("M7", loaded_at="2024-03-01")],
        "order_lines": lines,
    }
    matches = []
    stages = collect_stage_metrics(
        spark,
        lambda: matches.extend(feed("early_orders").deliver("material", **tables)),
    )
    assert matches == [("M7",)]
    assert sum(stage.rows_shuffled for stage in stages) < 1.1 * len(lines)


def test_backlog_is_processed_in_batches_and_scratch_files_are_removed(
    spark, make_source, tmp_path
):
    for i in range(3):
        write_rows(
            tmp_path / "commitments" / f"{i}.parquet",
            "commitments",
            [commitment(f"G{i}")],
        )
    errors_df = process_new_files(
        "commitment_errors",
        Warehouse(spark, make_source()),
        str(tmp_path),
        str(tmp_path),
        batch_bytes=1,
    )
    assert (
        errors_df.count()
        == len(
            StoredTable(
                spark, f"{tmp_path}/commitment_errors/commitment_errors"
            ).labels()
        )
        == 3
    )
    assert not HadoopFileSystem(spark).glob(
        f"{create_scratch_folder(spark, 'test').rsplit('/', 1)[0]}/earmark-findings-*"
    )


def test_rejects_input_file_with_missing_column(spark, make_source, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/order_lines/1")
    with pytest.raises(SchemaMismatchError, match="order_lines.s_ord_num is missing"):
        process_new_files(
            "order_line_versions",
            Warehouse(spark, make_source()),
            str(tmp_path),
            f"{tmp_path}/output",
        )
    assert not (tmp_path / "output").exists()
