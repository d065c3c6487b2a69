"""Tests for jobs that persist tables: stored output, crash recovery and idempotency."""

import re
import shutil
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from earmark import Scope, Warehouse
from earmark.catalog import parameters, queries
from earmark.plans.loads.commitments import (
    commitment_quarantine,
    commitments_upsert,
    current_commitments,
    upsert_commitments,
)
from earmark.plans.loads.error_register import (
    error_register,
    error_register_merge,
    update_error_register,
)
from earmark.plans.loads.history import (
    backfill,
    rank_transitions,
    report_cost_bridge,
    get_report_history_table,
    report_history_backfill,
)
from earmark.plans.loads.order_lines import order_lines_load
from earmark.plans.loads.prices import (
    merge_snapshots,
    price_history,
    price_history_merge,
)
from earmark.plans.loads.refresh import WindowStore, attribution_refresh
from earmark.plans.report.publish import (
    ERROR_REPORT,
    REPORT,
    open_report,
    publish_reports,
    report_catalog,
)
from earmark.plans.scorecards.digests import digest_entries, recipient_digests
from earmark.sources.schemas import SchemaMismatchError
from earmark.sources.tables import StoredTable
from earmark.statements import build_statement
from tests.support.crashes import crash_before_commit
from tests.support.messy import WEEKS
from tests.support.results import (
    assert_same_rows,
    get_values,
    collect_rows,
    run_sql,
    run_reference_sql,
)
from tests.support.tables import commitment, line, price

CENT = Decimal("0.01")
QUARTER_ENDS = [date(2024, 12, 31), date(2025, 3, 31), date(2025, 6, 30)]
WRITER_JOBS = [
    name
    for name, query in queries().items()
    if "output" in parameters(query) or name.startswith("stream_")
]


@pytest.fixture(scope="module")
def sample(data_dir):
    return f"{data_dir}/sf0.001"


def expected_report_as_of(source: str, as_of: date) -> pa.Table:
    """Run the report SQL with its dates shifted to ``as_of``, using only the rows loaded by that date."""
    shifted_dates = {
        "2025-06-30": as_of,
        "2024-06-30": as_of.replace(year=as_of.year - 1),
        "2023": as_of.year - 2,
    }
    sql = re.sub(
        "|".join(shifted_dates),
        lambda match: str(shifted_dates[match.group()]),
        build_statement("commitment_report"),
    )
    load_filter = f"loaded_at < TIMESTAMPTZ '{as_of + timedelta(days=1)} 00:00:00+00'"
    was_active = (
        f"fixed_demand_indicator = 'Expired' AND DATE '{as_of}' < DATE '2025-06-30'"
        f" AND regexp_full_match(date_to, '[0-9]{{8}}') AND try_strptime(date_to, '%Y%m%d') >= DATE '{as_of}'"
    )
    status_expr = (
        f"if({was_active}, 'Active', fixed_demand_indicator) AS fixed_demand_indicator"
    )
    return run_sql(
        source,
        sql,
        commitments=f"SELECT * REPLACE ({status_expr}) WHERE {load_filter}",
        order_lines=f"SELECT * WHERE {load_filter}",
        material_weeks=f"SELECT * WHERE week_of <= DATE '{as_of}'",
    )


def test_publish_replaces_previous_reports_only_after_commit(
    spark, sample, make_source, tmp_path
):
    output = str(tmp_path)
    assert publish_reports(
        spark, make_source(), Scope(date(2025, 5, 31)), output
    ).isEmpty()
    with crash_before_commit("published/"):
        publish_reports(spark, sample, output=output)
    for name, column_count in [(REPORT, 62), (ERROR_REPORT, 16)]:
        assert open_report(spark, output, name).toArrow().shape == (0, column_count)

    assert_same_rows(
        publish_reports(spark, sample, output=output),
        run_reference_sql(sample, "publish_reports"),
    )
    for name in (REPORT, ERROR_REPORT):
        assert_same_rows(
            spark.sql(f"SELECT * FROM {name}"), run_reference_sql(sample, name)
        )


def test_publish_updates_both_views_atomically_across_sessions(spark, sample, tmp_path):
    def get_report_dates(session) -> list[date]:
        dates_df = session.sql(
            f"SELECT report_date FROM {REPORT} UNION SELECT report_date FROM {ERROR_REPORT}"
        )
        return [row.report_date for row in dates_df.collect()]

    publish_reports(spark, sample, Scope(date(2025, 5, 31)), str(tmp_path))
    catalog_session = spark.newSession()
    script_session = spark.newSession()
    for script in (tmp_path / "views").glob("*.sql"):
        script_session.sql(script.read_text())
    with crash_before_commit("published/"):
        publish_reports(spark, sample, Scope(date(2025, 6, 15)), str(tmp_path))
    assert (
        get_report_dates(catalog_session)
        == get_report_dates(script_session)
        == [date(2025, 5, 31)]
    )

    publish_reports(spark, sample, output=str(tmp_path))
    assert (
        get_report_dates(catalog_session)
        == get_report_dates(script_session)
        == [date(2025, 6, 30)]
    )
    assert_same_rows(
        spark.newSession().table(REPORT), run_reference_sql(sample, REPORT)
    )


@pytest.mark.parametrize("name", WRITER_JOBS)
def test_job_fails_before_writing_when_source_column_is_missing(
    spark, make_source, name
):
    source = make_source()
    for table, column in {
        "commitments": "quantity",
        "order_lines": "plant",
        "material_weeks": "valid_from",
    }.items():
        file = f"{source}/{table}.parquet"
        pq.write_table(pq.read_table(file).drop_columns(column), file)
    with patch.object(
        DataFrameWriter, "parquet", side_effect=AssertionError
    ), pytest.raises(SchemaMismatchError):
        queries()[name](spark, source)


def test_publish_writes_nothing_when_source_column_is_missing(
    spark, make_source, tmp_path
):
    source = make_source()
    pq.write_table(pa.table({"customer": ["C1"]}), f"{source}/customer_master.parquet")
    with pytest.raises(SchemaMismatchError, match="customername"):
        publish_reports(spark, source, output=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_upsert_resumes_from_uncommitted_load(spark, messy, tmp_path):
    with crash_before_commit("part-2024"):
        commitments_upsert(spark, messy, output=str(tmp_path))
    assert_same_rows(
        commitments_upsert(spark, messy, output=str(tmp_path)),
        run_reference_sql(messy, "commitments_upsert"),
    )
    merged_labels = current_commitments(spark, str(tmp_path)).labels()
    assert [label[:4] for label in merged_labels] == ["2022", "2023", "2024", "2025"]


def test_upsert_distinguishes_loads_with_same_size_and_timestamp(
    spark, make_source, tmp_path
):
    for guid in "ABA":
        stored_df = commitments_upsert(
            spark, make_source(commitments=[commitment(guid)]), output=str(tmp_path)
        )
    assert sorted(row.order_guid for row in stored_df.collect()) == ["A", "B"]
    assert len(current_commitments(spark, str(tmp_path)).labels()) == 2


def test_upsert_accepts_overlapping_loads_in_any_order(spark, messy, tmp_path):
    table = current_commitments(spark, str(tmp_path))
    source_df = Warehouse(spark, messy).table("commitments")
    for load_id, buckets in enumerate([[2], [0, 2], [1]]):
        upsert_commitments(
            table,
            source_df.filter(F.pmod(F.hash(*source_df.columns), 3).isin(buckets)),
            str(load_id),
        )
    assert_same_rows(table.read(), run_reference_sql(messy, "commitments_upsert"))


def test_quarantine_and_clean_tables_contain_each_commitment_once(
    spark, messy, tmp_path
):
    commitment_quarantine(spark, messy, output=str(tmp_path))
    clean_df, quarantined_df = (
        StoredTable(spark, f"{tmp_path}/{kind}_commitments").read()
        for kind in ("clean", "quarantined")
    )
    assert_same_rows(
        clean_df.union(quarantined_df.drop("defects")),
        Warehouse(spark, messy).table("commitments"),
    )


def test_order_lines_load_is_idempotent_and_partitioned_by_fiscal_year(
    spark, messy, tmp_path
):
    for _ in range(2):
        order_lines_load(spark, messy, output=str(tmp_path))
    loaded_df, quarantined_df = (
        StoredTable(spark, f"{tmp_path}/{prefix}order_lines").read()
        for prefix in ("", "quarantined_")
    )
    assert_same_rows(
        loaded_df.union(quarantined_df.drop("outcome")),
        Warehouse(spark, messy).table("order_lines"),
    )
    assert all("/fiscyear=" in file for file in loaded_df.inputFiles())


def test_price_history_is_independent_of_snapshot_batching(spark, messy, tmp_path):
    history = price_history(spark, str(tmp_path))
    for week_count in [0, 1, 2, 2, 3, 7, 8, len(WEEKS), 5]:
        merge_snapshots(history, Warehouse(spark, messy), WEEKS[:week_count])
    assert_same_rows(history.read(), run_reference_sql(messy, "price_history_merge"))


def test_late_snapshots_produce_same_price_history(spark, messy, tmp_path):
    history = price_history(spark, str(tmp_path))
    for weeks in (WEEKS[1:9:2], WEEKS[4:5], WEEKS[9:10], WEEKS[:9], WEEKS):
        merge_snapshots(history, Warehouse(spark, messy), weeks)
    assert_same_rows(history.read(), run_reference_sql(messy, "price_history_merge"))


def test_late_snapshot_splits_version_when_original_snapshots_are_unavailable(
    spark, make_source, tmp_path
):
    surrounding_snapshots = [
        price("M", 2, week_of=week) for week in ("2025-06-16", "2025-06-30")
    ]
    for rows in (surrounding_snapshots, [price("M", 3, week_of="2025-06-23")]):
        history_df = price_history_merge(
            spark, make_source(material_weeks=rows), output=str(tmp_path)
        )
    assert sorted(history_df.select("version_no", "standard_price").collect()) == [
        (1, 2),
        (2, 3),
        (3, 2),
    ]


def test_refresh_recovers_from_crash_without_double_counting(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.01"
    output = str(tmp_path)
    with crash_before_commit("revision-2"):
        attribution_refresh(spark, source, output=output)
    assert_same_rows(
        attribution_refresh(spark, source, output=output),
        run_reference_sql(source, "attribution_refresh"),
    )
    assert {
        row["change_type"]
        for row in collect_rows(attribution_refresh(spark, source, output=output))
    } == {"UNCHANGED"}
    assert_same_rows(
        WindowStore(spark, output).read(),
        run_reference_sql(source, "commitment_windows"),
    )
    expected = {
        get_values(row, "order_guid", "change_type")
        for row in collect_rows(run_reference_sql(source, "attribution_refresh"))
    }
    logged_changes = (
        WindowStore(spark, output)
        .changes()
        .select("order_guid", "change_type")
        .collect()
    )
    assert sorted(logged_changes) == sorted(
        change for change in expected if change[1] != "UNCHANGED"
    )


@pytest.mark.parametrize("stored_on", [date(2025, 2, 14), date(2024, 12, 31)])
def test_refresh_advances_to_new_reporting_date(spark, sample, tmp_path, stored_on):
    store = WindowStore(spark, str(tmp_path))
    store.build(Warehouse(spark, sample, Scope(stored_on)), loaded_before=stored_on)
    store.refresh(Warehouse(spark, sample))
    assert_same_rows(store.read(), run_reference_sql(sample, "commitment_windows"))


def test_refresh_succeeds_after_superseded_folders_are_deleted(
    spark, make_source, tmp_path
):
    warehouse = Warehouse(
        spark, make_source(commitments=[commitment("M")], order_lines=[line("M", 5)])
    )
    store = WindowStore(spark, str(tmp_path))
    for _ in range(3):
        store.build(warehouse, loaded_before=date(2024, 1, 1))
    for folder in StoredTable(spark, f"{tmp_path}/commitment_windows").superseded():
        shutil.rmtree(folder.removeprefix("file:"))
    store.refresh(warehouse)
    assert store.read().first().sold_qty == 5


def test_error_register_skips_completed_runs_and_rejects_older_dates(
    spark, messy, tmp_path
):
    with crash_before_commit("2025-06-30"):
        error_register_merge(spark, messy, output=str(tmp_path))
    assert_same_rows(
        error_register_merge(spark, messy, output=str(tmp_path)),
        run_reference_sql(messy, "error_register_merge"),
    )
    with pytest.raises(ValueError, match="later than 2025-01-15"):
        update_error_register(
            error_register(spark, str(tmp_path)),
            Warehouse(spark, messy),
            date(2025, 1, 15),
        )


def test_backfill_stores_point_in_time_report_for_each_quarter(spark, messy, tmp_path):
    with crash_before_commit("2025-03-31"):
        report_history_backfill(spark, messy, output=str(tmp_path))
    totals = collect_rows(report_history_backfill(spark, messy, output=str(tmp_path)))
    history = get_report_history_table(spark, str(tmp_path))
    assert history.labels() == [str(quarter_end) for quarter_end in QUARTER_ENDS]

    backfill(history, Warehouse(spark, messy), QUARTER_ENDS[:1], rebuild=True)
    expected = pa.concat_tables(
        expected_report_as_of(messy, quarter_end) for quarter_end in QUARTER_ENDS
    )
    assert_same_rows(history.read(), expected)

    groups = defaultdict(list)
    for row in collect_rows(expected):
        groups[
            row["report_date"],
            row["sale_level_flag"],
            row["performance_rank"] or "UNRANKED",
        ].append(row)
    assert len(totals) == len(groups)
    for total in totals:
        rows = groups[
            get_values(total, "report_date", "sale_level_flag", "performance_rank")
        ]
        assert get_values(total, "row_count", "commitment_count") == (
            len(rows),
            len({row["order_guid"] for row in rows}),
        )
        for column in ("actual_sold_qty", "mi_cost", "cogs"):
            assert total[column] == sum(row[column] or 0 for row in rows)


def test_rank_transitions(spark, messy):
    previous, current = ranks_by_quarter = defaultdict(set), defaultdict(set)
    for ranks, quarter_end in zip(ranks_by_quarter, QUARTER_ENDS[1:]):
        for row in collect_rows(expected_report_as_of(messy, quarter_end)):
            ranks[row["order_guid"]].add(row["performance_rank"] or "UNRANKED")
    transitions = Counter()
    for guid in {*previous, *current}:
        transitions.update(
            product(previous[guid] or ["ABSENT"], current[guid] or ["ABSENT"])
        )
    from_rank_totals = Counter(from_rank for from_rank, _ in transitions.elements())
    assert sorted(rank_transitions(spark, messy).collect()) == [
        (*transition, count, count / from_rank_totals[transition[0]])
        for transition, count in sorted(transitions.items())
    ]


def test_cost_bridge(spark, messy):
    opening, closing = snapshots = defaultdict(lambda: [0, 0]), defaultdict(
        lambda: [0, 0]
    )
    for snapshot, quarter_end in zip(snapshots, QUARTER_ENDS[1:]):
        for row in collect_rows(expected_report_as_of(messy, quarter_end)):
            if row["mi_cost"] is not None:
                totals = snapshot[get_values(row, "plant", "order_guid", "material")]
                totals[:] = totals[0] + row["mi_qty"], totals[1] + row["mi_cost"]
    expected = defaultdict(Counter)
    for key in {*opening, *closing}:
        (old_qty, old_cost), (new_qty, new_cost) = opening.get(
            key, (0, 0)
        ), closing.get(key, (0, 0))
        components = {"added_cost": new_cost, "dropped_cost": old_cost}
        if key in opening and key in closing:
            qty_effect = (
                old_cost * (new_qty - old_qty) / old_qty
                if old_qty
                else new_cost - old_cost
            ).quantize(CENT, ROUND_HALF_UP)
            components = {
                "quantity_effect": qty_effect,
                "price_effect": new_cost - old_cost - qty_effect,
            }
        expected[key[0]].update(
            components, opening_cost=old_cost, closing_cost=new_cost
        )
    assert {
        row.pop("plant"): Counter(row)
        for row in collect_rows(report_cost_bridge(spark, messy))
    } == expected


def test_catalog_profiles_only_latest_publication(spark, sample, make_source):
    profile = {
        get_values(row, "report_name", "column_position"): row
        for row in collect_rows(report_catalog(spark, sample))
    }
    for name in (REPORT, ERROR_REPORT):
        for position, (column, values) in enumerate(
            run_reference_sql(sample, name).to_pydict().items(), 1
        ):
            row = profile.pop((name, position))
            assert get_values(row, "column_name", "report_date", "row_count") == (
                column,
                date(2025, 6, 30),
                len(values),
            )
            assert get_values(row, "null_count", "distinct_count") == (
                values.count(None),
                len(set(values) - {None}),
            )
    assert not profile
    assert (
        report_catalog(spark, make_source())
        .select("report_date", "row_count")
        .collect()
        == [(None, 0)] * 78
    )


def test_digests_deduplicate_commitments_and_overwrite_previous_run(
    spark, make_source, tmp_path
):
    # These email addresses are fictitious.
    addresses = {"ann": " Team@staff.invalid", "bob": "team@STAFF.invalid"}
    employees = [
        {"username": name, "work_email": address} for name, address in addresses.items()
    ]
    for quantities in ({"gone": 9}, {"b": 1, "c": 5, "a": 1}):
        rows = [
            commitment(guid, quantity=qty, fixed_demand_indicator="Active")
            for guid, qty in quantities.items()
        ]
        source = make_source(
            commitments=rows,
            material_weeks=list(map(price, quantities)) * 2,
            employees=employees,
        )
        digests_df = recipient_digests(spark, source, output=str(tmp_path))
    assert digests_df.collect() == [
        ("team@staff.invalid", ["ANALYST", "REQUESTOR"], 3, 3, 3, 14, ["c", "a", "b"])
    ]
    assert digest_entries(spark, str(tmp_path), "TEAM@staff.invalid").count() == 3
