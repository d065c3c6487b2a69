"""Test the shuffle and storage costs of the commitment and error reports."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earmark import Warehouse
from earmark.operators.joins import lookup_join
from earmark.plans.report.enrichment import attributed_sales
from earmark.plans.report.errors import (
    DISCONTINUED_EARLY,
    INVALID_ACCOUNT,
    MISSING_ACCOUNT,
    build_error_report,
)
from earmark.scope import DEFAULT_SCOPE
from earmark.sources.publications import PublicationStore
from tests.support.results import assert_same_rows, run_reference_sql
from tests.support.tables import commitment, line, price
from tests.support.usage import collect_stage_metrics

COMMITMENT_COUNT = 300
NOTE_BYTES = 2048


def make_incompressible_note(seed: int) -> str:
    """Build a synthetic note from hash digests so that it compresses poorly."""
    return (
        "".join(
            sha256(f"{seed}/{chunk}".encode()).hexdigest()
            for chunk in range(NOTE_BYTES // 64)
        )
        + "_120_12_bob"
    )


@pytest.fixture(scope="module")
def wordy(make_source):
    valid_rows = [
        commitment(f"M{i}", make_incompressible_note(i))
        for i in range(COMMITMENT_COUNT)
    ]
    invalid_rows = [
        commitment("none", account_number=None),
        commitment("unknown", account_number="C2"),
        commitment("gone"),
    ]
    return make_source(
        commitments=[*valid_rows, valid_rows[0], *invalid_rows, *invalid_rows],
        order_lines=[line("M0", 3), line("M1", 3)],
        customer_accounts=[{"customer": "C1", "salesorg": DEFAULT_SCOPE.customer_org}],
        customer_master=[{"customer": "C1", "customername": "One"}],
        material_weeks=[price("gone", dchain_sales_status="DV")],
    )


def bytes_shuffled(spark, job) -> int:
    return sum(stage.bytes_shuffled for stage in collect_stage_metrics(spark, job))


def test_error_report_does_not_shuffle_valid_commitments(cluster_like, wordy):
    errors_df = build_error_report(Warehouse(cluster_like, wordy))
    assert (
        bytes_shuffled(cluster_like, errors_df.collect)
        < COMMITMENT_COUNT * NOTE_BYTES / 10
    )
    assert sorted((row.order_guid, row.error) for row in errors_df.collect()) == [
        ("gone", DISCONTINUED_EARLY),
        ("none", MISSING_ACCOUNT),
        ("unknown", INVALID_ACCOUNT),
    ]


def test_duplicates_are_counted_without_shuffling_unique_commitments(
    cluster_like, wordy
):
    result_dfs = []
    shuffle_bytes = bytes_shuffled(
        cluster_like, lambda: result_dfs.append(attributed_sales(cluster_like, wordy))
    )
    assert shuffle_bytes < 1.5 * COMMITMENT_COUNT * NOTE_BYTES
    sales = result_dfs[0].select("order_guid", "actual_sold_qty").collect()
    assert sorted(row.order_guid for row in sales) == sorted(
        ["gone", "unknown", *(f"M{n}" for n in range(COMMITMENT_COUNT))]
    )
    assert sorted(row for row in sales if row.actual_sold_qty) == [("M0", 6), ("M1", 3)]


def test_unmatched_lines_are_not_shuffled_just_above_broadcast_limit(
    cluster_like, make_source, monkeypatch
):
    monkeypatch.setattr("earmark.operators.ranges.MAX_BROADCAST_REACH", 2)
    monkeypatch.setattr("earmark.operators.range_totals.MAX_BROADCAST_RANGES", 2)
    sales = [
        line(material, 2, day)
        for material in ("A", "P", "T", None)
        for day in ("2023-06-01", "2024-03-01", None)
    ]
    plant_commitment = commitment("P", reason_code=DEFAULT_SCOPE.plant_reasons[0])
    source = make_source(
        commitments=[
            commitment("A"),
            plant_commitment,
            commitment("T", account_number="C2"),
        ],
        customer_accounts=[
            {"customer": "C2", "salesorg": DEFAULT_SCOPE.customer_org, "zzna_cd": "G"}
        ],
        order_lines=[*sales, line("T", 5, zzna_cd="G"), *[line("other", 1)] * 1000],
    )
    attributed_df = attributed_sales(cluster_like, source)
    assert (
        sum(
            stage.rows_shuffled
            for stage in collect_stage_metrics(cluster_like, attributed_df.collect)
        )
        < 100
    )
    assert {row.order_guid: row.actual_sold_qty for row in attributed_df.collect()} == {
        "A": 2,
        "P": 2,
        "T": 5,
    }
    assert_same_rows(attributed_df, run_reference_sql(source, "attributed_sales"))


def test_lookup_join_shuffles_less_than_join_on_full_hash(cluster_like):
    input_df = cluster_like.range(50_000).select(F.hash("id").alias("key"))
    lookup_df = cluster_like.range(10).select(F.hash("id").alias("key"))
    hashed_input_df, hashed_lookup_df = (
        df.withColumn("hash", F.xxhash64("key")) for df in (input_df, lookup_df)
    )
    full_hash_bytes = bytes_shuffled(
        cluster_like, hashed_input_df.join(hashed_lookup_df, ["hash", "key"]).collect
    )
    assert (
        bytes_shuffled(
            cluster_like, lookup_join(input_df, lookup_df, "key", "inner").collect
        )
        < 0.9 * full_hash_bytes
    )


def test_publications_use_zstd_compression(spark, tmp_path):
    PublicationStore(spark, str(tmp_path)).publish(
        {"numbers": spark.range(100).coalesce(1)}
    )
    (parquet_file,) = tmp_path.glob("versions/numbers/*/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
