"""Test source reads, table storage and the CSV round trip."""

from os.path import basename
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from earmark import Warehouse
from earmark.plans.loads.commitments import load_commitment_extract
from earmark.plans.report.stock import network_availability
from earmark.sources.extracts import write_extract
from earmark.sources.files import HadoopFileSystem
from earmark.sources.schemas import SCHEMAS, SchemaMismatchError
from earmark.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    create_scratch_folder,
)
from earmark.sources.tables import MergedTable, StoredTable
from tests.support.crashes import crash_before_commit
from tests.support.results import assert_same_rows
from tests.support.tables import commitment


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_reads_sources_from_catalog(spark, messy):
    Warehouse(spark, messy).table("stock_balances").createOrReplaceGlobalTempView(
        "stock_balances"
    )
    assert_same_rows(
        network_availability(spark, "catalog:global_temp"),
        network_availability(spark, messy),
    )


def test_schema_check_reports_all_missing_columns_and_type_mismatches(
    spark, make_source
):
    source = make_source()
    pq.write_table(
        pa.table({"plant": [1], "geo_region": ["East"]}), f"{source}/plants.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="plants.plant is bigint, not string; plants.plant_type is missing",
    ):
        Warehouse(spark, source).check(*SCHEMAS)


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "test").startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_put_overwrites_one_label_and_replace_overwrites_whole_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    table.put(spark.range(0, 2), "a")
    table.put(spark.range(10, 12), "b")
    snapshot_df = table.read()
    table.put(spark.range(5, 6), "a")
    assert ids(table) == [5, 10, 11]
    table.replace(spark.range(7, 8))
    assert ids(table) == [7]
    assert snapshot_df.count() == 4
    assert [Path(folder).name[9:] for folder in table.superseded()] == [
        "part-a",
        "part-b",
        "part-a",
    ]


def test_uncommitted_write_is_invisible_and_does_not_block_retry(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1), "old")
    with crash_before_commit("new"):
        table.replace(spark.range(5), "new")
    assert ids(table) == [0] and not table.has("new")
    table.replace(spark.range(2), "new")
    assert ids(table) == [0, 1]


def test_empty_partitioned_table_preserves_columns(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(0).selectExpr("1 AS year", "id"), partition_by=["year"])
    assert table.read().columns == ["year", "id"] and ids(table) == []


def test_merges_are_idempotent_before_and_after_compaction(spark, tmp_path):
    table = MergedTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("id").sum("n").toDF("id", "n"),
        fold_after=2,
    )
    for size in [1, 2, 2, 3, 4, 1, 5]:
        table.merge(spark.range(size).selectExpr("id", "1L AS n"), f"load-{size}")
    assert sorted(table.read().collect()) == [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)]
    assert len(table.superseded()) == 3


def test_small_merges_never_rewrite_a_large_part(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), lambda df: df.groupBy("id").sum("n").toDF("id", "n")
    )
    table.merge(spark.range(200_000).selectExpr("id", "1L AS n"), "large")
    for i in range(40):
        table.merge(
            spark.range(i, i + 1, numPartitions=1).selectExpr("id", "1L AS n"),
            f"small-{i}",
        )
    assert len(table.superseded()) >= 24 and not any(
        "large" in folder for folder in map(basename, table.superseded())
    )
    assert table.read().groupBy().sum("n").first()[0] == 200_040
    assert sorted(table.read(keys=spark.range(39, 41)).collect()) == [(39, 2), (40, 1)]


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def build_doubled_ids():
        intermediate_dfs.append(materialize(spark.range(3), "step"))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert sorted(
        materialize_with_cleanup(spark, build_doubled_ids, "outcome").collect()
    ) == [(0,), (2,), (4,)]
    assert not HadoopFileSystem(spark).glob(intermediate_dfs[0].inputFiles()[0])


def test_only_scratch_folders_can_be_removed(spark, tmp_path):
    HadoopFileSystem(spark).remove_temporary_folder(str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("rows_per_file", [50, 10_000])
def test_extract_round_trip_is_lossless(spark, make_source, tmp_path, rows_per_file):
    # Synthetic strings that cover CSV quoting, escaping and encoding edge cases.
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\\N",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "'",
        "null",
        "007",
        "é",
        "😀",
    ]
    tokens += map(chr, [0x00, 0x1A, 0x85, 0x2028, 0xFEFF, 0xFFFF])
    rng = Random(8)
    texts = [
        None,
        "",
        "x" * 70_000,
        *tokens,
        *("".join(rng.choices(tokens, k=4)) for _ in range(400)),
    ]
    rows = [
        commitment(
            text or "",
            text,
            date_from=text,
            quantity="-999999999999999.999",
            loaded_at=timestamp,
        )
        for text in texts
        for timestamp in [
            rng.choice(["2024-11-03 05:30:00.000001", "2024-11-03 06:30:00.999999"])
        ]
    ]
    original_df = Warehouse(
        spark, make_source(commitments=[*rows, rows[0], {"order_guid": "bare"}])
    ).table("commitments")
    write_extract(original_df, f"{tmp_path}/extract", rows_per_file)
    assert_same_rows(
        load_commitment_extract(spark, f"{tmp_path}/extract", str(tmp_path)),
        original_df,
    )


@pytest.mark.parametrize(
    "damage",
    [("apo_product,apo_location", "apo_location,apo_product"), (",loaded_at", "")],
)
def test_extract_with_mismatched_header_is_rejected(spark, tmp_path, damage):
    (tmp_path / "extract.csv").write_text(
        ",".join(SCHEMAS["commitments"].names).replace(*damage) + "\n" + "," * 12
    )
    with pytest.raises(Exception, match="CSV header"):
        load_commitment_extract(spark, str(tmp_path / "extract.csv"), str(tmp_path))
    assert not StoredTable(spark, f"{tmp_path}/commitments").exists()
