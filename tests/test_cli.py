"""Tests for the command-line interface."""

from datetime import date

from earmark.catalog import queries
from earmark.cli import main
from earmark.sources.tables import StoredTable
from tests.support.tables import commitment, line, write_rows


def test_list_describes_every_query(capsys):
    main(["list"])
    entries = [text.split(maxsplit=1) for text in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(queries())


def test_run_writes_result_for_as_of_date(spark, make_source, tmp_path):
    source = make_source(
        order_lines=[line("M", 1, "2023-03-01"), line("M", 2, "2024-03-01")]
    )
    main(
        [
            "run",
            "trailing_demand",
            "--source",
            source,
            "--as-of",
            "2024-12-31",
            "--output",
            str(tmp_path),
        ]
    )
    assert StoredTable(
        spark, f"{tmp_path}/results/trailing_demand"
    ).read().collect() == [("M", 2, 1)]


def test_publish_prints_control_totals(spark, make_source, tmp_path, capsys):
    source = make_source(commitments=[commitment("M", account_number=None)])
    main(
        [
            "publish",
            "--source",
            source,
            "--as-of",
            "2025-01-31",
            "--output",
            str(tmp_path),
        ]
    )
    assert "MISSING ACCOUNT NUMBER| 2025-01-31" in capsys.readouterr().out
    assert spark.newSession().table(
        "commitment_error_report"
    ).first().report_date == date(2025, 1, 31)


def test_report_date_defaults_to_today(spark, make_source, tmp_path):
    start_date = date.today()
    source = make_source(
        commitments=[
            commitment("M", account_number=None, date_from=f"{start_date:%Y%m%d}")
        ]
    )
    main(
        [
            "run",
            "commitment_error_report",
            "--source",
            source,
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        start_date
        <= spark.table("commitment_error_report").first().report_date
        <= date.today()
    )


def test_stream_processes_available_landing_files(spark, make_source, tmp_path, capsys):
    write_rows(tmp_path / "order_lines" / "1.parquet", "order_lines", [line("M", 7)])
    path_args = [
        "--source",
        make_source(),
        "--landing",
        str(tmp_path),
        "--output",
        str(tmp_path),
    ]
    main(["stream", "daily_plant_sales", "--as-of", "2025-06-30", *path_args])
    assert "7.000" in capsys.readouterr().out
