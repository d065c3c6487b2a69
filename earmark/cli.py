"""Command-line interface. Run ``python -m earmark <command>`` or pass ``earmark/__main__.py`` to ``spark-submit``."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earmark import catalog
from earmark.plans.loads.commitments import load_commitment_extract
from earmark.plans.report.publish import publish_reports
from earmark.scope import Scope
from earmark.session import build_session
from earmark.sources.tables import StoredTable
from earmark.sources.warehouse import Warehouse
from earmark.streaming.live import LIVE_JOBS, process_new_files


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:32}{catalog.get_doc_summary(query)}")
        return
    spark = SparkSession.getActiveSession() or build_session(
        f"earmark {arguments.command}"
    )
    arguments.handler(spark, arguments).show(truncate=40)


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return publish_reports(
        spark, arguments.source, Scope(arguments.as_of), arguments.output
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    query = catalog.queries()[arguments.query]
    query_kwargs = (
        {"output": arguments.output} if "output" in catalog.parameters(query) else {}
    )
    result_table = StoredTable(spark, f"{arguments.output}/results/{arguments.query}")
    result_table.replace(
        query(spark, arguments.source, Scope(arguments.as_of), **query_kwargs),
        str(arguments.as_of),
    )
    return result_table.read()


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, arguments.source, Scope(arguments.as_of))
    return process_new_files(
        arguments.job, warehouse, arguments.landing, arguments.output
    )


def _load_extract(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return load_commitment_extract(spark, arguments.extract, arguments.output)


def _build_parser() -> argparse.ArgumentParser:
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", required=True, help="folder for stored tables"
    )
    input_options = argparse.ArgumentParser(add_help=False)
    input_options.add_argument(
        "--source",
        required=True,
        help="folder of <table>.parquet, or catalog:<namespace>",
    )
    input_options.add_argument(
        "--as-of",
        default=date.today(),
        type=date.fromisoformat,
        help="YYYY-MM-DD; today by default",
    )

    parser = argparse.ArgumentParser(
        prog="earmark", description="Stock commitments against the sales that followed."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")
    subparsers.add_parser(
        "publish", parents=[input_options, output_options], help="publish both reports"
    ).set_defaults(handler=_publish)

    run_parser = subparsers.add_parser(
        "run",
        parents=[input_options, output_options],
        help="run one query and store its result",
    )
    run_parser.add_argument("query", choices=catalog.queries(), metavar="query")
    run_parser.set_defaults(handler=_run)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[input_options, output_options],
        help="process the files that have landed",
    )
    stream_parser.add_argument("job", choices=LIVE_JOBS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of Parquet files per table",
    )
    stream_parser.set_defaults(handler=_stream)

    load_parser = subparsers.add_parser(
        "load-extract", parents=[output_options], help="load commitments from CSV files"
    )
    load_parser.add_argument("--extract", required=True, help="folder of CSV files")
    load_parser.set_defaults(handler=_load_extract)
    return parser
