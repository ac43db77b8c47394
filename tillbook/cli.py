"""Command-line interface. Schedulers can rely on exit code 0 meaning all outputs were written."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillbook.operators.edits import apply_edits, get_latest_edits
from tillbook.plans import ingest
from tillbook.plans.chain import publish_chain
from tillbook.plans.publish import IncompleteRunError, publish_reports
from tillbook.plans.worksheets import publish_worksheets
from tillbook.queries.index import all_queries
from tillbook.session import get_session
from tillbook.settings import Settings
from tillbook.sources.exports import read_export_files
from tillbook.sources.keyed_table import NUM_BUCKETS
from tillbook.sources.raw import InputError, read_raw
from tillbook.sources.sinks import write_report
from tillbook.sources.tables import TABLE_SCHEMAS
from tillbook.sources.worksheets import load_worksheets, read_json_grids
from tillbook.streaming.edited_products import EditedProductTotals
from tillbook.streaming.landing import CleanSales, DistinctLines
from tillbook.streaming.live_table import read_file_stream
from tillbook.streaming.reports import (
    BillLevel,
    BrandDayNight,
    HourlySales,
    TopConsumers,
)
from tillbook.streaming.visits import CustomerVisits

log = logging.getLogger("tillbook")

EXIT_REPORT_FAILED = 1
EXIT_INVALID_INPUT = 2

# Spark error conditions caused by invalid arguments.
_INPUT_ERROR_CONDITIONS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "INVALID_DATETIME_PATTERN",
)

STREAMING_TABLES = {
    "clean-sales": CleanSales,
    "distinct-lines": DistinctLines,
    "brand-day-night": BrandDayNight,
    "bill-level": BillLevel,
    "top-consumers": TopConsumers,
    "hourly-sales": HourlySales,
    "customer-visits": CustomerVisits,
    "edited-products": EditedProductTotals,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return arguments.run(arguments) or 0
    except IncompleteRunError as error:
        log.error("%s", error)
        return EXIT_REPORT_FAILED
    except InputError as error:
        log.error("%s", error)
        return EXIT_INVALID_INPUT
    except PySparkException as error:
        if not (error.getCondition() or "").startswith(_INPUT_ERROR_CONDITIONS):
            raise
        log.error("%s", str(error).splitlines()[0])
        return EXIT_INVALID_INPUT


def _publish(arguments: argparse.Namespace) -> None:
    settings = _settings(arguments)
    raw = _load_sales_sheet(arguments)
    writer = partial(write_report, file_format=arguments.output_format)
    publish_reports(
        raw, arguments.output, settings, arguments.run_at, writer, arguments.input
    )


def _publish_chain(arguments: argparse.Namespace) -> None:
    settings = _settings(arguments, cashier=None)
    raw = _load_sales_sheet(arguments)
    publish_chain(
        raw,
        _read_validated_table(arguments.cashiers, "cashiers"),
        arguments.output,
        settings,
    )


def _publish_worksheets(arguments: argparse.Namespace) -> None:
    settings = _settings(arguments)
    if arguments.input_format == "json":
        worksheet_rows = read_json_grids(get_session(), arguments.input)
    else:
        worksheet_rows = _read_validated_table(arguments.input, "worksheet_rows")
    publish_worksheets(load_worksheets(worksheet_rows), arguments.output, settings)


def _ingest_exports(arguments: argparse.Namespace) -> None:
    ingest.ingest_exports(
        read_export_files(get_session(), arguments.input), arguments.output
    )


def _run_stream(arguments: argparse.Namespace) -> None:
    spark = get_session()
    job_class = STREAMING_TABLES[arguments.table]
    job = job_class(spark, arguments.output, _settings(arguments), arguments.buckets)
    if isinstance(job, EditedProductTotals):
        if not arguments.sheet:
            raise InputError(
                "edited-products needs --sheet, the sheet that the edits apply to"
            )
        job.load(read_raw(spark, arguments.sheet, "parquet"))
    input_stream = read_file_stream(
        spark, arguments.input, job.source, arguments.max_files
    )
    if arguments.every:
        job.start(input_stream, processingTime=arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(input_stream)
    if arguments.export:
        row_count = write_report(
            job.read(), arguments.export, arguments.table, arguments.output_format
        )
        log.info("Exported %d rows as %s", row_count, arguments.table)


def _run_query(arguments: argparse.Namespace) -> None:
    result = all_queries()[arguments.name](get_session(), arguments.data)
    if arguments.output:
        row_count = write_report(
            result, arguments.output, arguments.name, arguments.output_format
        )
        log.info("Stored %d rows as %s", row_count, arguments.name)
    else:
        result.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query_fn in all_queries().items():
        print(f"{name:30}{query_fn.__doc__.splitlines()[0]}")


def _load_sales_sheet(arguments: argparse.Namespace) -> DataFrame:
    raw = read_raw(
        get_session(), arguments.input, arguments.input_format, arguments.multiline
    )
    if not arguments.edits:
        return raw
    if "row_id" not in raw.columns:
        raise InputError("edits need a row_id column in the sales sheet")
    return apply_edits(
        raw, get_latest_edits(_read_validated_table(arguments.edits, "line_edits"))
    )


def _read_validated_table(path: str, name: str) -> DataFrame:
    """Read a Parquet table and validate that it has every column in the schema for ``name``."""
    df = get_session().read.parquet(path)
    missing_columns = sorted(
        set(StructType.fromDDL(TABLE_SCHEMAS[name]).names) - set(df.columns)
    )
    if missing_columns:
        raise InputError(
            f"{path} lacks columns of {name}: {', '.join(missing_columns)}"
        )
    return df


def _settings(arguments: argparse.Namespace, **fixed: object) -> Settings:
    """Load the settings file, then apply command-line and ``fixed`` overrides in that order."""
    override_keys = ("cashier", "time_zone", "date_formats")
    cli_overrides = {
        name: value
        for name, value in vars(arguments).items()
        if name in override_keys and value
    }
    try:
        toml_text = (
            arguments.settings.read_text(encoding="utf-8") if arguments.settings else ""
        )
        return Settings.from_mapping(
            {**tomllib.loads(toml_text), **cli_overrides, **fixed}
        )
    except (OSError, TypeError, ValueError) as error:
        raise InputError(f"unusable settings: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    path_options = argparse.ArgumentParser(add_help=False)
    path_options.add_argument("--input", required=True, help="file or folder to read")
    path_options.add_argument(
        "--output", required=True, help="folder that receives the tables"
    )

    sheet_options = argparse.ArgumentParser(add_help=False, parents=[path_options])
    sheet_options.add_argument(
        "--input-format", default="parquet", help="parquet, csv, orc or json"
    )
    sheet_options.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        help="whether CSV cells hold line breaks; by default an extra pass finds out for each file",
    )
    sheet_options.add_argument(
        "--edits", help="Parquet table of later edits to apply to the sheet first"
    )

    settings_options = argparse.ArgumentParser(add_help=False)
    settings_options.add_argument(
        "--settings", type=Path, help="TOML file with the business rules"
    )
    settings_options.add_argument(
        "--time-zone", help=f"IANA zone; default: {Settings.time_zone}"
    )
    settings_options.add_argument(
        "--date-format",
        dest="date_formats",
        action="append",
        help="non-ISO pattern; repeatable",
    )
    cashier_options = argparse.ArgumentParser(
        add_help=False, parents=[settings_options]
    )
    cashier_options.add_argument(
        "--cashier", help="login whose lines are reported, unless in the settings"
    )

    format_options = argparse.ArgumentParser(add_help=False)
    format_options.add_argument(
        "--output-format", choices=["parquet", "csv"], default="parquet"
    )

    parser = argparse.ArgumentParser(
        "tillbook", description="Retail sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    publish_parser = subparsers.add_parser(
        "publish",
        parents=[sheet_options, cashier_options, format_options],
        help="do the daily run over one sales sheet",
    )
    publish_parser.add_argument(
        "--run-at", help="time to stamp on the manifest; default: now in UTC"
    )
    publish_parser.set_defaults(run=_publish)

    chain_parser = subparsers.add_parser(
        "publish-chain",
        parents=[sheet_options, settings_options],
        help="do the daily run for every cashier",
    )
    chain_parser.add_argument(
        "--cashiers", required=True, help="Parquet table of logins and their zones"
    )
    chain_parser.set_defaults(run=_publish_chain)

    worksheets_parser = subparsers.add_parser(
        "publish-worksheets",
        parents=[path_options, cashier_options],
        help="do the daily run over many cell grids",
    )
    worksheets_parser.add_argument(
        "--input-format", choices=["parquet", "json"], default="parquet"
    )
    worksheets_parser.set_defaults(run=_publish_worksheets)

    subparsers.add_parser(
        "ingest-exports",
        parents=[path_options],
        help="combine CSV files of differing layouts",
    ).set_defaults(run=_ingest_exports)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[path_options, cashier_options, format_options],
        help="keep a table current from an inbox",
    )
    stream_parser.add_argument("table", choices=STREAMING_TABLES)
    run_mode_group = stream_parser.add_mutually_exclusive_group()
    run_mode_group.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    run_mode_group.add_argument(
        "--export", help="after catching up, store a plain copy in this folder"
    )
    stream_parser.add_argument("--max-files", type=int, help="most files in one batch")
    stream_parser.add_argument(
        "--buckets", type=int, default=NUM_BUCKETS, help="never change it for a table"
    )
    stream_parser.add_argument(
        "--sheet", help="for edited-products: the sheet before any edit"
    )
    stream_parser.set_defaults(run=_run_stream)

    query_parser = subparsers.add_parser(
        "query", parents=[format_options], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    query_parser.add_argument(
        "--output", help="folder to store the result in, instead of showing it"
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser
