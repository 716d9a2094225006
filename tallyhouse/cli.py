"""The command line. Each command exits with 0 if its job succeeded, and with 1 if a load or a check failed."""

from __future__ import annotations

import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.changes import diff_releases
from tallyhouse.catalog import ALL_TABLES
from tallyhouse.models.suite import CHECKS, run_suite
from tallyhouse.operators.cleaning import InvalidFilter
from tallyhouse.plans.build import BuildOptions, BuildReport, Mode, build_warehouse
from tallyhouse.plans.compaction import compact
from tallyhouse.plans.ingest import (
    LoadOptions,
    LoadReport,
    LoadStatus,
    ingest_csv,
    ingest_csv_to_database,
)
from tallyhouse.plans.nightly import load_and_build
from tallyhouse.plans.steps import MODELS
from tallyhouse.queries import get_all_queries
from tallyhouse.session import create_session
from tallyhouse.sources.csv_files import export_sales_csv
from tallyhouse.sources.database import Database, DatabaseTable, replace_tables
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.csv_ingest import ingest_csv_stream
from tallyhouse.streaming.inbox import arrival_stream, line_stream
from tallyhouse.streaming.monitoring import monitor_loads, track_upload_sessions
from tallyhouse.streaming.sales import (
    maintain_brands,
    maintain_fact,
    maintain_monthly_sales,
    maintain_warehouse,
)
from tallyhouse.tables import RAW

# Maps each streaming job name to its (source, job) functions.
_STREAMS = {
    "csv": (line_stream, ingest_csv_stream),
    "warehouse": (arrival_stream, maintain_warehouse),
    "fact": (arrival_stream, maintain_fact),
    "monthly": (arrival_stream, maintain_monthly_sales),
    "brands": (arrival_stream, maintain_brands),
    "quality": (arrival_stream, monitor_loads),
    "sessions": (arrival_stream, track_upload_sessions),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected subcommand and return its exit code."""
    args = _create_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        return 0 if args.command(create_session(), args) else 1
    except InvalidFilter as error:
        print(f"load: {error}", file=sys.stderr)
        return 1


def _run(spark: SparkSession, args: Namespace) -> bool:
    """Load CSV files, then build and check the models."""
    warehouse = Warehouse(spark, args.warehouse)
    report = load_and_build(
        warehouse,
        args.csv,
        args.load_date,
        _load_options_from_args(args),
        _build_options_from_args(args),
    )
    return _print_load_report(report.load) and (
        report.build is None or _print_build_report(report.build)
    )


def _ingest(spark: SparkSession, args: Namespace) -> bool:
    """Load CSV files into the raw table of a warehouse."""
    table = RAW.extended(args.table)
    return _print_load_report(
        ingest_csv(
            Warehouse(spark, args.warehouse),
            args.csv,
            _load_options_from_args(args),
            table,
        )
    )


def _ingest_database(spark: SparkSession, args: Namespace) -> bool:
    """Load CSV files into a database table. A PostgreSQL password is taken from PGPASSWORD."""
    target = DatabaseTable(spark, _database_from_args(args), args.table)
    return _print_load_report(
        ingest_csv_to_database(target, args.csv, _load_options_from_args(args))
    )


def _build(spark: SparkSession, args: Namespace) -> bool:
    """Build and check the models from the raw table, which may also be a Parquet folder or in a database."""
    warehouse = Warehouse(spark, args.warehouse)
    return _print_build_report(
        build_warehouse(
            warehouse,
            _read_source(warehouse, args),
            args.load_date,
            _build_options_from_args(args),
        )
    )


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the declared checks on the stored tables."""
    release = _open_existing_warehouse(spark, args).release()
    results = run_suite(
        spark, {table: release.read(table) for table in CHECKS if release.has(table)}
    ).collect()
    for result in results:
        print(
            f"{result.model}.{result.column_name}.{result.check_name}: {result.failures} failures"
        )
    return all(result.passed for result in results)


def _sql(spark: SparkSession, args: Namespace) -> bool:
    """Query the tables of one release with Spark SQL."""
    _open_existing_warehouse(spark, args).release(args.release).create_views(ALL_TABLES)
    return _output_result(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> bool:
    """Run one of the ready-made queries on a folder of Parquet tables."""
    return _output_result(get_all_queries()[args.name](spark, args.tables), args)


def _diff(spark: SparkSession, args: Namespace) -> bool:
    """List the rows that the raw table or a model has gained and lost since a release."""
    warehouse = _open_existing_warehouse(spark, args)
    (table,) = (table for table in CHECKS if table.name == args.name)
    return _output_result(
        diff_releases(warehouse.release(args.since), warehouse.release(), table), args
    )


def _publish_database(spark: SparkSession, args: Namespace) -> bool:
    """Copy the models of the latest release to a database, all in one transaction."""
    release = _open_existing_warehouse(spark, args).release()
    models = {table: release.read(table) for table in MODELS if release.has(table)}
    for table, row_count in replace_tables(
        spark, _database_from_args(args), models
    ).items():
        print(f"{table.name}: {row_count} rows")
    return True


def _compact(spark: SparkSession, args: Namespace) -> bool:
    """Merge the small files that appends leave, and cluster the raw, fact and monthly tables for lookups."""
    warehouse = _open_existing_warehouse(spark, args)
    for table in filter(warehouse.release().has, ALL_TABLES):
        compact(warehouse, table, args.months)
    return True


def _unused(spark: SparkSession, args: Namespace) -> bool:
    """List the folders that only old releases need. Nothing is removed."""
    for folder in _open_existing_warehouse(spark, args).unused_folders(
        args.keep_releases
    ):
        print(folder)
    return True


def _export(spark: SparkSession, args: Namespace) -> bool:
    """Write the raw table to a new folder of CSV files."""
    export_sales_csv(_open_existing_warehouse(spark, args).read(RAW), args.folder)
    return True


def _stream(spark: SparkSession, args: Namespace) -> bool:
    """Run a streaming job on the files that land in a folder."""
    source, job = _STREAMS[args.job]
    stream = source(spark, args.inbox, args.files_per_step)
    job(
        stream, Warehouse(spark, args.warehouse), interval=args.interval
    ).awaitTermination()
    return True


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.release_numbers():
        raise SystemExit(f"there is no warehouse at {args.warehouse}")
    return warehouse


def _read_source(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    if args.from_parquet:
        return warehouse.spark.read.schema(RAW.schema).parquet(args.from_parquet)
    if args.from_database:
        table = DatabaseTable(warehouse.spark, _database_from_args(args), args.table)
        if not table.exists():
            raise SystemExit(f"the database has no table {args.table}; load one first")
        return table.read()
    if not warehouse.release().has(RAW.extended(args.table)):
        raise SystemExit(f"{args.warehouse} has no table {args.table}; load one first")
    return None if args.table == RAW.name else warehouse.read(RAW.extended(args.table))


def _database_from_args(args: Namespace) -> Database:
    if args.jdbc_url:
        return Database(args.jdbc_url)
    return Database.postgres(
        args.host, args.port, args.database, args.user, os.environ.get("PGPASSWORD", "")
    )


def _output_result(result: DataFrame, args: Namespace) -> bool:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return True


def _print_load_report(report: LoadReport) -> bool:
    print(f"load: {report.status}, {report.rows_loaded} rows")
    return report.loaded or report.status == LoadStatus.EMPTY


def _print_build_report(report: BuildReport) -> bool:
    for table, result in report.results.items():
        print(
            f"{table.name}: {result.status}"
            + ("" if result.row_count is None else f", {result.row_count} rows")
        )
    return report.complete


def _load_options_from_args(args: Namespace) -> LoadOptions:
    return LoadOptions(
        replace=args.replace,
        filter_column=args.filter_column,
        filter_value=args.filter_value,
        drop_copies=not args.refuse_copies,
        refuse_malformed=args.refuse_malformed,
        multi_line=args.multi_line,
    )


def _build_options_from_args(args: Namespace) -> BuildOptions:
    return BuildOptions(
        mode=args.mode,
        gate=not args.no_gate,
        warn_only=frozenset(args.warn_only),
        lookback_days=args.lookback_days,
        since_last_build=args.since_last_build,
        all_or_nothing=args.all_or_nothing,
    )


def _add_warehouse_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="root folder of the tables")


def _add_table_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--table", default=RAW.name, help="name of the raw table")


def _add_load_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--csv", required=True, help="a CSV file, or a folder of them")
    parser.add_argument(
        "--replace",
        action="store_true",
        help="replace the raw table instead of appending to it",
    )
    parser.add_argument(
        "--filter-column",
        help="load only rows with the filter value in this column, such as Date",
    )
    parser.add_argument("--filter-value")
    parser.add_argument(
        "--refuse-copies", action="store_true", help="let equal rows break the key"
    )
    parser.add_argument(
        "--refuse-malformed",
        action="store_true",
        help="load nothing if a line is rejected",
    )
    parser.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in quoted fields"
    )


def _add_build_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.FULL)
    parser.add_argument(
        "--load-date",
        type=date.fromisoformat,
        default=date.today(),
        help="start of new members",
    )
    parser.add_argument(
        "--from-first-sale",
        dest="load_date",
        action="store_const",
        help="start new members on their first sale",
    )
    parser.add_argument(
        "--lookback-days",
        type=int,
        default=0,
        help="days that an incremental run reads again",
    )
    parser.add_argument(
        "--since-last-build",
        action="store_true",
        help="take all new raw rows, whatever their dates",
    )
    parser.add_argument(
        "--no-gate", action="store_true", help="let all failed checks only warn"
    )
    parser.add_argument(
        "--warn-only", nargs="+", default=[], metavar="MODEL.COLUMN.CHECK"
    )
    parser.add_argument(
        "--all-or-nothing", action="store_true", help="publish no model if one fails"
    )


def _add_database_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-url", help="any JDBC database, instead of the PostgreSQL arguments"
    )
    parser.add_argument("--host", default="localhost")
    parser.add_argument("--port", type=int, default=5432)
    parser.add_argument("--database", default="sales")
    parser.add_argument("--user", default="sales")


def _add_result_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )


def _create_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *argument_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_arguments in argument_groups:
            add_arguments(subparser)
        return subparser

    add_command(
        "run", _run, _add_warehouse_arguments, _add_load_arguments, _add_build_arguments
    )
    add_command(
        "ingest",
        _ingest,
        _add_warehouse_arguments,
        _add_load_arguments,
        _add_table_arguments,
    )
    add_command(
        "ingest-database",
        _ingest_database,
        _add_load_arguments,
        _add_table_arguments,
        _add_database_arguments,
    )

    build_parser = add_command(
        "build",
        _build,
        _add_warehouse_arguments,
        _add_build_arguments,
        _add_table_arguments,
        _add_database_arguments,
    )
    source_group = build_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--from-parquet", metavar="FOLDER", help="read typed raw sales from this folder"
    )
    source_group.add_argument(
        "--from-database",
        action="store_true",
        help="read the raw table from the database",
    )

    add_command("check", _check, _add_warehouse_arguments)
    add_command(
        "publish-database",
        _publish_database,
        _add_warehouse_arguments,
        _add_database_arguments,
    )

    sql_parser = add_command(
        "sql", _sql, _add_warehouse_arguments, _add_result_arguments
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--release",
        type=int,
        help="number of the release to read, by default the latest",
    )

    query_parser = add_command("query", _query, _add_result_arguments)
    query_parser.add_argument("name", choices=sorted(get_all_queries()), metavar="NAME")
    query_parser.add_argument(
        "--tables", required=True, metavar="FOLDER", help="folder of the input tables"
    )

    diff_parser = add_command(
        "diff", _diff, _add_warehouse_arguments, _add_result_arguments
    )
    diff_parser.add_argument("name", choices=[table.name for table in CHECKS])
    diff_parser.add_argument("--since", type=int, required=True, metavar="RELEASE")

    add_command("compact", _compact, _add_warehouse_arguments).add_argument(
        "--months", type=int, nargs="+", metavar="YYYYMM"
    )
    add_command("unused", _unused, _add_warehouse_arguments).add_argument(
        "--keep-releases", type=int, default=1
    )
    add_command("export", _export, _add_warehouse_arguments).add_argument(
        "--folder", required=True
    )

    stream_parser = add_command("stream", _stream, _add_warehouse_arguments)
    stream_parser.add_argument("job", choices=list(_STREAMS))
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which the files land"
    )
    stream_parser.add_argument("--files-per-step", type=int)
    stream_parser.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "5 minutes"',
    )
    return parser
