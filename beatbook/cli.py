"""Command-line interface: ``python -m beatbook --help``."""

import argparse
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from beatbook.operators.zones import filter_zone_incidents
from beatbook.plans.catalog import QUERIES
from beatbook.schema import EXPORT_COLUMNS, INCIDENT_COLUMNS
from beatbook.session import build_session
from beatbook.sources.exports import MissingFieldError, naming_header_faults
from beatbook.sources.views import run_sql, run_sql_on_export
from beatbook.streaming.intake import build_export_ingest_job
from beatbook.warehouse.deliveries import IncrementalFileLoader
from beatbook.warehouse.ingest import read_incident_table, ingest
from beatbook.warehouse.study import run_study
from beatbook.warehouse.validation import ingest_validated


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:27} {query.summary}")
        return
    try:
        options.handler(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (AnalysisException, FileNotFoundError, MissingFieldError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_study(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the seven result tables of the study from a CSV export."""
    for topic, df in run_study(spark, *_get_load_arguments(options)).items():
        print(f"{topic}: {df.count()} rows")


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace a year-partitioned table with the records of a CSV export."""
    print(f"{ingest(spark, *_get_load_arguments(options)).count()} records")


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a CSV export with checks, putting unusable records into a quarantine."""
    result = ingest_validated(spark, *_get_load_arguments(options, EXPORT_COLUMNS))
    print(
        f"{result.accepted.count()} accepted, {result.quarantine.count()} in quarantine"
    )


def _run_load_new(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the export files that haven't been loaded yet to a table."""
    print(
        f"{IncrementalFileLoader(spark, *_get_load_arguments(options, EXPORT_COLUMNS)).run()} new files"
    )


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep adding the export files that arrive in a folder to a table, until interrupted."""
    job = build_export_ingest_job(spark, *_get_load_arguments(options))
    with naming_header_faults():
        if options.once:
            job.catch_up()
            print(f"{job.read().count()} records")
        else:
            job.start().awaitTermination()


def _get_load_arguments(
    options: argparse.Namespace, defaults: Mapping[str, str] = INCIDENT_COLUMNS
) -> tuple[str, str, Mapping[str, str]]:
    return (
        options.export,
        options.destination,
        _resolve_column_mapping(options, defaults),
    )


def _resolve_column_mapping(
    options: argparse.Namespace, defaults: Mapping[str, str]
) -> Mapping[str, str]:
    """Apply ``--column`` overrides to the default mapping, preserving column order."""
    overrides = {field.lower(): name for field, name in options.column}
    fields = [
        *options.column,
        *(pair for pair in defaults.items() if pair[0].lower() not in overrides),
    ]
    column_order = [*defaults.values(), *overrides.values()]
    return dict(sorted(fields, key=lambda pair: column_order.index(pair[1])))


def _parse_field_mapping(text: str) -> tuple[str, str]:
    field, _, name = text.rpartition("=")
    if not field or not name.isidentifier():
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form FIELD=column_name"
        )
    return field, name


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of stored tables."""
    _write_or_show(QUERIES[options.name].run(spark, options.data_dir), options)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer Spark SQL over an ingested table, seen as the views incidents and zone."""
    incidents_df = read_incident_table(
        spark, options.table, _resolve_column_mapping(options, INCIDENT_COLUMNS)
    )
    views = {"incidents": incidents_df, "zone": filter_zone_incidents(incidents_df)}
    _write_or_show(run_sql(spark, options.text, **views), options)


def _run_sql_raw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer Spark SQL over every field of a CSV export, seen as the view export."""
    _write_or_show(run_sql_on_export(spark, options.text, options.export), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "beatbook", description="Incident analytics on Spark."
    )
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit provides one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(handler=handler)
        return command_parser

    load_parsers = [
        add_command("study", _run_study),
        add_command("ingest", _run_ingest),
        add_command("validate", _run_validate),
        add_command("load-new", _run_load_new),
        watch_parser := add_command("watch", _run_watch),
    ]
    for subparser in load_parsers:
        subparser.add_argument("export", help="the CSV files")
        subparser.add_argument("destination", help="the folder to write to")
    watch_parser.add_argument(
        "--once", action="store_true", help="stop when all files so far are loaded"
    )

    query_parser = add_command("query", _run_query)
    sql_parser = add_command("sql", _run_sql)
    raw_parser = add_command("sql-raw", _run_sql_raw)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one that 'list' shows"
    )
    query_parser.add_argument("data_dir", help="the folder of the stored tables")
    sql_parser.add_argument("table", help="the destination of an earlier 'ingest'")
    raw_parser.add_argument("export", help="the CSV files")
    for subparser in (sql_parser, raw_parser):
        subparser.add_argument("text", help="the statement")
    for subparser in (query_parser, sql_parser, raw_parser):
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to show without --output"
        )
    for subparser in (*load_parsers, sql_parser):
        subparser.add_argument(
            "--column",
            type=_parse_field_mapping,
            action="append",
            default=[],
            metavar="FIELD=NAME",
            help="take the column NAME from the header field FIELD; may be repeated",
        )
    return parser
