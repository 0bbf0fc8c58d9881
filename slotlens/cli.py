"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from slotlens.jobs import (
    dashboard,
    export,
    full_run,
    inbox_reports,
    load,
    publish,
    reload,
    scoring,
    summary,
    upsert,
)
from slotlens.jobs.archive import archive_feed, compare_to_final_state
from slotlens.jobs.changes import compare_exports
from slotlens.jobs.history import BookingHistory
from slotlens.models.outcomes import OutcomeModel
from slotlens.operators.prepare import Selection
from slotlens.operators.rates import kpi_summary
from slotlens.plans import discover_queries
from slotlens.schema import (
    APPOINTMENTS_SCHEMA,
    BOOKING_EVENTS_SCHEMA,
    GLOSSARY_TERMS_SCHEMA,
    SchemaError,
    require_schema,
)
from slotlens.session import build_session, get_local_settings
from slotlens.sources.catalog import read_dataset, run_sql
from slotlens.sources.inbox import open_inbox
from slotlens.sources.intake import ValidationReport
from slotlens.sources.store import TableStore
from slotlens.sources.stored import TableNotFoundError, VersionedTable
from slotlens.sources.tables import stream_parquet
from slotlens.streaming.bookings import BookingMatrix, DailyOutcomes
from slotlens.streaming.centers import CenterSeverity, HighRiskAlerts
from slotlens.streaming.ingest import CsvIngest
from slotlens.streaming.sessions import EditSessions

Command = Callable[[SparkSession, Namespace], DataFrame]

_ARGUMENTS = {
    "appointments": "appointments as Parquet, CSV, an export, a loaded table or a synced mirror",
    "events": "the booking change feed as Parquet",
    "glossary": "the accepted terms as Parquet",
    "inbox": "a CSV file, a folder of them, or a folder with the csv_files and csv_lines tables",
    "table": "the location of the stored appointments table",
    "store": "the folder of named tables",
    "source": "any table as Parquet, an export or a stored result",
    "model": "the location of the saved model",
    "output": "the location that the job writes to",
}

_STREAMS = {
    "center-severity": (CenterSeverity, APPOINTMENTS_SCHEMA),
    "high-risk-alerts": (HighRiskAlerts, APPOINTMENTS_SCHEMA),
    "booking-matrix": (BookingMatrix, BOOKING_EVENTS_SCHEMA),
    "daily-outcomes": (DailyOutcomes, BOOKING_EVENTS_SCHEMA),
    "edit-sessions": (EditSessions, BOOKING_EVENTS_SCHEMA),
}


def _read_appointments(spark: SparkSession, args: Namespace) -> DataFrame:
    location = args.appointments
    is_mirror = reload.InboxMirror.is_at(spark, location)
    source_df = (
        reload.InboxMirror(spark, location).read()
        if is_mirror
        else read_dataset(spark, location)
    )
    return require_schema(source_df, APPOINTMENTS_SCHEMA)


def _events(spark: SparkSession, args: Namespace) -> DataFrame:
    return require_schema(read_dataset(spark, args.events), BOOKING_EVENTS_SCHEMA)


def _show_rejections(report: ValidationReport, args: Namespace) -> None:
    print(report)
    if report.refused_file_n:
        report.refused_files.show(args.rows, truncate=False)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    return discover_queries()[args.name](spark, args.data_dir)


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the change feed's bookings as the appointments CSV and show the cancelled fraction per bucket."""
    return export.export_and_check(_events(spark, args), args.output)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the appointments as plain CSV in the output's "current" directory and show the row count."""
    published = export.publish_csv(_read_appointments(spark, args), args.output)
    return spark.sql(
        "SELECT ? AS path, ? AS rows_written",
        args=[published.paths()[0], published.row_count()],
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the stored table with the inbox's rows and show the cancellation rate per center."""
    _show_rejections(
        load.load_inbox(
            open_inbox(spark, args.inbox), args.table, by_header=args.by_header
        ),
        args,
    )
    return load.query_rate_by_center(spark)


def _report_bucket_rates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the stored table's cancellation rate per left-closed utilization bucket."""
    return load.query_stored_bucket_rates(spark, args.table)


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query with the stored table registered as appointments."""
    return run_sql(spark, args.text, appointments=args.table)


def _store_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create or replace a named table in a store and show the number of rows stored."""
    row_count = TableStore(spark, args.store).store(
        args.name, read_dataset(spark, args.source)
    )
    return spark.sql(
        "SELECT ? AS table_name, ? AS rows_stored", args=[args.name, row_count]
    )


def _ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the tables in a store."""
    return TableStore(spark, args.store).sql(args.text)


def _report_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the rows added to and removed from each overwritten file in a landed inbox."""
    changes = compare_exports(open_inbox(spark, args.inbox))
    _show_rejections(changes.intake, args)
    changes.comparisons.show(args.rows, truncate=False)
    return changes.records


def _merge_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a batch of change events into the booking history table."""
    history = BookingHistory(spark, args.output)
    history.merge(_events(spark, args))
    return history.as_of(args.as_of) if args.as_of else history.read()


def _archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive the change feed, bucketed by booking, and compare each event with its booking's final state."""
    archive_feed(_events(spark, args), args.output, args.buckets)
    return compare_to_final_state(spark, args.output)


def _report_center_rates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the cancellation rate per center directly from the inbox."""
    report = inbox_reports.center_report(open_inbox(spark, args.inbox), args.by_header)
    _show_rejections(report.intake, args)
    return report.result


def _report_rate_matrix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show cancellation rates by appointment type and utilization bucket directly from the inbox."""
    report = inbox_reports.matrix_report(open_inbox(spark, args.inbox), args.by_header)
    _show_rejections(report.intake, args)
    return report.result


def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine every inbox line that cannot be loaded, with its rejection reason."""
    report = inbox_reports.quarantine_lines(
        open_inbox(spark, args.inbox).read_lines(), args.output
    )
    _show_rejections(report.intake, args)
    return report.result


def _sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally sync a stored mirror of the inbox, reading only new and changed files."""
    mirror = reload.InboxMirror(spark, args.output)
    actions = mirror.sync(open_inbox(spark, args.inbox))
    if args.compact:
        mirror.compact()
    return actions


def _refresh_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and store every dashboard panel for the selected filters and show the findings."""
    selection = Selection(args.centers, args.types, args.channels)
    if args.from_summary:
        counts = summary.open_summary_table(spark, args.appointments).read()
        snapshot = dashboard.refresh_from_summary(counts, selection, args.output)
    elif args.by_header:
        snapshot, report = dashboard.refresh_from_inbox(
            open_inbox(spark, args.appointments), selection, args.output
        )
        _show_rejections(
            replace(report, refused_files=snapshot.panel("refused_files")), args
        )
    else:
        snapshot = dashboard.refresh_dashboard(
            _read_appointments(spark, args), selection, args.output
        )
    if notice := snapshot.panel("notice").first():
        print(notice.text)
    return snapshot.panel("findings")


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume the full pipeline: export the change feed, load it and build all reports."""
    return full_run.run_reports(_events(spark, args), args.output, args.run_id)


def _upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the change feed into the current bookings table, one month at a time."""
    table = upsert.upsert_by_month(_events(spark, args), args.output)
    if args.compact:
        table.compact()
    return table.read()


def _merge_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a batch of new appointments into the summary table and show its totals."""
    return kpi_summary(
        summary.merge_appointments(
            _read_appointments(spark, args), args.output, args.batch
        ).read()
    )


def _publish_scorecards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write every center's scorecard, partitioned by region."""
    return publish.publish_scorecards(_read_appointments(spark, args), args.output)


def _standardize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a copy of the appointments with terms standardized to the glossary spelling."""
    glossary = require_schema(read_dataset(spark, args.glossary), GLOSSARY_TERMS_SCHEMA)
    return publish.publish_standardized(
        _read_appointments(spark, args), glossary, args.output
    )


def _sample(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a weighted sample of Parquet appointments, stratified by type and bucket."""
    return publish.publish_sample(
        _read_appointments(spark, args), args.output, args.per_cell, args.seed
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save the outcome model, and evaluate it on a holdout set of later appointments."""
    return scoring.train_and_test(
        _read_appointments(spark, args), args.test_from, args.model
    ).scored


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the change feed's open bookings with a saved model."""
    return scoring.score_open_bookings(
        OutcomeModel.load(spark, args.model), _events(spark, args), args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job that updates a stored result as Parquet files arrive in a directory."""
    job_cls, schema = _STREAMS[args.job]
    job = job_cls(spark, args.output)
    job.start(
        stream_parquet(spark, args.folder, schema, args.files_per_batch), args.interval
    ).awaitTermination()
    return job.read()


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append CSV files arriving in a directory to a stored table, exactly once."""
    job = CsvIngest(spark, args.output)
    job.watch(args.folder, args.interval, args.files_per_batch).awaitTermination()
    return job.read()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="slotlens", description="Cancellation analytics for service appointments."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to show"
    )
    parser.add_argument(
        "--save", metavar="LOCATION", help="also store the whole result as a table"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(name: str, command: Command, *arguments: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, help=_ARGUMENTS[argument])
        return subparser

    query = add("query", _run_query)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir", help="the folder that holds the source tables")

    add("export", _export, "events", "output")
    add("publish", _publish, "appointments", "output")
    for reader in (
        add("load", _load, "inbox", "table"),
        add("center-report", _report_center_rates, "inbox"),
        add("matrix-report", _report_rate_matrix, "inbox"),
    ):
        reader.add_argument(
            "--by-header",
            action="store_true",
            help="also read files with other column layouts",
        )
    add("bucket-rates", _report_bucket_rates, "table")
    add("sql", _run_sql, "table").add_argument("text")
    add("store", _store_table, "source", "store").add_argument(
        "name", help="the name that SQL will know the table by"
    )
    add("ask", _ask, "store").add_argument("text")
    add("changes", _report_changes, "inbox")
    history = add("history", _merge_history, "events", "output")
    history.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="show only the states that held at this time",
    )
    add("archive", _archive, "events", "output").add_argument("--buckets", type=int)
    add("quarantine", _quarantine, "inbox", "output")
    add("run", _run, "events", "output").add_argument(
        "--run-id", required=True, help="repeat an id to resume its run"
    )

    refresh = add("dashboard", _refresh_dashboard, "appointments", "output")
    source = refresh.add_mutually_exclusive_group()
    source.add_argument(
        "--from-summary",
        action="store_true",
        help="the source is a summary kept by merge-summary",
    )
    source.add_argument(
        "--by-header",
        action="store_true",
        help="the source is an inbox; bind its columns by name",
    )
    for option in ("--centers", "--types", "--channels"):
        refresh.add_argument(
            option,
            nargs="*",
            help="the values to select; all if the option is left out",
        )

    for incremental in (
        add("sync", _sync, "inbox", "output"),
        add("upsert", _upsert, "events", "output"),
    ):
        incremental.add_argument(
            "--compact",
            action="store_true",
            help="then rewrite the table without replaced rows",
        )
    merge = add("merge-summary", _merge_summary, "appointments", "output")
    merge.add_argument(
        "--batch",
        required=True,
        help="a name for the batch; one that was merged before is ignored",
    )

    add("scorecards", _publish_scorecards, "appointments", "output")
    add("standardize", _standardize, "appointments", "glossary", "output")
    sample = add("sample", _sample, "appointments", "output")
    sample.add_argument("--per-cell", type=int, default=2000)
    sample.add_argument("--seed", type=int, default=0)

    train = add("train", _train, "appointments", "model")
    train.add_argument(
        "--test-from",
        type=date.fromisoformat,
        required=True,
        help="the first day to hold out",
    )
    add("score", _score, "model", "events", "output")

    stream = add("stream", _stream)
    stream.add_argument("job", choices=_STREAMS)
    for streaming in (stream, add("ingest", _ingest)):
        streaming.add_argument("folder", help="the folder in which files arrive")
        streaming.add_argument("output", help=_ARGUMENTS["output"])
        streaming.add_argument(
            "--interval",
            help="like '1 minute'; without it, stop once all files are worked off",
        )
        streaming.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("slotlens").setLevel(logging.INFO)
    spark = build_session(
        settings=get_local_settings(args.cores) if args.cores else None
    )
    try:
        result = args.command(spark, args)
    except (
        AnalysisException,
        TableNotFoundError,
        SchemaError,
        full_run.RowCountError,
    ) as error:
        print(f"slotlens: {error}", file=sys.stderr)
        return 1
    if args.save:
        table = VersionedTable(spark, args.save)
        table.replace(result)
        result = table.read()
    result.show(args.rows, truncate=150)
    return 0
