"""Analyse a chess game archive with Spark."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.jobs import discover_jobs
from flagfall.plans.archive.dedup import deduplicate_archive
from flagfall.plans.archive.ingest import ingest_pgn
from flagfall.plans.archive.loading import DumpLoader
from flagfall.plans.archive.upsert import RevisableArchive
from flagfall.plans.archive.validation import validate_archive
from flagfall.plans.moves.export import export_move_facts
from flagfall.plans.reports import accuracy, blunders, speeds
from flagfall.plans.reports.backfill import backfill_reports
from flagfall.plans.reports.selections import write_selection_report
from flagfall.session import build_session
from flagfall.sources import schemas
from flagfall.sources.archive import DEFAULT_LAYOUT, REPORT_COLUMNS, STORED_COLUMNS
from flagfall.sources.pgn import read_pgn_files
from flagfall.sources.scratch import working_tables
from flagfall.sources.tables import check_tables, open_games
from flagfall.streaming.games import GameAssemblyStream, MoveScoreStream
from flagfall.streaming.monitors import BlunderWindowStream, TimeTroubleAlertStream
from flagfall.streaming.reports import AccuracyReportStream, BlunderReportStream
from flagfall.streaming.revisions import RevisionStream
from flagfall.streaming.sittings import SittingStream

REPORTS = {
    report.name: report
    for report in (
        speeds.TIME_CONTROL_SHARE,
        blunders.BLUNDERS_BY_YEAR,
        accuracy.ACCURACY_BY_TIME,
        accuracy.ACCURACY_BY_TIME_200,
        accuracy.ACCURACY_BY_STAGE,
    )
}
STREAMS = {
    "blunder_report": BlunderReportStream,
    "accuracy_report": AccuracyReportStream,
    "archive_upsert": RevisionStream,
    "move_scores": MoveScoreStream,
    "game_assembly": GameAssemblyStream,
    "time_trouble_alerts": TimeTroubleAlertStream,
    "blunder_windows": BlunderWindowStream,
    "player_sessions": SittingStream,
}
# Commands that read games and write to a single output directory.
GAME_COMMANDS = {
    "validate": (validate_archive, "split games into a clean table and a quarantine"),
    "dedup": (deduplicate_archive, "rewrite the archive with one row per game"),
    "store": (
        RevisableArchive.create,
        "store games as an archive that can take revisions",
    ),
}


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.select and args.years:
        raise SystemExit("give either --select or --years")
    for selection in args.select:
        write_selection_report(
            spark, args.input, args.name, selection, args.output, args.layout
        )
    if not args.select:
        REPORTS[args.name].produce(
            spark, args.input, args.years, args.output, args.layout
        )


def _handle_export(spark: SparkSession, args: argparse.Namespace) -> None:
    games = open_games(spark, args.input, args.years, args.layout)
    export_move_facts(games, args.output, args.stages, args.files)


def _handle_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    manifest = backfill_reports(
        spark, args.input, args.years, args.output, layout=args.layout
    )
    manifest.orderBy("year", "report").show(manifest.count(), truncate=False)


def _handle_game_command(spark: SparkSession, args: argparse.Namespace) -> None:
    action, _ = GAME_COMMANDS[args.command]
    required_columns = STORED_COLUMNS if action is validate_archive else REPORT_COLUMNS
    action(
        open_games(spark, args.input, args.years, args.layout, required_columns),
        args.output,
    )


def _read_dumps(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.month:
        return read_pgn_files(spark, args.input, args.month)
    return spark.read.schema(schemas.PGN_DUMPS_SCHEMA).parquet(args.input)


def _handle_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest_pgn(_read_dumps(spark, args), args.output)


def _handle_load(spark: SparkSession, args: argparse.Namespace) -> None:
    loader = DumpLoader(spark, args.output, args.reports)
    if args.recount:
        loader.save_reports()
    loader.load(_read_dumps(spark, args).dropDuplicates(["dump_id"])).orderBy(
        "year"
    ).show()


def _handle_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    revisions = spark.read.schema(schemas.GAME_REVISIONS_SCHEMA).parquet(args.input)
    RevisableArchive(spark, args.output).merge(revisions)


def _handle_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMS[args.name](spark, args.output)
    query = job.start(args.input, args.every, args.max_files)
    if args.every:
        # A job may run several streaming queries and must exit if any of them fails.
        spark.streams.awaitAnyTermination()
    query.awaitTermination()
    job.result().show()


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> None:
    check_tables(spark, args.data)
    result = discover_jobs()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the command-line argument parser."""
    parser = argparse.ArgumentParser(prog="flagfall", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, summary, input_help, output_help="output folder"):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument("--output", required=True, help=output_help)
        subparser.set_defaults(handler=handler)
        return subparser

    def add_games_command(name, handler, summary, years_required=False):
        subparser = add_command(
            name, handler, summary, "monthly archive, or table with archive_month"
        )
        subparser.add_argument("--years", type=int, nargs="+", required=years_required)
        subparser.add_argument(
            "--layout", default=DEFAULT_LAYOUT, help="a monthly dataset's name"
        )
        return subparser

    report = add_games_command(
        "report", _report, "write one of the standing reports as CSV"
    )
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--select",
        nargs="+",
        default=[],
        help="one file each for 2023-01, 2023q1, '2017*', ...",
    )
    export = add_games_command(
        "export-moves", _handle_export, "write the per-move table as Parquet and CSV"
    )
    export.add_argument(
        "--stages", action="store_true", help="add each move's stage and year"
    )
    export.add_argument("--files", type=int, help="number of files in each copy")
    add_games_command(
        "backfill",
        _handle_backfill,
        "write four reports per year; resumes after a stop",
        True,
    )
    for name, (_, summary) in GAME_COMMANDS.items():
        add_games_command(name, _handle_game_command, summary)
    ingest = add_command(
        "ingest",
        _handle_ingest,
        "add PGN to an archive",
        "table of PGN dumps",
        "archive",
    )
    load = add_command(
        "load", _handle_load, "add new games and update reports", "PGN dumps", "archive"
    )
    load.add_argument(
        "--reports", required=True, help="folder of the archive's saved reports"
    )
    load.add_argument(
        "--recount", action="store_true", help="save all reports afresh first"
    )
    for subparser in ingest, load:
        subparser.add_argument(
            "--month", help="read PGN text files, and file them under yyyy-MM"
        )
    add_command(
        "merge",
        _handle_merge,
        "apply revisions",
        "table of revisions",
        "archive made by `store`",
    )

    stream = add_command(
        "stream",
        _handle_stream,
        "keep a result current",
        "landing folder",
        "job's folder",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, stop once caught up"
    )
    stream.add_argument(
        "--max-files", type=int, help="most files to take into one batch"
    )

    jobs = discover_jobs()
    run = subparsers.add_parser(
        "run",
        help="run any job on a folder of input tables",
        epilog="jobs:"
        + "".join(f"\n  {name}\n      {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument("name", choices=jobs, metavar="job")
    run.add_argument(
        "--data", required=True, help="folder with games.parquet and the other tables"
    )
    run.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    run.set_defaults(handler=_handle_run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up the temporary tables it created."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with working_tables(spark):
        args.handler(spark, args)
