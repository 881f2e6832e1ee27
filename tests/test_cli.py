"""End-to-end CLI tests, from raw PGN exports to reports."""

import pytest

from flagfall.cli import main
from flagfall.plans.archive.ingest import ingest_pgn
from flagfall.plans.archive.upsert import RevisableArchive
from flagfall.plans.reports.speeds import TIME_CONTROL_SHARE
from flagfall.session import overridden
from flagfall.sources.archive import write_by_month
from flagfall.sources.schemas import GAMES_SCHEMA, PGN_DUMPS_SCHEMA, SchemaError
from flagfall.sources.screened import ACCEPTED
from flagfall.sources.tables import load_games, open_games, table_path
from flagfall.streaming.reports import BlunderReportStream
from tests.support.compare import assert_same_rows, select
from tests.support.rows import create_dataframe, game, read_rows


def run(*args, source, target):
    main([*args, "--input", str(source), "--output", str(target)])


def test_pipeline_from_pgn_to_yearly_report(spark, medium_dir, tmp_path):
    source = table_path(medium_dir, "pgn_dumps")
    for step in ("ingest", "validate", "dedup"):
        run(step, source=source, target=tmp_path / step)
        source = str(tmp_path / step / "status=accepted")
    run(
        "report",
        "time_control_share",
        "--years",
        "2023",
        source=source,
        target=tmp_path,
    )
    report = TIME_CONTROL_SHARE.load(spark, str(tmp_path)).groupBy("year").sum("count")
    assert_same_rows(report, [(2023, 2 * open_games(spark, source, [2023]).count())])


def test_ingest_with_multiple_input_splits_matches_single_dump(
    spark, medium_dir, tmp_path
):
    text = "\n".join(row["pgn"] or "" for row in read_rows(medium_dir, "pgn_dumps"))
    (tmp_path / "all.pgn").write_bytes(text.encode())
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        for _ in range(2):
            run(
                "ingest",
                "--month",
                "2024-01",
                source=tmp_path / "all.pgn",
                target=tmp_path / "a",
            )
    dump = create_dataframe(
        spark,
        [{"dump_id": 1, "archive_month": "2024-01", "pgn": text}],
        PGN_DUMPS_SCHEMA,
    )
    expected = (
        ingest_pgn(dump, str(tmp_path / "b")).read(ACCEPTED).select(GAMES_SCHEMA.names)
    )
    assert_same_rows(
        open_games(spark, str(tmp_path / "a" / "status=accepted")), expected
    )


def test_missing_column_fails_validation_but_not_report(spark, small_dir, tmp_path):
    source = tmp_path / "archive"
    write_by_month(load_games(spark, small_dir).drop("result").limit(3), str(source))
    run("report", "blunders_by_year", source=source, target=tmp_path)
    with pytest.raises(SchemaError, match="result is missing"):
        run("validate", source=source, target=tmp_path / "checked")


def test_store_and_merge(spark, awkward_dir, tmp_path):
    run("store", source=table_path(awkward_dir, "games"), target=tmp_path)
    run("merge", source=table_path(awkward_dir, "game_revisions"), target=tmp_path)
    merged = RevisableArchive(spark, str(tmp_path)).read()
    assert_same_rows(merged, select("SELECT * FROM revised_game", awkward_dir))
    games_2021 = merged.filter("archive_month LIKE '2021%'").drop("revision_id")
    assert_same_rows(open_games(spark, str(tmp_path), [2021]), games_2021)


def test_report_filters_to_selected_month(spark, small_dir, tmp_path):
    source = table_path(small_dir, "games")
    run(
        "report",
        "time_control_share",
        "--select",
        "2023-01",
        source=source,
        target=tmp_path,
    )
    report = spark.read.csv(
        str(tmp_path / "2023-01" / "time_control_share"), header=True
    )
    n_games = load_games(spark, small_dir).filter("archive_month = '2023-01'").count()
    assert sum(int(row["count"]) for row in report.collect()) == 2 * n_games > 0


def test_export_with_stages_overwrites_previous_part_files(spark, small_dir, tmp_path):
    source = table_path(small_dir, "games")
    for n_files in ("5", "3"):
        run(
            "export-moves",
            "--stages",
            "--files",
            n_files,
            source=source,
            target=tmp_path,
        )
    assert len(list(tmp_path.glob("moves.parquet/part-*"))) == 3
    headers = [
        path.read_text().split("\n")[0] for path in tmp_path.glob("moves.csv/part-*")
    ]
    assert len(headers) == 3 and all(
        header.endswith(",game_stage,year") for header in headers
    )


def test_load_pgn_file_into_archive(spark, tmp_path):
    # Synthetic export containing a duplicate game.
    (tmp_path / "new.pgn").write_text(2 * '[Event "e"]\n[Site "new"]\n\n1. e4 1-0\n\n')
    archive = tmp_path / "archive"
    reports = str(tmp_path / "reports")
    write_by_month(create_dataframe(spark, [game()]), str(archive))
    options = "--month", "2023-02", "--reports", reports, "--recount"
    run("load", *options, source=tmp_path / "new.pgn", target=archive)
    assert_same_rows(
        TIME_CONTROL_SHARE.load(spark, reports).groupBy().sum("count"), [(4,)]
    )


def test_backfill_prints_manifest(spark, small_dir, tmp_path, capsys):
    run(
        "backfill",
        "--years",
        "2022",
        source=table_path(small_dir, "games"),
        target=tmp_path,
    )
    assert capsys.readouterr().out.count("|2022|") == 4


def test_stream_stops_after_processing_available_data(spark, small_dir, tmp_path):
    games = load_games(spark, small_dir)
    games.write.parquet(str(tmp_path / "landing"))
    run(
        "stream", "blunder_report", source=tmp_path / "landing", target=tmp_path / "job"
    )
    report = BlunderReportStream(spark, str(tmp_path / "job")).result()
    n_analysed = games.filter("moves LIKE '%eval%'").count()
    assert report.groupBy().sum("TotalGames").first()[0] == n_analysed


def test_run_job_by_name(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "eval_coverage",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert "analysed_share" in spark.read.parquet(str(tmp_path / "result")).columns
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", small_dir])
