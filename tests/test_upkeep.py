"""Tests for table maintenance jobs: output, idempotency and crash recovery."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flagfall.cli import REPORTS
from flagfall.plans.archive.dedup import deduplicate_archive
from flagfall.plans.archive.ingest import ingest_pgn
from flagfall.plans.archive.loading import REPEAT, UNIDENTIFIED, DumpLoader
from flagfall.plans.archive.upsert import RevisableArchive
from flagfall.plans.archive.validation import validate_archive
from flagfall.plans.estimates.sketches import (
    approx_active_players,
    save_activity_sketches,
)
from flagfall.plans.reports import backfill
from flagfall.plans.reports.blunders import BLUNDERS_BY_YEAR, blunders_by_year
from flagfall.plans.reports.refresh import (
    refresh_blunder_report,
    save_refreshable_report,
)
from flagfall.plans.reports.rollup import accuracy_rollup, save_accuracy_summaries
from flagfall.session import overridden
from flagfall.sources.archive import write_by_month
from flagfall.sources.schemas import (
    GAME_REVISIONS_SCHEMA,
    GAMES_SCHEMA,
    PGN_DUMPS_SCHEMA,
    REVISED_GAMES_SCHEMA,
    SchemaError,
)
from flagfall.sources.screened import ACCEPTED, QUARANTINED
from flagfall.sources.tables import (
    load_games,
    load_pgn_dumps,
    load_revisions,
    open_games,
    table_path,
)
from flagfall.sources.versioned import file_name, month_of
from tests.support.compare import assert_same_rows, select
from tests.support.rows import create_dataframe, game, make_revision
from tests.support.running import NO_BROADCAST_SETTINGS


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_):
    raise SimulatedCrash


def list_files(directory, pattern="part-*") -> set[Path]:
    return set(Path(directory).rglob(pattern))


def test_ingest_quarantines_malformed_records(spark, awkward_dir, tmp_path):
    tables = ingest_pgn(load_pgn_dumps(spark, awkward_dir), str(tmp_path))
    quarantined = tables.read(QUARANTINED)
    assert_same_rows(
        quarantined.select("dump_id", "record_no", "reason"),
        [
            (2, 0, "text_before_first_record"),
            (3, 2, "no_result_token"),
            (4, 0, "text_before_first_record"),
            (5, 1, "no_site_tag"),
            (9, 0, "text_before_first_record"),
        ],
    )
    assert (
        quarantined.filter("dump_id = 2").first().rejected_text.strip()
        == "log line only"
    )
    archived_games = open_games(spark, tables.path(ACCEPTED))
    assert_same_rows(archived_games, tables.read(ACCEPTED).select(GAMES_SCHEMA.names))


def test_ingest_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    dumps = load_pgn_dumps(spark, awkward_dir)
    root = str(tmp_path / "stepwise")
    expected = ingest_pgn(dumps, str(tmp_path / "at once")).read().collect()
    ingest_pgn(dumps.filter("dump_id < 6"), root)
    min(list_files(root)).unlink()
    for _ in range(2):
        assert_same_rows(ingest_pgn(dumps, root).read(), expected)


def test_validation_routes_each_row_to_exactly_one_table(spark, awkward_dir, tmp_path):
    games = load_games(spark, awkward_dir)
    tables = validate_archive(games, str(tmp_path / "checked"))
    accepted = tables.read(ACCEPTED)
    quarantined = tables.read(QUARANTINED)
    assert_same_rows(accepted.union(quarantined).drop("verdict"), games)
    assert {row.verdict for row in accepted.collect()} == {"ok"}
    assert len({row.verdict for row in quarantined.collect()} - {"ok"}) == 7


def test_validation_rejects_invalid_schema(spark, tmp_path):
    games = (
        create_dataframe(spark, [game()])
        .drop("result")
        .withColumn("whiteelo", F.lit("1500"))
    )
    with pytest.raises(
        SchemaError, match="result is missing; whiteelo is string, not int"
    ):
        validate_archive(games, str(tmp_path / "checked"))
    assert not list_files(tmp_path)


def test_dedup_results_match_with_and_without_broadcast(spark, awkward_dir, tmp_path):
    games = load_games(spark, awkward_dir)
    tables = deduplicate_archive(games, str(tmp_path / "a"))
    with overridden(spark, NO_BROADCAST_SETTINGS):
        no_broadcast_tables = deduplicate_archive(games, str(tmp_path / "b"))
    assert_same_rows(no_broadcast_tables.read(), tables.read())
    games_without_site = games.filter("site IS NULL OR site IN ('', '?')")
    assert_same_rows(
        tables.read(QUARANTINED).select(GAMES_SCHEMA.names), games_without_site
    )

    deduplicated = tables.read(ACCEPTED).select(GAMES_SCHEMA.names)
    assert deduplicated.exceptAll(games).isEmpty()
    rerun_tables = deduplicate_archive(deduplicated, str(tmp_path / "c"))
    assert_same_rows(rerun_tables.read().select(GAMES_SCHEMA.names), deduplicated)


@pytest.fixture
def stored(spark, tmp_path):
    games = [
        game(site, archive_month=f"2023-0{n}") for n, site in enumerate("abc", start=1)
    ]
    return RevisableArchive.create(create_dataframe(spark, games), str(tmp_path))


def test_merge_rewrites_only_changed_months(spark, stored):
    january_file, *other_files = sorted(stored.manifest().files, key=month_of)
    revisions = [
        make_revision(1, "b", 0, delete=True),
        make_revision(2, "c", 0, archive_month="2023-04"),
    ]
    stored.merge(create_dataframe(spark, revisions, GAME_REVISIONS_SCHEMA))
    merged_manifest = stored.manifest()
    assert merged_manifest.months() == ["2023-01", "2023-04"]
    assert [name for name in merged_manifest.files if month_of(name) == "2023-01"] == [
        january_file
    ]

    stored.merge(create_dataframe(spark, revisions, GAME_REVISIONS_SCHEMA))
    assert stored.manifest() == merged_manifest
    assert list(map(file_name, stored.unused_files())) == other_files


def test_single_row_merge_rewrites_one_file_in_partition(spark, tmp_path):
    games = create_dataframe(spark, [game(f"g{n}") for n in range(40)]).repartition(4)
    archive = RevisableArchive.create(games, str(tmp_path))
    files_before = archive.manifest().files.keys()
    archive.merge(
        create_dataframe(
            spark, [make_revision(1, "g7", 0, whiteelo=7)], GAME_REVISIONS_SCHEMA
        )
    )
    assert (
        len(files_before) == 4
        and len(files_before - archive.manifest().files.keys()) == 1
    )
    assert_same_rows(archive.read().groupBy("whiteelo").count(), [(7, 1), (1500, 39)])


def test_merge_compacts_small_files(spark, stored, monkeypatch):
    monkeypatch.setattr("flagfall.plans.archive.upsert.SMALL_FILES_PER_MONTH", 1)
    stored.merge(
        create_dataframe(spark, [make_revision(1, "new", 0)], GAME_REVISIONS_SCHEMA)
    )
    assert sorted(map(month_of, stored.manifest().files)) == [
        "2023-01",
        "2023-02",
        "2023-03",
    ]
    assert_same_rows(stored.read(["2023-01"]).select("site"), [("a",), ("new",)])


def test_merge_into_missing_archive_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        RevisableArchive(spark, str(tmp_path)).merge(
            create_dataframe(spark, [], GAME_REVISIONS_SCHEMA)
        )


def test_stale_upsert_does_not_restore_deleted_game(spark, stored):
    stored.merge(
        create_dataframe(
            spark,
            [make_revision(1, "unseen", made=9, delete=True)],
            GAME_REVISIONS_SCHEMA,
        )
    )
    stored.merge(
        create_dataframe(
            spark, [make_revision(2, "unseen", made=8)], GAME_REVISIONS_SCHEMA
        )
    )
    assert_same_rows(stored.read().select("site"), ["a", "b", "c"])


def test_merge_is_atomic_and_retryable_after_crash(spark, stored, monkeypatch):
    revisions = create_dataframe(
        spark,
        [make_revision(1, "a", 0, delete=True), make_revision(2, "b", 0)],
        GAME_REVISIONS_SCHEMA,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(stored, "commit", stop)
        stored.merge(revisions)
    assert_same_rows(stored.read().select("site"), ["a", "b", "c"])
    stored.merge(revisions)
    assert_same_rows(
        stored.read().select("site", "revision_id"), [("b", 2), ("c", None)]
    )


def test_merge_without_broadcast_join(spark, awkward_dir, tmp_path):
    archive = RevisableArchive.create(load_games(spark, awkward_dir), str(tmp_path))
    with overridden(spark, NO_BROADCAST_SETTINGS):
        archive.merge(load_revisions(spark, awkward_dir))
    assert_same_rows(archive.read(), select("SELECT * FROM revised_game", awkward_dir))


def test_incremental_refresh_matches_full_recompute_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    games = load_games(spark, awkward_dir)
    revisions = load_revisions(spark, awkward_dir)
    save_refreshable_report(games, str(tmp_path))
    even_batch, odd_batch = (
        revisions.filter(F.col("revision_id") % 2 == remainder) for remainder in (0, 1)
    )
    refresh_blunder_report(even_batch, str(tmp_path))
    rows_before_replay = refresh_blunder_report(odd_batch, str(tmp_path)).collect()
    assert_same_rows(
        refresh_blunder_report(even_batch, str(tmp_path)), rows_before_replay
    )

    revised_games = spark.createDataFrame(
        select("FROM revised_game", awkward_dir), REVISED_GAMES_SCHEMA
    )
    assert_same_rows(
        BLUNDERS_BY_YEAR.load(spark, str(tmp_path)), blunders_by_year(revised_games)
    )


def test_reprocessing_month_overwrites_only_its_summary(spark, tmp_path):
    root = str(tmp_path)
    months = ["2023-01", "2023-02", "2023-03"]
    games = [game(archive_month=month) for month in months]
    save_accuracy_summaries(create_dataframe(spark, games), root)
    preserved_files = list_files(tmp_path / "archive_month=2023-01")
    save_accuracy_summaries(create_dataframe(spark, 2 * games[:2]), root, months[1:])
    assert list_files(tmp_path / "archive_month=2023-01") == preserved_files
    assert_same_rows(
        accuracy_rollup(spark, root).select("period", "n_moves"),
        [("2023-01", 1), ("2023-02", 2), ("2023q1", 3), ("2023", 3), ("all", 3)],
    )


def test_reprocessing_month_without_eligible_games_clears_its_summaries(
    spark, tmp_path
):
    summaries_dir = str(tmp_path / "sums")
    sketches_dir = str(tmp_path / "sketches")
    for row in game(), game(white="?", black="?", moves=None):
        save_accuracy_summaries(create_dataframe(spark, [row]), summaries_dir)
        save_activity_sketches(create_dataframe(spark, [row]), sketches_dir)
    assert accuracy_rollup(spark, summaries_dir).isEmpty()
    assert approx_active_players(spark, sketches_dir).isEmpty()


def make_pgn_dump(dump_id: int, month: str, *sites: str) -> dict:
    """Build a synthetic PGN dump row with one short game per site."""
    tags_template = '[Event "e"]\n[Site "{}"]\n[White "{}"]\n[WhiteElo "1500"]\n\n'
    pgn = "".join(
        f"{tags_template.format(site, dump_id)}{game()['moves']}\n" for site in sites
    )
    return {"dump_id": dump_id, "archive_month": month, "pgn": pgn}


def test_load_appends_new_games_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    archive_dir = tmp_path / "archive"
    reports_dir = tmp_path / "reports"
    write_by_month(
        create_dataframe(spark, [game("old", archive_month="2020-05"), game("kept")]),
        str(archive_dir),
    )
    loader = DumpLoader(spark, str(archive_dir), str(reports_dir))
    loader.save_reports()
    preserved_files = list_files(archive_dir) | {
        path for path in list_files(reports_dir) if "=2020" in str(path)
    }
    rows = [
        make_pgn_dump(2, "2020-05", "new", "?"),
        make_pgn_dump(1, "2023-01", "new", "old", "new"),
    ]
    rows += [
        make_pgn_dump(3, "2024-02", "later"),
        {"dump_id": 4, "archive_month": "2019-01", "pgn": "log"},
    ]
    dumps = create_dataframe(spark, rows, PGN_DUMPS_SCHEMA)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(loader, "_recount", stop)
        loader.load(dumps)
    expected = [
        (2020, 1, 0, 1, 1, 2, 1, 1),
        (2023, 1, 1, 2, 0, 4, 2, 2),
        (2024, 0, 1, 0, 0, 2, 1, 1),
    ]
    assert_same_rows(loader.load(dumps), expected)
    written_files = list_files(tmp_path)
    assert_same_rows(loader.load(dumps), expected)
    assert preserved_files < written_files == list_files(tmp_path)

    assert_same_rows(
        open_games(spark, str(archive_dir)).select("site", "white"),
        [("old", "Ann"), ("kept", "Ann"), ("new", "1"), ("later", "3")],
    )
    assert_same_rows(
        loader.quarantine(dumps).select("dump_id", "reason"),
        [
            *[(1, REPEAT)] * 2,
            (2, REPEAT),
            (2, UNIDENTIFIED),
            (4, "text_before_first_record"),
        ],
    )


def test_backfill_output_matches_standard_reports(spark, awkward_dir, tmp_path):
    source = table_path(awkward_dir, "games")
    years = [2020, 2021]
    backfill.backfill_reports(spark, source, years, str(tmp_path), years_per_pass=2)
    (tmp_path / backfill.MANIFEST / "2021-accuracy_by_stage.json").unlink()
    preserved_files = list_files(tmp_path / "2021" / "accuracy_by_time")
    manifest = backfill.backfill_reports(spark, source, years, str(tmp_path)).collect()
    assert len(manifest) == 8 and preserved_files < list_files(tmp_path)
    for name, year, *_ in manifest:
        saved_report = REPORTS[name].load(spark, str(tmp_path / str(year)))
        assert_same_rows(
            saved_report, REPORTS[name].build(open_games(spark, source, [year]))
        )


def test_backfill_resumes_after_crash(spark, tmp_path, monkeypatch):
    source = str(tmp_path / "archive")
    output_dir = str(tmp_path / "reports")
    games = [game(archive_month="2020-05"), game(archive_month="2021-01")]
    write_by_month(
        create_dataframe(spark, [*games, game(archive_month="2021-09")]), source
    )
    backfill.backfill_reports(spark, source, [2020], output_dir)
    completed_files = list_files(output_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(backfill, "write_marker", stop)
        backfill.backfill_reports(spark, source, [2020, 2021], output_dir)

    source = str(tmp_path / "archive without September")
    write_by_month(create_dataframe(spark, games), source)
    years = [2020, 2021, 2022]
    resumed_manifest = backfill.backfill_reports(
        spark, source, years, output_dir
    ).collect()
    written_files = list_files(output_dir)
    assert completed_files < written_files and len(written_files) == 12
    assert all(path.read_text().count("\n") >= 1 for path in written_files)
    for directory in (str(tmp_path / "uninterrupted"), output_dir):
        assert_same_rows(
            backfill.backfill_reports(spark, source, years, directory), resumed_manifest
        )
    assert list_files(output_dir) == written_files
