"""Tests for the monthly archive, CSV output and scratch storage."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from flagfall.functions.periods import month_patterns
from flagfall.plans.moves.export import export_move_facts, reconcile_export
from flagfall.plans.moves.from_games import move_facts
from flagfall.plans.reports import accuracy, blunders, speeds
from flagfall.plans.reports.selections import SELECTION_REPORTS, write_selection_report
from flagfall.session import map_concurrently, overridden
from flagfall.sources.archive import (
    MissingMonthError,
    MonthlyArchive,
    repartition_by_month_if_needed,
    read_games,
    write_by_month,
)
from flagfall.sources.csv_files import read_report, write_moves
from flagfall.sources.files import read_marker, write_marker
from flagfall.sources.schemas import GAMES_SCHEMA, SchemaError
from flagfall.sources.scratch import (
    scratch_folder,
    materialize_with_cleanup,
    shared_folder,
    working_tables,
    materialize_as_parquet,
)
from flagfall.sources.tables import check_tables, load_games, open_games, table_path
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    create_arrow_table,
    create_dataframe,
    game,
    build_movetext,
)

FILENAME_TEMPLATE = "rated 3+2 {month}.parquet"


@pytest.fixture
def archive(spark, tmp_path):
    """Create a three-month archive with schema drift, as if written by three different tools."""

    def make_table(site):
        return create_arrow_table([game(site)], GAMES_SCHEMA).drop_columns(
            "archive_month"
        )

    retyped = (
        make_table("b")
        .set_column(6, "whiteelo", [["?"]])
        .set_column(7, "blackelo", [["16"]])
    )
    retyped = retyped.set_column(1, "utcdate", [[date(2023, 1, 15)]])
    minimal = make_table("c").select(
        ["moves", "site", "utcdate", "utctime", "whiteelo", "blackelo"]
    )
    minimal = minimal.rename_columns(
        ["Moves", "Site", "UTCDate", "UTCTime", "WhiteElo", "BlackElo"]
    )
    minimal = minimal.append_column("TimeControl", [["-"]]).append_column(
        "ECO", [["C20"]]
    )
    for month, table in {
        "2021-01": make_table("a"),
        "2021-11": retyped,
        "2022-01": minimal,
    }.items():
        pq.write_table(table, tmp_path / FILENAME_TEMPLATE.format(month=month))
    (tmp_path / FILENAME_TEMPLATE.format(month="notes")).write_text("not a month")
    return MonthlyArchive(spark, str(tmp_path), FILENAME_TEMPLATE)


def collect_sites(games):
    return sorted(row.site for row in games.collect())


def test_read_matches_columns_by_name_and_adds_archive_month(archive):
    assert {row.utcdate for row in archive.read_matching().collect()} == {"2023.01.15"}
    assert_same_rows(
        archive.read_matching().select(
            "site", "archive_month", "whiteelo", "blackelo", "white"
        ),
        [
            ("a", "2021-01", 1500, 1600, "Ann"),
            ("b", "2021-11", None, 16, "Ann"),
            ("c", "2022-01", 1500, 1600, None),
        ],
    )


def test_reads_by_month_year_and_wildcard(archive):
    assert collect_sites(archive.read_month(2021, 1)) == ["a"]
    assert collect_sites(archive.read_years([2021, 2021, 2030])) == ["a", "b"]
    assert collect_sites(archive.read_matching("*-01")) == ["a", "c"]
    assert collect_sites(archive.read_years([2030])) == []
    assert len(archive.read_years([2022]).inputFiles()) == 1


def test_missing_month_raises(archive):
    with pytest.raises(MissingMonthError, match="2021-02"):
        archive.read_months(["2021-01", "2021-02"])


def test_read_validates_schema_of_each_month(archive):
    invalid_table = (
        create_arrow_table([game()], GAMES_SCHEMA)
        .drop_columns("moves")
        .set_column(0, "site", [[1]])
    )
    pq.write_table(invalid_table, archive.path("2021-12"))
    with pytest.raises(
        SchemaError, match="2021-12.*site is bigint, not string; moves is missing"
    ):
        archive.read_years([2021])


def test_read_games_accepts_glob_path(spark, archive):
    assert collect_sites(read_games(spark, archive.path("2022-*"))) == ["c"]


def test_archive_round_trip(spark, awkward_dir, tmp_path):
    games = load_games(spark, awkward_dir)
    root = str(tmp_path / "a folder")
    write_by_month(games, root)
    assert_same_rows(open_games(spark, root), games)
    games_2021 = games.filter("archive_month LIKE '2021%'")
    assert_same_rows(open_games(spark, root, [2021]), games_2021)
    assert_same_rows(
        open_games(spark, table_path(awkward_dir, "games"), [2021]), games_2021
    )


def read_csv_files(directory) -> dict[Path, list[dict]]:
    return {
        path: list(csv.DictReader(path.read_text(encoding="utf-8").splitlines()))
        for path in sorted(Path(directory).rglob("part-*.csv"))
    }


@pytest.mark.parametrize(
    "report",
    [
        speeds.TIME_CONTROL_SHARE,
        blunders.BLUNDERS_BY_YEAR,
        accuracy.ACCURACY_BY_TIME,
        accuracy.ACCURACY_BY_TIME_200,
        accuracy.ACCURACY_BY_STAGE,
    ],
    ids=lambda report: report.name,
)
def test_publish_overwrites_with_sorted_lossless_csv(
    spark, awkward_dir, tmp_path, report
):
    games = load_games(spark, awkward_dir)
    report.publish(games.union(games), str(tmp_path))
    published = report.publish(games, str(tmp_path))
    assert_same_rows(published, report.build(games), tolerance=0)

    files = read_csv_files(report.path(str(tmp_path)))
    if report.single_file:
        assert len({path.parent for path in files}) == len(files)
    converters = {
        name: str if dtype == "string" else int for name, dtype in published.dtypes
    }
    for path, rows in files.items():
        header = path.read_text(encoding="utf-8").splitlines()[0].split(",")
        assert header == [name for name in published.columns if name != report.split_by]
        sort_keys = [
            [converters[name](row[name]) for name in report.order] for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_republishing_one_year_preserves_other_partitions(spark, tmp_path):
    report = speeds.TIME_CONTROL_SHARE
    output_dir = str(tmp_path)
    report.publish(
        create_dataframe(spark, [game(archive_month="2022-01"), game()]), output_dir
    )
    republished = report.publish(create_dataframe(spark, [game()] * 3), output_dir)
    assert_same_rows(republished.select("year", "count"), [(2022, 2), (2023, 6)])


def test_period_with_games_but_empty_report_is_overwritten_with_header_only(
    spark, tmp_path
):
    report = accuracy.ACCURACY_BY_TIME
    output_dir = str(tmp_path)
    report.publish(
        create_dataframe(spark, [game(archive_month="2020-01"), game()]), output_dir
    )
    republished = report.publish(
        create_dataframe(spark, [game(moves="1. e4 1-0")]), output_dir
    )
    assert_same_rows(republished.select("period"), [("2020",)])
    [header_only_file] = (tmp_path / report.name / "period=2023q1").glob("part-*")
    assert header_only_file.read_text() == "elo_band,time_bin,avg_accuracy,n_moves\n"


@pytest.mark.parametrize(
    ("report", "sizes"),
    [
        (speeds.TIME_CONTROL_SHARE, {"year=2020": 1, "year=2023": 1}),
        (accuracy.ACCURACY_BY_TIME, {"period=2020": 0, "period=2023q1": 1}),
    ],
)
def test_publish_does_not_rescan_reported_months(spark, tmp_path, report, sizes):
    archive_dir = tmp_path / "archive"
    reports_dir = tmp_path / "reports"
    all_null_row = {"archive_month": "2020-01"}
    write_by_month(
        create_dataframe(spark, [game(), game(), all_null_row]), str(archive_dir)
    )
    create_dataframe(spark, []).drop("archive_month").write.parquet(
        str(archive_dir / "archive_month=2019-01")
    )
    games = MonthlyArchive(spark, str(archive_dir)).read_matching()
    report_df = materialize_as_parquet(report.build(games), "report")
    # Corrupt the month after materializing the report so that any rescan fails.
    for path in archive_dir.glob("archive_month=2023-01/part-*"):
        path.write_bytes(path.read_bytes()[::-1])

    assert_same_rows(
        replace(report, build=lambda _: report_df).publish(games, str(reports_dir)),
        report_df,
    )
    assert {
        path.parent.name: len(rows)
        for path, rows in read_csv_files(reports_dir).items()
    } == sizes


def test_month_patterns_expands_and_validates_selections():
    assert month_patterns(2017) == month_patterns("2017") == ["2017-*"]
    assert month_patterns("2023q4") == ["2023-10", "2023-11", "2023-12"]
    assert [month_patterns(selection) for selection in ("2023-01", "*-01")] == [
        ["2023-01"],
        ["*-01"],
    ]
    for selection in ("2023-13", "2023q5", "../*", ""):
        with pytest.raises(ValueError):
            month_patterns(selection)


@pytest.mark.parametrize("name", SELECTION_REPORTS)
def test_selection_report_reads_only_selected_months(spark, archive, tmp_path, name):
    # Add a corrupt month outside the selection so that reading it fails the test.
    Path(archive.path("2021-04")).write_text("no Parquet")
    report = SELECTION_REPORTS[name]
    output_dir = tmp_path / "reports"
    for selection, months in [("2021q1", ["2021-01"]), ("2030*", [])]:
        report_df = write_selection_report(
            spark, str(tmp_path), name, selection, str(output_dir), FILENAME_TEMPLATE
        )
        assert_same_rows(report_df, report.build(archive.read_months(months)))
        [file] = (output_dir / selection.replace("*", "x") / name).glob("part-*")
        assert file.read_text().splitlines()[0] == ",".join(report_df.columns)


def test_repartitions_only_when_rows_are_not_clustered_by_month(spark):
    def make_df(month_expr: str):
        return spark.range(800, numPartitions=8).selectExpr(
            f"string({month_expr}) AS archive_month"
        )

    clustered = make_df("id div 80")
    interleaved = make_df("id % 10")
    assert (
        repartition_by_month_if_needed(clustered) is clustered
        and repartition_by_month_if_needed(interleaved) is not interleaved
    )


def test_move_export_round_trips_in_parquet_and_csv(spark, awkward_dir, tmp_path):
    for _ in range(2):
        moves = export_move_facts(load_games(spark, awkward_dir), str(tmp_path))
    assert {None, "", " 180 + 2 ", "60+0\n"} <= {
        row.TimeControl for row in moves.collect()
    }
    csv_df = read_report(spark, str(tmp_path / "moves.csv"), moves.schema)
    assert_same_rows(csv_df, moves, tolerance=0)
    assert len(moves.inputFiles()) > 1 and len(csv_df.inputFiles()) > 1


def test_write_moves_uses_requested_or_default_file_count(spark, tmp_path):
    write_moves(spark.range(100), str(tmp_path / "moves"), "csv", partitions=3)
    assert len(read_csv_files(tmp_path)) == 3
    write_moves(spark.range(100, numPartitions=1), str(tmp_path / "moves"), "csv")
    assert [len(rows) for rows in read_csv_files(tmp_path).values()] == [25] * 4


@pytest.mark.parametrize(
    "settings",
    [
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.maxRecordsPerFile": 10,
        },
        {"spark.sql.files.maxPartitionNum": 1, "spark.sql.files.openCostInBytes": 0},
    ],
)
def test_move_export_honors_file_count_without_splitting_games(
    spark, tmp_path, settings
):
    games = create_dataframe(spark, [game(f"g{n}") for n in range(300)])
    for n_files in (5, 3):
        with overridden(spark, settings):
            moves = export_move_facts(games, str(tmp_path), stages=True, files=n_files)
        parquet_rows_by_file = [
            pq.read_table(path).to_pylist() for path in tmp_path.rglob("part-*.parquet")
        ]
        for rows_by_file in parquet_rows_by_file, read_csv_files(tmp_path).values():
            assert len(rows_by_file) == n_files and all(rows_by_file)
            assert (
                sum(len({row["game_id"] for row in rows}) for rows in rows_by_file)
                == 300
            )
    for exported in moves, read_report(
        spark, str(tmp_path / "moves.csv"), moves.schema
    ):
        assert_same_rows(exported, move_facts(games, stages=True), tolerance=0)


@pytest.mark.parametrize(("n_copies", "n_plies"), [(1, 400), (400, 1)])
def test_move_export_spreads_skewed_game_across_all_files(
    spark, tmp_path, n_copies, n_plies
):
    games = [game(moves=build_movetext(*[("e4", 0.2, 180)] * n_plies))] * n_copies
    games += [game(f"g{n}", moves="1. e4 { [%eval 0.2]") for n in range(400)]
    moves = export_move_facts(create_dataframe(spark, games), str(tmp_path), files=5)
    row_counts = [len(rows) for rows in read_csv_files(tmp_path).values()]
    assert len(moves.inputFiles()) == len(row_counts) == 5
    assert moves.count() == sum(row_counts) == 400 and min(row_counts) > 40


def test_move_export_chooses_partitioning_from_small_sample(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    n_tasks = spark.sparkContext.defaultParallelism + 1
    games = (
        create_dataframe(spark, [game()] * 100 * n_tasks)
        .coalesce(1)
        .repartition(n_tasks)
    )
    moves = export_move_facts(
        games.mapInArrow(count_rows, GAMES_SCHEMA), str(tmp_path), files=2
    )
    assert moves.count() == 300 * n_tasks
    assert rows_read.value <= 100 * n_tasks + 100


def test_reconcile_export_counts_files_without_full_scan(spark, tmp_path):
    games = create_dataframe(spark, [game(f"g{n}") for n in range(151)])
    exported = export_move_facts(games, str(tmp_path), stages=True, files=3)
    largest_files = [
        max(tmp_path.glob(f"{dataset}/part-*"), key=lambda path: path.stat().st_size)
        for dataset in ("moves.parquet", "moves.csv")
    ]
    original_contents = {path: path.read_bytes() for path in largest_files}
    # Corrupt one file per format so that any full scan fails until the files are restored.
    for path, content in original_contents.items():
        path.write_bytes(content[::-1])
    totals = reconcile_export(exported, str(tmp_path))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert_same_rows(
        totals.select("n_moves", "n_games", "n_files"), [(453, 151, 3)] * 2
    )


@pytest.mark.parametrize(
    ("games", "counts"),
    [
        ([], []),
        ([game(moves=None), game(moves="")], []),
        (
            [game(None, timecontrol=None, moves=build_movetext(("e4", 0.2, None)))],
            [(1, 1, 0, None)],
        ),
        ([game(), game()], [(6, 1, 4, 20)]),
    ],
)
def test_reconcile_export_excludes_empty_files(spark, tmp_path, games, counts):
    exported = export_move_facts(
        create_dataframe(spark, games), str(tmp_path), stages=True, files=20
    )
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("moves.parquet/part-*")
    ]
    totals = reconcile_export(exported, str(tmp_path))
    assert_same_rows(
        totals.select("n_moves", "n_games", "n_scored", "total_time_spent", "n_files"),
        [(*row, len(row_counts) - row_counts.count(0)) for row in counts] * 2,
    )


def test_write_marker_does_not_overwrite_existing_marker(spark, tmp_path):
    write_marker(spark, str(tmp_path), "1.json", {"by": "première"})
    with pytest.raises(FileExistsError):
        write_marker(spark, str(tmp_path), "1.json", {"by": "second"})
    assert read_marker(spark, str(tmp_path), "1.json") == {"by": "première"}


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert first != second and first.startswith(shared_folder(spark))


def test_working_tables_cleans_up_only_its_own_scope_on_error(spark, stored_purposes):
    earlier_df = materialize_as_parquet(spark.range(3), "earlier")
    with pytest.raises(ZeroDivisionError), working_tables(spark):
        materialize_as_parquet(earlier_df, "own")
        scratch_folder(spark, "never-written")
        [concurrent_df] = map_concurrently(
            spark, lambda name: materialize_as_parquet(earlier_df, name), ["beside"]
        )
        assert stored_purposes() == ["beside", "earlier", "own"]
        raise ZeroDivisionError
    assert (
        stored_purposes() == ["beside", "earlier"]
        and earlier_df.count() == concurrent_df.count() == 3
    )


def test_materialized_result_outlives_intermediates_but_not_enclosing_scope(
    spark, stored_purposes
):
    with working_tables(spark):
        result = materialize_with_cleanup(
            spark, lambda: materialize_as_parquet(spark.range(3), "step"), "settled"
        )
        assert stored_purposes() == ["settled"] and result.count() == 3
    assert stored_purposes() == []


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_by_month_does_not_overwrite_existing_archive(spark, archive, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_by_month(create_dataframe(spark, [game()]), str(tmp_path))
    assert len(archive.months()) == 3


def test_check_tables_validates_schemas(spark, awkward_dir, tmp_path):
    check_tables(spark, awkward_dir)
    create_dataframe(spark, [game()]).drop("termination").write.parquet(
        table_path(str(tmp_path), "games")
    )
    with pytest.raises(SchemaError, match="termination is missing"):
        check_tables(spark, str(tmp_path))
