"""Tests of move tables and reports against hand-calculated results for four synthetic games."""

import re

import pytest
from pyspark.sql import functions as F

from flagfall.functions.stages import StageRule
from flagfall.operators.frames import union_by_name, with_period
from flagfall.operators.games import player_appearances
from flagfall.plans.moves.from_games import move_facts, run_side_movetext_blunders
from flagfall.plans.reports.accuracy import accuracy_by_stage, accuracy_by_time
from flagfall.plans.reports.blunders import blunders_by_year
from flagfall.plans.reports.curves import curves_by_band
from flagfall.plans.reports.speeds import time_control_share
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe, game, build_movetext, read_rows

QUICK_MATE = game(
    "https://example.org/g/1",
    whiteelo=1399,
    blackelo=2000,
    moves=build_movetext(
        ("e4", 0.2, 180),
        ("e5", 0.3, 180),
        ("Qh5?!", -0.4, 175),
        ("Nc6", -0.3, 181),
        ("Bc4", -0.35, 115),
        ("Nf6??", "#1", 178),
        ("Qxf7#", None, 54),
    ),
)
EXCHANGES = "e4 d5 exd5 Qxd5 d4 Qxd4?? Qxd4 e5 Qxe5+ Kd8 Kd1 Kd7".split()
THREE_STAGES = game(
    "https://example.org/g/2",
    blackelo=2100,
    timecontrol="480+0",
    moves=build_movetext(*((move, 0.0, 480) for move in EXCHANGES)),
)
UNCOMMENTED = game(
    whiteelo=1400, blackelo=1999, timecontrol="15+0", moves="1. e4 e5 1/2-1/2"
)
UNRATED = game(
    whiteelo=None,
    blackelo=None,
    timecontrol="-",
    moves=build_movetext(("d4", 0.0), ("g5??", 3.0)),
)
EXAMPLE_GAMES = [QUICK_MATE, THREE_STAGES, UNCOMMENTED, UNRATED]


def assert_rows_close(actual, expected):
    assert_same_rows(actual, expected, tolerance=1e-7)


def test_move_facts(spark):
    moves = move_facts(create_dataframe(spark, [QUICK_MATE]))
    assert {row.game_id for row in moves.collect()} == {
        "eb96195d95357bffe252682a615e2c57237dd8395b8b4b42279c4a2a609ac46e"
    }
    assert_rows_close(
        moves.select(
            "move_index",
            "player",
            "centipawns",
            "win_percent",
            "time_spent",
            "accuracy",
        ),
        [
            (0, "White", 20, 51.840208, None, None),
            (1, "Black", 30, 52.758755, None, 100),
            (2, "White", -40, 46.324562, 5, 74.793601),
            (3, "Black", -30, 47.241245, -1, 100),
            (4, "White", -35, 46.782632, 60, 97.960296),
            (5, "Black", None, None, 3, None),
            (6, "White", None, None, 61, None),
        ],
    )


def test_move_facts_with_mover_perspective_and_increment(spark):
    moves = move_facts(
        create_dataframe(spark, [QUICK_MATE]), perspective="mover", add_increment=True
    )
    assert_rows_close(
        moves.filter("move_index IN (2, 3)").select(
            "move_index", "time_spent", "accuracy"
        ),
        [(2, 7, 74.793601), (3, 1, 95.963358)],
    )


@pytest.mark.parametrize(
    ("perspective", "accuracy"), [("white", 100), ("mover", 31.401731)]
)
def test_black_blunder_accuracy_depends_on_perspective(spark, perspective, accuracy):
    moves = move_facts(create_dataframe(spark, [UNRATED]), perspective=perspective)
    assert_rows_close(
        moves.filter("player = 'Black'").select("accuracy"), [(accuracy,)]
    )


def test_unknown_perspective_raises(spark):
    with pytest.raises(ValueError):
        move_facts(create_dataframe(spark, []), perspective="black")


def test_move_facts_assigns_game_stages(spark):
    moves = (
        move_facts(create_dataframe(spark, [THREE_STAGES]), stages=True)
        .orderBy("move_index")
        .collect()
    )
    assert [row.game_stage for row in moves] == 8 * ["beginning"] + 3 * ["middle"] + [
        "end"
    ]


def test_stage_thresholds_are_configurable(spark):
    report = accuracy_by_stage(
        create_dataframe(spark, [THREE_STAGES]), stages=StageRule(2, 1)
    )
    counts = report.groupBy("game_stage").agg(F.sum("n_moves"))
    assert_same_rows(counts, [("beginning", 1), ("middle", 6), ("end", 3)])


def test_player_appearances(spark):
    appearances = player_appearances(create_dataframe(spark, [QUICK_MATE]))
    assert_same_rows(
        appearances.select("side", "rating", "player", "opponent", "score"),
        [("White", 1399, "ann", "bo", 1.0), ("Black", 2000, "bo", "ann", 0.0)],
    )


def test_time_control_share(spark):
    assert_rows_close(
        time_control_share(create_dataframe(spark, EXAMPLE_GAMES)).drop("year"),
        [
            ("Beginner", "Blitz", 1, 1, 100),
            ("Intermediate", "Rapid", 1, 3, 33.333333),
            ("Intermediate", "UltraBullet", 2, 3, 66.666667),
            ("Expert", "Blitz", 1, 4, 25),
            ("Expert", "Rapid", 1, 4, 25),
            ("Expert", "Classic", 2, 4, 50),
        ],
    )


def test_blunder_report(spark):
    expected_timed = [
        ("2023", "Beginner", "Blitz", 1, 1, 1),
        ("2023", "Intermediate", "Blitz", 1, 1, 1),
    ]
    games = create_dataframe(spark, EXAMPLE_GAMES)
    assert_rows_close(
        blunders_by_year(games),
        [*expected_timed, ("2023", "Expert", "Classic", 1, 1, 1)],
    )
    assert_rows_close(blunders_by_year(games, timed_only=True), expected_timed)


def test_accuracy_reports(spark):
    games = create_dataframe(spark, [QUICK_MATE])
    assert_rows_close(
        accuracy_by_time(games),
        [
            ("2000+", 3, None, 1),
            ("<1400", 5, 74.793601, 1),
            ("<1400", 60, 97.960296, 1),
        ],
    )
    narrow_band_report = accuracy_by_time(games, band_width=200)
    assert_rows_close(
        narrow_band_report,
        [(1200, 5, 74.793601, 1), (1200, 60, 97.960296, 1), (2000, 3, None, 1)],
    )
    assert_rows_close(
        curves_by_band(narrow_band_report, [2000, 2200]),
        [(2000, "Elo 2000-2199", 3, None)],
    )


def test_stage_report(spark):
    assert_rows_close(
        accuracy_by_stage(create_dataframe(spark, [THREE_STAGES])),
        [
            (2023, "expert", 0, "beginning", 99.9999, 3, 3),
            (2023, "expert", 0, "end", 99.9999, 1, 1),
            (2023, "expert", 0, "middle", 99.9999, 1, 1),
            (2023, "intermediate", 0, "beginning", 99.9999, 3, 3),
            (2023, "intermediate", 0, "middle", 99.9999, 2, 2),
        ],
    )


@pytest.mark.parametrize(
    "report", [time_control_share, blunders_by_year, accuracy_by_stage]
)
def test_reports_accept_minimal_pgn_columns_with_year(spark, report):
    games = create_dataframe(spark, EXAMPLE_GAMES)
    pgn_columns = [
        "Site",
        "UTCDate",
        "UTCTime",
        "WhiteElo",
        "BlackElo",
        "TimeControl",
        "Moves",
    ]
    projections = [games.select(pgn_columns), games.select(pgn_columns[::-1])]
    games_with_year = union_by_name(with_period(df, "year", 2023) for df in projections)
    assert_same_rows(report(games_with_year), report(games.union(games)))


def test_side_movetext_blunders(spark, data_dir):
    expected = []
    for row in read_rows(data_dir):
        if "eval" in (movetext := row["moves"] or ""):
            # The movetext may have one trailing line break; a match never spans lines.
            white, black = (
                re.sub(
                    rf"{turn_pattern}[^\r\n]*?(?={reply_pattern}|(\r?\n)?\Z)",
                    "",
                    movetext,
                    flags=re.A,
                ).strip(" ")
                for turn_pattern, reply_pattern in [
                    (r"\d+\.{3}", r"\d+\.\s"),
                    (r"\d+\.\s+", r"\d+\.{3}\s"),
                ]
            )
            blunder_counts = (text.count("??") for text in (white, black, movetext))
            expected.append((row["site"], white, black, *blunder_counts))
    assert_same_rows(run_side_movetext_blunders(spark, data_dir), expected)
