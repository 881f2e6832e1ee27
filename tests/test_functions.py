"""Boundary value tests for column functions, with ANSI mode enabled and disabled."""

from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flagfall.functions import (
    games,
    movetext,
    numeric,
    periods,
    plies,
    ratings,
    scoring,
)
from flagfall.functions import time_controls as controls
from flagfall.functions.stages import STANDARD_STAGES
from tests.support.compare import assert_same_rows
from tests.support.rules import parse_moves


def accuracy_between(before, after):
    return scoring.move_accuracy(scoring.win_drop(before, after))


def clock_seconds(ply):
    return plies.to_seconds(plies.clock_text(ply))


TWO_MOVES = "1. e4 { a } 1... e5?? { b } 2. d4 { c } 1-0"

# Each case is (function, argument types, {input: expected output}).
CASES = {
    "standard speeds": (
        controls.time_category,
        ["string"],
        {"29+0": "UltraBullet", "30+0": "Bullet", "179+0": "Bullet", "180+0": "Blitz"}
        | {"479+0": "Blitz", "480+0": "Rapid", "1499+0": "Rapid", " 180 + 2 ": "Blitz"}
        | dict.fromkeys(["1500+0", "-", "300", "", None, "60+0\n", "1+2+3"], "Classic"),
    ),
    "blunder speeds": (
        partial(controls.time_category, scheme=controls.BLUNDER_SPEEDS),
        ["string"],
        {"29+0": "Ultra Bullet", "480+0": "Blitz", "499+0": "Blitz", "300+5": "Rapid"},
    ),
    "time control parts": (
        controls.parse_time_control,
        ["string"],
        {
            "180+2": (180, 2),
            " 0 + 007": (0, 7),
            "180+": (None, None),
            None: (None, None),
        },
    ),
    "estimated seconds": (
        controls.estimated_seconds,
        ["string"],
        {"180+2": 260, "9999999+9999999": 409_999_959, "10000000+0": None},
    ),
    "time trouble": (
        controls.in_time_trouble,
        ["int", "int"],
        {(17, 180): True, (18, 180): False, (1, 15): True, (2**31 - 1, 60): False},
    ),
    "rating level": (
        ratings.rating_level,
        ["int"],
        {1399: "Beginner", 1400: "Intermediate", 1999: "Intermediate", 2000: "Expert"}
        | {None: "Expert"},
    ),
    "game level": (
        ratings.game_level,
        ["int", "int"],
        {
            (1399, 2500): "Beginner",
            (None, 1500): "Intermediate",
            (None, None): "Expert",
        },
    ),
    "rating band": (
        ratings.rating_band,
        ["int"],
        {1399: 1200, 1400: 1400, 1599: 1400, -1: 0, -201: -200, None: None},
    ),
    "blunder count": (
        movetext.blunder_count,
        ["string"],
        {"?": 0, "?!": 0, "??": 1, "???": 1, "????": 2, None: None},
    ),
    "White's movetext": (
        partial(movetext.side_movetext, side="White"),
        ["string"],
        {TWO_MOVES: "1. e4 { a } 2. d4 { c } 1-0", "1. e4 e5 0-1": "1. e4 e5 0-1"},
    ),
    "Black's movetext": (
        partial(movetext.side_movetext, side="Black"),
        ["string"],
        {TWO_MOVES: "1... e5?? { b }", "1. e4 e5 0-1": ""},
    ),
    "last token": (
        movetext.last_token,
        ["string"],
        {"a\n1-0\t\n": "1-0", "*": "*", " ": ""},
    ),
    "plies": (
        movetext.ply_texts,
        ["string"],
        {"a} b}} c": ["a", " b", ""], "a": [], None: []},
    ),
    "eval": (
        plies.eval_pawns,
        ["string"],
        {"%eval -1.5": -1.5, "%eval 3": 3.0, "%eval 3.]": 3.0}
        | dict.fromkeys(["%eval #-3", "%eval +0.5", "e4", None]),
    ),
    "mate": (
        plies.mate_sign,
        ["string"],
        {"%eval #3": 1, "%eval #-0": -1, "Qf7# %eval 1": None},
    ),
    "clock": (
        clock_seconds,
        ["string"],
        {"%clk 1:02:03": 3723, "%clk 0:00:09.7": 9, "%clk 596523:14:07": 2**31 - 1}
        | dict.fromkeys(
            ["%clk 596523:14:08", "%clk 99999999999:0:0", "%clk 3:00", "", None]
        ),
    ),
    "notation": (
        plies.move_notation,
        ["string"],
        {"9. Nbd2!": "Nbd2", " 40... cxb1=Q+": "cxb1=Q+", "5. O-O": "", "e5": ""},
    ),
    "mark": (
        plies.mark,
        ["string"],
        {"1. e4?! {": "?!", "1. e4 { ??": "", "1. e4! e5??": "!"},
    ),
    "accuracy": (
        accuracy_between,
        ["double", "double"],
        {
            (0.0, 0.0): 99.9999,
            (0.0, -1.0): 66.242364,
            (10.0, -10.0): 0.0,
            (0.0, 1.0): 100.0,
        }
        | {(None, 0.0): None, (0.0, None): None, (-1e9, 1e9): 100.0},
    ),
    "stage": (
        STANDARD_STAGES.stage,
        ["int", "int"],
        {(4, 1): "beginning", (5, 1): "middle", (0, 2): "end"},
    ),
    "player name": (
        games.player_name,
        ["string"],
        {"Ann_1": "ann_1", "ÉVA": "Éva", "?": None, "": None, None: None},
    ),
    "game key": (
        games.game_key,
        ["string", "string", "string"],
        {("a", "b", "c"): "a||b||c", (None, "b", ""): "b||", (None, None, None): ""},
    ),
    "start": (
        games.start_seconds,
        ["string", "string"],
        {("1970.01.02", "00:00:01"): 86_401, ("1969.12.31", "23:59:59"): -1}
        | dict.fromkeys(
            [("2021.02.29", "12:00:00"), ("2021.2.1", "12:00:00"), (None, None)]
        )
        | dict.fromkeys([("2021.02.01", "24:00:00"), ("2021.02.01", "12:00:60")]),
    ),
    "report period": (
        periods.report_period,
        ["string"],
        {
            "2020-12": "2020",
            "2021-01": "2021q1",
            "2021-03": "2021q1",
            "2023-10": "2023q4",
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_boundary_values(either_mode, name):
    function, types, examples = CASES[name]
    inputs = [args if isinstance(args, tuple) else (args,) for args in examples]
    schema = ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(types))
    df = either_mode.createDataFrame(inputs, schema)
    actual = df.select("*", function(*map(F.col, df.columns))).collect()
    expected = [(*args, value) for args, value in zip(inputs, examples.values())]
    assert_same_rows(actual, expected, tolerance=1e-7)


def test_classify_rejects_wrong_label_count(spark):
    with pytest.raises(ValueError):
        numeric.classify(F.lit(1), (1, 2), ("a", "b"))


MOVETEXT_FRAGMENTS = [
    "e4",
    "Nf3+",
    " ",
    "\n",
    "{",
    "}",
    "?",
    "!",
    "1.",
    "2...",
    "1-0",
    "1/2-1/2",
    "*",
    "é",
]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(MOVETEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=100,
    )
)
def test_move_list_matches_reference_parser_on_arbitrary_text(spark, texts):
    moves = F.col("moves")
    df = spark.createDataFrame([(text,) for text in texts], "moves string")
    for text, actual, annotations in df.select(
        moves, movetext.move_list(moves), movetext.move_annotations(moves)
    ).collect():
        assert actual == parse_moves(text)
        assert len(annotations) == len(actual)


def test_long_movetext_is_parsed_without_truncation(spark):
    text = F.concat(
        F.repeat(F.lit("1. { x } "), 200_000), F.repeat(F.lit("y"), 500_000)
    )
    actual = spark.range(1).select(
        F.length(movetext.move_list(text)[0]),
        F.size(movetext.ply_texts(text)),
        F.length(movetext.last_token(text)),
    )
    assert tuple(actual.first()) == (500_000, 200_000, 500_000)
