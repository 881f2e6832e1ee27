"""Test analysis jobs on synthetic edge-case games against manually calculated results.

Unless a case overrides the defaults, Ann (1500) beats Bo (1600) at 180+2 in January 2023. The game
has three plies, and Ann's second move is a blunder.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from hashlib import sha256
from itertools import product

import pytest

from flagfall.jobs import discover_jobs
from tests.support.compare import assert_same_rows
from tests.support.rows import game, message, build_movetext, write_tables

MID = "Intermediate"
DRAW = "1/2-1/2"
FORFEIT = "Time forfeit"
# Win percentage drop and accuracy when the eval falls from 0 to -3; accuracy when it is unchanged.
THREE_PAWNS_DROP = 25.11255
THREE_PAWNS_ACCURACY = 31.401731
EVEN_ACCURACY = 99.9999


def played(*plies: tuple, **overrides) -> dict:
    return game(moves=build_movetext(*plies), **overrides)


def game_id(key: str) -> str:
    return sha256(key.encode()).hexdigest()


def build_trend_rows(
    month: str, prior_year_share: float | None, **speeds: tuple
) -> list[tuple]:
    names = "UltraBullet", "Bullet", "Blitz", "Rapid", "Classic"
    return [
        (month, MID, name, *speeds.get(name, (0, 0.0, prior_year_share, 0.0, 2)))
        for name in names
    ]


# Maps each job name to (input, expected rows). The input is a list of games or a dict of tables.
CASES = {
    "advantage_conversion": (
        [played(("e4", 2.99), ("e5", 3), ("d4", "#-1"), ("d5", 0))],
        [(MID, "Blitz", "beginning", 2, 1, 0, 1, 1.5)],
    ),
    "blunder_rate_cube": (
        [game(blackelo=2000)] * 2,
        [
            (year, level, speed, stage, *counts, 1)
            for year, speed in product(["2023", "ALL"], ["Blitz", "ALL"])
            for stage in ("beginning", "ALL")
            for level, *counts in [
                (MID, 4, 2, 50.0),
                ("Expert", 2, 0, 0.0),
                ("ALL", 6, 2, 100 / 3),
            ]
        ],
    ),
    "blunder_replies": (
        [
            played(
                ("e4??", 0, 99),
                ("e5??", 0, 99),
                ("d4??", 0, 99),
                ("d5", 0, 98),
                ("c4", 0, 50),
            )
        ],
        [
            (MID, "Blitz", "unknown", 1, 1, 1.0),
            (MID, "Blitz", "quick", 1, 1, 1.0),
            (MID, "Blitz", "slow", 1, 0, 0.0),
        ],
    ),
    "blunders_by_clock_left": (
        [
            played(
                ("e4", 0, 10),
                ("e5", 0, 9),
                ("d4??", -3, 4),
                ("d5", -3, 3),
                ("c4", None, 2),
            )
        ],
        [
            (MID, "Blitz", 10, 1, 1, 1.0, THREE_PAWNS_ACCURACY),
            (MID, "Blitz", 5, 1, 0, 0.0, EVEN_ACCURACY),
            (MID, "Blitz", 0, 1, 0, 0.0, None),
        ],
    ),
    "clock_anomaly_audit": (
        [
            played(
                ("e4", None, 90), ("e5", None, 91), ("d4", None, 93), ("d5", None, 95)
            )
        ],
        [
            ("g", "2023-01", "White", True, 0, None),
            ("g", "2023-01", "Black", False, 1, 2),
        ],
    ),
    "feed_health": (
        {
            "live_plies": [
                *(message(n, "g", 0, "sent again") for n in (1, 2)),
                *(message(n, "g", 1, f"version {n}") for n in (3, 4)),
                message(5, "g", 2, "late", received=601),
                message(6, "g", 3, "undated", played=None, received=3600),
            ]
        },
        [
            (datetime(2024, 1, 1, 0), 3, 5, 1, 1, 1, 601.0),
            (datetime(2024, 1, 1, 1), 1, 1, 0, 0, 1, None),
        ],
    ),
    "filing_lag": (
        [
            game(),
            game(utcdate="2022.12.31"),
            game(utcdate="????.??.??"),
            game(utctime="24:00:00"),
        ],
        [(2023, 0, 1, 0, 0.25), (2023, 1, 1, 1, 0.25), (2023, None, 2, 0, 0.5)],
    ),
    "first_blunder_survival": (
        [
            game(blackelo=None),
            played(("e4", 0)),
            played(
                ("e4", 0),
                ("e5", 0),
                ("d4", 0),
                ("d5", 0),
                ("c4??", None),
                blackelo=None,
            ),
        ],
        [(MID, "Blitz", 1, 3, 0, 1.0), (MID, "Blitz", 2, 2, 1, 0.5)],
    ),
    "game_key_audit": (
        [
            *(game(site) for site in "aab"),
            game("a", moves=None, archive_month="2023-02"),
            game("c", utcdate=None, utctime="t"),
            game("c", utcdate="t", utctime=None),
        ],
        [
            (game_id("a||2023.01.15||12:00:00"), 3, 2, 2, "2023-01", "2023-02"),
            (game_id("c||t"), 2, 1, 2, "2023-01", "2023-01"),
        ],
    ),
    "game_labels": (
        [
            game(
                utcdate=None,
                timecontrol="480+0",
                blackelo=1399,
                moves="e4?? { evaluation ?? }",
            )
        ],
        [
            (
                game_id("g||12:00:00"),
                "g",
                2023,
                480,
                "Rapid",
                "Blitz",
                "Beginner",
                True,
                False,
                2,
            )
        ],
    ),
    "game_scorecards": (
        [
            played(("e4?!", 0), ("e5?", 3), ("d4??!", 12), blackelo=None),
            game("h", moves="%eval"),
        ],
        [
            ("g", "White", 1500, 2, 1, 0, 1, 100.0, 0.0),
            ("g", "Black", None, 1, 0, 1, 0, THREE_PAWNS_ACCURACY, 300.0),
            ("h", "White", 1500, 0, 0, 0, 0, None, None),
            ("h", "Black", 1600, 0, 0, 0, 0, None, None),
        ],
    ),
    "halved_clock_outcomes": (
        [
            played(
                ("e4", None, 91), ("e5", None, 90), blackelo=1500, termination=FORFEIT
            )
        ],
        [
            ("Blitz", False, True, 1, 1.0, 0.5, 0),
            ("Blitz", True, False, 1, 0.0, 0.5, 1),
        ],
    ),
    "increment_effect": (
        [
            game(),
            played(("e4??", 0), ("e5", 0), timecontrol="180+0"),
            game(timecontrol="60+0"),
        ],
        [(180, MID, "beginning", 2, 3, 0.5, 1 / 3, 2 / 3)],
    ),
    "level_transitions": (
        [
            *(
                game(whiteelo=rating, archive_month="2021-12")
                for rating in (1399, 1400)
            ),
            game(white="ANN", black="?", archive_month="2022-01"),
            game(white="?"),
        ],
        [
            (2021, "Beginner", MID, 1, 1.0),
            (2021, MID, "Inactive", 1, 1.0),
            (2022, MID, "Inactive", 1, 1.0),
        ],
    ),
    "mark_eval_agreement": (
        [
            played(
                ("e4??", 0),
                ("e5?!", 1),
                ("d4", 0),
                ("d5?", 1.5),
                ("c4!", 1.5),
                ("c5??", 5),
            )
        ],
        [
            (2023, "blunder", "unscored", 1, 0.5),
            (2023, "blunder", "blunder", 1, 0.5),
            (2023, "inaccuracy", "inaccuracy", 1, 1.0),
            (2023, "mistake", "mistake", 1, 1.0),
            (2023, "none", "inaccuracy", 1, 0.5),
            (2023, "none", "none", 1, 0.5),
        ],
    ),
    "movetext_audit": (
        [
            game("sound"),
            game("skipped", moves="1. e4 e5 { [%eval 0] } 2. Nf3 { } 2... Nc6 { }"),
            game("zero", moves="01. e4 { }"),
        ],
        [("skipped", "2023-01", True, 3, 2, 1), ("zero", "2023-01", False, 1, 1, 0)],
    ),
    "opening_traps": (
        [
            game(),
            game(result="*"),
            played(("e4", 0), ("f6??",), ("d4??",)),
            played(("a4??", 0)),
        ],
        [
            (MID, 1, "e4 e5 Qh5", 2, 1.0),
            (MID, 2, "a4", 1, 1.0),
            (MID, 3, "e4 f6", 1, 0.0),
        ],
    ),
    "player_form": (
        [
            played(("e4", 0), ("e5", 3), utcdate="2023.01.01"),
            *(
                played(("e4", 3), ("e5", 0), utcdate=day)
                for day in ("2023.01.30", "2023.01.31")
            ),
        ],
        [
            ("bo", date(2023, 1, 1), 1, THREE_PAWNS_ACCURACY, 1, THREE_PAWNS_ACCURACY),
            ("bo", date(2023, 1, 30), 1, 100.0, 2, 65.700866),
            ("bo", date(2023, 1, 31), 1, 100.0, 2, 100.0),
        ],
    ),
    "player_profiles": (
        {
            "games": [
                game(white="ANN", whiteelo=1700),
                game(black="?", utcdate="2023.01.16", timecontrol="60+0", result="*"),
            ],
            "accounts": [{"username": "ann", "title": "GM"}],
        },
        [
            ("ann", "GM", 2, 1, 0, 0, 1, 1700, 1500, "Blitz"),
            ("bo", None, 1, 0, 0, 1, 1, 1600, 1600, "Blitz"),
        ],
    ),
    "rating_distribution": (
        [
            game(whiteelo=199, blackelo=None),
            game(whiteelo=-1, blackelo=None),
            game(whiteelo=200),
        ],
        [
            (2023, "Blitz", "White", 0, 2, 99.0, 2 / 3),
            (2023, "Blitz", "White", 200, 1, 200.0, 1.0),
            (2023, "Blitz", "Black", 1600, 1, 1600.0, 1.0),
        ],
    ),
    "rating_gap_outcomes": (
        [
            game(whiteelo=1599),
            *(game(whiteelo=1600, result=result) for result in ("0-1", DRAW, "*")),
            game(whiteelo=0),
        ],
        [("Blitz", -50, 1, 0, 1, 1.0, 0.498561), ("Blitz", 0, 2, 1, 0, 0.25, 0.5)],
    ),
    "session_fatigue": (
        [
            game(black="?", utctime="12:00:00", result="0-1"),
            game(black="?", utctime="12:30:00"),
            game(black="?", utctime="13:00:01", result="*", moves=None),
        ],
        [(1, False, 2, 0.0, 2, 0.5), (2, True, 1, 1.0, 2, 0.5)],
    ),
    "speed_share_trend": (
        [
            game(archive_month="2022-01"),
            game(archive_month="2022-02", timecontrol="60+0"),
            game(),
        ],
        [
            *build_trend_rows("2022-01", None, Blitz=(2, 100.0, None, 100.0, 1)),
            *build_trend_rows(
                "2022-02", None, Bullet=(2, 100, None, 50, 1), Blitz=(0, 0, None, 50, 2)
            ),
            *build_trend_rows(
                "2023-01",
                0.0,
                Blitz=(2, 100.0, 100.0, 50.0, 1),
                Bullet=(0, 0.0, 0.0, 50.0, 2),
            ),
        ],
    ),
    "stage_lengths": (
        [played(*[("exd5",)] * 5, ("e4",)), played(("Ke2",), ("Ke7",), ("Ke1",))],
        [
            (2023, "Blitz", "beginning", 2, 0, 0.0, 2),
            (2023, "Blitz", "middle", 1, 1, 4.0, 2),
            (2023, "Blitz", "end", 1, 1, 2.0, 1),
        ],
    ),
    "think_time_by_move_number": (
        [
            played(("e4", None, 100), ("e5",), ("d4", None, clock))
            for clock in (103, 102, 100, 90)
        ],
        [(MID, "Blitz", 2, 3, 14 / 3, 2, 12)],
    ),
    "time_control_catalog": (
        [
            game(timecontrol=text)
            for text in ("29+0", " 440+1 ", " 440+1 ", "500+0", "-", None)
        ],
        [
            ("29+0", 1, 29, 0, 29, "UltraBullet", "Ultra Bullet", False),
            (" 440+1 ", 2, 440, 1, 480, "Rapid", "Blitz", True),
            ("500+0", 1, 500, 0, 500, "Rapid", "Rapid", False),
            ("-", 1, None, None, None, "Classic", "Classic", False),
        ],
    ),
    "time_forfeits_by_eval": (
        [
            played(("e4", last_eval), ("e5",), termination=FORFEIT)
            for last_eval in (-2, "#-1", 1.99, 2, "+1")
        ],
        [
            (MID, "Blitz", "winning", 2, 0.4),
            *(
                (MID, "Blitz", eval_label, 1, 0.2)
                for eval_label in ("level", "losing", "unknown")
            ),
        ],
    ),
    "time_lead_value": (
        [
            played(*[("e4", 0, 99)] * 38, ("e4", 0, 65), ("e5", 1, 35), blackelo=1500),
            game(),
        ],
        [
            ("Blitz", "better", 65, 1, 1.0, 0.5, 0),
            ("Blitz", "worse", 35, 1, 0.0, 0.5, 0),
        ],
    ),
    "time_scrambles": (
        [
            played(
                *(
                    ("e4" + "??" * (clock == 5), 0, clock)
                    for clock in (9, 9, 5, 9, 7, None, 10, 9)
                )
            )
        ],
        [("g", "White", 0, 3, 5, 1, 1.0)],
    ),
    "time_trouble_outcomes": (
        [
            played(
                *(("e4", None, clock) for clock in (18, 17, 30, 40)),
                termination=FORFEIT,
            ),
            played(("e4", None, 1), ("e5",)),
        ],
        [
            (MID, "Blitz", False, True, 1, 1.0, 0),
            (MID, "Blitz", True, False, 1, 0.0, 1),
        ],
    ),
    "turning_points": (
        [
            played(("e4", 0, 100), ("e5", 0, 100), ("Nf3??", -3, 90), ("d5", 0, 80)),
            played(("e4", 0), ("e5", 0)),
        ],
        [("g", 2, "White", "Nf3", THREE_PAWNS_DROP, 90, 10, "beginning")],
    ),
    "win_percent_calibration": (
        [
            played(("e4", 0), ("e5", 900), ("d4", "#2"), whiteelo=1399),
            played(("e4", 0), blackelo=1399, result=DRAW),
        ],
        [
            ("Beginner", 50, 2, 50.0, 75.0, 0.125),
            ("Beginner", 95, 1, 100.0, 100.0, 0.0),
        ],
    ),
    "winning_streaks": (
        [
            game(utctime=f"{hour}:00:00", result=DRAW if hour == 12 else "1-0")
            for hour in (10, 11, 11, 12, 13, 14)
        ],
        [("ann", datetime(2023, 1, 15, 10), datetime(2023, 1, 15, 11), 3, -100.0, 2)],
    ),
    "within_player_speed_effect": (
        [
            game(black="?"),
            played(
                ("e4??", 0),
                ("e5",),
                ("d4??",),
                white="ANN",
                black="?",
                timecontrol="60+0",
            ),
            played(("e4", 0), ("e5",), ("d4",), white="Cy", black="?"),
        ],
        [("Bullet", "Blitz", 1, 2, 2, 2.0, 4.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    jobs, data_dirs = discover_jobs(), {}
    for name, (inputs, _) in CASES.items():
        tables = inputs if isinstance(inputs, dict) else {"games": inputs}
        data_dirs[name] = write_tables(tmp_path_factory.mktemp(name), **tables)

    def run_job(name: str):
        return jobs[name](spark, data_dirs[name]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1], tolerance=1e-6)
