"""Edge-case test tables. All data is synthetic, and much of it is intentionally malformed."""

import random

from tests.support.rows import game, message, build_movetext, ply, make_revision

MOVETEXTS = [
    None,
    "",
    " \t\n",
    "}",
    "}}{{",
    "%eval",
    "1-0",
    "1. e4 { my evaluation?? ??? ???? } 1-0",
    "1. e4 { [%eval 0.1] [%clk 0:03:00] } 1... e5 { [%eval 0.",
    "1. e4 e5 { [%eval 0.2] [%clk 0:01:00] } 2. Nf3?? { [%eval 4] [%clk 0:00:50] } 0-1",
    "1. e4 { [%eval 0.2] } { ♞ naïve 𝄞 x Kxe5?? } 1... e5!? { [%clk 0:00:09.7] [%eval -0.3] } *",
    "1.  e4  {  [%eval  +0.5]  [%clk  0:03:00]  }\n1...\te5???  {  [%eval 1.]  }\r\n1-0\n",
    "1.e4{[%eval 1][%clk 0:0:9]}1...e5{[%eval -0.00][%clk 0:0:8]}2. ?? {[%eval #-0]}1-0",
    "01. e4 { [%eval #2] [%eval -7] } 1.... e5 { [%eval -7] [%eval #2] } 2.. d4 { } 11-0",
    "1. e4 { [%eval 900] [%clk 596523:14:07] } 1... e5 { [%eval -900] [%clk 596523:14:08] } "
    "2. d4 { [%eval 0] [%clk 0:00:02] } 2... d5 { [%clk 99999999999999999999:00:00] } 1-0",
    "1. e4 e5 2. Nf3 Nc6 3. Bb5 a6 1/2-1/2",
    "1. Nf3 Nc6 2. e4 e5 3. Bb5+ 1-0 Nf6 4. O-O 0-0 0-1",
    "1. Nf3 Nf6 2. Ng1 Ng8 3. Nf3 Nf6 4. e4 *",
    "?! e4 e5",
]
MOVES = ["e4", "e5", "Nf3", "exd5", "Qxd5+", "Ke2", "Kxf7", "O-O", "cxb8=Q#"]
MARKS = [""] * 6 + ["?", "?!", "??", "??", "!", "!??"]
EVALS = [0, 0.0, 0.3, -0.3, 1.1, -1.1, 2, -2, 3, -3, 12.5, -12.5, "#3", "#-2", None]
CLOCKS = [0, 3, 5, 6, 9, 9, 9, 10, 17, 18, 60, 66, 70, 300, None]
NAMES = [
    "Ann",
    "ANN",
    "Bo",
    "Two Words",
    "Éva",
    "éva",
    "İ",
    "zed",
    "😀",
    "￮",
    "?",
    "",
    None,
]
RATINGS = [
    None,
    -201,
    -1,
    0,
    1,
    850,
    1399,
    1400,
    1999,
    2000,
    2250,
    4000,
    4001,
    2**31 - 1,
    -(2**31),
]
TIME_CONTROLS = ["60+0", "60+1", "180+0", "180+2", " 180 + 2 "]
TIME_CONTROLS += ["29+0", "480+0", "499+0", "0+0", "1500+0"]
INVALID_TIME_CONTROLS = [
    None,
    "",
    "-",
    "?",
    "300",
    "-5+3",
    "60+0\n",
    "1+2+3",
    "12345678+0",
    "６0+0",
]
DATES = [
    "2023.01.15",
    "2023.01.16",
    "2023.02.13",
    "2023.02.14",
    "2020.02.29",
    "1969.12.31",
]
INVALID_DATES = [
    None,
    "????.??.??",
    "2021.02.29",
    "2023-01-15",
    "2023.1.15",
    "2023.01.15\n",
]
VALID_TIMES = ["00:00:00", "00:30:00", "01:00:01", "23:45:00", "23:59:59"]
INVALID_TIMES = [None, "24:00:00", "12:00:60", "1:00:00"]
RESULTS = ["1-0", "1-0", "0-1", "0-1", "1/2-1/2", "*", "½-½", None]
MONTHS = [
    "2019-12",
    "2020-12",
    "2021-01",
    "2021-03",
    "2021-04",
    "2021-12",
    "2023-01",
    "2024-06",
]

HEADER = '[Event "x"]\n[Site "s"]\n'
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
PGN_TEXTS = [
    None,
    "",
    "log line only",
    f"{BYTE_ORDER_MARK}{HEADER}\n1. e4 e5 1-0\n\n{HEADER}\n1. d4",
    'export started\r\n[Event "x"]\r\n[Site "s"]\n\r\n 1. e4 {\r\n[%clk 0:01:00] }\t\r\n*',
    '[Event "x"]\n[White "no site"]\n\n1-0\n[Event "y"]\n[Site ""]\n[Site "second"]\n0-1',
    f'{HEADER}[WhiteElo "?"]\n[BlackElo "-12"]\n[White "a "b"]"]\n'
    '[Black "c\N{LINE SEPARATOR}d"]\n1/2-1/2',
    f'{HEADER}[WhiteElo "1234567890"]\n[BlackElo " 5"]\n [Result "1-0"]\n1. e4 11-0\n[UTCTime "t"]',
    '[Event "cut\n[Site "s"]\n1. e4 \N{NO-BREAK SPACE} *\n\n\n x [Event "mid-line"] *',
    f"{2 * BYTE_ORDER_MARK}{HEADER}*",
]


def _games(rng: random.Random) -> list[dict]:
    def generate_movetext() -> str:
        plies = [
            (
                rng.choice(MOVES) + rng.choice(MARKS),
                rng.choice(EVALS),
                rng.choice(CLOCKS),
            )
            for _ in range(rng.choice([1, 2, 5, 14, 25, 44]))
        ]
        return build_movetext(*plies, result=rng.choice(["1-0", "0-1"]))

    rows = [
        game(
            rng.choice(
                [None, "", "?", *(f"g{n}" for n in range(60)), f"u{i}", f"v{i}"]
            ),
            utcdate=rng.choice(4 * DATES + INVALID_DATES),
            utctime=rng.choice(4 * VALID_TIMES + INVALID_TIMES),
            white=rng.choice(NAMES),
            black=rng.choice(NAMES),
            result=rng.choice(RESULTS),
            whiteelo=rng.choice(RATINGS),
            blackelo=rng.choice(RATINGS),
            timecontrol=rng.choice(3 * TIME_CONTROLS + INVALID_TIME_CONTROLS),
            termination=rng.choice(["Normal", "Time forfeit", "Time forfeit", None]),
            moves=moves,
            archive_month=rng.choice(MONTHS),
        )
        for i, moves in enumerate(
            6 * MOVETEXTS + [generate_movetext() for _ in range(250)]
        )
    ]
    # Add a long session that crosses midnight into a Thursday, the Unix epoch week boundary.
    for step in range(48):
        day, minutes = divmod(12 * 60 + 30 * step, 24 * 60)
        start = {
            "utcdate": f"2023.01.{18 + day}",
            "utctime": "%02d:%02d:00" % divmod(minutes, 60),
        }
        rows.append(
            game(f"m{step}", white="Marathon", result=rng.choice(RESULTS), **start)
        )
    month_only_row = dict.fromkeys(game()) | {"archive_month": "2025-01"}
    return [*rows, *rows[::9], *[rows[-60]] * 40, month_only_row]


def _generate_revisions(rng: random.Random) -> list[dict]:
    rows = [
        make_revision(
            revision_id,
            rng.choice(["?", "new", *(f"g{n}" for n in range(12))]),
            made=rng.randrange(4),
            received=rng.randrange(100),
            delete=rng.random() < 0.4,
            moves=rng.choice(MOVETEXTS),
            whiteelo=rng.choice(RATINGS),
            archive_month=rng.choice([*MONTHS, "2026-02"]),
        )
        for revision_id in rng.sample(range(1000), 50)
    ]
    return rows + rows[::5]


def _generate_live_plies(rng: random.Random) -> list[dict]:
    rows = []
    for message_id in rng.sample(range(10_000), 700):
        move_index = rng.choice([*range(24), 63, 64, 4094, 4095, 4096, 4097, 9000])
        move = rng.choice(MOVES) + rng.choice(MARKS)
        text = ply(move_index, move, rng.choice(EVALS), rng.choice(CLOCKS))
        event_time = 300 * rng.randrange(60) + rng.choice([0, 0, 0.000001, 299.5])
        rows.append(
            message(
                message_id,
                rng.choice(["?", "", "hot", "hot", "hot", *"abcdefg"]),
                move_index,
                rng.choice([text] * 12 + ["", None]),
                played=rng.choice([event_time] * 12 + [None]),
                received=event_time + rng.choice([-5, 0, 1, 1, 600, 600.000001, 9000]),
                username=rng.choice(NAMES),
                timecontrol=rng.choice(3 * TIME_CONTROLS + INVALID_TIME_CONTROLS),
                result=rng.choice([None, "1-0"]),
            )
        )
    for message_id, move_index in enumerate([2, 0, 1, 1, 2]):
        overrides = {
            "result": "0-1" if move_index == 2 else None,
            "received": 4000 * message_id,
        }
        rows.append(
            message(
                20_000 + message_id,
                "whole",
                move_index,
                ply(move_index, "e4", message_id),
                **overrides,
            )
        )
    return rows


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    lines = [
        "1. e4",
        "1. e4 e5",
        "e4 { x } e5!",
        "1. e4 e5 2. Nf3 Nc6 3. Bb5 a6",
        "1. e",
        "",
        "*",
    ]
    lines += [
        "1. Nf3 Nc6 2. e4 e5 3. Bb5",
        "1. Nf3",
        "1. e4 e5 2. Nf3 Nc6 3. Bb5 a6 4. Ba4",
        "?",
    ]
    return {
        "games": _games(rng),
        "game_revisions": _generate_revisions(rng),
        "live_plies": _generate_live_plies(rng),
        "pgn_dumps": [
            {"dump_id": dump_id, "archive_month": MONTHS[dump_id % 3], "pgn": text}
            for dump_id, text in enumerate(PGN_TEXTS)
        ],
        "accounts": [
            {"username": name, "title": title, "assisted": label}
            for name, title, label in [
                ("ann", "GM", 0),
                ("bo", None, 1),
                ("éva", "FM", None),
                ("zed", None, 1),
                ("marathon", "BOT", 0),
                ("two words", None, 7),
                ("idle", "IM", 0),
            ]
        ],
        "openings": [
            {"opening_id": 20 - i, "opening_name": f"Line {i}", "moves": line}
            for i, line in enumerate(lines)
        ],
    }
