"""Test game replay against a brute-force reference implementation of the rules of chess."""

import random
import re
from collections import Counter, defaultdict
from statistics import fmean, median_low

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flagfall.functions.boards import placement
from flagfall.operators.replay import boards_after, valid_move_count
from flagfall.plans.archive.audits import run_move_legality_audit
from flagfall.plans.openings.evaluations import run_position_eval_transfer
from flagfall.plans.openings.positions import run_position_frequency
from flagfall.plans.quality.endgames import endgame_outcomes
from flagfall.plans.quality.stages import run_stage_vs_material
from flagfall.session import overridden
from flagfall.sources.tables import load_games
from tests.support.compare import assert_same_rows
from tests.support.rules import Position, replay_moves, replayed_games


def evaluate_column(spark, move_lists, column):
    table = pa.table({"moves": pa.array(move_lists, pa.list_(pa.string()))})
    return (
        spark.createDataFrame(table)
        .select(column.alias("value"))
        .toArrow()["value"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def random_games():
    """Generate legal games biased towards pawn moves and castling to exercise the rarer rules."""
    rng, games = random.Random(1), []
    for _ in range(60):
        position, moves = Position.start(), []
        while len(moves) < 160 and (successors := position.successors()):
            weights = [
                50 if "O" in move else 4 if move[0].islower() else 1
                for move in successors
            ]
            moves += rng.choices(list(successors), weights)
            position = successors[moves[-1]]
        games.append(moves)
    return games


def test_boards_match_reference_for_random_games(spark, random_games):
    distinct_moves = {move for moves in random_games for move in moves}
    assert {"O-O", "O-O-O"} <= distinct_moves and any(
        "=N" in move for move in distinct_moves
    )
    boards = evaluate_column(
        spark, random_games, F.transform(boards_after(F.col("moves")), placement)
    )
    assert boards == [
        [position.placement() for position in replay_moves(moves)]
        for moves in random_games
    ]


def test_valid_move_count_matches_reference_for_mutated_moves(spark, random_games):
    rng = random.Random(2)
    move_lists = []
    expected = []
    for moves in random_games:
        positions = replay_moves(moves)
        for depth in rng.sample(range(1, len(moves)), min(6, len(moves) - 1)):
            legal_moves = positions[depth - 1].successors()
            earlier_moves = positions[depth - 3].successors()
            variants = {"O-O", "O-O-O", *rng.choices(moves, k=10), *earlier_moves}
            for move in legal_moves:
                unqualified = move[0] + "x" * ("x" in move) + move.split("=")[0][-2:]
                qualified = move[0] + rng.choice("abcdefgh12345678") + move[1:]
                variants |= {
                    move,
                    unqualified,
                    qualified,
                    move.replace("x", ""),
                    f"{move[:-2]}x{move[-2:]}",
                }
                variants |= {move.split("=")[0], f"{move}=Q"}
            for variant in sorted(variants):
                move_lists.append([*moves[:depth], variant])
                expected.append(depth + (variant in legal_moves))
    assert (
        evaluate_column(spark, move_lists, valid_move_count(F.col("moves"))) == expected
    )


@pytest.mark.parametrize(
    ("line", "last_is_valid"),
    [
        ("e4 a6 e5 d5 exd6", True),
        ("e4 d5 e5 a6 exd6", False),
        ("e4 a5 e5 Ra6 Ke2 Rh6 Kd3 Rh5 Kc4 h6 Kb5 f5 exf6", False),
        ("e4 e5 Nf3 Nf6 Bc4 Bc5 O-O+", True),
        ("e4 e5 Nf3 Nf6 Bc4 Bc5 0-0", False),
        ("e4 e5 Nf3 Nf6 Bc4 Bc5 Rg1 a6 Rh1 a5 O-O", False),
        ("e4 b6 Nf3 Ba6 g3 h6 Bg2 h5 O-O", False),
        ("g3 b6 Bh3 Bb7 a3 Bxh1 Nf3 Bxf3 O-O", False),
        ("d4 a6 Nf3 a5 Nd2", False),
        ("d4 a6 Nf3 a5 Nbd2", True),
        ("d4 a6 Nf3 a5 N1d2", False),
        ("d4 e6 Nc3 Bb4 e3 a6 Ne2", True),
        ("d4 e6 Nc3 Bb4 e3 a6 Nge2", False),
        ("e4#", True),
        ("e4++", False),
        ("Pe4", False),
    ],
)
def test_move_validation_edge_cases(spark, line, last_is_valid):
    moves = line.split()
    expected = len(moves) - 1 + last_is_valid
    assert len(replay_moves(moves)) == expected
    assert evaluate_column(spark, [moves], valid_move_count(F.col("moves"))) == [
        expected
    ]


def test_boards_after_handles_batches_without_valid_moves(spark):
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        assert evaluate_column(
            spark, [None, [], [""]], boards_after(F.col("moves"))
        ) == [[], [], []]


def test_move_legality_audit(spark, data_dir):
    expected = [
        (
            game["site"],
            game["archive_month"],
            len(moves),
            len(positions),
            moves[len(positions)],
        )
        for game, moves, positions in replayed_games(data_dir)
        if len(positions) < len(moves)
    ]
    assert expected
    assert_same_rows(run_move_legality_audit(spark, data_dir), expected)


def test_stage_vs_material(spark, data_dir):
    pawn_counts = defaultdict(list)
    stage_counts = Counter()
    for _, moves, positions in replayed_games(data_dir):
        captures, king_moves = 0, [0, 0]
        for index, (move, position) in enumerate(zip(moves, positions)):
            captures += "x" in move
            king_moves[index % 2] += move.startswith("K")
            stage = (
                "end"
                if max(king_moves) >= 2
                else "middle" if captures >= 5 else "beginning"
            )
            material = "".join(position.board.values()).lower()
            pawn_counts[stage, len(material) - 2 - material.count("p")].append(
                material.count("p")
            )
            stage_counts[stage] += 1
    expected = [
        (stage, n_pieces, len(counts), len(counts) / stage_counts[stage], fmean(counts))
        for (stage, n_pieces), counts in pawn_counts.items()
    ]
    assert_same_rows(run_stage_vs_material(spark, data_dir), expected)


def test_position_frequency(spark, data_dir):
    scores = defaultdict(dict)
    depths = defaultdict(list)
    replies = defaultdict(set)
    for game_id, (game, moves, positions) in enumerate(replayed_games(data_dir)):
        if positions:
            replies[Position.start().placement(), "White"].add(moves[0].rstrip("+#"))
        for depth, position in enumerate(positions, start=1):
            key = position.placement(), "White" if position.white else "Black"
            scores[key][game_id] = {"1-0": 1, "0-1": 0, "1/2-1/2": 0.5}.get(
                game["result"]
            )
            depths[key].append(depth)
            if depth < len(positions):
                replies[key].add(moves[depth].rstrip("+#"))
    expected = []
    for key, scores_by_game in scores.items():
        valid_scores = [score for score in scores_by_game.values() if score is not None]
        if len(scores_by_game) >= 5:
            mean = fmean(valid_scores) if valid_scores else None
            expected.append(
                (*key, len(scores_by_game), min(depths[key]), len(replies[key]), mean)
            )
    assert_same_rows(run_position_frequency(spark, data_dir), expected)


def test_position_eval_transfer(spark, data_dir):
    evals_by_position, unanalysed = defaultdict(list), []
    for game, moves, positions in replayed_games(data_dir):
        keys = [(position.placement(), position.white) for position in positions]
        if "%eval" not in (game["moves"] or ""):
            unanalysed += [
                (game["site"], game["archive_month"], *move) for move in enumerate(keys)
            ]
        elif len(plies := game["moves"].split("}")[:-1]) == len(moves):
            for key, text in zip(keys, plies):
                evals_by_position[key] += map(
                    float, re.findall(r"%eval\s+(-?\d+\.?\d*)", text)[:1]
                )
    expected = [
        (*move, len(evals_by_position[key]), median_low(evals_by_position[key]))
        for *move, key in unanalysed
        if evals_by_position[key]
    ]
    assert expected
    assert_same_rows(run_position_eval_transfer(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("folder", "max_pieces"), [("medium_dir", 2), ("awkward_dir", 14)]
)
def test_endgame_outcomes(spark, request, folder, max_pieces):
    data_dir = request.getfixturevalue(folder)
    outcomes = defaultdict(list)
    for game, moves, positions in replayed_games(data_dir):
        score = {"1-0": 1, "0-1": 0, "1/2-1/2": 0.5}.get(game["result"])
        for position, reply in zip(positions, [*moves[1:], ""]):
            material = Counter(position.board.values())
            white, black = (
                "".join(p * material[p] for p in kinds) for kinds in ("KQRBN", "kqrbn")
            )
            if (
                score is not None
                and len(white + black) - 2 <= max_pieces
                and "x" not in reply
            ):
                key = (
                    white,
                    black.upper(),
                    max(-2, min(2, material["P"] - material["p"])),
                )
                outcomes[key].append(
                    (score, score == 0.5, game["termination"] == "Time forfeit")
                )
                break
    expected = [
        (*key, len(rows), *map(fmean, zip(*rows))) for key, rows in outcomes.items()
    ]
    assert expected
    assert_same_rows(
        endgame_outcomes(load_games(spark, data_dir), max_pieces), expected
    )
