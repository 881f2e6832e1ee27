"""Outcomes of simple endgames by material balance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.boards import count_pieces
from flagfall.functions.games import BLACK, TIME_FORFEIT, WHITE, white_score
from flagfall.functions.numeric import clamp
from flagfall.functions.plies import is_capture
from flagfall.operators.aggregates import rate
from flagfall.operators.frames import ensure_parallelism
from flagfall.operators.games import filter_finished_games
from flagfall.operators.replay import with_boards
from flagfall.sources.tables import load_games

_PIECES, _PIECES_AT_START = "qrbn", 14


def endgame_outcomes(games: DataFrame, max_pieces: int = 2) -> DataFrame:
    """Aggregate the results of finished games by material at the start of the endgame.

    The endgame starts at the first position with at most `max_pieces` knights, bishops, rooks and
    queens where the next listed move is not a capture, to avoid counting material mid-exchange.
    `pawn_lead` is White's pawn advantage, clamped to [-2, 2].
    """
    board = F.col("board")
    score = white_score(F.col("result"))

    def quiet_endgame_or_null(position: Column, next_move: Column) -> Column:
        is_quiet = ~is_capture(F.coalesce(next_move, F.lit("")))
        return F.when(
            is_quiet & (count_pieces(position, _PIECES) <= max_pieces), position
        )

    def format_pieces(side: str) -> Column:
        letters = (
            F.repeat(F.lit(p.upper()), count_pieces(board, p, side)) for p in _PIECES
        )
        return F.concat(F.lit("K"), *letters)

    # Skip replaying games with too few captures to reach an endgame.
    has_enough_captures = (
        F.regexp_count("moves", F.lit("x")) >= _PIECES_AT_START - max_pieces
    )
    next_moves = F.slice("move_list", 2, F.array_size("move_list"))
    endgame_boards = F.array_compact(
        F.zip_with("boards", next_moves, quiet_endgame_or_null)
    )
    pawn_lead = count_pieces(board, "p", WHITE) - count_pieces(board, "p", BLACK)
    return (
        with_boards(filter_finished_games(games).filter(has_enough_captures))
        .withColumn("board", F.explode(F.slice(endgame_boards, 1, 1)))
        .groupBy(
            format_pieces(WHITE).alias("white_pieces"),
            format_pieces(BLACK).alias("black_pieces"),
            clamp(pawn_lead, -2, 2).alias("pawn_lead"),
        )
        .agg(
            F.count("*").alias("n_games"),
            F.avg(score).alias("white_score"),
            rate(score == 0.5).alias("draw_share"),
            rate(F.col("termination") == TIME_FORFEIT).alias("time_forfeit_share"),
        )
    )


def run_endgame_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score, draw rate and time forfeit rate by endgame material balance."""
    return endgame_outcomes(ensure_parallelism(load_games(spark, data_dir)))
