"""Move tables from archived games. These plans do not shuffle or deduplicate games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import BLACK, WHITE, game_id
from flagfall.functions.movetext import EVAL_WORD, blunder_count, side_movetext
from flagfall.functions.plies import centipawns
from flagfall.operators.games import filter_analysed_games, with_year
from flagfall.operators.plies import (
    Perspective,
    annotate_plies,
    explode_plies,
    build_ply_facts,
)
from flagfall.sources.tables import load_games


def ply_annotations(games: DataFrame) -> DataFrame:
    """Parse each commented move into its notation, flags, eval and clock."""
    return annotate_plies(explode_plies(games)).select(
        "site",
        "move_index",
        F.col("side").alias("player"),
        "player_elo",
        "move_notation",
        "is_capture",
        "is_king_move",
        "eval_pawns",
        "clock",
        "clock_seconds",
    )


def move_facts(
    games: DataFrame,
    *,
    stages: bool = False,
    perspective: Perspective = "white",
    add_increment: bool = False,
) -> DataFrame:
    """Return the eval, win percentage, accuracy and time spent for each ply of analysed games.

    `stages` adds `game_stage` and `year`. As in the accuracy reports, the default perspective
    scores Black's moves using White's win percentage, so **Black's blunders score 100**.
    """
    games = filter_analysed_games(with_year(games) if stages else games).withColumn(
        "game_id", game_id(F.col("site"), F.col("utcdate"), F.col("utctime"))
    )
    return build_ply_facts(
        games, perspective=perspective, add_increment=add_increment
    ).select(
        "game_id",
        "move_index",
        F.col("side").alias("player"),
        "player_elo",
        centipawns(F.col("eval_pawns")).alias("centipawns"),
        "win_percent_before",
        "win_percent",
        "accuracy",
        "time_spent",
        F.col("timecontrol").alias("TimeControl"),
        *(("game_stage", "year") if stages else ()),
    )


def side_movetext_blunders(games: DataFrame) -> DataFrame:
    """Return each side's movetext and `??` count for the games included in the blunder report."""
    moves = F.col("moves")
    return (
        filter_analysed_games(games, EVAL_WORD)
        .withColumns(
            {f"{side}Moves": side_movetext(moves, side) for side in (WHITE, BLACK)}
        )
        .select(
            "site",
            "WhiteMoves",
            "BlackMoves",
            blunder_count(F.col("WhiteMoves")).alias("WhiteBlunderCount"),
            blunder_count(F.col("BlackMoves")).alias("BlackBlunderCount"),
            blunder_count(moves).alias("TotalBlunderCount"),
        )
    )


def run_ply_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the notation, capture and king-move flags, eval and clock of each commented move."""
    return ply_annotations(load_games(spark, data_dir))


def run_staged_move_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the move table with each ply's game stage and year."""
    return move_facts(load_games(spark, data_dir), stages=True)


def run_side_movetext_blunders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each side's movetext and `??` count for every analysed game."""
    return side_movetext_blunders(load_games(spark, data_dir))
