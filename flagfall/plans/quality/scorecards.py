"""Per-game summaries of analysed games, computed on arrays without exploding the plies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import side_name, side_sign
from flagfall.functions.numeric import indexes_where
from flagfall.functions.plies import move_notation
from flagfall.functions.stages import stage_at
from flagfall.operators.frames import filter_without_pushdown
from flagfall.operators.games import filter_analysed_games
from flagfall.operators.plies import with_ply_arrays
from flagfall.operators.sides import summarize_sides, with_ply_changes
from flagfall.sources.tables import load_games

_DROP_TOLERANCE = 1e-9


def game_scorecards(games: DataFrame) -> DataFrame:
    """Return error counts, mean accuracy and mean centipawn loss per analysed game and side."""
    return summarize_sides(with_ply_arrays(filter_analysed_games(games))).select(
        "site",
        "side",
        "rating",
        "n_moves",
        "n_inaccuracies",
        "n_mistakes",
        "n_blunders",
        "avg_accuracy",
        "avg_cp_loss",
    )


def turning_points(games: DataFrame) -> DataFrame:
    """Return the ply with the largest drop in the mover's win probability per analysed game.

    Ties are broken by the earliest ply.
    """
    index = F.col("move_index")
    max_drop = F.col("largest")
    games_with_drops = (
        with_ply_changes(with_ply_arrays(filter_analysed_games(games)))
        .withColumn(
            "costs", F.transform("win_drops", lambda drop, i: drop * side_sign(i))
        )
        .withColumn("largest", F.array_max("costs"))
    )
    max_drop_indexes = indexes_where(
        F.col("costs"), lambda drop, _: drop >= max_drop - _DROP_TOLERANCE
    )
    return (
        filter_without_pushdown(games_with_drops, max_drop > 0)
        .withColumn("move_index", F.get(max_drop_indexes, 0))
        .select(
            "site",
            index,
            side_name(index).alias("side"),
            move_notation(F.get("ply_texts", index)).alias("move_notation"),
            F.get("costs", index).alias("win_drop"),
            F.get("clocks", index).alias("clock_seconds"),
            (F.get("clocks", index - 2) - F.get("clocks", index)).alias("time_spent"),
            stage_at(index, F.col("middle_from"), F.col("end_from")).alias(
                "game_stage"
            ),
        )
    )


def run_game_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, centipawn loss and error counts for both sides of each analysed game."""
    return game_scorecards(load_games(spark, data_dir))


def run_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the move with the largest win probability drop in each analysed game."""
    return turning_points(load_games(spark, data_dir))
