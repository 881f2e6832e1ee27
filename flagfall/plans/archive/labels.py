"""Per-game and per-side report labels, exposed as tables for ad-hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import game_id
from flagfall.functions.movetext import blunder_count, has_eval, is_analysed
from flagfall.functions.ratings import game_level, rating_level
from flagfall.functions.time_controls import BLUNDER_SPEEDS
from flagfall.operators.games import player_appearances, with_time_control, with_year
from flagfall.sources.tables import load_games


def game_labels(games: DataFrame) -> DataFrame:
    """Return one row per game with its speed categories, level and blunder count.

    `game_id` is the join key to the move table.
    """
    moves = F.col("moves")
    return with_time_control(with_year(games)).select(
        game_id(F.col("site"), F.col("utcdate"), F.col("utctime")).alias("game_id"),
        "site",
        "year",
        F.col("duration").alias("total_time_sec"),
        F.col("speed").alias("share_speed"),
        BLUNDER_SPEEDS.speed(F.col("duration")).alias("blunder_speed"),
        game_level(F.col("whiteelo"), F.col("blackelo")).alias("game_level"),
        has_eval(moves).alias("has_eval"),
        is_analysed(moves).alias("analysed"),
        blunder_count(moves).alias("n_blunders"),
    )


def appearance_labels(games: DataFrame) -> DataFrame:
    """Return the player appearances counted by the speed-share report, two rows per game."""
    return player_appearances(with_time_control(with_year(games))).select(
        "site",
        "year",
        F.col("side").alias("Color"),
        F.col("rating").alias("Elo"),
        rating_level(F.col("rating")).alias("RatingLevel"),
        F.col("speed").alias("TimeCategory"),
    )


def run_game_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game's id with the speeds, level and blunder count that the reports give it."""
    return game_labels(load_games(spark, data_dir))


def run_player_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game and side, with its rating level and speed."""
    return appearance_labels(load_games(spark, data_dir))
