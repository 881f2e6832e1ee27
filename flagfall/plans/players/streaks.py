"""Consecutive win streaks per player."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import SECONDS_PER_DAY, side_sign
from flagfall.operators.games import (
    filter_finished_games,
    known_appearances,
    with_valid_start_time,
)
from flagfall.operators.windows import with_running_counts
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import load_games


def winning_streaks(games: DataFrame, min_wins: int = 3) -> DataFrame:
    """Return each player's streaks of at least `min_wins` consecutive wins in finished games.

    Games are ordered by start time. Games with the same start time extend a streak only if all of
    them were won. A long streak against much weaker players suggests sandbagging, so
    `avg_rating_lead` reports the player's mean rating advantage. Duplicate records of a win share
    a start time, so `n_starts` distinguishes them from a streak of distinct games.
    """
    rating_diff = F.col("whiteelo").cast("long") - F.col("blackelo")
    results_by_start = materialize(
        known_appearances(with_valid_start_time(filter_finished_games(games)))
        .withColumn("lead", side_sign(F.col("side_index")) * rating_diff)
        .groupBy("player", "start")
        .agg(
            F.every(F.col("score") == 1).alias("won"),
            F.count("*").alias("n_games"),
            F.count("lead").alias("n_rated"),
            F.sum("lead").alias("lead_sum"),
        )
    )
    results_with_streak_id = with_running_counts(
        results_by_start,
        {"setbacks": ~F.col("won")},
        key="player",
        position="start",
        block_size=30 * SECONDS_PER_DAY,
    )
    return (
        results_with_streak_id.filter("won")
        .groupBy("player", "setbacks")
        .agg(
            F.timestamp_seconds(F.min("start")).alias("first_start"),
            F.timestamp_seconds(F.max("start")).alias("last_start"),
            F.sum("n_games").alias("n_wins"),
            F.try_divide(F.sum("lead_sum"), F.sum("n_rated")).alias("avg_rating_lead"),
            F.count("*").alias("n_starts"),
        )
        .filter(F.col("n_wins") >= min_wins)
        .drop("setbacks")
    )


def run_winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streaks of three or more wins, with the player's mean rating advantage."""
    return winning_streaks(load_games(spark, data_dir))
