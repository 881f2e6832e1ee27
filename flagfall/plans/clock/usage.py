"""The distribution of thinking time over the course of a game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.plies import move_number
from flagfall.operators.aggregates import histogram_percentiles
from flagfall.operators.games import filter_timed_games
from flagfall.operators.plies import build_rated_ply_facts
from flagfall.sources.tables import load_games


def think_time_by_move_number(games: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of thinking time per move number.

    Thinking time includes the increment; negative times are clock errors and are excluded. Times
    are whole seconds, so the percentiles come from a histogram rather than from sorting the plies.
    """
    group_cols = ("rating_level", "speed", "move_number")
    histogram = (
        build_rated_ply_facts(filter_timed_games(games))
        .filter(F.col("time_spent") >= 0)
        .withColumn("move_number", move_number(F.col("move_index")))
        .groupBy(*group_cols, "time_spent")
        .count()
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    total_seconds = F.sum(F.col("time_spent").cast("double") * F.col("count"))
    return histogram_percentiles(
        histogram,
        group_cols,
        "time_spent",
        "count",
        percentiles,
        F.sum("count").alias("n_moves"),
        (total_seconds / F.sum("count")).alias("avg_seconds"),
    ).withColumns({name: F.col(name).try_cast("int") for name in percentiles})


def run_think_time_by_move_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of thinking time per move number."""
    return think_time_by_move_number(load_games(spark, data_dir))
