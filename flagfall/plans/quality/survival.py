"""Survival analysis of the number of moves until a player's first blunder."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.functions.movetext import EVAL_TAG, ply_texts
from flagfall.functions.numeric import indexes_where
from flagfall.functions.plies import is_blunder
from flagfall.operators.frames import filter_without_pushdown
from flagfall.operators.games import (
    filter_analysed_games,
    rated_appearances,
    with_time_control,
)
from flagfall.operators.sides import own
from flagfall.sources.tables import load_games


def first_blunder_survival(games: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability of no blunder through each move, by level and speed.

    Each rated side is observed until its first blunder or last evaluated ply. If the game or
    analysis ends before a blunder, the side is right-censored and leaves the risk set.
    """
    texts = F.col("own_texts")
    move_no = F.col("move_no")
    last_evaluated = (
        F.array_max(indexes_where(texts, lambda text, _: text.contains(EVAL_TAG))) + 1
    )
    first_blunder = F.get(indexes_where(texts, lambda text, _: is_blunder(text)), 0) + 1
    games_with_plies = with_time_control(filter_analysed_games(games)).withColumn(
        "texts", ply_texts(F.col("moves"))
    )
    observations = (
        rated_appearances(games_with_plies)
        .withColumn("own_texts", own("texts"))
        .withColumns({"last_evaluated": last_evaluated, "first_blunder": first_blunder})
    )
    exit_counts = (
        filter_without_pushdown(observations, F.isnotnull("last_evaluated"))
        .groupBy(
            "rating_level",
            "speed",
            F.least("first_blunder", "last_evaluated").alias("exit"),
        )
        .agg(
            F.count("*").alias("n_leaving"),
            F.count_if(F.col("first_blunder") <= F.col("last_evaluated")).alias(
                "n_blundering"
            ),
        )
    )

    # Aggregation leaves one row per level, speed and move, so the window partitions are small.
    window = Window.partitionBy("rating_level", "speed")
    n_blunders = F.when(move_no == F.col("exit"), F.col("n_blundering")).otherwise(0)
    conditional_survival = 1 - n_blunders / F.col("n_at_risk")
    return (
        exit_counts.withColumn(
            "n_at_risk", F.sum("n_leaving").over(window.orderBy(F.desc("exit")))
        )
        .withColumn("previous_exit", F.lag("exit", 1, 0).over(window.orderBy("exit")))
        .withColumn(
            "move_no", F.explode(F.sequence(F.col("previous_exit") + 1, "exit"))
        )
        .select(
            "rating_level",
            "speed",
            move_no,
            "n_at_risk",
            n_blunders.alias("n_first_blunders"),
            F.product(conditional_survival)
            .over(window.orderBy(move_no))
            .alias("survival"),
        )
    )


def run_first_blunder_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of no blunder through each move, by level and speed."""
    return first_blunder_survival(load_games(spark, data_dir))
