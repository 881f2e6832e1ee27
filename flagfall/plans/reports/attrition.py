"""Selection bias in the accuracy reports: how excluded plies differ from retained ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.aggregates import group_share, rate
from flagfall.operators.games import filter_analysed_games, with_time_control
from flagfall.operators.plies import MAX_THINK_SECONDS, build_ply_facts
from flagfall.sources.tables import load_games


def report_attrition(games: DataFrame) -> DataFrame:
    """Count analysed plies by speed, increment and the first filter that excludes them (`fate`).

    The reports ignore the increment, so the fastest moves in increment games are excluded as
    `negative_time`. Each outcome's share and blunder rate show how much this biases the curves.
    """
    time_spent = F.col("time_spent")
    filter_outcome = (
        F.when(F.col("player_elo").isNull(), "unrated_mover")
        .when(time_spent.isNull(), "unknown_time")
        .when(time_spent < 0, "negative_time")
        .when(time_spent > MAX_THINK_SECONDS, "long_think")
        .when(F.col("win_drop").isNull(), "kept_unscored")
        .otherwise("kept")
    )
    has_increment = F.coalesce(F.col("increment") > 0, F.lit(False))
    return (
        build_ply_facts(with_time_control(filter_analysed_games(games)))
        .groupBy(
            "speed", has_increment.alias("has_increment"), filter_outcome.alias("fate")
        )
        .agg(F.count("*").alias("n_moves"), rate("is_blunder").alias("blunder_rate"))
        .withColumn("fate_share", group_share("n_moves", "speed", "has_increment"))
    )


def run_report_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and blunder rate of the plies excluded by each accuracy report filter."""
    return report_attrition(load_games(spark, data_dir))
