"""The effect of game speed on blunder rate, controlling for player self-selection."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.movetext import ply_texts
from flagfall.functions.numeric import count_where
from flagfall.functions.plies import is_blunder
from flagfall.functions.time_controls import STANDARD_SPEEDS
from flagfall.operators.games import (
    filter_analysed_games,
    known_appearances,
    filter_timed_games,
    with_time_control,
    with_year,
)
from flagfall.operators.sides import own
from flagfall.sources.tables import load_games


def within_player_speed_effect(games: DataFrame) -> DataFrame:
    """Compute the within-player blunder rate ratio (faster / slower) for each pair of speeds.

    `within_ratio` is the Mantel-Haenszel rate ratio over the player-years that have plies at both
    speeds, which `n_players`, `n_faster` and `n_slower` describe. `crude_ratio` compares all plies
    at the two speeds, so it is confounded by player mix. A ratio is null if its denominator is 0.
    """
    flagged = with_year(
        with_time_control(filter_timed_games(filter_analysed_games(games)))
    ).withColumn("blunders", F.transform(ply_texts(F.col("moves")), is_blunder))
    sides = known_appearances(flagged).withColumns(
        {
            "n": F.array_size(own("blunders")),
            "b": count_where(own("blunders"), lambda flag: flag),
        }
    )
    strata = sides.groupBy("player", "year").agg(
        *(
            F.sum(F.when(F.col("speed") == speed, F.col(metric)).otherwise(0)).alias(
                metric + speed
            )
            for speed in STANDARD_SPEEDS.labels
            for metric in "nb"
        )
    )
    comparisons = [
        F.struct(
            F.lit(faster).alias("faster_speed"),
            F.lit(slower).alias("slower_speed"),
            *(F.col(metric + faster).alias(f"{metric}1") for metric in "nb"),
            *(F.col(metric + slower).alias(f"{metric}2") for metric in "nb"),
        )
        for faster, slower in combinations(STANDARD_SPEEDS.labels, 2)
    ]

    n1, b1, n2, b2 = map(F.col, ("n1", "b1", "n2", "b2"))
    has_both_speeds = (n1 > 0) & (n2 > 0)
    within_ratio = F.try_divide(
        F.sum(b1 * (n2 / (n1 + n2))), F.sum(b2 * (n1 / (n1 + n2)))
    )
    crude_ratio = F.try_divide(
        F.try_divide(F.sum(b1), F.sum(n1)), F.try_divide(F.sum(b2), F.sum(n2))
    )
    return (
        strata.select("player", F.inline(F.array(comparisons)))
        .filter(n1 + n2 > 0)
        .groupBy("faster_speed", "slower_speed")
        .agg(
            F.count_distinct(F.when(has_both_speeds, F.col("player"))).alias(
                "n_players"
            ),
            F.sum(F.when(has_both_speeds, n1)).alias("n_faster"),
            F.sum(F.when(has_both_speeds, n2)).alias("n_slower"),
            within_ratio.alias("within_ratio"),
            crude_ratio.alias("crude_ratio"),
        )
        .filter(F.col("n_players") > 0)
    )


def run_within_player_speed_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blunder rates between speeds, stratified by player and year."""
    return within_player_speed_effect(load_games(spark, data_dir))
