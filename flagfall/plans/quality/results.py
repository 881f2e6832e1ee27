"""How well evaluations and ratings predict game results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import side_sign, white_score
from flagfall.functions.plies import mate_sign
from flagfall.functions.ratings import expected_score, game_level
from flagfall.functions.stages import stage_at
from flagfall.operators.frames import filter_without_pushdown
from flagfall.operators.games import (
    filter_analysed_games,
    filter_finished_games,
    filter_plausibly_rated_games,
    rated_appearances,
    filter_rated_games,
    with_time_control,
)
from flagfall.operators.plies import build_ply_facts, with_ply_arrays
from flagfall.sources.tables import load_games


def evals_with_results(games: DataFrame) -> DataFrame:
    """Return the evaluated plies of finished, rated games with `white_score` and `rating_level`."""
    games = filter_analysed_games(
        filter_finished_games(filter_rated_games(games))
    ).withColumns(
        {
            "rating_level": game_level(F.col("whiteelo"), F.col("blackelo")),
            "white_score": white_score(F.col("result")),
        }
    )
    return build_ply_facts(games).filter(F.col("eval_pawns").isNotNull())


def win_percent_calibration(games: DataFrame, bin_width: int = 5) -> DataFrame:
    """Compare White's predicted win probability with the observed score, by level and bin."""
    predicted = F.col("win_percent")
    score = F.col("white_score")
    bin_start = F.least(
        F.floor(predicted / bin_width) * bin_width, F.lit(100 - bin_width)
    ).cast("int")
    return (
        evals_with_results(games)
        .groupBy("rating_level", bin_start.alias("win_from"))
        .agg(
            F.count("*").alias("n_plies"),
            F.avg(predicted).alias("predicted"),
            F.avg(100 * score).alias("observed"),
            F.avg((predicted / 100 - score) ** 2).alias("brier"),
        )
    )


def advantage_conversion(games: DataFrame, min_advantage: float = 3.0) -> DataFrame:
    """Aggregate results for sides that had a forced mate or led by at least `min_advantage` pawns.

    Results are grouped by level, speed and the stage in which the advantage first occurred.
    """
    sign = side_sign(F.col("side_index"))
    advantage_index = F.col("first_ahead")
    score = F.col("score")

    def has_advantage(pawns: Column, mate: Column) -> Column:
        return (sign * pawns >= min_advantage) | (mate == sign)

    games = with_ply_arrays(
        with_time_control(filter_analysed_games(filter_finished_games(games)))
    )
    sides = rated_appearances(
        games.withColumn("mates", F.transform("ply_texts", mate_sign))
    )
    advantage_ply_no = F.array_position(
        F.zip_with("evals", "mates", has_advantage), True
    )
    stage = stage_at(advantage_index, F.col("middle_from"), F.col("end_from"))
    return (
        filter_without_pushdown(
            sides.withColumn("first_ahead", advantage_ply_no - 1), advantage_index >= 0
        )
        .groupBy("rating_level", "speed", stage.alias("game_stage"))
        .agg(
            F.count("*").alias("n_sides"),
            F.count_if(score == 1).alias("n_won"),
            F.count_if(score == 0.5).alias("n_drawn"),
            F.count_if(score == 0).alias("n_lost"),
            F.avg(F.col("n_plies") - 1 - advantage_index).alias("avg_plies_left"),
        )
    )


def rating_gap_outcomes(games: DataFrame, bin_width: int = 50) -> DataFrame:
    """Aggregate White's actual and expected score, draws and upsets by speed and rating lead."""
    gap = F.col("whiteelo") - F.col("blackelo")
    score = white_score(F.col("result"))
    is_upset = ((gap < 0) & (score == 1)) | ((gap > 0) & (score == 0))
    return (
        with_time_control(filter_finished_games(filter_plausibly_rated_games(games)))
        .groupBy(
            "speed",
            (F.floor(gap / bin_width) * bin_width).cast("int").alias("gap_from"),
        )
        .agg(
            F.count("*").alias("n_games"),
            F.count_if(score == 0.5).alias("n_draws"),
            F.count_if(is_upset).alias("n_upsets"),
            F.avg(score).alias("white_score"),
            F.avg(expected_score(gap)).alias("expected_score"),
        )
    )


def run_win_percent_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare eval-based win probabilities with observed scores for each level."""
    return win_percent_calibration(load_games(spark, data_dir))


def run_advantage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of clearly winning positions by level, speed and stage."""
    return advantage_conversion(load_games(spark, data_dir))


def run_rating_gap_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and Elo-expected scores, draws and upsets by rating gap and speed."""
    return rating_gap_outcomes(load_games(spark, data_dir))
