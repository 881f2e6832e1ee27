"""Blunder rates, and agreement between annotation-based and eval-based move grades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import null_if_unknown
from flagfall.functions.numeric import classify
from flagfall.functions.periods import format_year
from flagfall.functions.plies import BLUNDER, INACCURACY, MISTAKE
from flagfall.operators.aggregates import cube_with_distinct, group_share
from flagfall.operators.games import filter_analysed_games, with_year
from flagfall.operators.plies import build_rated_ply_facts, build_ply_facts
from flagfall.sources.tables import load_games

# Move grades, and the win probability drop thresholds for the last three.
GRADES = ("none", "inaccuracy", "mistake", "blunder")
GRADE_THRESHOLDS = (5, 10, 15)


def blunder_rate_cube(games: DataFrame) -> DataFrame:
    """Compute blunders per 100 moves and exact distinct game counts, with all subtotals.

    The dimensions are year, rating level, speed and stage; rolled-up dimensions show `ALL`.
    """
    games = with_year(filter_analysed_games(games)).withColumns(
        {"year": format_year(F.col("year")), "site": null_if_unknown(F.col("site"))}
    )
    dimensions = ("year", "rating_level", "speed", "game_stage")
    counts = {"n_moves": F.count("*"), "n_blunders": F.count_if("is_blunder")}
    return cube_with_distinct(
        build_rated_ply_facts(games), dimensions, counts, "site", "n_sites"
    ).select(
        *dimensions,
        *counts,
        (100.0 * F.col("n_blunders") / F.col("n_moves")).alias("blunders_per_100"),
        "n_sites",
    )


def mark_eval_agreement(games: DataFrame) -> DataFrame:
    """Count plies by year, annotation-based grade and eval-based grade."""
    mark, win_drop = F.col("mark"), F.col("win_drop")
    mark_grade = (
        F.when(mark.contains(BLUNDER), "blunder")
        .when(mark == MISTAKE, "mistake")
        .when(mark == INACCURACY, "inaccuracy")
        .otherwise("none")
    )
    eval_grade = F.when(win_drop.isNull(), "unscored").otherwise(
        classify(win_drop, GRADE_THRESHOLDS, GRADES)
    )
    return (
        build_ply_facts(with_year(filter_analysed_games(games)))
        .groupBy("year", mark_grade.alias("by_mark"), eval_grade.alias("by_eval"))
        .agg(F.count("*").alias("n_moves"))
        .withColumn("mark_share", group_share("n_moves", "year", "by_mark"))
    )


def run_blunder_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blunders per 100 moves by year, level, speed and stage, with all subtotals."""
    return blunder_rate_cube(load_games(spark, data_dir))


def run_mark_eval_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return move counts by annotation-based grade and eval-based grade."""
    return mark_eval_agreement(load_games(spark, data_dir))
