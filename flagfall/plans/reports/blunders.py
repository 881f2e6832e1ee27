"""Blunders per analysed game, by period, level and speed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.movetext import EVAL_WORD, blunder_count
from flagfall.functions.periods import format_year
from flagfall.functions.ratings import game_level
from flagfall.functions.time_controls import BLUNDER_SPEEDS
from flagfall.operators.games import (
    filter_analysed_games,
    with_time_control,
    with_year,
    drop_clockless_games,
)
from flagfall.plans.reports.report import Report
from flagfall.sources.tables import load_games


def with_blunder_report_columns(games: DataFrame) -> DataFrame:
    """Add the report's `PlayerElo` and `TimeControlLevel`, and the game's `n_blunders`.

    The level is based on the lower-rated player. The blunder count covers both sides and includes
    any `??` inside a comment.
    """
    return with_time_control(games, BLUNDER_SPEEDS).withColumns(
        {
            "PlayerElo": game_level(F.col("whiteelo"), F.col("blackelo")),
            "TimeControlLevel": F.col("speed"),
            "n_blunders": blunder_count(F.col("moves")),
        }
    )


def with_date(games: DataFrame) -> DataFrame:
    """Add `Date`, the year as a string."""
    return with_year(games).withColumn("Date", format_year(F.col("year")))


def blunders_by_period(games: DataFrame, period_col: str) -> DataFrame:
    """Count games and `??` annotations by `period_col`, level and speed.

    Only games whose movetext contains `eval` are included. Supports streaming DataFrames.
    """
    return (
        with_blunder_report_columns(filter_analysed_games(games, EVAL_WORD))
        .groupBy(period_col, "PlayerElo", "TimeControlLevel")
        .agg(
            F.count("*").alias("TotalGames"), F.sum("n_blunders").alias("TotalBlunders")
        )
        .withColumn("AverageBlunders", F.col("TotalBlunders") / F.col("TotalGames"))
    )


def blunders_by_year(games: DataFrame, timed_only: bool = False) -> DataFrame:
    """Build the yearly blunder report, with the year as a string in `Date`.

    Clockless games are classified as Classic and inflate its counts unless `timed_only` is set.
    """
    if timed_only:
        games = drop_clockless_games(games)
    return blunders_by_period(with_date(games), "Date")


BLUNDERS_BY_YEAR = Report(
    name="blunders_by_year",
    build=blunders_by_year,
    schema="Date string, PlayerElo string, TimeControlLevel string, TotalGames bigint, "
    "TotalBlunders bigint, AverageBlunders double",
    order=("Date", "PlayerElo", "TimeControlLevel"),
)


def run_blunders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return blunders per analysed game for each year, level and speed."""
    return BLUNDERS_BY_YEAR.run(spark, data_dir)


def run_blunders_timed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blunder report with clockless games excluded from Classic."""
    return blunders_by_year(load_games(spark, data_dir), timed_only=True)
