"""Distinct counts and quantiles from mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.periods import ALL_TIME, year_label
from flagfall.functions.ratings import rating_level
from flagfall.operators.aggregates import ALL
from flagfall.operators.games import known_appearances, with_time_control
from flagfall.operators.plies import filter_scored_plies
from flagfall.plans.reports.accuracy import (
    STAGE_REPORT_KEY,
    accuracy_report_plies,
    stage_report_plies,
)
from flagfall.sources.archive import list_archive_months
from flagfall.sources.scratch import scratch_folder
from flagfall.sources.summaries import MonthlySummaries
from flagfall.sources.tables import load_games

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
REGISTER_BITS = 14
# Quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

_ACTIVITY_SCHEMA = "speed string, n_appearances bigint, players binary"


def save_activity_sketches(games: DataFrame, root: str) -> None:
    """Save an HLL sketch of the players per month and speed in `games`, overwriting those months."""
    sketches = (
        known_appearances(with_time_control(games))
        .groupBy("archive_month", "speed")
        .agg(
            F.count("*").alias("n_appearances"),
            F.hll_sketch_agg("player", REGISTER_BITS).alias("players"),
        )
    )
    MonthlySummaries(games.sparkSession, root, _ACTIVITY_SCHEMA).replace(
        sketches, list_archive_months(games)
    )


def approx_active_players(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct players per month, year and all time from the saved sketches.

    Each period has one row per speed and an `ALL` rollup across speeds.
    """
    month = F.col("archive_month")
    return (
        MonthlySummaries(spark, root, _ACTIVITY_SCHEMA)
        .read()
        .withColumn(
            "period", F.explode(F.array(month, year_label(month), F.lit(ALL_TIME)))
        )
        .withColumn("speed", F.explode(F.array("speed", F.lit(ALL))))
        .groupBy("period", "speed")
        .agg(
            F.sum("n_appearances").alias("n_appearances"),
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("approx_players"),
        )
    )


def approx_accuracy_quantiles(games: DataFrame) -> DataFrame:
    """Estimate p05, p25 and p50 of the mover's accuracy per rating level and thinking-time bin."""
    probabilities = {"p05": 0.05, "p25": 0.25, "p50": 0.5}
    quantiles = F.percentile_approx(
        "accuracy", list(probabilities.values()), RANK_ACCURACY
    )
    return (
        filter_scored_plies(accuracy_report_plies(games, perspective="mover"))
        .groupBy(rating_level(F.col("player_elo")).alias("rating_level"), "time_bin")
        .agg(
            F.count("*").alias("n_scored"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def approx_stage_game_counts(games: DataFrame) -> DataFrame:
    """Estimate the number of distinct games in each group of the stage report."""
    sketch = F.hll_sketch_agg(F.xxhash64("game_key"), REGISTER_BITS)
    return (
        stage_report_plies(games)
        .groupBy(*STAGE_REPORT_KEY)
        .agg(
            F.count("*").alias("n_moves"),
            F.hll_sketch_estimate(sketch).alias("approx_games"),
        )
    )


def run_approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly player sketches, and estimate active players for each period from them."""
    root = scratch_folder(spark, "activity-sketches")
    save_activity_sketches(load_games(spark, data_dir), root)
    return approx_active_players(spark, root)


def run_approx_accuracy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower quantiles and median of accuracy per rating level and thinking-time bin."""
    return approx_accuracy_quantiles(load_games(spark, data_dir))


def run_approx_stage_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct games in each group of the stage report."""
    return approx_stage_game_counts(load_games(spark, data_dir))
