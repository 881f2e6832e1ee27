"""Monthly accuracy summaries that roll up to longer periods without rescanning the games.

Summaries store sums rather than means, because merging means requires weighting by the number of
scored plies, which the standard reports do not include.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.periods import (
    ALL_TIME,
    quarter_label,
    report_period,
    year_label,
)
from flagfall.functions.ratings import LEVEL_NAMES_LOWER, LEVEL_RANGES, rating_level
from flagfall.operators.games import with_year
from flagfall.plans.reports.accuracy import STAGE_REPORT_KEY, accuracy_report_plies
from flagfall.sources.archive import list_archive_months
from flagfall.sources.scratch import scratch_folder
from flagfall.sources.summaries import MonthlySummaries
from flagfall.sources.tables import load_games

ACCURACY_SUMS_SCHEMA = "elo_band string, time_bin bigint, accuracy_sum double, n_moves bigint, n_scored bigint"


def aggregate_accuracy_sums(plies: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate report plies into additive sums by rating band, think-time bin and `group_cols`."""
    band = rating_level(F.col("player_elo"), LEVEL_RANGES)
    return plies.groupBy(*group_cols, band.alias("elo_band"), "time_bin").agg(
        F.sum("accuracy").alias("accuracy_sum"),
        F.count("*").alias("n_moves"),
        F.count("accuracy").alias("n_scored"),
    )


def _merge_sums(sums: DataFrame, *group_cols: Column | str) -> DataFrame:
    return sums.groupBy(*group_cols).agg(
        F.try_divide(F.sum("accuracy_sum"), F.sum("n_scored")).alias("avg_accuracy"),
        F.sum("n_moves").alias("n_moves"),
        F.sum("n_scored").alias("n_scored"),
    )


def staged_accuracy_sums(games: DataFrame) -> DataFrame:
    """Aggregate sums by month and game stage, as input to both the period and stage reports."""
    return aggregate_accuracy_sums(
        accuracy_report_plies(games), "archive_month", "game_stage"
    )


def period_report_from(sums: DataFrame) -> DataFrame:
    """Build the `accuracy_by_period` report from monthly sums."""
    period = report_period(F.col("archive_month")).alias("period")
    return _merge_sums(sums, period, "elo_band", "time_bin").drop("n_scored")


def stage_report_from(sums: DataFrame) -> DataFrame:
    """Build the `accuracy_by_stage` report from the output of `staged_accuracy_sums`."""
    relabelled = with_year(sums).replace(
        list(LEVEL_RANGES), list(LEVEL_NAMES_LOWER), "elo_band"
    )
    return (
        _merge_sums(relabelled, *STAGE_REPORT_KEY)
        .drop("n_scored")
        .withColumn("total_games", F.col("n_moves"))
    )


def save_accuracy_summaries(
    games: DataFrame, root: str, months: Iterable[str] = ()
) -> None:
    """Recompute and overwrite the summaries for `months`, by default every month in `games`."""
    summaries = aggregate_accuracy_sums(accuracy_report_plies(games), "archive_month")
    store = MonthlySummaries(games.sparkSession, root, ACCURACY_SUMS_SCHEMA)
    store.replace(summaries, list(months) or list_archive_months(games))


def accuracy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Roll up the saved summaries into accuracy by month, quarter, year and all time."""
    month = F.col("archive_month")
    periods = F.array(month, quarter_label(month), year_label(month), F.lit(ALL_TIME))
    sums = MonthlySummaries(spark, root, ACCURACY_SUMS_SCHEMA).read()
    return _merge_sums(
        sums.withColumn("period", F.explode(periods)), "period", "elo_band", "time_bin"
    )


def run_accuracy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly accuracy sums and roll them up to quarters, years and all time."""
    root = scratch_folder(spark, "accuracy-summaries")
    save_accuracy_summaries(load_games(spark, data_dir), root)
    return accuracy_rollup(spark, root)
