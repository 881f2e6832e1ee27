"""Reports on time control usage by speed category, rating level and period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.functions import time_controls
from flagfall.functions.numeric import classify
from flagfall.functions.periods import month_number
from flagfall.functions.ratings import rating_band, rating_level
from flagfall.functions.time_controls import BLUNDER_SPEEDS, STANDARD_SPEEDS
from flagfall.operators.aggregates import group_total
from flagfall.operators.games import (
    player_appearances,
    rated_appearances,
    with_time_control,
    with_year,
)
from flagfall.plans.reports.report import Report
from flagfall.sources.tables import load_games


def time_control_share(games: DataFrame, yearly: bool = True) -> DataFrame:
    """Compute each speed's percentage of player appearances per rating level and year.

    Every game counts once for each side. A side without a rating counts as Expert. If `yearly`
    is false, all years are aggregated together.
    """
    period_cols = ["year"] if yearly else []
    return (
        player_appearances(with_time_control(with_year(games)))
        .groupBy(
            *period_cols,
            rating_level(F.col("rating")).alias("RatingLevel"),
            F.col("speed").alias("TimeCategory"),
        )
        .count()
        .withColumn("total_count", group_total("count", *period_cols, "RatingLevel"))
        .withColumn("percentage", F.col("count") / F.col("total_count") * 100.0)
    )


TIME_CONTROL_SHARE = Report(
    name="time_control_share",
    build=time_control_share,
    schema="year int, RatingLevel string, TimeCategory string, count bigint, total_count bigint, "
    "percentage double",
    order=("RatingLevel", "TimeCategory"),
    split_by="year",
)


def speed_share_trend(games: DataFrame) -> DataFrame:
    """Compute monthly speed shares per rating level, with prior-year and rolling 12-month shares.

    A speed with no games gets a zero-count row. Windows span calendar months, so gaps in the
    archive do not shift the comparison.
    """
    speed_counts = [
        F.struct(
            F.lit(speed).alias("speed"),
            F.count_if(F.col("speed") == speed).alias("n_appearances"),
        )
        for speed in STANDARD_SPEEDS.labels
    ]
    monthly_counts = (
        player_appearances(with_time_control(games))
        .groupBy("archive_month", rating_level(F.col("rating")).alias("rating_level"))
        .agg(F.count("*").alias("n_level"), F.array(speed_counts).alias("speeds"))
        .repartition("rating_level")
        .select("archive_month", "rating_level", "n_level", F.inline("speeds"))
    )
    trend_window = Window.partitionBy("rating_level", "speed").orderBy("month_number")
    rank_window = Window.partitionBy("rating_level", "archive_month").orderBy(
        F.desc("n_appearances")
    )

    def percentage_between(start_offset: int, end_offset: int) -> Column:
        window = trend_window.rangeBetween(start_offset, end_offset)
        return (
            F.sum("n_appearances").over(window) / F.sum("n_level").over(window) * 100.0
        )

    return monthly_counts.withColumn(
        "month_number", month_number(F.col("archive_month"))
    ).select(
        "archive_month",
        "rating_level",
        "speed",
        "n_appearances",
        percentage_between(0, 0).alias("percentage"),
        percentage_between(-12, -12).alias("percentage_year_before"),
        percentage_between(-11, 0).alias("percentage_12_months"),
        F.rank().over(rank_window).alias("speed_rank"),
    )


def rating_distribution(games: DataFrame, band_width: int = 200) -> DataFrame:
    """Compute the distribution of rated appearances over rating bands by year, speed and colour."""
    keys = ("year", "speed", "color")
    running_total = F.sum("n_appearances").over(
        Window.partitionBy(*keys).orderBy("elo_band")
    )
    return (
        rated_appearances(with_time_control(with_year(games)))
        .withColumnRenamed("side", "color")
        .groupBy(*keys, rating_band(F.col("rating"), band_width).alias("elo_band"))
        .agg(F.count("*").alias("n_appearances"), F.avg("rating").alias("avg_rating"))
        .withColumn(
            "cumulative_share", running_total / group_total("n_appearances", *keys)
        )
    )


def time_control_catalog(games: DataFrame) -> DataFrame:
    """List each distinct time control with its speed under both schemes, flagging mismatches."""
    time_control = F.col("timecontrol")
    seconds = time_controls.estimated_seconds(time_control)
    standard_bucket, blunder_bucket = (
        classify(seconds, scheme.bounds, range(len(scheme.labels)))
        for scheme in (STANDARD_SPEEDS, BLUNDER_SPEEDS)
    )
    return (
        games.filter(time_control.isNotNull())
        .groupBy(time_control)
        .agg(F.count("*").alias("n_games"))
        .withColumn("parts", time_controls.parse_time_control(time_control))
        .select(
            time_control,
            "n_games",
            "parts.*",
            seconds.alias("total_time_sec"),
            time_controls.time_category(time_control, STANDARD_SPEEDS).alias(
                "share_speed"
            ),
            time_controls.time_category(time_control, BLUNDER_SPEEDS).alias(
                "blunder_speed"
            ),
            (standard_bucket != blunder_bucket).alias("schemes_differ"),
        )
    )


def run_time_control_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each year's shares of the five speeds within each rating level."""
    return TIME_CONTROL_SHARE.run(spark, data_dir)


def run_speed_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly speed shares per rating level, with prior-year and rolling 12-month shares."""
    return speed_share_trend(load_games(spark, data_dir))


def run_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appearances per 200-point band, with cumulative shares, by year, speed and colour."""
    return rating_distribution(load_games(spark, data_dir))


def run_time_control_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct time controls and flag those the two speed schemes classify differently."""
    return time_control_catalog(load_games(spark, data_dir))
