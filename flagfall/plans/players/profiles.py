"""Player profiles and year-over-year rating level transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.functions.games import start_seconds
from flagfall.functions.ratings import rating_level
from flagfall.functions.time_controls import STANDARD_SPEEDS
from flagfall.operators.aggregates import group_share
from flagfall.operators.games import known_appearances, with_time_control, with_year
from flagfall.sources.tables import load_accounts, load_games

_RATING_SPAN = 2**32


def player_profiles(games: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each player's title, results, opponent count, peak and latest rating and usual speed."""
    score, rating = F.col("score"), F.col("rating")
    # Packing (start, rating) into one number preserves sort order and allows hash aggregation.
    start = start_seconds(F.col("utcdate"), F.col("utctime"))
    recency_key = start.cast("decimal(12, 0)") * _RATING_SPAN + rating
    speed_sort_keys = [
        F.struct(
            (-F.count_if(F.col("speed") == speed)).alias("order"),
            F.lit(speed).alias("speed"),
        )
        for speed in STANDARD_SPEEDS.labels
    ]
    player_stats = (
        known_appearances(with_time_control(games))
        .withColumn("recency", recency_key)
        .groupBy("player")
        .agg(
            F.count("*").alias("n_games"),
            F.count_if(score == 1).alias("n_wins"),
            F.count_if(score == 0.5).alias("n_draws"),
            F.count_if(score == 0).alias("n_losses"),
            F.count_distinct("opponent").alias("n_opponents"),
            F.max(rating).alias("peak_rating"),
            F.max_by(rating, "recency").alias("last_rating"),
            F.least(*speed_sort_keys)["speed"].alias("favourite_speed"),
        )
    )
    titles = accounts.filter(F.col("title").isNotNull()).withColumnRenamed(
        "username", "player"
    )
    return player_stats.join(titles, "player", "left").select(
        "player", "title", *player_stats.columns[1:]
    )


def level_transitions(games: DataFrame) -> DataFrame:
    """Count players' year-over-year transitions from each rating level to each level or `Inactive`.

    A player's level is based on their mean rating for the year. The archive's last year is
    excluded because it has no following year.
    """
    games, year = with_year(games), F.col("year")
    window = Window.partitionBy("player").orderBy(year)
    next_level = F.when(
        F.lead(year).over(window) == year + 1, F.lead("from_level").over(window)
    )
    return (
        known_appearances(games)
        .filter(F.col("rating").isNotNull())
        .groupBy("player", year)
        .agg(rating_level(F.avg("rating")).alias("from_level"))
        .withColumn("to_level", next_level.otherwise("Inactive"))
        .filter(year < games.select(F.max(year)).scalar())
        .groupBy(year, "from_level", "to_level")
        .agg(F.count("*").alias("n_players"))
        .withColumn("level_share", group_share("n_players", "year", "from_level"))
    )


def run_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's title, results, opponent count, ratings and most played speed."""
    return player_profiles(load_games(spark, data_dir), load_accounts(spark, data_dir))


def run_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players who move up, move down, keep their level or become inactive each year."""
    return level_transitions(load_games(spark, data_dir))
